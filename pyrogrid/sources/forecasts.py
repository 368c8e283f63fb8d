"""Landed forecast-service responses: point lookups, hourly periods and failures.

Each response row holds the HTTP status and raw body of a point lookup and of
the hourly forecast fetched for a region's point. Bodies are parsed once with
``try_parse_json`` into Spark's VARIANT type: an unparseable (cut-off) body
becomes NULL instead of failing the job, and fields are pulled out by path. Stored copies of a
fetch are removed after that, so bodies never pass through a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fetches(responses: DataFrame) -> DataFrame:
    """One row per fetch: rows sharing a response_id are stored copies of it."""
    return responses.dropDuplicates(["response_id"])


def _parsed(responses: DataFrame) -> DataFrame:
    return responses.select(
        "*", F.try_parse_json("point_body").alias("point_json"),
        F.try_parse_json("forecast_body").alias("forecast_json"))


def _answered(which: str) -> Column:
    return (F.col(f"{which}_status") == 200) & F.col(f"{which}_json").isNotNull()


def point_metadata(responses: DataFrame) -> DataFrame:
    """Forecast address and grid point of every successful point lookup."""
    v = F.col("point_json")
    return fetches(_parsed(responses).filter(_answered("point")).select(
        "response_id", "region_id",
        F.try_variant_get(v, "$.properties.forecastHourly", "string").alias("forecast_hourly_url"),
        F.try_variant_get(v, "$.properties.gridId", "string").alias("grid_id"),
        F.try_variant_get(v, "$.properties.gridX", "int").alias("grid_x"),
        F.try_variant_get(v, "$.properties.gridY", "int").alias("grid_y")))


def _good(responses: DataFrame) -> DataFrame:
    return _parsed(responses).filter(_answered("point") & _answered("forecast"))


def good_fetches(responses: DataFrame) -> DataFrame:
    """Id, region and time of fetches whose point lookup and forecast both answered 200 with valid JSON."""
    return fetches(_good(responses).select("response_id", "region_id", "fetched_at"))


def forecast_periods(responses: DataFrame) -> DataFrame:
    """One raw row per hourly period of every good fetch, numbered from 1."""
    periods = F.try_variant_get(F.col("forecast_json"), "$.properties.periods", "array<variant>")
    needed = F.transform(periods, lambda p: F.struct(
        F.try_variant_get(p, "$.startTime", "string").alias("start_time"),
        F.try_variant_get(p, "$.temperature", "double").alias("temperature"),
        F.try_variant_get(p, "$.windSpeed", "string").alias("wind_speed"),
        F.try_variant_get(p, "$.windDirection", "string").alias("wind_direction")))
    good = fetches(_good(responses).select("response_id", "region_id", needed.alias("periods")))
    rows = good.select("response_id", "region_id", F.posexplode("periods").alias("pos", "p"))
    return rows.select("response_id", "region_id", (F.col("pos") + 1).cast("int").alias("period_index"), "p.*")


def forecast_errors(responses: DataFrame) -> DataFrame:
    """One error row per failed fetch; a point the service does not cover (404) is skipped."""
    df = _parsed(responses).filter(F.col("point_status").isNull() | (F.col("point_status") != 404))
    ps, fs = F.col("point_status"), F.col("forecast_status")
    error = (
        F.when(ps.isNull(), F.lit("point lookup: no response"))
        .when(ps != 200, F.concat(F.lit("point lookup: HTTP "), ps.cast("string")))
        .when(F.col("point_json").isNull(), F.lit("point lookup: invalid JSON body"))
        .when(fs.isNull(), F.lit("hourly forecast: no response"))
        .when(fs != 200, F.concat(F.lit("hourly forecast: HTTP "), fs.cast("string")))
        .when(F.col("forecast_json").isNull(), F.lit("hourly forecast: invalid JSON body"))
    )
    failed = df.select("response_id", "region_id", "lat", "lon", error.alias("error"))
    return fetches(failed.filter(F.col("error").isNotNull()))
