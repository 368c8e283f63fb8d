"""Hourly and daily weather from landed forecast periods.

Periods carry local start times with their UTC offset. The day a period counts
for is its local day (the first ten characters of the start time), not the UTC
day; the instant is kept alongside for ordering and merging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrogrid.functions.wind import wind_direction_deg, wind_speed_mph

# A start time must end with an explicit UTC offset ('Z', '-07:00', '+0530').
OFFSET_SUFFIX = r"(Z|[+-][0-9]{2}:?[0-9]{2})$"

HOURLY_COLUMNS = ["region_id", "response_id", "period_index", "timestamp", "date",
                  "temperature", "wind_speed_mph", "wind_dir_deg"]


def hourly_weather(periods: DataFrame) -> DataFrame:
    """Typed hourly weather: instant, local day, temperature, wind speed and bearing.

    Periods whose start time is not a date-time with a UTC offset are dropped.
    """
    st = F.col("start_time")
    ts = F.when(st.rlike(OFFSET_SUFFIX), F.try_to_timestamp(st))
    out = periods.select(
        "region_id", "response_id", "period_index", ts.alias("timestamp"),
        F.try_to_date(F.substring(st, 1, 10), "yyyy-MM-dd").alias("date"),
        "temperature", wind_speed_mph("wind_speed").alias("wind_speed_mph"),
        wind_direction_deg("wind_direction").alias("wind_dir_deg"))
    return out.filter(F.col("timestamp").isNotNull() & F.col("date").isNotNull())


def daily_weather(hourly: DataFrame) -> DataFrame:
    """Per region and local day: mean and maximum temperature and wind, mean bearing.

    The bearing is an arithmetic mean (NNW and NNE average to 180); NULLs are skipped.
    """
    return hourly.groupBy("region_id", "date").agg(
        F.avg("temperature").alias("temp_mean"), F.max("temperature").alias("temp_max"),
        F.avg("wind_speed_mph").alias("wind_speed_mean"), F.max("wind_speed_mph").alias("wind_speed_max"),
        F.avg("wind_dir_deg").alias("wind_dir_mean"))


def latest_fetch_per_region(good: DataFrame) -> DataFrame:
    """The newest good fetch of each region (greatest fetched_at, then response_id)."""
    return good.groupBy("region_id").agg(
        F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id"))


def wind_parse_failures(periods: DataFrame) -> DataFrame:
    """Wind texts that give no speed or no bearing, and how many periods carry each."""
    speed = periods.select(F.lit("wind_speed").alias("field"), F.col("wind_speed").alias("text"),
                           wind_speed_mph("wind_speed").isNull().alias("failed"))
    bearing = periods.select(F.lit("wind_direction").alias("field"), F.col("wind_direction").alias("text"),
                             wind_direction_deg("wind_direction").isNull().alias("failed"))
    both = speed.unionByName(bearing).filter("failed")
    return both.groupBy("field", "text").agg(F.count(F.lit(1)).alias("periods"))


def weather_coverage(dates: DataFrame, weather: DataFrame, n_regions: int = 3) -> DataFrame:
    """Per target date and region 1..k: how many landed weather rows a prediction joins."""
    region_ids = F.array(*[F.lit(r) for r in range(1, n_regions + 1)])
    grid = dates.select("target_date").distinct().select("target_date", F.explode(region_ids).alias("region_id"))
    counts = weather.groupBy("region_id", F.col("date").alias("target_date")).agg(
        F.count(F.lit(1)).alias("weather_rows"))
    joined = grid.join(counts, ["target_date", "region_id"], "left")
    return joined.select("target_date", "region_id",
                         F.coalesce(F.col("weather_rows"), F.lit(0).cast("bigint")).alias("weather_rows"))


DAILY_MEASURES = ["temp_mean", "temp_max", "wind_speed_mean", "wind_speed_max", "wind_dir_mean"]


def complete_daily_weather(landed: DataFrame, history: DataFrame, n_regions: int = 3) -> DataFrame:
    """One row per region 1..k and date in either source, each measure settled on its own.

    A measure is the greatest value that was landed for the region and date, else that of the forecast
    ``history``, else NULL. NaN is no value. ``from_forecast`` counts the measures taken from the history.
    """
    def rows(source: DataFrame, name: str) -> DataFrame:
        measures = [F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in DAILY_MEASURES]
        return source.select("region_id", "date", F.struct(*measures).alias(name))

    both = rows(landed, "landed").unionByName(rows(history, "forecast"), allowMissingColumns=True)
    both = both.filter(F.col("region_id").between(1, n_regions) & F.col("date").isNotNull())
    known = both.groupBy("region_id", "date").agg(
        *[F.max(f"{source}.{c}").alias(f"{source}_{c}") for source in ("landed", "forecast") for c in DAILY_MEASURES])
    taken = [(F.col(f"landed_{c}").isNull() & F.col(f"forecast_{c}").isNotNull()).cast("int") for c in DAILY_MEASURES]
    return known.select(F.col("region_id").cast("int").alias("region_id"), "date",
                        *[F.coalesce(f"landed_{c}", f"forecast_{c}").alias(c) for c in DAILY_MEASURES],
                        sum(taken[1:], taken[0]).alias("from_forecast"))


def forecast_drift(hourly: DataFrame) -> DataFrame:
    """Per region and days of lead time: how far forecasts stray from the newest one of the same hour.

    ``hourly`` has each row's ``fetched_at``. The newest forecast of an hour is that of the latest fetch,
    and isn't compared with itself. Differences with a missing value on either side are left out.
    """
    order = F.struct("fetched_at", "response_id", "period_index")
    newest = hourly.groupBy("region_id", "timestamp").agg(
        F.max(order).alias("newest"), F.max_by(F.struct("temperature", "wind_speed_mph"), order).alias("last"))
    older = hourly.join(newest, ["region_id", "timestamp"]).filter(order < F.col("newest"))
    lead = F.floor((F.unix_micros("timestamp") - F.unix_micros("fetched_at")) / F.lit(86_400_000_000)).cast("int")
    warmer = F.col("temperature") - F.col("last.temperature")
    return older.groupBy("region_id", lead.alias("lead_days")).agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(warmer).alias("temp_diff"), F.avg(F.abs(warmer)).alias("temp_abs_diff"),
        F.avg(F.abs(F.col("wind_speed_mph") - F.col("last.wind_speed_mph"))).alias("wind_abs_diff"))
