"""Landed daily weather: typed reader and a CSV sink that never replaces data with nothing."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DAILY_WEATHER_SCHEMA = T.StructType([
    T.StructField("region_id", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("temp_mean", T.DoubleType()),
    T.StructField("temp_max", T.DoubleType()),
    T.StructField("wind_speed_mean", T.DoubleType()),
    T.StructField("wind_speed_max", T.DoubleType()),
    T.StructField("wind_dir_mean", T.DoubleType()),
])


def empty_weather(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], DAILY_WEATHER_SCHEMA)


def read_weather_daily(spark: SparkSession, path: str | None) -> DataFrame:
    """Daily weather with a declared schema; a missing path means no weather.

    Parquet is read by name with the declared types; any other path is CSV with
    a header. Only a missing path falls back to an empty table: every other read
    error is raised.
    """
    if path is None:
        return empty_weather(spark)
    try:
        if path.rstrip("/").endswith(".parquet"):
            df = spark.read.parquet(path)
            return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in DAILY_WEATHER_SCHEMA])
        return spark.read.schema(DAILY_WEATHER_SCHEMA).option("header", True).csv(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e.getCondition() or "") or "PATH_NOT_FOUND" in str(e):
            return empty_weather(spark)
        raise


def write_weather_csv(daily_weather: DataFrame, path: str) -> bool:
    """Overwrite ``path`` with daily weather as CSV, unless the new table is empty.

    Returns True when written; an empty result keeps the previous output.
    """
    if daily_weather.isEmpty():
        return False
    daily_weather.write.mode("overwrite").option("header", True).csv(path)
    return True
