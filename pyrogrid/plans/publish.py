"""From landed forecasts and detections to a published map, one stored output after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pyrogrid.operators.grid import grid_spec
from pyrogrid.plans.map_export import BOUND_COLUMNS, export_map, map_features
from pyrogrid.plans.prediction import PredictionOptions, run_prediction_job
from pyrogrid.sources.geojson import read_features
from pyrogrid.sources.stored import PREDICTION_SCHEMA, read_predictions
from pyrogrid.sources.weather import write_weather_csv

MAP_SCHEMA = T.StructType(PREDICTION_SCHEMA.fields + [T.StructField(c, T.DoubleType()) for c in BOUND_COLUMNS])


def stored_map_features(spark: SparkSession, run_dir: str) -> DataFrame:
    """Map features of the predictions that a run stored in ``run_dir``, on the grid that it staged."""
    grid = grid_spec(spark.read.parquet(f"{run_dir}/staged/regions"))
    return map_features(read_predictions(spark, f"{run_dir}/predictions"), grid)


def read_map(spark: SparkSession, map_dir: str) -> DataFrame:
    """Published map features as predictions with the bounds of their cells."""
    return read_features(spark, f"{map_dir}/features", MAP_SCHEMA).select("properties.*")


def publish_risk_map(spark: SparkSession, raw: DataFrame, daily_weather: DataFrame, out_dir: str,
                     opts: PredictionOptions = PredictionOptions()) -> DataFrame:
    """Store weather, predict with it, and export the map of what was predicted, all under ``out_dir``.

    Without new weather the stored one stays in use. A rerun replaces all other outputs. Returns the
    map as read back.
    """
    weather_path = f"{out_dir}/weather_daily"
    write_weather_csv(daily_weather, weather_path)
    run_prediction_job(spark, raw, weather_path, out_dir, opts)
    export_map(stored_map_features(spark, out_dir), f"{out_dir}/map")
    return read_map(spark, f"{out_dir}/map")
