"""Map export: predictions as cell polygons, written as GeoJSON features and clean CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyrogrid.functions.geo import polygon_geometry
from pyrogrid.operators.grid import GridSpec, with_cell_bounds
from pyrogrid.operators.reports import PROPERTIES_SCHEMA, flatten_features
from pyrogrid.sources.geojson import read_features, write_features
from pyrogrid.sources.sinks import write_csv

BOUND_COLUMNS = ["min_lon", "min_lat", "max_lon", "max_lat"]


def map_features(predictions: DataFrame, grid: GridSpec) -> DataFrame:
    """Predictions with their cell's four bounds and polygon geometry (narrow)."""
    return with_cell_bounds(predictions, grid).withColumn("geometry", polygon_geometry())


def require_bounds(df: DataFrame) -> DataFrame:
    missing = [c for c in BOUND_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"Map export needs cell bounds; missing: {', '.join(missing)}")
    return df


def export_map(features: DataFrame, out_dir: str) -> None:
    """Write one GeoJSON Feature per line and a clean CSV copy of the properties."""
    require_bounds(features)
    write_features(features, f"{out_dir}/features")
    clean = features.drop("geometry")
    if "actual_fire_next_day" in clean.columns:
        clean = clean.drop("actual_fire_next_day")
    write_csv(clean, f"{out_dir}/predictions_clean")


def scan_prediction_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Exported map features read back as a flat, typed prediction table."""
    return flatten_features(read_features(spark, path, PROPERTIES_SCHEMA))
