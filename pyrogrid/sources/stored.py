"""Outputs that later jobs reuse, marked with the state of the input files that they were made from."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyrogrid.operators.risk import PREDICTION_COLUMNS
from pyrogrid.session import table_exists

_TYPES = {"date": T.DateType(), "target_date": T.DateType(), "region_id": T.IntegerType(), "predicted_fire_next_day": T.IntegerType()} | {
    c: T.LongType() for c in ("cell_id", "current_hotspot_count", "burning_neighbors", "high_conf_count")}
PREDICTION_SCHEMA = T.StructType([T.StructField(c, _TYPES.get(c, T.DoubleType())) for c in PREDICTION_COLUMNS])


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Stored predictions (CSV with a header) with the types that they had when written."""
    return spark.read.schema(PREDICTION_SCHEMA).option("header", True).csv(path)


def input_state(spark: SparkSession, *paths: str) -> str:
    """A name for the files under ``paths``: it changes when one is added, removed or written anew.

    Only file listings are read. A missing path has no files.
    """
    states = []
    for path in paths:
        try:
            files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            states.append("none")
            continue
        found = F.xxhash64("path", "modificationTime", "length")
        row = files.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.bit_xor(found), F.lit(0)).alias("names")).first()
        states.append(f"{row['files']}:{row['names']:x}")
    return " ".join(states)


def mark_stored(spark: SparkSession, out_dir: str, state: str | None) -> None:
    """Note what the output in ``out_dir`` was made from; None while it is being written."""
    spark.createDataFrame([(state,)], "state string").coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/made_from")


def is_stored(spark: SparkSession, out_dir: str, state: str) -> bool:
    """Whether ``out_dir`` holds a whole output, made from inputs in this ``state``."""
    marker = f"{out_dir}/made_from"
    return table_exists(spark, marker) and not spark.read.parquet(marker).filter(F.col("state") == state).isEmpty()
