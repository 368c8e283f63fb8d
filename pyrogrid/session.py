"""Session helpers: table lookup and run folders under the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under the warehouse folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a Parquet table; a missing path or a folder without data files doesn't.

    Any other failure to read it is raised, so that a table in trouble is never taken for a new one.
    """
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Staged tables, stream checkpoints and job outputs without an explicit path go
    here, because it is the one folder every executor is promised to reach.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an explicit output path")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return f"{shared_dir(spark)}/pyrogrid-runs/{job}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, job: str, root: str) -> str:
    """The folder of ``job``'s output for the tables in ``root``: the same in every run, which replaces it."""
    of_root = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/pyrogrid-output/{of_root}/{job}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD/DataFrame checkpoints at ``spark.checkpoint.dir`` when not yet set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
