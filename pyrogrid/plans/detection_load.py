"""A folder of landed detection files, loaded into one clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyrogrid.operators.detections import DEFAULT_BOX, StudyBox, clean_detections, require_rows, surviving_locations
from pyrogrid.sources.detection_files import read_detection_folder
from pyrogrid.sources.sinks import stage_parquet


def load_detection_folder(spark: SparkSession, folder: str, table_path: str, box: StudyBox | None = DEFAULT_BOX) -> DataFrame:
    """Clean the detections of all ``.csv`` and ``.txt`` files in ``folder`` and store them, overwriting.

    Files may order and spell their columns differently. Fails, and leaves a stored table as it is, when
    there is no such file or no row survives cleaning. Returns the stored table.
    """
    raw = read_detection_folder(spark, folder)
    require_rows(surviving_locations(raw, box))
    stage_parquet(clean_detections(raw, box), table_path)
    return spark.read.parquet(table_path)
