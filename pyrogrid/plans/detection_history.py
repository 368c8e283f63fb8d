"""Everything known about past detections: the merged feed and landed files in one stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrogrid.operators.detections import clean_detections, require_rows
from pyrogrid.sources.detection_files import FILE_DETECTION_COLUMNS, scan_detection_files
from pyrogrid.sources.keyed_table import pick_winners
from pyrogrid.sources.sinks import stage_parquet


def file_detections(lines: DataFrame) -> DataFrame:
    """Clean detections of landed files, named after the feed in their file's name, with their text as read.

    The feed is what stands before the first ``_`` with a digit behind it; other names give NULL.
    """
    name = F.substring_index("file_path", "/", -1)
    feed = F.when(name.rlike("_[0-9]"), F.regexp_extract(name, r"(?s)^(.*?)_[0-9]", 1))
    raw = scan_detection_files(lines, check=False).select(
        *FILE_DETECTION_COLUMNS, feed.alias("source_api"), F.lit(None).cast("timestamp").alias("landed_at"),
        F.struct(*FILE_DETECTION_COLUMNS).alias("as_read"))
    return clean_detections(raw)


def combine_detections(feed: DataFrame, lines: DataFrame, key: list[str], table_path: str) -> DataFrame:
    """Store each detection of ``feed`` (merged) or landed files once, and return the stored table.

    A detection that both have stays as the feed has it. Among equal ones of files, the one whose text sorts
    last stays, so neither the order of lines nor their files matter. Fails when there is none at all.
    """
    files = file_detections(lines)
    if feed.isEmpty():
        require_rows(files.select("date"))
    both = feed.withColumn("origin", F.lit("feed")).unionByName(files.withColumn("origin", F.lit("file")), allowMissingColumns=True)
    both = both.withColumn("of_feed", F.col("origin") == "feed")
    history = pick_winners(both, key, ["of_feed", "as_read"]).select(*feed.columns, "origin")
    stage_parquet(history, table_path)
    return feed.sparkSession.read.parquet(table_path)
