"""Landed detection files, stored one text line per row, read into one raw table.

Each file carries its own header, with columns in any order and names in any
case. A plain multi-file CSV scan would align columns by position and silently
swap reordered ones, so fields are matched to their own file's header instead:
headers are one row per file, joined to the data lines on ``file_path``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrogrid.functions.text import strip_ws
from pyrogrid.operators.detections import REQUIRED_COLUMNS

# Raw detection columns read from landed files, in output order.
FILE_DETECTION_COLUMNS = [
    "latitude", "longitude", "bright_ti4", "scan", "track", "acq_date", "acq_time",
    "satellite", "instrument", "confidence", "version", "bright_ti5", "frp", "daynight",
]
# File suffixes that hold detections; anything else (.csv.bak, .json) is skipped.
DETECTION_FILE_SUFFIXES = (".csv", ".txt")


class NoDetectionFilesError(ValueError):
    """Raised when no landed file has a detection-file suffix."""


def _readable(path: Column) -> Column:
    cond = F.lit(False)
    for s in DETECTION_FILE_SUFFIXES:
        cond = cond | path.endswith(s)
    return cond


def _header_names(line: Column) -> Column:
    return F.transform(F.split(line, ",", -1),
                       lambda x: F.lower(strip_ws(x)))


def _blank(line: Column) -> Column:
    return line.rlike(r"^\s*$")


def scan_detection_files(lines: DataFrame, check: bool = True) -> DataFrame:
    """Raw detection rows of every ``.csv``/``.txt`` file, aligned by column name.

    Line 1 of a file is its header; every later non-blank line is a row whose
    i-th comma-separated field belongs to the i-th header name. Lines with the
    wrong field count are dropped; empty fields and absent columns are NULL.
    """
    readable = lines.filter(_readable(F.col("file_path")))
    if check and readable.isEmpty():
        raise NoDetectionFilesError("No .csv or .txt detection file was found")
    headers = readable.filter(F.col("line_no") == 1).select(
        "file_path", _header_names(F.col("line")).alias("header"))
    # Where each column stands is the same for all lines of a file, so it is looked up once; -1 is nowhere.
    headers = headers.select("file_path", F.size("header").alias("width"), *[
        (F.array_position("header", F.lit(c)).cast("int") - 1).alias(f"place_of_{c}") for c in FILE_DETECTION_COLUMNS])
    data = readable.filter((F.col("line_no") > 1) & ~_blank(F.col("line"))).select(
        "file_path", "line_no", F.split(F.col("line"), ",", -1).alias("fields"))
    rows = data.join(headers, "file_path", "inner").filter(F.size("fields") == F.col("width"))

    def field(name: str) -> Column:
        v = F.get("fields", F.col(f"place_of_{name}"))
        return F.when(v != "", v).alias(name)

    return rows.select("file_path", F.col("line_no").cast("int").alias("line_no"),
                       *[field(c) for c in FILE_DETECTION_COLUMNS])


def read_detection_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Raw detection rows of every ``.csv`` and ``.txt`` file in ``folder``, aligned by column name.

    Subfolders are read too. Like :func:`scan_detection_files`, without ``file_path`` and ``line_no``. Large files are split
    among tasks; a file's header is the first line of its first part.
    """
    suffixes = ",".join(s.lstrip(".") for s in DETECTION_FILE_SUFFIXES)
    text = spark.read.option("pathGlobFilter", f"*.{{{suffixes}}}").option("recursiveFileLookup", True).text(folder)
    lines = text.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"),
                        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"))
    heads = lines.groupBy("file_path").agg(F.min("place").alias("head"))
    line_no = F.when(F.col("place") == F.col("head"), 1).otherwise(2)  # only the header's number matters
    return scan_detection_files(lines.join(heads, "file_path").select("file_path", line_no.alias("line_no"), "line")).drop("file_path", "line_no")


def validate_detection_files(lines: DataFrame) -> DataFrame:
    """Per landed file: suffix check, normalised header, missing required columns, data lines.

    One aggregation per file; no join.
    """
    per_file = lines.groupBy("file_path").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header_line"),
        F.count_if((F.col("line_no") > 1) & ~_blank(F.col("line"))).alias("data_lines"))
    header = F.when(F.col("header_line").isNotNull(), _header_names(F.col("header_line")))
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    missing = F.when(F.col("header").isNull(), required).otherwise(
        F.filter(required, lambda c: ~F.array_contains(F.col("header"), c)))
    out = per_file.select("file_path", _readable(F.col("file_path")).alias("readable"),
                          header.alias("header"), "data_lines")
    out = out.withColumn("missing_required", missing)
    return out.select("file_path", "readable", "header", "missing_required", "data_lines",
                      (F.col("readable") & (F.size("missing_required") == 0)).alias("accepted"))
