"""Cleaning and auditing of raw satellite fire detections.

Raw detections arrive as text, the way a CSV reader hands them over. Cleaning
types the measures, normalises confidence and acquisition time, builds a naive
acquisition timestamp, drops unusable rows and applies the study box. All of it
is narrow (no shuffle), so it fuses into the scan's code-generated stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyrogrid.functions.text import strip_ws, with_parsed_doubles
from pyrogrid.functions.time import with_acq_time_norm, with_detection_timestamp

# Columns every raw detection table must carry.
REQUIRED_COLUMNS = ["latitude", "longitude", "acq_date", "acq_time"]
# Measured columns read as doubles when present.
NUMERIC_COLUMNS = ["latitude", "longitude", "bright_ti4", "bright_ti5", "frp", "scan", "track"]
# Confidence spellings counted as high, and as nominal or high.
HIGH_CONFIDENCE = ["high", "h"]
NOMINAL_OR_HIGH_CONFIDENCE = ["nominal", "n", "high", "h"]


@dataclass(frozen=True)
class StudyBox:
    """Inclusive longitude/latitude box; the default covers the continental United States."""

    min_lon: float = -125.0
    max_lon: float = -66.0
    min_lat: float = 24.0
    max_lat: float = 50.0

    def contains(self, lon: Column, lat: Column) -> Column:
        return lon.between(self.min_lon, self.max_lon) & lat.between(self.min_lat, self.max_lat)


DEFAULT_BOX = StudyBox()


class NoDetectionsError(ValueError):
    """Raised when no detection survives cleaning."""


def normalize_columns(raw: DataFrame) -> DataFrame:
    """Trim and lower-case column names and check the required ones are present."""
    df = raw.toDF(*[c.strip().lower() for c in raw.columns])
    missing = [c for c in REQUIRED_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"Missing required column(s): {', '.join(missing)}")
    return df


def typed_detections(raw: DataFrame) -> DataFrame:
    """Type every column the way cleaning does, without dropping any row.

    Adds ``acq_time_norm`` and ``timestamp``; the measures become doubles (junk is
    NULL), confidence is trimmed and lower-cased ('nan' for NULL, 'unknown' when
    the column is absent) and ``acq_date`` is trimmed.
    """
    df = normalize_columns(raw)
    out = []
    for c in df.columns:
        if c == "confidence":
            out.append(F.coalesce(F.lower(strip_ws(c)), F.lit("nan")).alias(c))
        elif c == "acq_date":
            out.append(strip_ws(c).alias(c))
        else:
            out.append(F.col(c))
    if "confidence" not in df.columns:
        out.append(F.lit("unknown").alias("confidence"))
    typed = with_parsed_doubles(df.select(*out), NUMERIC_COLUMNS)
    return with_detection_timestamp(with_acq_time_norm(typed))


def keep_computed_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Keep the rows of ``df`` where ``condition`` holds, after ``df``'s columns are computed.

    A plain ``filter`` on computed columns is pushed below the projection that
    computes them: the optimizer substitutes each column's defining expression
    into the predicate, so cleaning would run twice per row (once in the filter,
    without common-subexpression elimination, and once in the projection).
    Emitting the surviving rows from a generator keeps the predicate above the
    projection, so every cleaned value is computed exactly once.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*df.columns)))))


def clean_detections(raw: DataFrame, box: StudyBox | None = DEFAULT_BOX) -> DataFrame:
    """Typed, time-stamped detections inside ``box`` (``None`` keeps every location).

    Rows lacking latitude, longitude or a valid timestamp are dropped before the
    box filter; missing ``frp`` and ``bright_ti4`` become 0.0 and ``date`` is the
    acquisition day. Repeated rows stay repeated.
    """
    df = typed_detections(raw)
    keep = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("timestamp").isNotNull()
    if box is not None:
        keep = keep & box.contains(F.col("longitude"), F.col("latitude"))
    df = keep_computed_rows(df, keep)
    for c in ("frp", "bright_ti4"):
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)) if c in df.columns else F.lit(0.0))
    return df.withColumn("date", F.to_date("timestamp"))


def surviving_locations(raw: DataFrame, box: StudyBox | None = DEFAULT_BOX) -> DataFrame:
    """Cleaned longitude, latitude and date of the rows that survive cleaning.

    Whether a row survives depends only on its coordinates, acquisition date and
    time, so this cleans just those four columns: it is the cheap input for the
    grid extent and the latest date, which must not pay for cleaning every column.
    """
    slim = normalize_columns(raw).select(*REQUIRED_COLUMNS)
    return clean_detections(slim, box).select("longitude", "latitude", "date")


def surviving_corners(raw: DataFrame, box: StudyBox | None = DEFAULT_BOX) -> DataFrame:
    """Corners of boxes around all rows that survive cleaning, with their dates: enough to fit a grid.

    There is one box for each spelling of an acquisition date and time, so these are cleaned once per
    spelling instead of once per row. Extremes of longitude, latitude and date are those of
    ``surviving_locations``, and there is no corner when no row survives.
    """
    df = with_parsed_doubles(normalize_columns(raw).select(*REQUIRED_COLUMNS), ["longitude", "latitude"])
    lon, lat = F.col("longitude"), F.col("latitude")
    usable = lon.isNotNull() & lat.isNotNull()
    if box is not None:
        usable = usable & box.contains(lon, lat)
    places = df.select("acq_date", "acq_time", F.when(usable, lon).alias("lon"), F.when(usable, lat).alias("lat"))
    boxes = places.groupBy("acq_date", "acq_time").agg(*[
        F.struct(of("lon").alias("longitude"), of("lat").alias("latitude")).alias(name)
        for name, of in (("south_west", F.min), ("north_east", F.max))])
    corners = boxes.select("acq_date", "acq_time", F.inline(F.array("south_west", "north_east")))
    return clean_detections(corners, box).select("longitude", "latitude", "date")


def fire_measures(raw: DataFrame, box: StudyBox | None = DEFAULT_BOX) -> DataFrame:
    """Cleaned place, date, fire power, brightness and confidence: all of a detection that daily features need.

    Only the columns behind these are read and cleaned. Where a job needs them more than once, as to fit
    a grid and then to fill it, checkpointing this narrow table is cheaper than cleaning twice.
    """
    df = normalize_columns(raw)
    used = [c for c in df.columns if c in (*REQUIRED_COLUMNS, "frp", "bright_ti4", "confidence")]
    return clean_detections(df.select(*used), box).select("longitude", "latitude", "date", "frp", "bright_ti4", "confidence")


def require_rows(df: DataFrame, what: str = "detection") -> DataFrame:
    """Fail the run when ``df`` is empty; returns ``df`` unchanged otherwise."""
    if df.isEmpty():
        raise NoDetectionsError(f"No {what} survived cleaning")
    return df


def confidence_flags(df: DataFrame) -> DataFrame:
    """Add 0/1 ``is_high_conf`` and ``is_nominal_or_high`` from cleaned confidence."""
    conf = F.col("confidence")
    return (df.withColumn("is_high_conf", F.when(conf.isin(*HIGH_CONFIDENCE), 1).otherwise(0))
              .withColumn("is_nominal_or_high",
                          F.when(conf.isin(*NOMINAL_OR_HIGH_CONFIDENCE), 1).otherwise(0)))


def detection_quality_report(raw: DataFrame, box: StudyBox = DEFAULT_BOX) -> DataFrame:
    """Per feed: rows in, and the single reason each dropped row fails cleaning.

    The classes are tested in cleaning order: bad coordinates, bad time, outside
    the box, kept. One aggregation with map-side combining; no row is dropped.
    """
    t = typed_detections(raw)
    bad_coord = F.col("latitude").isNull() | F.col("longitude").isNull()
    bad_time = ~bad_coord & F.col("timestamp").isNull()
    inside = box.contains(F.col("longitude"), F.col("latitude"))
    outside = ~bad_coord & ~bad_time & ~inside
    kept = ~bad_coord & ~bad_time & inside
    return t.groupBy("source_api").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(bad_coord).alias("bad_coordinates"),
        F.count_if(bad_time).alias("bad_time"),
        F.count_if(outside).alias("outside_box"),
        F.count_if(kept).alias("rows_kept"),
    )


def detection_columns(raw: DataFrame) -> list[str]:
    """The columns that identify a delivered detection: all but the landing time."""
    return [c for c in raw.columns if c != "landed_at"]


def duplicate_detections(raw: DataFrame) -> DataFrame:
    """Per feed: rows, distinct detections, re-deliveries and byte-identical repeats.

    Three aggregations, each pre-aggregated before its shuffle, so a detection
    delivered many times (a hot group) collapses map-side instead of landing in
    one task: rows -> distinct rows -> distinct detections -> feeds.
    """
    key = detection_columns(raw)
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    per_detection = distinct_rows.groupBy(*key).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    per_feed = per_detection.groupBy("source_api").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("detections"),
        F.sum("distinct_rows").alias("distinct_rows"),
    )
    return per_feed.select(
        "source_api", "rows", "detections",
        (F.col("rows") - F.col("detections")).alias("redelivered"),
        (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
    )


def acq_time_forms(raw: DataFrame) -> DataFrame:
    """Every stored acquisition-time spelling, its normalised form and its row count.

    Counting comes first, so the normaliser runs once per distinct spelling.
    """
    df = normalize_columns(raw)
    counts = df.groupBy("acq_time").agg(F.count(F.lit(1)).alias("rows"))
    return with_acq_time_norm(counts).select("acq_time", "acq_time_norm", "rows")


def landing_latency(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per feed and acquisition date: how late detections land, in seconds.

    Minimum and maximum are exact; the median and 95th percentile come from
    Spark's mergeable quantile sketch (relative rank error ``1 / accuracy``), so
    no group is ever sorted or collected in one place.
    """
    latency = (F.unix_micros("landed_at") - F.unix_timestamp("timestamp") * F.lit(1_000_000)) / 1e6
    q = F.percentile_approx(latency, [0.5, 0.95], accuracy)
    return (clean.groupBy("source_api", "date")
            .agg(F.count(F.lit(1)).alias("rows"), F.min(latency).alias("min_latency_s"),
                 F.max(latency).alias("max_latency_s"), q.alias("q"))
            .select("source_api", "date", "rows", "min_latency_s", "max_latency_s",
                    F.get("q", 0).alias("p50_latency_s"), F.get("q", 1).alias("p95_latency_s")))
