"""Daily per-cell fire features and neighbourhood activity.

Every table here is keyed by (date, cell_id) or coarser. Aggregations group by
exactly those keys, so the hash partitioning they produce is reused by the joins
that follow instead of shuffling again. Neighbour counting is a narrow explode of
grid offsets followed by one aggregation: it grows with active cells, never with
the full grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyrogrid.functions.geo import mercator_centroid_lat
from pyrogrid.operators.detections import HIGH_CONFIDENCE, NOMINAL_OR_HIGH_CONFIDENCE
from pyrogrid.operators.grid import EIGHT_NEIGHBOURS, TWO_CELL_RING, GridSpec, shift_cells

DAILY_FEATURE_COLUMNS = ["date", "cell_id", "region_id", "hotspot_count", "avg_frp", "max_frp",
                         "avg_brightness", "max_brightness", "high_conf_count", "nominal_or_high_count"]


def daily_features(gridded: DataFrame, grid: GridSpec) -> DataFrame:
    """Per date and cell: detections, mean/max fire power and brightness, confidence counts.

    Grouping is by (date, cell_id) only; the region is a function of the cell and
    is added after the aggregation, which keeps the output partitioned on the keys
    that the neighbour join uses.
    """
    conf = F.col("confidence")
    agg = gridded.groupBy("date", "cell_id").agg(
        F.count(F.lit(1)).alias("hotspot_count"),
        F.avg("frp").alias("avg_frp"), F.max("frp").alias("max_frp"),
        F.avg("bright_ti4").alias("avg_brightness"), F.max("bright_ti4").alias("max_brightness"),
        F.count_if(conf.isin(*HIGH_CONFIDENCE)).alias("high_conf_count"),
        F.count_if(conf.isin(*NOMINAL_OR_HIGH_CONFIDENCE)).alias("nominal_or_high_count"),
    )
    return agg.withColumn("region_id", grid.region_of(F.col("cell_id"))).select(*DAILY_FEATURE_COLUMNS)


def _ring_counts(daily: DataFrame, grid: GridSpec, offsets, name: str) -> DataFrame:
    """Count active cells at the given offsets around every cell, per date.

    Each active cell casts one vote for each in-grid cell at an offset; since
    (date, cell_id) is unique in ``daily``, the vote count is the number of
    distinct active cells at those offsets.
    """
    votes = shift_cells(daily.select("date", "cell_id"), grid, offsets, "cell_id", "target_cell")
    counts = votes.groupBy("date", F.col("target_cell").alias("cell_id")).agg(F.count(F.lit(1)).alias(name))
    return counts.select("date", "cell_id", grid.region_of(F.col("cell_id")).alias("region_id"), name)


def burning_neighbors(daily: DataFrame, grid: GridSpec) -> DataFrame:
    """Per date, every cell (burning or not) with 1-8 active neighbours, and that count."""
    return _ring_counts(daily, grid, EIGHT_NEIGHBOURS, "burning_neighbors")


def two_hop_burning_neighbors(daily: DataFrame, grid: GridSpec) -> DataFrame:
    """Per date, every cell with active cells in the ring two cells away (1-16 of them)."""
    return _ring_counts(daily, grid, TWO_CELL_RING, "two_hop_burning_neighbors")


def target_dates(clean: DataFrame) -> DataFrame:
    """Each observed date paired with the next observed date; the latest is dropped.

    The window runs over distinct dates (one row per calendar day, after a
    map-side distinct), so its single partition stays small at any data volume.
    """
    dates = clean.select("date").distinct()
    nxt = F.lead("date").over(Window.orderBy("date"))
    return dates.select("date", nxt.alias("target_date")).filter(F.col("target_date").isNotNull())


def calendar_target_dates(clean: DataFrame) -> DataFrame:
    """Each observed date paired with the following calendar day, the latest included."""
    return clean.select("date").distinct().select("date", F.date_add("date", 1).alias("target_date"))


def active_cells(gridded: DataFrame) -> DataFrame:
    """Distinct cells holding any detection, with their region."""
    return gridded.select("cell_id", "region_id").distinct()


def representative_points(active: DataFrame, grid: GridSpec) -> DataFrame:
    """Per active region, the centroid of its lowest-numbered active cell.

    The centroid is computed from ``cell_id`` with the grid arithmetic, so no
    join with a cell table is needed.
    """
    first = active.groupBy("region_id").agg(F.min("cell_id").alias("cell_id"))
    min_lon, min_lat, max_lon, max_lat = grid.bound_exprs(F.col("cell_id"))
    lon = (min_lon + max_lon) / 2.0
    return first.select("region_id", "cell_id",
                        mercator_centroid_lat(min_lat, max_lat).alias("center_lat"),
                        lon.alias("center_lon"))


def boundary_activity(daily: DataFrame, boundary: DataFrame) -> DataFrame:
    """Daily rows of border cells, as the neighbouring regions need to see them.

    ``boundary`` is bounded by the grid's region borders, so Spark broadcasts it
    when its measured size is under the broadcast threshold and sort-merges otherwise.
    """
    rows = daily.join(boundary.select("region_id", "cell_id"), ["region_id", "cell_id"], "left_semi")
    return rows.select(F.col("region_id").alias("source_region_id"), "date", "cell_id",
                       "hotspot_count", "avg_frp", "max_frp", "avg_brightness", "max_brightness",
                       "high_conf_count", "nominal_or_high_count", F.lit(1).alias("is_active"))


def halo_activity(boundary_act: DataFrame, halo: DataFrame) -> DataFrame:
    """Active border cells shown to each adjacent region, once per touched own cell."""
    h = halo.select("region_id", F.col("halo_cell_id").alias("cell_id"),
                    F.col("halo_owner_region").alias("source_region_id"))
    joined = boundary_act.select("source_region_id", "date", "cell_id").join(
        h, ["cell_id", "source_region_id"], "inner")
    return joined.select("region_id", "date", "cell_id", F.lit(1).alias("is_active"))


def visible_activity(daily: DataFrame, halo_act: DataFrame) -> DataFrame:
    """Distinct active cells each region can see per date: its own plus its halo."""
    own = daily.select("date", "cell_id", "region_id", F.lit(1).alias("is_active"))
    seen = halo_act.select("date", "cell_id", "region_id", "is_active")
    return own.unionByName(seen).distinct()


def neighbor_activity(visible: DataFrame, grid: GridSpec) -> DataFrame:
    """Each cell paired with its visible active neighbours, per date and viewing region.

    Adjacency is symmetric, so instead of joining the edge table, every visible
    active cell is exploded to its in-grid neighbours.
    """
    pairs = shift_cells(visible.select("date", "region_id", "cell_id"), grid, EIGHT_NEIGHBOURS,
                        "cell_id", "viewer_cell")
    return pairs.select("date", "region_id", F.col("viewer_cell").alias("cell_id"),
                        F.col("cell_id").alias("active_neighbor_cell_id"))


def regional_neighbor_counts(neighbor_act: DataFrame) -> DataFrame:
    """Burning neighbours per date, viewing region and cell, from that region's view."""
    return neighbor_act.groupBy("date", "region_id", "cell_id").agg(
        F.count_distinct("active_neighbor_cell_id").alias("burning_neighbors"))


def cell_activity_history(daily: DataFrame) -> DataFrame:
    """Season history of every cell that ever burned."""
    return daily.groupBy("cell_id").agg(
        F.min("region_id").alias("region_id"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"), F.count(F.lit(1)).alias("active_days"),
        F.sum("hotspot_count").alias("total_hotspots"), F.max("max_frp").alias("max_frp"))


def region_daily_summary(gridded: DataFrame) -> DataFrame:
    """Per date and region: detections, burning cells, fire power and brightness.

    Two-level aggregation: per (date, cell) first, so a cell holding a large share
    of all detections is combined map-side, then per (date, region).
    """
    conf = F.col("confidence")
    per_cell = gridded.groupBy("date", "region_id", "cell_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("frp").alias("sum_frp"), F.max("frp").alias("max_frp"),
        F.sum("bright_ti4").alias("sum_bright"), F.count_if(conf.isin(*HIGH_CONFIDENCE)).alias("high"))
    return per_cell.groupBy("date", "region_id").agg(
        F.sum("n").alias("detections"), F.count(F.lit(1)).alias("active_cells"),
        F.sum("sum_frp").alias("total_frp"), F.max("max_frp").alias("max_frp"),
        (F.sum("sum_bright") / F.sum("n")).alias("mean_brightness"), F.sum("high").alias("high_conf"))


def cell_persistence(daily: DataFrame) -> DataFrame:
    """Per cell that ever burned: its longest run of consecutive burning days.

    Gaps and islands: within a cell, ``date - row_number`` is constant along a run
    of consecutive days. The window is partitioned by cell, so one task holds at
    most one row per calendar day of one cell. Ties go to the earliest run.
    """
    w = Window.partitionBy("cell_id").orderBy("date")
    islands = daily.select("cell_id", "region_id", "date",
                           F.date_sub("date", F.row_number().over(w)).alias("island"))
    runs = islands.groupBy("cell_id", "region_id", "island").agg(
        F.count(F.lit(1)).alias("days"), F.min("date").alias("start"), F.max("date").alias("end"))
    best = F.max_by(F.struct("days", "start", "end"), F.struct(F.col("days"), -F.datediff("start", F.lit("1970-01-01"))))
    per_cell = runs.groupBy("cell_id", "region_id").agg(
        F.sum("days").alias("active_days"), F.count(F.lit(1)).alias("runs"), best.alias("b"))
    return per_cell.select("cell_id", "region_id", "active_days", "runs",
                           F.col("b.days").alias("longest_run_days"), F.col("b.start").alias("longest_run_start"),
                           F.col("b.end").alias("longest_run_end"))
