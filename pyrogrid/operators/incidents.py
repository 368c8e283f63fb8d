"""Fire incidents: fires followed across cells and days, from their first to their last detection.

Burning cells are first joined into clusters day by day. A cluster continues on the next observed date
if any of its cells, or a cell beside one, burns then. Incidents are the connected components of these
clusters, a graph that grows with fires and days and no longer with cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrogrid.operators.clusters import component_labels, least_labels
from pyrogrid.operators.features import target_dates
from pyrogrid.operators.grid import EIGHT_NEIGHBOURS, GridSpec, shift_cells
from pyrogrid.session import ensure_checkpoint_dir


def fire_incidents(daily: DataFrame, grid: GridSpec) -> DataFrame:
    """One row per incident of ``daily`` features: its time span, extent, fire power and peak day.

    Fires that meet later are one incident from the start, and regions don't split any. Days without
    any detection interrupt nothing. An incident is named by its first date and the least cell that
    burned then. The peak is the earliest date with the most hotspots.
    """
    ensure_checkpoint_dir(daily.sparkSession)
    clusters = component_labels(daily, grid)
    # Days since 1970 and the cluster's least cell in one number, so that the least of an incident names it.
    node = (F.unix_date("date") * F.lit(grid.n_cells) + F.col("cluster_id")).alias("node")
    cells = daily.select("date", "cell_id", "hotspot_count", "max_frp").join(clusters, ["date", "cell_id"])
    cells = cells.select("date", "cell_id", "hotspot_count", "max_frp", node).checkpoint()

    # One row per observed date: bounded by the time span.
    ahead = cells.select("date", "cell_id", "node").join(F.broadcast(target_dates(cells)), "date")
    ahead = shift_cells(ahead, grid, [(0, 0), *EIGHT_NEIGHBOURS], "cell_id", "near")
    then = cells.select(F.col("date").alias("target_date"), F.col("cell_id").alias("near"), F.col("node").alias("nbr"))
    links = ahead.join(then, ["target_date", "near"]).select("node", "nbr").distinct()
    both = links.unionByName(links.select(F.col("nbr").alias("node"), F.col("node").alias("nbr")))
    incidents = least_labels(cells.select("node").distinct(), both)

    rows = cells.join(incidents, "node")
    per_day = rows.groupBy("label", "date").agg(F.sum("hotspot_count").alias("day_hotspots"), F.max("max_frp").alias("frp"))
    extent = rows.select("label", "cell_id").distinct().groupBy("label").agg(F.count(F.lit(1)).alias("cells"))
    peak = F.max_by(F.struct("date", "day_hotspots"), F.struct(F.col("day_hotspots"), -F.unix_date("date")))
    spans = per_day.groupBy("label").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("active_days"),
        F.sum("day_hotspots").alias("hotspots"), F.max("frp").alias("max_frp"), peak.alias("peak"))
    return spans.join(extent, "label").select(
        "start_date", F.pmod("label", F.lit(grid.n_cells)).cast("bigint").alias("origin_cell_id"), "end_date", "active_days", "cells",
        "hotspots", "max_frp", F.col("peak.date").alias("peak_date"), F.col("peak.day_hotspots").alias("peak_hotspots"))
