"""Approximate and heavy-hitter summaries built on Spark's mergeable aggregates.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile
sketch (``percentile_approx``) are combined map-side and merged per group, so a
group holding a third of all rows is still summarised in bounded memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_active_cells(gridded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date, an estimate of the number of distinct burning cells (HLL++, ``rsd`` error)."""
    return gridded.groupBy("date").agg(
        F.approx_count_distinct("cell_id", rsd).cast("bigint").alias("active_cells_approx"))


def frp_quantiles(gridded: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per region and date: rows and the 50th, 90th and 99th percentile of fire power."""
    q = F.percentile_approx("frp", [0.5, 0.9, 0.99], accuracy)
    agg = gridded.groupBy("region_id", "date").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select("region_id", "date", "rows", F.get("q", 0).alias("p50_frp"),
                      F.get("q", 1).alias("p90_frp"), F.get("q", 2).alias("p99_frp"))


def heavy_hitter_cells(gridded: DataFrame, share: float = 0.01) -> DataFrame:
    """Cells holding at least ``share`` of all detections, with their detection counts.

    Counting per cell is one map-side-combined aggregation whose output is bounded
    by the number of cells; the total is summed from that small table and only one
    number reaches the driver. The counts are exact, so they meet any error bound.
    """
    per_cell = gridded.groupBy("cell_id", "region_id").agg(F.count(F.lit(1)).alias("detections_approx"))
    total = per_cell.agg(F.sum("detections_approx")).first()[0] or 0
    return per_cell.filter(F.col("detections_approx") >= F.lit(share * total))
