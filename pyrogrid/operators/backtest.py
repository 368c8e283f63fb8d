"""Replay of daily prediction runs: what each could know by its deadline, against hindsight.

A detection has two times, when fire was seen and when its row landed. Both views of a day, that of
the run and that of hindsight, come from one aggregation of the detections, kept apart by whether they
landed in time; the runs themselves are never repeated day by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyrogrid.operators.detections import HIGH_CONFIDENCE, NOMINAL_OR_HIGH_CONFIDENCE
from pyrogrid.operators.features import DAILY_FEATURE_COLUMNS, burning_neighbors, calendar_target_dates
from pyrogrid.operators.grid import GridSpec
from pyrogrid.operators.risk import RiskModel, predict
from pyrogrid.session import ensure_checkpoint_dir


def landed_in_time() -> Column:
    """Whether a detection landed before its acquisition day was over, in UTC."""
    deadline = (F.unix_date("date").cast("bigint") + 1) * F.lit(86_400_000_000)
    return F.coalesce(F.unix_micros("landed_at") < deadline, F.lit(False))


def _daily(parts: DataFrame, grid: GridSpec) -> DataFrame:
    """Daily features of the detections that ``parts`` summarise."""
    total = F.sum("hotspot_count")
    daily = parts.groupBy("date", "cell_id").agg(
        total.alias("hotspot_count"), (F.sum("sum_frp") / total).alias("avg_frp"), F.max("max_frp").alias("max_frp"),
        (F.sum("sum_brightness") / total).alias("avg_brightness"), F.max("max_brightness").alias("max_brightness"),
        F.sum("high_conf_count").alias("high_conf_count"), F.sum("nominal_or_high_count").alias("nominal_or_high_count"))
    return daily.withColumn("region_id", grid.region_of(F.col("cell_id"))).select(*DAILY_FEATURE_COLUMNS)


def replay_daily_runs(gridded: DataFrame, weather: DataFrame, grid: GridSpec, model: RiskModel = RiskModel()) -> DataFrame:
    """One row per date of ``gridded`` detections: what its run warned of, and what burned the day after.

    The run of a date sees the detections that had landed when the date ended (UTC), hindsight sees all.
    Both score the cells burning on that date for the next calendar day. Where no detection at all is
    dated then, nothing is known about fires, and all figures that need them are NULL.
    """
    ensure_checkpoint_dir(gridded.sparkSession)
    conf = F.col("confidence")
    parts = gridded.groupBy("date", "cell_id", landed_in_time().alias("in_time")).agg(
        F.count(F.lit(1)).alias("hotspot_count"), F.sum("frp").alias("sum_frp"), F.max("frp").alias("max_frp"),
        F.sum("bright_ti4").alias("sum_brightness"), F.max("bright_ti4").alias("max_brightness"),
        F.count_if(conf.isin(*HIGH_CONFIDENCE)).alias("high_conf_count"),
        F.count_if(conf.isin(*NOMINAL_OR_HIGH_CONFIDENCE)).alias("nominal_or_high_count")).checkpoint()

    def scored(seen: DataFrame, run: str) -> DataFrame:
        daily = _daily(seen, grid)
        found = predict(daily, burning_neighbors(daily, grid), calendar_target_dates(daily), weather, grid, model)
        return found.select("date", "cell_id", F.lit(1).alias(f"{run}_scored"), F.col("predicted_fire_next_day").alias(f"{run}_warned"))

    burned = parts.select(F.date_sub("date", 1).alias("date"), "cell_id", F.lit(1).alias("fire"))
    views = scored(parts.filter("in_time"), "live").unionByName(scored(parts, "hindsight"), allowMissingColumns=True)
    flags = ["live_scored", "live_warned", "hindsight_scored", "hindsight_warned", "fire"]
    cells = views.unionByName(burned, allowMissingColumns=True).groupBy("date", "cell_id").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in flags])
    days = cells.groupBy("date").agg(
        F.sum("hindsight_scored").alias("observed"), F.sum("live_scored").alias("cells_scored"), F.sum("live_warned").alias("cells_warned"),
        F.sum("hindsight_warned").alias("hindsight_warned"), F.sum("fire").alias("all_fires"),
        F.sum(F.col("live_warned") * F.col("fire")).alias("all_hits"), F.sum(F.col("hindsight_warned") * F.col("fire")).alias("all_hindsight_hits"))
    days = days.filter("observed > 0")  # a date on which nothing burned has no run
    known = F.col("all_fires") > 0
    days = days.select(F.col("date").alias("run_date"), "cells_scored", "cells_warned", "hindsight_warned",
                       *[F.when(known, F.col(f"all_{c}")).alias(c) for c in ("fires", "hits", "hindsight_hits")])
    return days.select("*", F.when(F.col("cells_warned") > 0, F.col("hits") / F.col("cells_warned")).alias("precision"),
                       (F.col("hits") / F.col("fires")).alias("recall"))
