"""Connected fire clusters: per date, components of burning cells over the 8-neighbour grid.

A date's burning cells are at most as many as the grid has cells, however many detections there are, so
each date is labelled within one task. Graphs that have no such bound, as fires followed over the whole
season, are labelled with joins: every node takes the least label among itself and its neighbours, then
jumps to its label's label (pointer jumping), until no label changes. Each round is written to the shared
checkpoint folder, so a lost executor recomputes at most one round.
"""

from __future__ import annotations

from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrogrid.operators.grid import GridSpec
from pyrogrid.session import ensure_checkpoint_dir, run_dir


def least_labels(nodes: DataFrame, edges: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """(*within, node, label): the least node that each one reaches over ``edges`` (*within, node, nbr).

    Every edge is given in both directions; ``within`` names columns that split the graph into
    independent ones. ``nodes`` are unique. Each round is written and read again: a checkpoint would keep
    what the optimizer knows about earlier rounds, which doubles with every one.
    """
    spark = nodes.sparkSession
    rounds = run_dir(spark, "least_labels")
    edges = edges.checkpoint()
    labels = nodes.select(*within, "node", F.col("node").alias("label")).checkpoint()
    for number in count():  # labels only fall, so this ends
        nl = labels.select(*within, F.col("node").alias("nbr"), F.col("label").alias("nl"))
        nb_min = edges.join(nl, [*within, "nbr"]).groupBy(*within, "node").agg(F.min("nl").alias("nl"))
        step = labels.join(nb_min, [*within, "node"], "left").select(
            *within, "node", "label", F.least("label", F.coalesce("nl", "label")).alias("new"))
        jump = step.select(*within, F.col("node").alias("new"), F.col("new").alias("hop"))
        nxt = step.join(jump, [*within, "new"], "left").select(
            *within, "node", "label", F.least("new", F.coalesce("hop", "new")).alias("new"))
        nxt.write.parquet(f"{rounds}/{number}")
        nxt = spark.read.parquet(f"{rounds}/{number}")
        changed = nxt.filter(F.col("new") != F.col("label")).limit(1).count()
        labels = nxt.select(*within, "node", F.col("new").alias("label"))
        if changed == 0:
            return labels


def component_labels(daily: DataFrame, grid: GridSpec) -> DataFrame:
    """(date, cell_id, cluster_id): the least cell id of each cell's component that date."""
    n_rows = grid.n_rows

    def label(cells: pd.DataFrame) -> pd.DataFrame:
        parent = {c: c for c in cells["cell_id"].tolist()}

        def least(c: int) -> int:
            while parent[c] != c:
                parent[c] = c = parent[parent[c]]
            return c

        for c in parent:
            row = c % n_rows
            below, above = [c - 1, c - n_rows - 1] if row else [], [c - n_rows + 1] if row < n_rows - 1 else []
            for near in (c - n_rows, *below, *above):  # the other four neighbours find this cell
                if near in parent:
                    a, b = least(c), least(near)
                    parent[max(a, b)] = min(a, b)
        return cells.assign(cluster_id=[least(c) for c in cells["cell_id"].tolist()])

    return daily.select("date", "cell_id").groupBy("date").applyInPandas(label, "date date, cell_id long, cluster_id long")


def fire_clusters(daily: DataFrame, grid: GridSpec) -> DataFrame:
    """Per (date, cell): its cluster (least cell id), the cluster's cells and hotspots."""
    ensure_checkpoint_dir(daily.sparkSession)
    labels = component_labels(daily, grid).checkpoint()  # read for the clusters' figures and for their cells
    cells = daily.select("date", "cell_id", "hotspot_count").join(labels, ["date", "cell_id"])
    stats = cells.groupBy("date", "cluster_id").agg(
        F.count(F.lit(1)).alias("cluster_cells"), F.sum("hotspot_count").alias("cluster_hotspots"))
    return cells.join(stats, ["date", "cluster_id"]).select(
        "date", "cell_id", "cluster_id", "cluster_cells", "cluster_hotspots")


def cluster_daily_summary(clusters: DataFrame) -> DataFrame:
    """Per date: how many fire clusters burn, the largest by cells and by hotspots, lone cells."""
    per_cluster = clusters.groupBy("date", "cluster_id").agg(
        F.first("cluster_cells").alias("cells"), F.first("cluster_hotspots").alias("hotspots"))
    return per_cluster.groupBy("date").agg(
        F.count(F.lit(1)).alias("clusters"), F.sum("cells").alias("burning_cells"),
        F.max("cells").alias("largest_cluster_cells"), F.max("hotspots").alias("largest_cluster_hotspots"),
        F.count_if(F.col("cells") == 1).alias("single_cell_clusters"))
