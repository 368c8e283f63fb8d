"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrogrid.session import ensure_checkpoint_dir, run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the least node that it reaches.

    Each round, a node takes the least label among its own and its neighbours', and then that
    label's own label, until nothing changes. Labels only fall, so this ends. Every round is written
    and read again, so a lost executor repeats one round at most. A checkpoint would keep what the
    optimizer knows about earlier rounds, which doubles with every one.
    """
    spark, rounds = links.sparkSession, run_dir(links.sparkSession, "components")
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
    labels = labels.select("node", F.least("node", "label").alias("label")).checkpoint()
    for number in count():
        near = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        step = labels.join(near, F.col("node") == F.col("a")).select("node", "label", F.least("label", "near").alias("next"))
        onward = labels.select(F.col("node").alias("next"), F.col("label").alias("onward"))
        step = step.join(onward, "next").select("node", "label", F.least("next", "onward").alias("next"))
        step.write.parquet(f"{rounds}/{number}")
        step = spark.read.parquet(f"{rounds}/{number}")
        done = step.filter("next < label").isEmpty()
        labels = step.select("node", F.col("next").alias("label"))
        if done:
            return labels.withColumnRenamed("label", "component")
