"""State severity sheet with an ordered severity class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Severity classes in increasing order; any other spelling is unknown.
SEVERITY_CLASSES = ["Low", "Moderate", "High", "Critical"]


def scan_state_severity(states: DataFrame) -> DataFrame:
    """Every state row with its class kept only when exactly known, and its 1-4 rank."""
    known = F.col("severity_class").isin(*SEVERITY_CLASSES)
    cls = F.when(known, F.col("severity_class"))
    rank = F.when(known, F.array_position(F.array(*[F.lit(c) for c in SEVERITY_CLASSES]),
                                          F.col("severity_class")).cast("int"))
    return states.select("state", F.col("severity_score").cast("double").alias("severity_score"),
                         cls.alias("severity_class"), rank.alias("class_rank"),
                         F.col("hotspot_count").cast("bigint").alias("hotspot_count"),
                         F.col("avg_temp").cast("double").alias("avg_temp"),
                         F.col("avg_wind_speed").cast("double").alias("avg_wind_speed"),
                         F.col("avg_humidity").cast("double").alias("avg_humidity"))
