"""A week's outlook: how today's fires may spread from cell to cell as the weather changes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrogrid.operators.grid import EIGHT_NEIGHBOURS, GridSpec, shift_cells
from pyrogrid.operators.risk import RiskModel, fill_weather, join_weather
from pyrogrid.session import ensure_checkpoint_dir, run_dir

OUTLOOK_DAYS = 7


def fire_spread_outlook(daily: DataFrame, weather: DataFrame, grid: GridSpec, model: RiskModel = RiskModel(),
                        days: int = OUTLOOK_DAYS) -> DataFrame:
    """Score burning cells and those beside them for each of the ``days`` after the latest date of ``daily``.

    The cells that the score says burn on a day are those that may spread on the next. Fire features stay
    those of the latest date, 0 for cells that had none; weather is the day's own, one row per region and
    date, 0 where missing. Each day is written and read by the next, and is bounded by the grid's cells.
    """
    spark = daily.sparkSession
    ensure_checkpoint_dir(spark)
    latest = daily.agg(F.max("date")).first()[0]
    measures = [c for c, _ in model.weights if c in daily.columns]
    today = daily.filter(F.col("date") == F.lit(latest)).select("cell_id", *measures).checkpoint()
    place, burning = run_dir(spark, "fire_spread_outlook"), today.select("cell_id")
    for day in range(1, days + 1):
        reached = shift_cells(burning, grid, [(0, 0), *EIGHT_NEIGHBOURS], "cell_id", "reached")
        cells = reached.groupBy(F.col("reached").alias("cell_id")).agg(
            F.count_if(F.col("reached") != F.col("cell_id")).alias("burning_neighbors"))
        cells = cells.join(today, "cell_id", "left").fillna(0, measures).select(
            F.lit(latest + timedelta(days=day)).alias("target_date"), "cell_id", grid.region_of(F.col("cell_id")).alias("region_id"),
            "burning_neighbors", *measures)
        scored = fill_weather(join_weather(cells, weather)).withColumn("score", model.score())
        scored.select(F.col("target_date").alias("forecast_date"), "cell_id", "region_id", "burning_neighbors", "score",
                      model.label(F.col("score")).alias("predicted_fire")).write.parquet(f"{place}/{day}")
        burning = spark.read.parquet(f"{place}/{day}").filter("predicted_fire = 1").select("cell_id")
    return spark.read.parquet(*[f"{place}/{day}" for day in range(1, days + 1)])
