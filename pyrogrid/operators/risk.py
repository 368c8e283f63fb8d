"""Next-day fire risk: feature assembly, weather join, linear score and label.

The plan starts from the sparse daily table (only burning cells), left-joins the
neighbour counts on the same (date, cell_id) partitioning, attaches each date's
target date through a broadcast of the per-day table (one row per calendar day)
and left-joins daily weather on (region_id, target_date), which Spark broadcasts
only when its measured size allows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyrogrid.operators.grid import GridSpec

WEATHER_COLUMNS = ["temp_mean", "temp_max", "wind_speed_mean", "wind_speed_max", "wind_dir_mean"]

PREDICTION_COLUMNS = [
    "date", "target_date", "region_id", "cell_id", "current_hotspot_count", "burning_neighbors",
    "avg_frp", "max_frp", "avg_brightness", "high_conf_count", *WEATHER_COLUMNS,
    "score", "predicted_fire_next_day",
]

# Weights of the linear risk score, in the order its terms are added.
DEFAULT_WEIGHTS = (
    ("burning_neighbors", 1.5),
    ("hotspot_count", 1.5),
    ("avg_frp", 0.08),
    ("max_frp", 0.02),
    ("avg_brightness", 0.01),
    ("high_conf_count", 0.5),
    ("nominal_or_high_count", 0.25),
    ("temp_max", 0.04),
    ("wind_speed_max", 0.12),
)
DEFAULT_THRESHOLD = 15.0


@dataclass(frozen=True)
class RiskModel:
    """Linear next-day risk score and the threshold that turns it into a 0/1 label."""

    weights: tuple[tuple[str, float], ...] = DEFAULT_WEIGHTS
    threshold: float = DEFAULT_THRESHOLD

    def score(self, names: list[str] | None = None) -> Column:
        """Weighted sum, added left to right in doubles (summation order is fixed)."""
        terms = [F.lit(float(w)) * F.col(c) for c, w in self.weights if names is None or c in names]
        return reduce(lambda a, b: a + b, terms)

    def label(self, score: Column) -> Column:
        return F.when(score >= F.lit(float(self.threshold)), 1).otherwise(0)


def zero_missing(c: str) -> Column:
    """NULL and NaN both become 0.0."""
    return F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0)).alias(c)


def assemble_features(daily: DataFrame, neighbors: DataFrame, dates: DataFrame,
                      grid: GridSpec, include_unburned: bool = False) -> DataFrame:
    """Fire features and neighbour counts per (date, cell) with each date's target date.

    By default only burning cells are scored (the daily table drives the join).
    With ``include_unburned`` a full outer join also scores cells whose only
    activity is burning neighbours, with zero fire features.
    """
    nb = neighbors.select("date", "cell_id", "burning_neighbors")
    if include_unburned:
        feats = daily.drop("region_id").join(nb, ["date", "cell_id"], "full_outer")
        feats = feats.select(
            "date", "cell_id", grid.region_of(F.col("cell_id")).alias("region_id"),
            *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in
              ("hotspot_count", "high_conf_count", "nominal_or_high_count", "burning_neighbors")],
            *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in
              ("avg_frp", "max_frp", "avg_brightness", "max_brightness")])
    else:
        feats = daily.join(nb, ["date", "cell_id"], "left").withColumn(
            "burning_neighbors", F.coalesce(F.col("burning_neighbors"), F.lit(0).cast("bigint")))
    # One row per calendar day: bounded by the time span, never by detections.
    return feats.join(F.broadcast(dates.select("date", "target_date")), "date", "inner")


def join_weather(features: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join daily weather on (region_id, target_date); missing weather stays NULL.

    Every matching weather row gives its own output row, as landed weather may
    repeat a region-day.
    """
    w = weather.select("region_id", F.col("date").alias("target_date"), *WEATHER_COLUMNS)
    return features.join(w, ["region_id", "target_date"], "left")


def fill_weather(features: DataFrame) -> DataFrame:
    """Missing weather, NULL or NaN, as 0.0."""
    return features.select(*[zero_missing(c) if c in WEATHER_COLUMNS else c for c in features.columns])


def score_predictions(features: DataFrame, model: RiskModel = RiskModel()) -> DataFrame:
    """Add ``score`` and ``predicted_fire_next_day`` and project the prediction columns."""
    scored = features.withColumn("score", model.score())
    scored = scored.withColumn("predicted_fire_next_day", model.label(F.col("score")))
    return scored.withColumnRenamed("hotspot_count", "current_hotspot_count").select(*PREDICTION_COLUMNS)


def predict(daily: DataFrame, neighbors: DataFrame, dates: DataFrame, weather: DataFrame,
            grid: GridSpec, model: RiskModel = RiskModel(), include_unburned: bool = False) -> DataFrame:
    """Daily features, neighbours, target dates and weather to scored predictions."""
    feats = assemble_features(daily, neighbors, dates, grid, include_unburned)
    return score_predictions(fill_weather(join_weather(feats, weather)), model)


def weather_risk(predictions: DataFrame, model: RiskModel = RiskModel()) -> DataFrame:
    """The part of each prediction's score that comes from the weather."""
    weather_terms = [c for c, _ in model.weights if c in WEATHER_COLUMNS]
    w = dict(model.weights)
    weather_part = reduce(lambda a, b: a + b, [F.lit(float(w[c])) * F.col(c) for c in weather_terms])
    return predictions.select("date", "target_date", "region_id", "cell_id", weather_part.alias("weather_risk"))


def actual_fire_next_day(predictions: DataFrame, daily: DataFrame) -> DataFrame:
    """Label each prediction with whether its cell burned on the target date.

    ``daily`` is unique per (date, cell_id), so the left join never multiplies rows.
    """
    seen = daily.select(F.col("date").alias("target_date"), "cell_id", F.lit(1).alias("actual_fire_next_day"))
    joined = predictions.join(seen, ["target_date", "cell_id"], "left")
    return joined.select(*PREDICTION_COLUMNS,
                         F.coalesce(F.col("actual_fire_next_day"), F.lit(0)).alias("actual_fire_next_day"))


def prediction_accuracy(labelled: DataFrame) -> DataFrame:
    """Per date: predictions, predicted and actual positives, hits, precision and recall."""
    pred = F.col("predicted_fire_next_day") == 1
    act = F.col("actual_fire_next_day") == 1
    agg = labelled.groupBy("date").agg(
        F.count(F.lit(1)).alias("predictions"), F.count_if(pred).alias("predicted_positive"),
        F.count_if(act).alias("actual_positive"), F.count_if(pred & act).alias("true_positive"))
    tp = F.col("true_positive").cast("double")
    return agg.select("*",
                      F.when(F.col("predicted_positive") > 0, tp / F.col("predicted_positive")).alias("precision"),
                      F.when(F.col("actual_positive") > 0, tp / F.col("actual_positive")).alias("recall"))


def region_risk_rollup(predictions: DataFrame) -> DataFrame:
    """Per date and region: cells scored, predicted fires, mean and top score."""
    return predictions.groupBy("date", "region_id").agg(
        F.count(F.lit(1)).alias("cells_scored"),
        F.count_if(F.col("predicted_fire_next_day") == 1).alias("predicted_positive"),
        F.avg("score").alias("mean_score"), F.max("score").alias("max_score"))


def warning_changes(predictions: DataFrame) -> DataFrame:
    """Cells whose fire warning begins or ends on a date, against the date predicted before it.

    A cell is under warning if any of its predictions for the date says fire; one without predictions
    is not. Scores are the cell's greatest on each of the two dates.
    """
    cells = predictions.groupBy("date", "cell_id").agg(
        F.min("region_id").alias("region_id"), F.max("predicted_fire_next_day").alias("warned"), F.max("score").alias("score"))
    # One row per predicted date: bounded by the time span.
    following = F.broadcast(cells.select("date").distinct().withColumn("next", F.lead("date").over(Window.orderBy("date"))).filter("next is not null"))
    before = cells.join(following, "date").select(
        F.col("next").alias("date"), "cell_id", "region_id", F.col("warned").alias("was_warned"), F.col("score").alias("previous_score"))
    both = cells.unionByName(before, allowMissingColumns=True).groupBy("date", "cell_id").agg(
        F.min("region_id").alias("region_id"), F.coalesce(F.max("warned"), F.lit(0)).alias("warned"), F.coalesce(F.max("was_warned"), F.lit(0)).alias("was_warned"),
        F.max("score").alias("score"), F.max("previous_score").alias("previous_score"))
    change = F.when(F.col("warned") > F.col("was_warned"), "begins").otherwise("ends").alias("change")
    return both.filter("warned <> was_warned").select("date", "cell_id", "region_id", change, "score", "previous_score")


def warning_threshold_curve(labelled: DataFrame) -> DataFrame:
    """For every whole score: what warning from there on would have caught and missed.

    Counts per whole score come first; the running totals are over these few rows.
    """
    fire = F.col("actual_fire_next_day") == 1
    counts = labelled.groupBy(F.floor("score").cast("double").alias("threshold")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(fire).alias("fires"))
    upward = Window.orderBy(F.desc("threshold"))
    curve = counts.select("threshold", F.sum("rows").over(upward).alias("warnings"), F.sum("fires").over(upward).alias("hits"),
                          F.sum("fires").over(Window.orderBy("threshold").rowsBetween(Window.unboundedPreceding, -1)).alias("below"))
    curve = curve.select("threshold", "warnings", "hits", F.coalesce("below", F.lit(0)).alias("missed"))
    found = F.col("hits") + F.col("missed")
    return curve.select("*", (F.col("hits") / F.col("warnings")).alias("precision"), F.when(found > 0, F.col("hits") / found).alias("recall"))
