"""Fitting the risk score's weights and threshold to observed next-day fire.

The nine score terms become a feature vector and a logistic regression (Spark
ML, trained with distributed L-BFGS over the partitions) predicts whether the
cell burns on its target date. A linear score ``w . x`` with threshold ``t`` is
exactly the logistic decision rule ``w . x + b >= 0`` with ``t = -b``.

Counts are very uneven: a few cells of large fires hold most detections and nearly always burn
on. A row therefore counts in inverse proportion to its detections, so that these cells don't
flatten the weights for all others. The last dates are held out, as a forecast would meet them.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrogrid.operators.risk import DEFAULT_THRESHOLD, DEFAULT_WEIGHTS, RiskModel
from pyrogrid.session import ensure_checkpoint_dir

SCORE_TERMS = [c for c, _ in DEFAULT_WEIGHTS]


def training_rows(features: DataFrame, daily: DataFrame) -> DataFrame:
    """Score terms of every scored (date, cell) with its observed next-day label.

    ``features`` are assembled features with weather (before projection), and
    ``daily`` tells which cells burned on each target date.
    """
    seen = daily.select(F.col("date").alias("target_date"), "cell_id", F.lit(1.0).alias("seen"))
    rows = features.join(seen, ["target_date", "cell_id"], "left")
    return rows.select("date", "target_date", *SCORE_TERMS, F.coalesce(F.col("seen"), F.lit(0.0)).alias("label"))


def split_by_date(rows: DataFrame, holdout: float) -> tuple[DataFrame, DataFrame]:
    """Rows whose labels were known before the last ``holdout`` share of dates began, and rows of those dates."""
    day = F.unix_date("date")
    begins = F.lit(rows.select("date").distinct().agg(F.percentile(day, F.lit(1.0 - holdout))).first()[0])
    return rows.filter(F.unix_date("target_date") < begins), rows.filter(day >= begins)


def fit_risk_weights(rows: DataFrame, reg: float = 0.0, holdout: float = 0.3) -> tuple[RiskModel, DataFrame]:
    """Fit weights on the earlier dates and report quality on the later ones beside the fixed model.

    Returns the fitted ``RiskModel`` and a table (term, weight, fixed_weight) with a
    'threshold' row, then held-out accuracy and AUC of both models and the held-out
    positive rate (the accuracy of always predicting fire) as rows.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    typed = rows.select("date", "target_date", *[F.col(c).cast("double").alias(c) for c in SCORE_TERMS], "label")
    typed = typed.withColumn("row_weight", 1 / (1 + F.col("hotspot_count")))
    vec = VectorAssembler(inputCols=SCORE_TERMS, outputCol="features").transform(typed.checkpoint())
    train, test = split_by_date(vec, holdout)
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="row_weight", regParam=reg,
                            standardization=True, maxIter=100)
    fitted = lr.fit(train)
    weights = tuple((c, float(w)) for c, w in zip(SCORE_TERMS, fitted.coefficients.toArray()))
    model = RiskModel(weights, -float(fitted.intercept))
    fixed = RiskModel()

    def held_out(m: RiskModel, name: str) -> DataFrame:
        scored = test.withColumn("s", m.score()).withColumn("p", m.label(F.col("s")).cast("double"))
        auc = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="label").evaluate(scored)
        acc = scored.agg(F.avg((F.col("p") == F.col("label")).cast("double"))).first()[0]
        return rows.sparkSession.createDataFrame(
            [(f"{name}_heldout_accuracy", float(acc or 0.0), None), (f"{name}_heldout_auc", float(auc), None)],
            "term string, weight double, fixed_weight double")

    positive_rate = test.agg(F.avg("label")).first()[0] or 0.0
    base = rows.sparkSession.createDataFrame([("heldout_positive_rate", float(positive_rate), None)],
                                             "term string, weight double, fixed_weight double")
    fixed_w = dict(DEFAULT_WEIGHTS)
    table = rows.sparkSession.createDataFrame(
        [(c, w, fixed_w[c]) for c, w in weights] + [("threshold", model.threshold, DEFAULT_THRESHOLD)],
        "term string, weight double, fixed_weight double")
    quality = held_out(model, "fitted").unionByName(held_out(fixed, "fixed")).unionByName(base)
    return model, table.unionByName(quality)
