"""Dashboard queries over state severity and exported predictions.

Filters, one-row summaries, fixed-size class counts and top-k lists. Top-k uses
``orderBy(...).limit(k)``, which Spark plans as a per-partition top-k followed
by a merge of k rows per partition (TakeOrderedAndProject), never a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyrogrid.functions.text import parse_double
from pyrogrid.sources.state_severity import SEVERITY_CLASSES

# ---------------------------------------------------------------- states


def filter_severity(states: DataFrame, classes: list[str] | None = None) -> DataFrame:
    """States whose (known) class is among ``classes``; default all four. NULL never passes, and an empty list lets none pass."""
    return states.filter(F.col("severity_class").isin(*(SEVERITY_CLASSES if classes is None else classes)))


def _top_key() -> Column:
    # Greatest non-NULL score first, ties to the least state name.
    return F.when(F.col("severity_score").isNotNull(),
                  F.struct((-F.col("severity_score")).alias("neg"), F.col("state")))


def state_summary(states: DataFrame) -> DataFrame:
    """One row of headline figures; no row when no state passes."""
    top = F.min_by(F.struct("state", "severity_score"), _top_key())
    agg = states.agg(
        F.count(F.lit(1)).alias("states"), top.alias("top"),
        F.sum("hotspot_count").alias("hotspot_total"),
        F.count_if(F.col("severity_class") == "Critical").alias("critical_count"),
        F.avg("severity_score").alias("avg_score"))
    return agg.filter(F.col("states") > 0).select(
        "states", F.col("top.state").alias("top_state"), F.col("top.severity_score").alias("top_score"),
        F.col("hotspot_total").cast("bigint").alias("hotspot_total"), "critical_count", "avg_score")


def severity_classes(spark: SparkSession) -> DataFrame:
    """The four severity classes and their ranks."""
    return spark.createDataFrame([(c, i + 1) for i, c in enumerate(SEVERITY_CLASSES)],
                                 "severity_class string, class_rank int")


def severity_mix(spark: SparkSession, states: DataFrame) -> DataFrame:
    """States per class, all four classes listed, zero when empty."""
    counts = states.groupBy("severity_class").agg(F.count(F.lit(1)).alias("states"))
    joined = severity_classes(spark).join(F.broadcast(counts), "severity_class", "left")
    return joined.select("severity_class", "class_rank",
                         F.coalesce(F.col("states"), F.lit(0).cast("bigint")).alias("states"))


def top_states(states: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most severe states (NULL scores last, ties by state), ranked 1..k."""
    order = [F.desc_nulls_last("severity_score"), F.asc("state")]
    top = states.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def state_drivers(states: DataFrame, state: str | None = None) -> DataFrame:
    """One state's hotspots, temperature, wind and humidity as (factor, value) rows.

    The state defaults to the summary's top state; it is joined, not collected.
    """
    if state is None:
        chosen = state_summary(states).select(F.col("top_state").alias("state"))
    else:
        chosen = states.sparkSession.createDataFrame([(state,)], "state string")
    rows = states.join(F.broadcast(chosen), "state", "left_semi")
    order = F.struct(F.col("severity_score").isNotNull(), F.col("severity_score"))
    best = rows.agg(F.max_by(F.struct("hotspot_count", "avg_temp", "avg_wind_speed", "avg_humidity"),
                             order).alias("b"), F.count(F.lit(1)).alias("n")).filter(F.col("n") > 0)
    factors = F.array(
        F.struct(F.lit("Hotspots").alias("factor"), F.col("b.hotspot_count").cast("double").alias("value")),
        F.struct(F.lit("Avg Temp").alias("factor"), F.col("b.avg_temp").cast("double").alias("value")),
        F.struct(F.lit("Avg Wind").alias("factor"), F.col("b.avg_wind_speed").cast("double").alias("value")),
        F.struct(F.lit("Avg Humidity").alias("factor"), F.col("b.avg_humidity").cast("double").alias("value")))
    return best.select(F.inline(factors))


# Map layers a state can show, and the column each reads.
STATE_LAYERS = {"Severity Score": "severity_score", "Severity Class": "severity_class",
                "Hotspot Count": "hotspot_count"}


def state_map_layer(states: DataFrame, layer: str = "Severity Score") -> DataFrame:
    """The value each state shows on the national map for ``layer``."""
    if layer not in STATE_LAYERS:
        raise ValueError(f"Unknown state layer {layer!r}; choose one of {list(STATE_LAYERS)}")
    if layer == "Severity Class":
        num, text = F.lit(None).cast("double"), F.col("severity_class")
    else:
        num, text = F.col(STATE_LAYERS[layer]).cast("double"), F.lit(None).cast("string")
    return states.select("state", num.alias("value_num"), text.alias("value_text"))


# ---------------------------------------------------------------- predictions

# Properties read back from map features as doubles, NULL or junk becoming 0.0.
NUMERIC_PROPERTIES = ["current_hotspot_count", "burning_neighbors", "avg_frp", "max_frp",
                      "avg_brightness", "high_conf_count", "score", "predicted_fire_next_day",
                      "min_lon", "min_lat", "max_lon", "max_lat"]
WEATHER_PROPERTIES = ["temp_mean", "temp_max", "wind_speed_mean", "wind_speed_max", "wind_dir_mean"]

PROPERTIES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in
     ["date", "target_date", "region_id", "cell_id", *NUMERIC_PROPERTIES, *WEATHER_PROPERTIES]])


def flatten_features(features: DataFrame) -> DataFrame:
    """Feature properties as typed prediction columns for the dashboard."""
    p = "properties."
    return features.select(
        F.col(p + "date").alias("date"), F.col(p + "target_date").alias("target_date"),
        F.col(p + "region_id").try_cast("bigint").alias("region_id"),
        F.col(p + "cell_id").try_cast("bigint").alias("cell_id"),
        *[F.coalesce(parse_double(F.col(p + c)), F.lit(0.0)).alias(c) for c in NUMERIC_PROPERTIES],
        *[parse_double(F.col(p + c)).alias(c) for c in WEATHER_PROPERTIES])


def filter_min_score(flat: DataFrame, cutoff: float | None = None) -> DataFrame:
    """Predictions with score at or above ``cutoff``.

    The default cutoff is the least score present, which every row meets (the
    flat table's scores are never NULL), so no global minimum is computed.
    """
    if cutoff is None:
        return flat
    return flat.filter(F.col("score") >= F.lit(float(cutoff)))


# Map layers a prediction cell can show.
CELL_LAYERS = ["score", "predicted_fire_next_day", "current_hotspot_count", "avg_frp"]


def cell_map_layer(flat: DataFrame, layer: str = "score") -> DataFrame:
    """The value each shown cell displays on the grid map, with hover details."""
    if layer not in CELL_LAYERS:
        raise ValueError(f"Unknown cell layer {layer!r}; choose one of {CELL_LAYERS}")
    if layer == "predicted_fire_next_day":
        label = F.coalesce(F.col("predicted_fire_next_day"), F.lit(0.0)).cast("int").cast("string")
        num, text = F.lit(None).cast("double"), label
    else:
        num, text = F.col(layer).cast("double"), F.lit(None).cast("string")
    return flat.select("cell_id", "date", num.alias("value_num"), text.alias("value_text"),
                       "score", "current_hotspot_count", "avg_frp", "max_frp", "predicted_fire_next_day")


def prediction_summary(flat: DataFrame) -> DataFrame:
    """One row: cell-date rows shown, mean and top score, predicted fires, top fire power."""
    agg = flat.agg(F.count(F.lit(1)).alias("cells_shown"), F.avg("score").alias("avg_score"),
                   F.max("score").alias("max_score"),
                   F.sum("predicted_fire_next_day").cast("bigint").alias("predicted_total"),
                   F.max("max_frp").alias("max_frp"))
    return agg.filter(F.col("cells_shown") > 0)


def score_range(flat: DataFrame) -> DataFrame:
    """Least and greatest score; 0.0 for both when there are no rows."""
    return flat.agg(F.coalesce(F.min("score"), F.lit(0.0)).alias("min_score"),
                    F.coalesce(F.max("score"), F.lit(0.0)).alias("max_score"))


def top_cells(flat: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` highest-scoring predictions (ties by date, then cell), ranked 1..k."""
    order = [F.desc("score"), F.asc("date"), F.asc("cell_id")]
    top = flat.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "cell_id", "score", "current_hotspot_count", "burning_neighbors",
                         "avg_frp", "max_frp", "avg_brightness", "predicted_fire_next_day")


def run_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(name, rows) for each named table, as one union of count aggregates."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
