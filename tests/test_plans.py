"""Physical plans of the flagship job: no Python UDF, no cartesian product, pruned scans."""

from __future__ import annotations

from pyspark.sql import functions as F

from pyrogrid import catalog
from pyrogrid.functions.text import parse_double, with_parsed_doubles
from pyrogrid.functions.time import with_detection_timestamp
from pyrogrid.operators.detections import clean_detections, surviving_corners, surviving_locations
from pyrogrid.operators.grid import GridSpec
from pyrogrid.plans.prediction import latest_window
from pyrogrid.session import read_table
from pyrogrid.sources.geojson import read_features
from tests.conftest import data_dir
from tests.helpers import detection, raw_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_prediction_plan_shape(spark):
    root = data_dir("sf0.001")
    preds = catalog.calendar_horizon_predictions(spark, root)
    text = plan_text(preds)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_weather_scan_reads_only_needed_columns(spark):
    root = data_dir("sf0.001")
    df = read_table(spark, root, "state_severity").select("state", "severity_score").filter("severity_score > 50")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(severity_score), GreaterThan(severity_score,50.0)]" in text
    assert "ReadSchema: struct<state:string,severity_score:double>" in text


def test_cleaning_normalises_each_time_once(spark):
    text = plan_text(clean_detections(raw_table(spark, [detection(-100, 40, "2024-07-01")])))
    assert text.count("regexp_replace(") == 1


def test_map_features_are_parsed_once(spark, scratch_dir):
    spark.createDataFrame([("{}",)], "value string").write.text(f"{scratch_dir}/map")
    features = read_features(spark, f"{scratch_dir}/map", spark.range(1).schema)
    assert features._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 2  # in lines, and in whole files


def test_measures_are_read_without_taking_texts_apart(spark):
    texts = ["12", " 1.5\t", "\n-2e3 ", "", "  ", "NaN", "Infinity", "1d", "0x1p3", "1 2", "1e999", "+.5", "--1", None]  # made up for the test
    found = with_parsed_doubles(spark.createDataFrame([(t,) for t in texts], "frp string"), ["frp"])
    assert [r.frp for r in found.collect()] == [12.0, 1.5, -2000.0, *[None] * 8, 0.5, None, None]
    assert "translate(" not in found._jdf.queryExecution().toString()


def test_measures_of_a_row_are_looked_at_together(spark):
    rows = [("1", "2.5"), ("1", "NaN"), ("3f", "2"), (None, " 7 "), ("1,2", "4"), ("", None), ("5\n6", "1e2")]  # made up for the test
    raw = spark.createDataFrame(rows, "frp string, scan string")
    found = with_parsed_doubles(raw, ["frp", "scan"])
    assert found.columns == raw.columns
    assert found.collect() == raw.select(parse_double("frp").alias("frp"), parse_double("scan").alias("scan")).collect()
    assert "concat_ws(" in plan_text(found)


def test_plain_days_are_cast_and_others_parsed_by_format(spark):
    days = ["2024-07-01", "2024-02-30", "2023-02-29", "2024-7-1", "2024-07-01 ", "2024-07-01T00", "0000-01-01", "0001-01-01",
            "+12024-01-01", "20240701", "", "n/a", None]  # made up for the test
    rows = spark.createDataFrame([(d, "12:30") for d in days], "acq_date string, acq_time_norm string")
    found = with_detection_timestamp(rows)
    parsed = F.timestamp_add("MINUTE", F.lit(750), F.try_to_date("acq_date", "yyyy-MM-dd").cast("timestamp_ntz"))
    assert found.filter(~F.col("timestamp").eqNullSafe(parsed)).isEmpty()
    assert "cast(acq_date" in plan_text(found)


def test_grid_is_fitted_with_one_cleaning_for_each_spelling_of_a_time(spark):
    rows = [detection(-120.0 + i, 38.0 - i / 2, "2024-07-01") for i in range(9)]
    rows += [detection(-119.0, 45.5, " 2024-07-02", "9:30"),  # the rest is outside the box or corrupted on purpose
             detection(-70.0, 49.0, "2024-07-02", "2460"), detection(10.0, 40.0, "2024-07-01"), detection("n/a", 25.0, "2024-07-01")]
    raw = raw_table(spark, rows)
    corners = surviving_corners(raw)
    assert corners.count() == 4  # two for each usable spelling
    assert GridSpec.fit(corners) == GridSpec.fit(surviving_locations(raw))
    assert latest_window(clean_detections(raw), 1, corners).count() == 1
