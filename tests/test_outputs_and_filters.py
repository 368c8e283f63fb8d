"""Stored outputs that reruns replace or reuse, and small results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from pyrogrid import catalog
from pyrogrid.operators import reports, risk
from pyrogrid.operators.detections import clean_detections
from pyrogrid.session import output_dir, table_exists
from pyrogrid.sources.detection_files import NoDetectionFilesError, read_detection_folder
from tests.conftest import assert_same_rows, data_dir


def test_dashboard_reads_the_stored_map(spark):
    root = data_dir("sf0.001")
    exported = catalog.prediction_map(spark, root).count()
    for query in (catalog.top_cells, catalog.prediction_summary, catalog.score_range, catalog.filter_min_score, catalog.cell_map_layer):
        plan = query(spark, root)._jdf.queryExecution().optimizedPlan().toString() + str(query(spark, root).inputFiles())
        assert "fire_detections" not in plan
        assert all("/prediction_map/features/" in f for f in query(spark, root).inputFiles())
    assert catalog.filter_min_score(spark, root).count() == exported


def test_reruns_replace_their_outputs(spark):
    root = data_dir("sf0.001")
    assert output_dir(spark, "job", root) == output_dir(spark, "job", root + "/")
    first = catalog.csv_results(spark, root).collect()
    assert_same_rows(first, catalog.csv_results(spark, root).collect())


def test_only_a_missing_table_counts_as_missing(spark, scratch_dir):
    assert not table_exists(spark, f"{scratch_dir}/none")
    os.mkdir(f"{scratch_dir}/empty")
    assert not table_exists(spark, f"{scratch_dir}/empty")
    spark.range(1).write.parquet(f"{scratch_dir}/table")
    assert table_exists(spark, f"{scratch_dir}/table")
    os.mkdir(f"{scratch_dir}/mixed")
    spark.range(1).write.parquet(f"{scratch_dir}/mixed/a=1")
    spark.range(1).write.parquet(f"{scratch_dir}/mixed/b=1")
    with pytest.raises(Exception) as error:  # partitions that contradict each other
        table_exists(spark, f"{scratch_dir}/mixed")
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() != "PATH_NOT_FOUND"


def test_an_empty_set_of_classes_lets_no_state_pass(spark):
    states = spark.createDataFrame([("CA", "High"), ("NV", "Low"), ("ZZ", None)], "state string, severity_class string")
    assert reports.filter_severity(states, []).count() == 0
    assert [r.state for r in reports.filter_severity(states, ["Low"]).collect()] == ["NV"]
    assert reports.filter_severity(states).count() == 2


def test_weather_stays_null_until_it_is_filled(spark):
    day = dt.date(2024, 7, 2)
    features = spark.createDataFrame([(1, day), (2, day)], "region_id int, target_date date")
    weather = spark.createDataFrame([(1, day, 70.0, 90.0, 5.0, float("nan"), 10.0)],
                                    "region_id int, date date, temp_mean double, temp_max double, wind_speed_mean double,"
                                    " wind_speed_max double, wind_dir_mean double")
    joined = risk.join_weather(features, weather)
    rows = {r.region_id: r.temp_max for r in joined.collect()}
    assert rows == {1: 90.0, 2: None}
    filled = {r.region_id: (r.temp_max, r.wind_speed_max) for r in risk.fill_weather(joined).collect()}
    assert filled == {1: (90.0, 0.0), 2: (0.0, 0.0)}


def test_weather_risk_is_the_weathers_share_of_the_score(spark):
    day = dt.date(2024, 7, 1)
    row = spark.createDataFrame([(day, day, 1, 7, 100.0, 10.0, 20.0)], "date date, target_date date, region_id int, cell_id long,"
                                " temp_max double, wind_speed_max double, score double")
    found = risk.weather_risk(row)
    assert found.columns == ["date", "target_date", "region_id", "cell_id", "weather_risk"]
    assert found.first().weather_risk == pytest.approx(0.04 * 100 + 0.12 * 10)


def test_folder_of_files_with_different_headers(spark, scratch_dir):
    # Detection lines made up for the test.
    files = {"a.csv": "latitude,longitude,acq_date,acq_time\n38.0,-120.0,2024-07-01,1200\n",
             "b.txt": " ACQ_TIME ,LATITUDE,Longitude,acq_date,type\n1300,39.0,-119.0,2024-07-02,x\n\n1,2\n", "c.json": "latitude\n1\n"}
    for name, text in files.items():
        with open(f"{scratch_dir}/{name}", "w") as out:
            out.write(text)
    raw = read_detection_folder(spark, scratch_dir)
    assert sorted((r.latitude, r.acq_time) for r in raw.collect()) == [("38.0", "1200"), ("39.0", "1300")]
    assert sorted(str(r.date) for r in clean_detections(raw).collect()) == ["2024-07-01", "2024-07-02"]
    os.mkdir(f"{scratch_dir}/none")
    with pytest.raises(NoDetectionFilesError):
        read_detection_folder(spark, f"{scratch_dir}/none")
