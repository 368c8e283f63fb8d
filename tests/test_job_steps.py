"""Job steps: staging, overwriting outputs, keeping weather when a run finds none."""

from __future__ import annotations

import datetime as dt

from pyrogrid.plans.prediction import run_prediction_job
from pyrogrid.sources.weather import DAILY_WEATHER_SCHEMA, read_weather_daily, write_weather_csv
from tests.conftest import assert_same_rows, data_dir


def test_weather_csv_keeps_previous_output_when_new_result_is_empty(spark, scratch_dir):
    path = f"{scratch_dir}/weather"
    first = spark.createDataFrame([(1, dt.date(2024, 7, 1), 80.0, 90.0, 5.0, 9.0, 180.0)], DAILY_WEATHER_SCHEMA)
    assert write_weather_csv(first, path)
    assert not write_weather_csv(spark.createDataFrame([], DAILY_WEATHER_SCHEMA), path)
    assert [r.temp_max for r in read_weather_daily(spark, path).collect()] == [90.0]


def test_prediction_job_reruns_to_the_same_outputs(spark, scratch_dir):
    root = data_dir("sf0.001")
    raw = spark.read.parquet(f"{root}/fire_detections.parquet")
    weather = f"{root}/weather_daily.parquet"
    out = f"{scratch_dir}/run"
    first = run_prediction_job(spark, raw, weather, out)
    csv1 = spark.read.option("header", True).csv(f"{out}/predictions").collect()
    second = run_prediction_job(spark, raw, weather, out)
    csv2 = spark.read.option("header", True).csv(f"{out}/predictions").collect()
    assert first.counts == second.counts
    assert first.counts["predictions"] == len(csv2) == second.predictions.count()
    assert_same_rows(csv1, csv2)
    staged = spark.read.parquet(f"{out}/staged/detections")
    assert staged.count() == first.counts["detections"]
    assert {r.region_id for r in staged.select("region_id").distinct().collect()} <= {1, 2, 3}
    for t in ("regions", "boundary", "halo", "edges"):
        assert spark.read.parquet(f"{out}/staged/{t}").count() > 0
