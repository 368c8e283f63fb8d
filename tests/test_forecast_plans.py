"""Forecast bodies are large: they are parsed where they are read, and only what is needed goes on."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

import pytest

from pyrogrid.sources import forecasts as fc

SCHEMA = ("response_id bigint, region_id int, lat double, lon double, fetched_at timestamp, point_status int, "
          "point_body string, forecast_status int, forecast_body string")
AT = datetime(2024, 7, 1, tzinfo=timezone.utc)


def responses(spark):
    """Made-up fetches: a good one stored twice, one that failed, and one cut off."""
    point = json.dumps({"properties": {"gridId": "ABC", "gridX": 1, "gridY": 2, "forecastHourly": "u"}})
    periods = [{"startTime": f"2024-07-01T0{h}:00:00-07:00", "temperature": 70 + h, "windSpeed": "5 mph", "windDirection": "N"}
               for h in range(2)]
    good = (1, 1, 40.0, -120.0, AT, 200, point, 200, json.dumps({"properties": {"periods": periods}}))
    return spark.createDataFrame(
        [good, good, (2, 1, 40.0, -120.0, AT, 500, "{}", None, None), (3, 2, 40.0, -100.0, AT, 200, point, 200, '{"prop')], SCHEMA)


def test_periods_of_a_fetch_stored_twice_appear_once(spark):
    rows = fc.forecast_periods(responses(spark)).orderBy("period_index").collect()
    assert [tuple(r) for r in rows] == [
        (1, 1, 1, "2024-07-01T00:00:00-07:00", 70.0, "5 mph", "N"), (1, 1, 2, "2024-07-01T01:00:00-07:00", 71.0, "5 mph", "N")]
    errors = {r.response_id: r.error for r in fc.forecast_errors(responses(spark)).collect()}
    assert errors == {2: "point lookup: HTTP 500", 3: "hourly forecast: invalid JSON body"}


@pytest.mark.parametrize("step", [fc.point_metadata, fc.good_fetches, fc.forecast_periods, fc.forecast_errors])
def test_no_body_is_shuffled(spark, scratch_dir, step):
    responses(spark).write.parquet(f"{scratch_dir}/responses")
    plan = step(spark.read.parquet(f"{scratch_dir}/responses"))._jdf.queryExecution().optimizedPlan().toString()
    keys_and_values = re.search(r"Aggregate \[.*?\], \[.*?\]\n", plan)[0]
    assert "body" not in keys_and_values and "json" not in keys_and_values
