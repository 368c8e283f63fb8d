"""Confirmation by other feeds, the week's outlook and the combined history, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from datetime import date, timedelta

import pytest

from pyrogrid.catalog import UPSERT_KEY
from pyrogrid.operators.detections import NoDetectionsError, clean_detections
from pyrogrid.operators.grid import GridSpec
from pyrogrid.operators.spread import fire_spread_outlook
from pyrogrid.plans.detection_history import combine_detections, file_detections
from tests.helpers import detection, raw_table


def km(a, b) -> float:
    lat_a, lat_b = math.radians(a[0]), math.radians(b[0])
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_outlook_spreads_day_by_day(spark):
    grid = GridSpec(0.0, 0.0, 1.0, 1.0, 5, 5, 1)
    start = date(2024, 7, 1)
    columns = ["hotspot_count", "avg_frp", "max_frp", "avg_brightness", "high_conf_count", "nominal_or_high_count"]
    daily = spark.createDataFrame(
        [(start, 12, 3, 50.0, 90.0, 300.0, 1, 3), (start - timedelta(days=1), 0, 99, 900.0, 900.0, 400.0, 9, 9)],
        "date date, cell_id long, hotspot_count long, avg_frp double, max_frp double, avg_brightness double, high_conf_count long, nominal_or_high_count long")
    # Hot and windy enough on the second day for any cell with one burning neighbour; NULL counts as 0.
    heat = {1: (100.0, None), 2: (250.0, 40.0), 4: (float("nan"), 0.0)}
    weather = spark.createDataFrame(
        [(1, start + timedelta(days=k), None, t, None, w, None) for k, (t, w) in heat.items()],
        "region_id int, date date, temp_mean double, temp_max double, wind_speed_mean double, wind_speed_max double, wind_dir_mean double")

    features = {12: dict(zip(columns, (3, 50.0, 90.0, 300.0, 1, 3), strict=True))}
    weights = {"hotspot_count": 1.5, "avg_frp": 0.08, "max_frp": 0.02, "avg_brightness": 0.01, "high_conf_count": 0.5, "nominal_or_high_count": 0.25}
    burning, wanted = {12}, {}
    for k in range(1, 8):
        around = {c: [n for n in range(25) if n != c and abs(n // 5 - c // 5) <= 1 and abs(n % 5 - c % 5) <= 1] for c in range(25)}
        after = set()
        for cell in range(25):
            n = sum(o in burning for o in around[cell])
            if n or cell in burning:
                temp, wind = heat.get(k, (0, 0))
                temp = 0 if temp is None or math.isnan(temp) else temp
                score = 1.5 * n + sum(w * features.get(cell, {}).get(c, 0) for c, w in weights.items()) + 0.04 * temp + 0.12 * (wind or 0)
                wanted[(start + timedelta(days=k), cell)] = (n, pytest.approx(score), int(score >= 15))
                if score >= 15:
                    after.add(cell)
        burning = after
    found = fire_spread_outlook(daily, weather, grid).collect()
    assert {(r.forecast_date, r.cell_id): (r.burning_neighbors, r.score, r.predicted_fire) for r in found} == wanted
    assert len(found) == len(wanted) > 25


def file_lines(spark, files: dict[str, list[str]]):
    rows = [(path, number, line) for path, lines in files.items() for number, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def test_history_holds_each_detection_once(spark, scratch_dir):
    feed = clean_detections(raw_table(spark, [detection(-120, 40, "2024-07-01", source="VIIRS_N20", frp="7")]))
    head = "Latitude, longitude,acq_date,acq_time,frp"
    lines = file_lines(spark, {
        "in/VIIRS_N20_2024_1.csv": [head, "40.0,-120,2024-07-01,1200,99", "41,-120,2024-07-01,1200,5", "41,-120,2024-07-01,1200,40"],
        "in/VIIRS_N20_2025.txt": [head, "41,-120,2024-07-01,1200,5", "10,-120,2024-07-01,1200,5"],
        "in/archive.csv": [head, "41,-120,2024-07-01,1200,6", "41,-120,2024-07-01,12:00,6"],
        "in/VIIRS_N20_3.json": [head, "45,-120,2024-07-01,1200,5"]})
    found = combine_detections(feed, lines, UPSERT_KEY, f"{scratch_dir}/all")
    assert found.columns == [*feed.columns, "origin"]
    assert {(r.source_api, r.latitude, r.frp, r.origin) for r in found.collect()} == {
        ("VIIRS_N20", 40.0, 7.0, "feed"), ("VIIRS_N20", 41.0, 5.0, "file"), (None, 41.0, 6.0, "file")}
    assert found.count() == 3

    assert {r.origin for r in combine_detections(feed.limit(0), lines, UPSERT_KEY, f"{scratch_dir}/files").collect()} == {"file"}
    assert combine_detections(feed, lines.limit(0), UPSERT_KEY, f"{scratch_dir}/feed").count() == 1
    with pytest.raises(NoDetectionsError):
        combine_detections(feed.limit(0), lines.limit(0), UPSERT_KEY, f"{scratch_dir}/none")


def test_code_for_landed_files_is_short_enough_to_compile(spark, capsys):
    lines = spark.createDataFrame([("in/A_1.csv", 1, "latitude,longitude,acq_date,acq_time")], "file_path string, line_no int, line string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # or else the code is only made during the run
    try:
        file_detections(lines).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM leaves longer methods uncompiled
