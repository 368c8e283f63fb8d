"""Edge cases of cleaning, wind parsing, file headers and degenerate inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from pyrogrid.functions.time import normalize_acq_time
from pyrogrid.functions.wind import wind_direction_deg, wind_speed_mph
from pyrogrid.operators import grid as g
from pyrogrid.operators.detections import NoDetectionsError, clean_detections
from pyrogrid.plans.prediction import build_prediction
from pyrogrid.sources.detection_files import NoDetectionFilesError, scan_detection_files
from pyrogrid.sources.weather import empty_weather, read_weather_daily
from tests.helpers import detection, raw_table

TIME_CASES = {
    "930": "09:30", "0930": "09:30", "930.0": "09:30", "9:30": "09:30", "09:30:59": "09:30",
    "5": "00:05", "9:5": "09:05", "-130": "01:30", "24:00": "24:00", " 0930\t": "09:30",
    "2400": None, "1260": None, "12345": None, "abc": None, "nan": None, "NaN": None,
    "None": None, "": None, None: None,
}


def test_acq_time_forms(spark):
    # Acquisition-time spellings made up for the test, including junk.
    df = spark.createDataFrame([(k,) for k in TIME_CASES], "t string")
    got = {r.t: r.n for r in df.select("t", normalize_acq_time("t").alias("n")).collect()}
    assert got == TIME_CASES


def test_cleaning_types_and_drops(spark):
    # Detections made up for the test, several deliberately corrupted.
    rows = [
        detection(-120.0, 38.0, "2024-07-01", acq_time="930"),
        detection(-125.0, 24.0, " 2024-07-01 ", acq_time="0930"),   # on the box corner: kept
        detection(-66.0, 50.0, "2024-07-01", acq_time="9:30"),      # other corner: kept
        detection(-130.0, 38.0, "2024-07-01"),                      # outside the box
        detection("n/a", 38.0, "2024-07-01"),                       # bad coordinate
        detection(-120.0, " NaN", "2024-07-01"),                    # NaN is missing
        detection(-120.0, 38.0, "2024/07/01"),                      # bad date
        detection(-120.0, 38.0, "2024-07-01", acq_time="24:00"),    # bad time
        detection(-120.0, 38.0, "2024-07-01", frp="inf", bright="-", confidence=None),
        detection(-120.0, 38.0, "2024-07-01", frp="1e2", bright=" 300.5 ", confidence=" High "),
    ]
    out = clean_detections(raw_table(spark, rows)).collect()
    assert len(out) == 5
    assert all(isinstance(r.timestamp, dt.datetime) and r.date == dt.date(2024, 7, 1) for r in out)
    by_frp = {r.frp: r for r in out}
    assert by_frp[0.0].bright_ti4 == 0.0 and by_frp[0.0].confidence == "nan"
    assert by_frp[100.0].bright_ti4 == 300.5 and by_frp[100.0].confidence == "high"
    assert {r.acq_date for r in out} == {"2024-07-01"}


def test_no_surviving_rows_fails(spark):
    raw = raw_table(spark, [detection(-130.0, 38.0, "2024-07-01")])
    with pytest.raises(NoDetectionsError):
        build_prediction(raw, empty_weather(spark))


def test_single_date_gives_no_predictions(spark):
    raw = raw_table(spark, [detection(-120.0, 38.0, "2024-07-01"), detection(-119.0, 39.0, "2024-07-01")])
    assert build_prediction(raw, empty_weather(spark)).predictions.count() == 0


def test_missing_weather_path_scores_zero_weather(spark, scratch_dir):
    weather = read_weather_daily(spark, f"{scratch_dir}/does-not-exist")
    raw = raw_table(spark, [detection(-120.0, 38.0, "2024-07-01"), detection(-120.0, 38.0, "2024-07-02")])
    preds = build_prediction(raw, weather).predictions.collect()
    assert len(preds) == 1 and preds[0].temp_max == 0.0 and preds[0].wind_speed_max == 0.0


def test_one_region_has_no_boundary(spark):
    grid = g.GridSpec(0.0, 0.0, 1.0, 1.0, 4, 3, n_regions=1)
    assert g.boundary_cells(spark, grid).count() == 0
    assert g.halo_cells(spark, grid).count() == 0


def test_ten_cells_four_regions(spark):
    grid = g.GridSpec(0.0, 0.0, 1.0, 1.0, 10, 1, n_regions=4)
    got = [r.region_id for r in g.assign_regions(spark, grid).orderBy("cell_id").collect()]
    assert got == [1, 1, 1, 2, 2, 3, 3, 3, 4, 4]


def test_wind_parsing(spark):
    speeds = {"5 to 10 mph": 7.5, "2.5 mph": 2.5, "0 mph": 0.0, "-3 mph": 3.0,
              "10 to 15 mph, gusts 35": 20.0, "calm": None, "": None, None: None}
    df = spark.createDataFrame([(k,) for k in speeds], "s string")
    assert {r.s: r.v for r in df.select("s", wind_speed_mph("s").alias("v")).collect()} == speeds
    dirs = {"N": 0.0, " nw ": 315.0, "NNW": 337.5, "VRB": None, "": None, None: None}
    df = spark.createDataFrame([(k,) for k in dirs], "s string")
    assert {r.s: r.v for r in df.select("s", wind_direction_deg("s").alias("v")).collect()} == dirs


def test_files_align_by_header_name(spark):
    # Landed file lines made up for the test: reordered and padded headers, a blank line,
    # a short line, a non-detection suffix and a header-only file.
    lines = [
        ("a.csv", 1, "latitude,longitude,acq_date,acq_time,frp"),
        ("a.csv", 2, "38.0,-120.0,2024-07-01,1200,5"),
        ("b.txt", 1, " ACQ_TIME ,FRP,Longitude,LATITUDE,acq_date,type"),
        ("b.txt", 2, "1300,7,-119.0,39.0,2024-07-02,x"),
        ("b.txt", 3, "   "),
        ("b.txt", 4, "1300,7,-119.0"),
        ("c.csv.bak", 1, "latitude,longitude,acq_date,acq_time"),
        ("c.csv.bak", 2, "1,2,2024-07-01,1200"),
        ("d.csv", 1, "latitude,longitude,acq_date,acq_time"),
    ]
    df = spark.createDataFrame(lines, "file_path string, line_no int, line string")
    rows = {r.file_path: r for r in scan_detection_files(df).collect()}
    assert set(rows) == {"a.csv", "b.txt"}
    assert (rows["b.txt"].latitude, rows["b.txt"].longitude, rows["b.txt"].acq_time, rows["b.txt"].frp) == \
        ("39.0", "-119.0", "1300", "7")
    assert rows["a.csv"].bright_ti4 is None


def test_no_detection_files_fails(spark):
    df = spark.createDataFrame([("x.json", 1, "{}")], "file_path string, line_no int, line string")
    with pytest.raises(NoDetectionFilesError):
        scan_detection_files(df)
