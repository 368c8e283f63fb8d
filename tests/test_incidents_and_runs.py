"""Incidents, replayed runs, completed weather and stored predictions on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pyrogrid import catalog
from pyrogrid.operators import risk
from pyrogrid.operators.backtest import replay_daily_runs
from pyrogrid.operators.detections import NoDetectionsError, clean_detections
from pyrogrid.operators.grid import NATIONAL_GRID, GridSpec, assign_cells
from pyrogrid.operators.incidents import fire_incidents
from pyrogrid.operators.weather import complete_daily_weather, forecast_drift
from pyrogrid.plans.detection_load import load_detection_folder
from pyrogrid.plans.prediction import PredictionOptions, build_prediction
from pyrogrid.plans.publish import publish_risk_map
from pyrogrid.sources.stored import input_state, is_stored, mark_stored, read_predictions
from pyrogrid.sources.weather import DAILY_WEATHER_SCHEMA
from tests.conftest import assert_same_rows
from tests.helpers import detection, raw_table

DAY = dt.date(2024, 7, 1)
WEATHER = [(1, 70.0, 90.0, 5.0, 20.0, 10.0), (2, 60.0, None, float("nan"), 30.0, 20.0), (2, 61.0, 99.0, 9.0, 10.0, 20.0)]


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def weather_table(spark, days: int):
    rows = [(region, day(n), *values) for n in range(days) for region, *values in WEATHER]
    return spark.createDataFrame(rows, DAILY_WEATHER_SCHEMA)


def incidents_by_hand(cells: dict[tuple[dt.date, int], tuple[int, float]], rows: int) -> list[tuple]:
    """Union-find over every pair of burning cells."""
    dates = sorted({d for d, _ in cells})
    keys, parent = sorted(cells), {k: k for k in cells}

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in keys:
        for b in keys:
            near = abs(a[1] // rows - b[1] // rows) <= 1 and abs(a[1] % rows - b[1] % rows) <= 1
            if near and abs(dates.index(a[0]) - dates.index(b[0])) <= 1:
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    groups = defaultdict(list)
    for k in keys:
        groups[find(k)].append(k)
    out = []
    for members in groups.values():
        per_day = Counter()
        for k in members:
            per_day[k[0]] += cells[k][0]
        peak = min(per_day, key=lambda d: (-per_day[d], d))
        out.append((*min(members), max(members)[0], len(per_day), len({c for _, c in members}), sum(per_day.values()),
                    max(cells[k][1] for k in members), peak, per_day[peak]))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_incidents_equal_union_find(spark, seed):
    draw = random.Random(seed)
    grid = GridSpec(-120.0, 30.0, 0.25, 0.25, 9, 7)
    observed = [0, 1, 2, 5, 6, 9]  # nothing at all burns on the days between
    cells = {(day(n), draw.randrange(grid.n_cells)): (draw.randint(1, 4), float(draw.randint(0, 50))) for n in observed for _ in range(5)}
    # Two fires that only meet on the last days.
    cells |= {(day(n), c): (2, 1.0) for n, c in ((0, 0), (1, 0), (0, 14), (1, 14), (2, 7))}
    daily = spark.createDataFrame([(d, c, *v) for (d, c), v in cells.items()], "date date, cell_id long, hotspot_count long, max_frp double")
    assert_same_rows(fire_incidents(daily, grid).collect(), incidents_by_hand(cells, grid.n_rows))


def late_and_early(days: int = 4):
    """Fires on several days; every third detection lands only after its day is over."""
    draw = random.Random(4)
    rows = []
    for n in range(days):
        for k in range(14):
            lands = dt.datetime.combine(day(n), dt.time(13), dt.timezone.utc) + dt.timedelta(hours=draw.choice([0, 10, 11, 60]))
            rows.append(detection(-120.0 + 0.25 * (k % 5), 38.0 + 0.25 * (k % 3), str(day(n)), confidence=draw.choice("lnh"),
                                  frp=str(draw.randint(0, 60)), landed=lands))
    rows.append(detection(-90.0, 40.0, str(day(days + 3)), landed=dt.datetime.combine(day(days + 3), dt.time(23, 59), dt.timezone.utc)))
    return rows


def test_replayed_runs_equal_one_prediction_a_day(spark):
    raw, weather = raw_table(spark, late_and_early()), weather_table(spark, 10)
    found = {r.run_date: r for r in replay_daily_runs(assign_cells(clean_detections(raw), NATIONAL_GRID), weather, NATIONAL_GRID).collect()}
    assert sorted(found) == [day(n) for n in (0, 1, 2, 3, 7)]

    opts = PredictionOptions(horizon="calendar", grid=NATIONAL_GRID)
    burning = defaultdict(set)
    for r in assign_cells(clean_detections(raw), NATIONAL_GRID).select("date", "cell_id").distinct().collect():
        burning[r.date].add(r.cell_id)
    for date, row in found.items():
        runs = []
        for seen in (raw.filter(F.col("landed_at") < F.lit(dt.datetime.combine(date + dt.timedelta(days=1), dt.time(), dt.timezone.utc))), raw):
            predicted = build_prediction(seen, weather, opts).predictions.filter(F.col("date") == F.lit(date)).collect()
            runs.append(({p.cell_id for p in predicted}, {p.cell_id for p in predicted if p.predicted_fire_next_day}))
        (scored, warned), (_, hindsight) = runs
        assert (row.cells_scored, row.cells_warned, row.hindsight_warned) == (len(scored), len(warned), len(hindsight))
        fires = burning.get(date + dt.timedelta(days=1))
        if fires is None:
            assert tuple(row)[4:] == (None,) * 5
        else:
            assert (row.fires, row.hits, row.hindsight_hits) == (len(fires), len(warned & fires), len(hindsight & fires))
            assert row.precision == (len(warned & fires) / len(warned) if warned else None)
            assert row.recall == len(warned & fires) / len(fires)


def test_a_late_row_only_changes_hindsight(spark):
    rows, weather = late_and_early(2), weather_table(spark, 4)
    extra = [detection(-119.0, 39.0, str(DAY), frp="900", confidence="h", landed=dt.datetime(2024, 7, 9, tzinfo=dt.timezone.utc))] * 9

    def first_run(raw):
        gridded = assign_cells(clean_detections(raw_table(spark, raw)), NATIONAL_GRID)
        return replay_daily_runs(gridded, weather, NATIONAL_GRID).filter(F.col("run_date") == F.lit(DAY)).first()

    before, after = first_run(rows), first_run(rows + extra)
    assert (before.cells_scored, before.cells_warned, before.hits) == (after.cells_scored, after.cells_warned, after.hits)
    assert after.hindsight_warned == before.hindsight_warned + 1


def test_weather_is_settled_measure_by_measure(spark):
    nan = float("nan")
    landed = spark.createDataFrame([(1, DAY, 70.0, nan, None, 5.0, 9.0), (1, DAY, 71.0, nan, None, nan, 9.0), (0, DAY, 1.0, 1.0, 1.0, 1.0, 1.0)], DAILY_WEATHER_SCHEMA)
    history = spark.createDataFrame([(1, DAY, 50.0, 88.0, None, 6.0, 1.0), (3, day(1), 60.0, nan, 4.0, 5.0, 6.0), (9, DAY, 1.0, 1.0, 1.0, 1.0, 1.0)], DAILY_WEATHER_SCHEMA)
    found = sorted(map(tuple, complete_daily_weather(landed, history).collect()))
    assert found == [(1, DAY, 71.0, 88.0, None, 5.0, 9.0, 1), (3, day(1), 60.0, None, 4.0, 5.0, 6.0, 4)]


def test_completed_weather_repeats_no_prediction(spark):
    raw, landed = raw_table(spark, late_and_early()), weather_table(spark, 9)
    complete = complete_daily_weather(landed, landed.limit(0))
    once = build_prediction(raw, complete, PredictionOptions()).predictions
    assert once.count() == once.select("date", "cell_id").distinct().count() > 0


def test_drift_compares_with_the_newest_forecast(spark):
    at = dt.datetime(2024, 7, 3, 12, tzinfo=dt.timezone.utc)
    rows = [(1, at, at - dt.timedelta(hours=h), i, 1, t, w) for i, (h, t, w) in enumerate([(49, 70.0, 5.0), (48, 80.0, None), (1, 75.0, 8.0), (-1, 72.0, 6.0)])]
    hourly = spark.createDataFrame(rows, "region_id int, timestamp timestamp, fetched_at timestamp, response_id long, period_index int, temperature double, wind_speed_mph double")
    assert sorted(map(tuple, forecast_drift(hourly).collect())) == [(1, 0, 1, 3.0, 3.0, 2.0), (1, 2, 2, 3.0, 5.0, 1.0)]


def test_warnings_begin_and_end(spark):
    rows = [(0, 1, 1, 20.0), (0, 1, 0, 14.0), (0, 2, 0, 3.0), (3, 1, 1, 16.0), (3, 2, 1, 17.0), (4, 2, 0, 2.0), (6, 9, 0, 1.0)]
    preds = spark.createDataFrame([(day(n), c, 2, w, s) for n, c, w, s in rows], "date date, cell_id long, region_id int, predicted_fire_next_day int, score double")
    assert sorted(map(tuple, risk.warning_changes(preds).collect())) == [
        (day(0), 1, 2, "begins", 20.0, None), (day(3), 2, 2, "begins", 17.0, 3.0), (day(4), 1, 2, "ends", None, 16.0), (day(4), 2, 2, "ends", 2.0, 17.0)]


def test_threshold_curve_counts_what_each_threshold_catches(spark):
    rows = [(9.5, 0), (12.0, 1), (12.9, 0), (15.0, 1), (15.2, 1)]
    found = risk.warning_threshold_curve(spark.createDataFrame(rows, "score double, actual_fire_next_day int")).collect()
    assert sorted(map(tuple, found)) == [(9.0, 5, 3, 0, 0.6, 1.0), (12.0, 4, 3, 0, 0.75, 1.0), (15.0, 2, 2, 1, 1.0, 2 / 3)]


def landed_root(spark, folder: str) -> str:
    raw_table(spark, late_and_early()).write.parquet(f"{folder}/fire_detections.parquet")
    weather_table(spark, 9).write.parquet(f"{folder}/weather_daily.parquet")
    return folder


def test_stored_predictions_are_read_until_inputs_change(spark, scratch_dir, monkeypatch):
    root = landed_root(spark, scratch_dir)
    first = catalog.risk_warning_changes(spark, root)
    assert first.count() > 0
    runs = []
    run = catalog.prediction.run_prediction_job
    monkeypatch.setattr(catalog.prediction, "run_prediction_job", lambda *a, **k: runs.append(1) or run(*a, **k))
    for query in (catalog.risk_warning_changes, catalog.prediction_map, catalog.top_cells):
        assert all("fire_detections" not in f for f in query(spark, root).inputFiles())
    assert not runs
    shown = catalog.filter_min_score(spark, root).count()
    more = [detection(-110.0, 40.0, str(day(1)), frp="50")] * 3
    raw_table(spark, more).write.mode("append").parquet(f"{root}/fire_detections.parquet")
    assert catalog.filter_min_score(spark, root).count() > shown
    assert len(runs) == 1


def test_stored_predictions_keep_their_values(spark, scratch_dir):
    predictions = build_prediction(raw_table(spark, late_and_early()), weather_table(spark, 9)).predictions
    predictions.write.option("header", True).csv(f"{scratch_dir}/predictions")
    stored = read_predictions(spark, f"{scratch_dir}/predictions")
    assert stored.dtypes == predictions.dtypes
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, predictions.collect()))


def test_input_state_follows_the_files(spark, scratch_dir):
    assert input_state(spark, f"{scratch_dir}/none") == "none"
    spark.range(3).write.parquet(f"{scratch_dir}/a")
    state = input_state(spark, f"{scratch_dir}/a")
    assert state == input_state(spark, f"{scratch_dir}/a")
    mark_stored(spark, f"{scratch_dir}/out", state)
    assert is_stored(spark, f"{scratch_dir}/out", state) and not is_stored(spark, f"{scratch_dir}/other", state)
    spark.range(3).write.mode("append").parquet(f"{scratch_dir}/a")
    assert not is_stored(spark, f"{scratch_dir}/out", input_state(spark, f"{scratch_dir}/a"))
    mark_stored(spark, f"{scratch_dir}/out", None)
    assert not is_stored(spark, f"{scratch_dir}/out", state)


def test_published_map_keeps_weather_and_rows(spark, scratch_dir):
    raw, weather = raw_table(spark, late_and_early()), complete_daily_weather(weather_table(spark, 9), weather_table(spark, 0)).drop("from_forecast")
    first = publish_risk_map(spark, raw, weather, scratch_dir).collect()
    wanted = build_prediction(raw, weather)
    assert sorted(tuple(r)[:17] for r in first) == sorted(map(tuple, wanted.predictions.collect()))
    again = publish_risk_map(spark, raw, weather.limit(0), scratch_dir).collect()  # no new weather: the stored one stays
    assert_same_rows(first, again)
    with pytest.raises(NoDetectionsError):
        publish_risk_map(spark, raw.limit(0), weather, scratch_dir)


def test_folder_is_loaded_whatever_its_headers_and_splits(spark, scratch_dir):
    header, lines = "latitude,longitude,acq_date,acq_time,frp", [f"38.{n},-120.0,2024-07-0{1 + n % 9},12{n % 60:02d},{n}" for n in range(300)]
    os.makedirs(f"{scratch_dir}/in/deeper")
    with open(f"{scratch_dir}/in/a.csv", "w") as out:
        out.write("\n".join([header, *lines, ""]))
    with open(f"{scratch_dir}/in/deeper/b.txt", "w") as out:  # the same rows with columns turned round
        out.write("\n".join(",".join(reversed(x.split(","))) for x in [header.upper(), *lines]))
    with open(f"{scratch_dir}/in/c.json", "w") as out:
        out.write("\n".join([header, *lines]))
    before = {c: spark.conf.get(c) for c in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        assert spark.read.text(f"{scratch_dir}/in/a.csv").rdd.getNumPartitions() > 2
        table = load_detection_folder(spark, f"{scratch_dir}/in", f"{scratch_dir}/table")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert "source_api" not in table.columns and table.count() == 600
    assert {(r.frp, r["count"]) for r in table.groupBy("frp").count().collect()} == {(float(n), 2) for n in range(300)}
    os.mkdir(f"{scratch_dir}/bad")
    with open(f"{scratch_dir}/bad/a.csv", "w") as out:
        out.write("latitude,acq_date\n38.0,2024-07-01\n")
    with pytest.raises(NoDetectionsError):
        load_detection_folder(spark, f"{scratch_dir}/bad", f"{scratch_dir}/table")
    assert spark.read.parquet(f"{scratch_dir}/table").count() == 600


def test_merged_tables_only_take_new_batches(spark, scratch_dir, monkeypatch):
    path, merged = f"{scratch_dir}/detections", []
    merge = catalog.KeyedTable.merge
    monkeypatch.setattr(catalog.KeyedTable, "merge", lambda self, batch: merged.append(batch.count()) or merge(self, batch))
    at = dt.datetime(2024, 7, 2, 5, tzinfo=dt.timezone.utc)
    first = [detection(-120.0, 38.0, "2024-07-01", frp="1", landed=at), detection(-121.0, 38.0, "2024-07-01", landed=at)]
    tied = detection(-120.0, 38.0, "2024-07-01", frp="3", landed=at)  # lands in the same second, with text that sorts later
    later = detection(-120.0, 38.0, "2024-07-01", frp="2", landed=at + dt.timedelta(days=1))
    for rows in (first, first, [*first, tied], [*first, tied, later], [*first, tied, later]):
        catalog.merge_detections(spark, raw_table(spark, rows), path)
    assert merged == [2, 3, 1]
    assert sorted((r.longitude, r.frp) for r in spark.read.parquet(path).collect()) == [(-121.0, 10.0), (-120.0, 2.0)]


def test_a_fire_that_wanders_for_weeks_is_one_incident(spark):
    grid = GridSpec(-120.0, 30.0, 0.25, 0.25, 90, 3)
    daily = spark.createDataFrame([(day(n), 3 * n + 1, 1, 5.0) for n in range(90)], "date date, cell_id long, hotspot_count long, max_frp double")
    assert [tuple(r) for r in fire_incidents(daily, grid).collect()] == [(DAY, 1, day(89), 90, 90, 90, 5.0, DAY, 1)]
