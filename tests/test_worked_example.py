"""A five-detection example whose cells, neighbours and scores are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from pyrogrid.operators import features as feat, grid as g
from pyrogrid.operators.detections import clean_detections
from pyrogrid.plans.prediction import build_prediction
from tests.helpers import detection, raw_table

D1, D3 = "2024-07-01", "2024-07-03"


@pytest.fixture
def example(spark):
    # Five detections and one weather row made up for the test, with hand-computed results.
    rows = [
        detection(-120.0, 38.0, D1, confidence="h", frp="40", bright="350"),
        detection(-119.9, 38.1, D1, confidence="n", frp="20", bright="330"),
        detection(-119.75, 38.25, D1, confidence="l", frp=None, bright="300"),
        detection(-119.5, 38.0, D1, confidence="nominal", frp="10", bright="310"),
        detection(-120.0, 38.0, D3, confidence="H", frp="5", bright="320"),
    ]
    weather = spark.createDataFrame([(2, dt.date(2024, 7, 3), 90.0, 100.0, 10.0, 20.0, 180.0)],
                                    "region_id int, date date, temp_mean double, temp_max double, "
                                    "wind_speed_mean double, wind_speed_max double, wind_dir_mean double")
    return raw_table(spark, rows), weather


def test_grid_and_topology(spark, example):
    raw, _ = example
    grid = g.GridSpec.fit(clean_detections(raw))
    assert (grid.min_lon, grid.min_lat, grid.n_cols, grid.n_rows) == (-120.25, 37.75, 4, 3)
    regions = {r.cell_id: r.region_id for r in g.assign_regions(spark, grid).collect()}
    assert [regions[i] for i in range(12)] == [1] * 4 + [2] * 4 + [3] * 4
    assert g.neighbor_edges(spark, grid).count() == 58
    assert g.boundary_cells(spark, grid).count() == 12
    assert g.halo_cells(spark, grid).count() == 32
    cells = sorted(r.cell_id for r in g.assign_cells(clean_detections(raw), grid).collect())
    assert cells == [4, 4, 4, 8, 10]


def test_predictions(spark, example):
    raw, weather = example
    plan = build_prediction(raw, weather)
    assert plan.daily.count() == 4
    got = sorted((r.date.isoformat(), r.target_date.isoformat(), r.region_id, r.cell_id,
                  r.current_hotspot_count, r.burning_neighbors, round(r.score, 9), r.predicted_fire_next_day)
                 for r in plan.predictions.collect())
    assert got == [
        (D1, D3, 2, 4, 2, 1, 18.5, 1),
        (D1, D3, 3, 8, 1, 2, 7.5, 0),
        (D1, D3, 3, 10, 1, 1, 7.35, 0),
    ]


def test_halo_counts_equal_direct_counts(spark, example):
    raw, _ = example
    clean = clean_detections(raw)
    grid = g.GridSpec.fit(clean)
    daily = feat.daily_features(g.assign_cells(clean, grid), grid)
    ba = feat.boundary_activity(daily, g.boundary_cells(spark, grid))
    visible = feat.visible_activity(daily, feat.halo_activity(ba, g.halo_cells(spark, grid)))
    regional = feat.regional_neighbor_counts(feat.neighbor_activity(visible, grid))
    own = {(r.date, r.cell_id): r.burning_neighbors for r in regional.collect()
           if r.region_id == grid_region(grid, r.cell_id)}
    direct = {(r.date, r.cell_id): r.burning_neighbors for r in feat.burning_neighbors(daily, grid).collect()}
    assert own == direct


def grid_region(grid, cell_id):
    return cell_id * grid.n_regions // grid.n_cells + 1
