"""Properties of the grid: edge counts, region balance, point binning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pyrogrid.operators import grid as g


@settings(max_examples=8, deadline=None)
@given(st.integers(1, 9), st.integers(1, 9))
def test_edge_count_and_symmetry(spark, c, r):
    grid = g.GridSpec(0.0, 0.0, 0.25, 0.25, c, r)
    edges = {(e.cell_id, e.neighbor_cell_id) for e in g.neighbor_edges(spark, grid).collect()}
    assert len(edges) == 8 * c * r - 6 * (c + r) + 4
    assert all((b, a) in edges for a, b in edges)


@settings(max_examples=8, deadline=None)
@given(st.integers(1, 12), st.integers(1, 12), st.integers(1, 6))
def test_regions_are_balanced_runs(spark, c, r, k):
    grid = g.GridSpec(0.0, 0.0, 1.0, 1.0, c, r, n_regions=k)
    ids = [row.region_id for row in g.assign_regions(spark, grid).orderBy("cell_id").collect()]
    assert ids == sorted(ids) and set(ids) <= set(range(1, k + 1))
    sizes = [ids.count(i) for i in set(ids)]
    assert max(sizes) - min(sizes) <= 1


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.floats(-3, 3), st.floats(-3, 3)), min_size=1, max_size=30))
def test_each_point_lands_in_one_cell_containing_it(spark, points):
    grid = g.GridSpec(-1.0, -1.0, 0.25, 0.25, 8, 8)
    df = spark.createDataFrame(points, "longitude double, latitude double")
    out = g.with_cell_bounds(g.assign_cells(df, grid), grid).collect()
    assert len(out) == len(points)
    for p in out:
        assert 0 <= p.cell_id < grid.n_cells
        lon = min(max(p.longitude, grid.min_lon), grid.max_lon - 1e-9)
        lat = min(max(p.latitude, grid.min_lat), grid.max_lat - 1e-9)
        assert p.min_lon - 1e-12 <= lon < p.max_lon + 1e-12 and p.min_lat - 1e-12 <= lat < p.max_lat + 1e-12


def test_point_on_corner_goes_east_and_north(spark):
    grid = g.GridSpec(0.0, 0.0, 0.25, 0.25, 4, 4)
    df = spark.createDataFrame([(0.25, 0.5)], "longitude double, latitude double")
    assert g.assign_cells(df, grid).first().cell_id == 1 * 4 + 2


def test_grid_spec_round_trip_and_irregular(spark):
    import pytest
    grid = g.GridSpec(-10.0, 5.0, 0.25, 0.25, 6, 3)
    back = g.grid_spec(g.grid_cells(spark, grid))
    assert (back.min_lon, back.min_lat, back.cell_width, back.n_cols, back.n_rows) == (-10.0, 5.0, 0.25, 6, 3)
    bad = g.grid_cells(spark, grid).withColumn("max_lon", F.col("max_lon") + F.col("cell_id") * 0.001)
    with pytest.raises(ValueError):
        g.grid_spec(bad)
    with pytest.raises(ValueError):
        g.grid_spec(g.grid_cells(spark, grid).drop("max_lat"))
