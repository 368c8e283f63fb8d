"""Fire clusters against brute-force union-find, GeoJSON round trips, fitted risk weights."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyrogrid import catalog
from pyrogrid.operators.clusters import cluster_daily_summary, component_labels, fire_clusters
from pyrogrid.operators.grid import GridSpec
from pyrogrid.plans import map_export
from pyrogrid.plans.learn import split_by_date
from pyrogrid.sources.geojson import write_feature_collections, write_features
from tests.conftest import assert_same_rows, data_dir


def brute_force_clusters(daily_rows, grid):
    by_date = defaultdict(dict)
    for r in daily_rows:
        by_date[r.date][r.cell_id] = r.hotspot_count
    out = []
    for d, cells in by_date.items():
        parent = {c: c for c in cells}

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x
        for c in cells:
            col, row = divmod(c, grid.n_rows)
            for dc in (-1, 0, 1):
                for dr in (-1, 0, 1):
                    nc, nr = col + dc, row + dr
                    if (dc or dr) and 0 <= nc < grid.n_cols and 0 <= nr < grid.n_rows:
                        nb = nc * grid.n_rows + nr
                        if nb in cells:
                            a, b = find(c), find(nb)
                            if a != b:
                                parent[max(a, b)] = min(a, b)
        comp = defaultdict(list)
        for c in cells:
            comp[find(c)].append(c)
        for members in comp.values():
            cid, hs = min(members), sum(cells[m] for m in members)
            out += [(d, m, cid, len(members), hs) for m in members]
    return out


def test_clusters_match_union_find(spark):
    root = data_dir("sf0.001")
    daily = catalog.daily_features(spark, root)
    grid = GridSpec.fit(catalog.clean_detections(spark, root))
    got = fire_clusters(daily, grid).collect()
    assert_same_rows(got, brute_force_clusters(daily.collect(), grid))


def test_winding_cluster_takes_no_rounds(spark):
    # Every other column burns, joined in turn at its top and its bottom.
    grid = GridSpec(0.0, 0.0, 1.0, 1.0, 21, 20, 1)
    cells = [c * 20 + r for c in range(21) for r in range(20) if c % 2 == 0 or r == (19 if c % 4 == 1 else 0)]
    daily = spark.createDataFrame([(dt.date(2024, 7, 1), c) for c in cells], "date date, cell_id long")
    spark.sparkContext.setJobGroup("labels", "component labels")
    labels = component_labels(daily, grid)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("labels")
    assert sorted((r.cell_id, r.cluster_id) for r in labels.collect()) == [(c, 0) for c in cells]


def test_cluster_summary_matches_union_find(spark):
    root = data_dir("sf0.001")
    daily = catalog.daily_features(spark, root)
    grid = GridSpec.fit(catalog.clean_detections(spark, root))
    per_date = defaultdict(dict)
    for d, _cell, cid, cells, hs in brute_force_clusters(daily.collect(), grid):
        per_date[d][cid] = (cells, hs)
    expected = [(d, len(cs), sum(c for c, _ in cs.values()), max(c for c, _ in cs.values()),
                 max(h for _, h in cs.values()), sum(1 for c, _ in cs.values() if c == 1))
                for d, cs in per_date.items()]
    got = cluster_daily_summary(fire_clusters(daily, grid)).collect()
    assert_same_rows(got, expected)


def test_geojson_forms_read_back_equal(spark, scratch_dir):
    root = data_dir("sf0.001")
    feats = catalog.prediction_map(spark, root)
    write_features(feats, f"{scratch_dir}/lines")
    write_feature_collections(feats, f"{scratch_dir}/collections", max_features=100)
    a = map_export.scan_prediction_geojson(spark, f"{scratch_dir}/lines")
    b = map_export.scan_prediction_geojson(spark, f"{scratch_dir}/collections")
    assert a.count() == feats.count()
    assert_same_rows(a.collect(), b.collect())


def test_split_by_date_keeps_later_labels_from_training(spark):
    """Ten made-up dates: the last three are held out, and the row whose label falls on the first of them is in neither part."""
    rows = spark.sql("select date_add(date'2024-07-01', cast(id as int)) date, date_add(date'2024-07-02', cast(id as int)) target_date from range(10)")
    train, test = split_by_date(rows, 0.3)
    assert sorted(r.date.day for r in train.collect()) == [1, 2, 3, 4, 5, 6]
    assert sorted(r.date.day for r in test.collect()) == [8, 9, 10]


def test_fitted_weights_rank_later_fire_at_least_as_well_as_the_fixed_ones(spark):
    table = {r.term: r.weight for r in catalog.learn_risk_weights(spark, data_dir("sf0.01")).collect()}
    assert len([t for t in table if not t.startswith(("fitted_", "fixed_", "heldout_"))]) == 10
    assert table["fitted_heldout_auc"] >= table["fixed_heldout_auc"] > 0.6
    majority = max(table["heldout_positive_rate"], 1 - table["heldout_positive_rate"])
    assert table["fitted_heldout_accuracy"] >= majority - 0.01
