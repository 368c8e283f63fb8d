"""Approximate and heavy-hitter queries meet their error bounds against exact answers."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from pyrogrid import catalog
from tests.conftest import data_dir


def _within_rank(values, estimate, q, slack):
    """True when ``estimate`` is a value whose ascending rank is within ``slack`` of ceil(q*n)."""
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(s) if v == estimate]
    return any(abs(r - target) <= max(slack * n, 0) + 1e-9 for r in ranks)


def test_approx_active_cells_within_five_percent(spark):
    root = data_dir("sf0.01")
    exact = catalog.assign_cells(spark, root).groupBy("date").agg(F.count_distinct("cell_id"))
    exact = {r[0]: r[1] for r in exact.collect()}
    got = {r.date: r.active_cells_approx for r in catalog.approx_active_cells(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_frp_quantiles_rank_bounds(spark):
    root = data_dir("sf0.001")
    rows = pd.DataFrame([r.asDict() for r in catalog.assign_cells(spark, root).select("region_id", "date", "frp").collect()])
    groups = {k: g["frp"].tolist() for k, g in rows.groupby(["region_id", "date"])}
    for r in catalog.frp_quantiles(spark, root).collect():
        vals = groups[(r.region_id, r.date)]
        assert r.rows == len(vals)
        for q, est in ((0.5, r.p50_frp), (0.9, r.p90_frp), (0.99, r.p99_frp)):
            assert _within_rank(vals, est, q, 0.01), (r, q)


def test_landing_latency_rank_bounds(spark):
    root = data_dir("sf0.001")
    clean = catalog.clean_detections(spark, root).toPandas()
    # toPandas gives both instants as naive UTC wall clocks (the session zone is UTC).
    clean["lat_s"] = (clean["landed_at"] - clean["timestamp"]).dt.total_seconds()
    groups = {k: g["lat_s"].tolist() for k, g in clean.groupby(["source_api", "date"])}
    for r in catalog.landing_latency(spark, root).collect():
        vals = groups[(r.source_api, r.date)]
        assert r.rows == len(vals) and math.isclose(r.min_latency_s, min(vals)) and math.isclose(r.max_latency_s, max(vals))
        assert _within_rank([round(v, 6) for v in vals], round(r.p50_latency_s, 6), 0.5, 0.01)
        assert _within_rank([round(v, 6) for v in vals], round(r.p95_latency_s, 6), 0.95, 0.01)


def test_heavy_hitters_bounds(spark):
    root = data_dir("sf0.01")
    counts = catalog.assign_cells(spark, root).groupBy("cell_id").count().toPandas()
    n = counts["count"].sum()
    got = {r.cell_id: r.detections_approx for r in catalog.heavy_hitter_cells(spark, root).collect()}
    exact = dict(zip(counts["cell_id"], counts["count"]))
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(got)
    assert all(exact[c] >= 0.009 * n for c in got)
    assert all(abs(got[c] - exact[c]) <= 0.001 * n for c in got)
