"""Keyed merges and the ingest/feature streams: idempotence, restart, exactly-once."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from pyrogrid import catalog
from pyrogrid.operators.detections import clean_detections
from pyrogrid.operators.features import daily_features
from pyrogrid.operators.grid import NATIONAL_GRID, assign_cells
from tests.conftest import assert_same_rows
from tests.helpers import detection, raw_table

T0 = datetime(2024, 7, 1, 6, 0, tzinfo=timezone.utc)


def deliveries():
    """Detections delivered on three landing days, with re-deliveries and exact repeats.

    All rows are made up for the test; one is deliberately corrupted.
    """
    rows = []
    for i in range(12):
        lon, lat = -120.0 + 0.1 * i, 38.0 + 0.05 * i
        day = f"2024-07-0{1 + i % 3}"
        rows.append(detection(lon, lat, day, acq_time=str(900 + i), frp=str(i), landed=T0 + timedelta(hours=i)))
        if i % 3 == 0:  # delivered again two days later, one field changed
            rows.append(detection(lon, lat, day, acq_time=str(900 + i), frp=str(i + 100),
                                  landed=T0 + timedelta(days=2, hours=i)))
        if i % 4 == 0:  # byte-identical repeat
            rows.append(detection(lon, lat, day, acq_time=str(900 + i), frp=str(i), landed=T0 + timedelta(hours=i)))
    rows.append(detection("junk", 38.0, "2024-07-01", landed=T0))  # fails cleaning
    return rows


def test_day_by_day_merge_equals_one_merge_and_is_idempotent(spark, scratch_dir):
    raw = raw_table(spark, deliveries())
    day = F.to_date("landed_at")
    days = sorted(r[0] for r in raw.select(day).distinct().collect())
    step_path, once_path = f"{scratch_dir}/steps", f"{scratch_dir}/once"
    for d in days:
        catalog.merge_detections(spark, raw.filter(day == F.lit(d)), step_path)
    catalog.merge_detections(spark, raw.filter(day == F.lit(days[0])), step_path)  # merge a day again
    catalog.merge_detections(spark, raw, once_path)
    cols = clean_detections(raw).columns
    steps = catalog.read_merged_detections(spark, step_path, cols)
    once = catalog.read_merged_detections(spark, once_path, cols)
    assert_same_rows(steps.collect(), once.collect())
    # One row per key, holding the latest delivery.
    assert steps.count() == 12
    assert sorted(r.frp for r in steps.collect()) == sorted(i + 100 if i % 3 == 0 else i for i in range(12))


def _land(df, path):
    df.write.mode("append").parquet(path)
