"""Builders for small raw detection tables; every value they produce is made up for tests."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

RAW_COLUMNS = ["latitude", "longitude", "bright_ti4", "scan", "track", "acq_date", "acq_time",
               "satellite", "instrument", "confidence", "version", "bright_ti5", "frp", "daynight",
               "source_api", "landed_at"]
RAW_SCHEMA = ", ".join(f"{c} string" for c in RAW_COLUMNS[:-1]) + ", landed_at timestamp"

LANDED = datetime(2024, 7, 5, 12, 0, tzinfo=timezone.utc)


def detection(lon, lat, acq_date, acq_time="1200", confidence="n", frp="10", bright="300",
              source="VIIRS_SNPP_NRT", landed=LANDED, **extra) -> dict:
    row = {"latitude": None if lat is None else str(lat), "longitude": None if lon is None else str(lon),
           "bright_ti4": bright, "scan": "0.4", "track": "0.4", "acq_date": acq_date, "acq_time": acq_time,
           "satellite": "N", "instrument": "VIIRS", "confidence": confidence, "version": "2.0NRT",
           "bright_ti5": "290", "frp": frp, "daynight": "D", "source_api": source, "landed_at": landed}
    row.update(extra)
    return row


def raw_table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)
