"""Streams read and rewrite only what a batch touches."""

import os
import re
import time
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from urbanlake import schemas
from urbanlake.operators import lakehouse as LH
from urbanlake.streaming.bounded import append_hours, bounded_hourly


def bronze(spark, rows, ingested="2026-07-01T00:00:00Z"):
    """Made-up bike readings: (id, station, bikes, time)."""
    return spark.createDataFrame([(i, "bike-share", d, str(n), at, at, None, ingested, None, None) for i, d, n, at in rows], schemas.BRONZE)


def test_hours_close_and_late_readings_are_dropped(spark, scratch):
    batches = [
        [(1, 7, 4, "2026-05-01T10:00:00Z"), (2, 7, 6, "2026-05-01T10:30:00Z"), (3, 7, 1, "2026-05-01T11:10:00Z")],
        [(1, 7, 2, "2026-05-01T10:00:00Z"), (4, 7, 3, "2026-05-01T14:00:00Z")],
        [(5, 7, 9, "2026-05-01T10:45:00Z"), (6, 7, 3, "2026-05-01T18:00:00Z")],
    ]
    for i, rows in enumerate(batches):
        bronze(spark, rows, f"2026-07-0{i + 1}T00:00:00Z").coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        stream = spark.readStream.schema(schemas.BRONZE).parquet(f"{scratch}/landing")
        append_hours(bounded_hourly(stream, "1 hour"), f"{scratch}/hours", f"{scratch}/checkpoint").awaitTermination()
    got = {r.observed_hour.hour: (r.observation_count, r.avg_available_bikes) for r in spark.read.parquet(f"{scratch}/hours").orderBy(F.col("observed_hour")).collect()}
    assert got == {10: (2, 4.0), 11: (1, 1.0), 14: (1, 3.0)}
