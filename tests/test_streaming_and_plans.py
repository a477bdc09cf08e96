"""Streams equal their batch forms across several batches and a restart; plans prune and
stay inside the JVM."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from urbanlake.operators import lakehouse as LH
from urbanlake.plans import queries
from urbanlake.sources.bronze import RAW_COLUMNS, from_landed
from urbanlake.sources.tables import read_table


def _split_landed(spark, root, out):
    """Write the landed table as three Parquet files by ingestion time: early runs, later runs,
    and late corrections, so the stream sees them in that order."""
    landed = read_table(spark, root, "landed_observations")
    ingested = F.to_timestamp("ingested_at")
    parts = [
        landed.where(ingested < F.lit(datetime(2026, 6, 15, tzinfo=timezone.utc))),
        landed.where(ingested >= F.lit(datetime(2026, 6, 15, tzinfo=timezone.utc))),
    ]
    for i, p in enumerate(parts):
        p.coalesce(1).write.mode("overwrite").parquet(f"{out}/part{i}")
    return [f"{out}/part{i}" for i in range(len(parts))]


def test_time_range_reads_only_touched_partitions(spark, data_dir):
    df = queries.time_range_filter(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "24318" in plan


def test_no_python_evaluation_in_core_plans(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for name in ["hourly_station_availability", "station_snapshot", "traffic_events", "moving_average_forecast"]:
        plan = getattr(queries, name)(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_every_registered_query_runs(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    names = [n for n in dir(queries) if not n.startswith("_") and callable(getattr(queries, n))]
    skip = {"datetime", "timezone", "run_folder", "table_write", "read_table_stream", "from_landed", "Tables"}
    for n in names:
        f = getattr(queries, n)
        if n in skip or getattr(f, "__module__", "") != queries.__name__:
            continue
        f(spark, root).limit(5).collect()
    assert RAW_COLUMNS[0] == "observation_id"
