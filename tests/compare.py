"""Order-insensitive comparison of a Spark DataFrame with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["sources", "datastreams", "landed_observations", "features", "backfill_requests", "finished_windows"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, n: int = 5):
    only_a = list((a - b).elements())[:n]
    only_b = list((b - a).elements())[:n]
    return only_a, only_b
