"""Bronze -> silver -> staging -> hourly mart.

Silver holds one typed row per ``(source, observation_id)``: the version with the latest
``ingested_at`` wins, ties broken by later received, observed and until times, channel and
result, all descending with nulls last. Deduplication is an aggregation (``max`` of an
ordered struct), not a window: partial aggregation collapses replays and hot keys (such as
all null ids of a source) on the map side, so no single task receives a whole hot group.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanlake import config
from urbanlake.functions import exprs as X

SILVER_COLUMNS = [
    "observation_id",
    "source",
    "datastream_id",
    "result",
    "numeric_result",
    "observed_at",
    "observed_until",
    "received_at",
    "ingested_at",
    "year",
    "month",
]
# Version order inside one (source, observation_id), most important first; all descending.
VERSION_ORDER = ["ingested_at", "received_at", "observed_at", "observed_until", "datastream_id", "result"]


def type_observations(bronze: DataFrame) -> DataFrame:
    """Type every bronze record (no deduplication): text and number of the result, lenient
    instants with interval start and end, year and month of the observed start in UTC.

    Instants are parsed once in a first projection; year and month read the parsed column,
    so the parse is not repeated inside them.
    """
    parsed = bronze.select(
        F.col("observation_id").cast("bigint").alias("observation_id"),
        F.col("source"),
        F.col("datastream_id").cast("bigint").alias("datastream_id"),
        X.json_text("result").alias("result"),
        X.json_number("result").alias("numeric_result"),
        X.parse_instant(X.interval_start("phenomenon_time")).alias("observed_at"),
        X.parse_instant(X.interval_end("phenomenon_time")).alias("observed_until"),
        X.parse_instant("result_time").alias("received_at"),
        X.parse_instant("ingested_at").alias("ingested_at"),
    )
    return parsed.select("*", F.year("observed_at").alias("year"), F.month("observed_at").alias("month"))


def latest_version(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order`` (each descending, nulls last).

    ``max`` over a struct compares fields left to right with null as the smallest value,
    which is exactly "descending, nulls last" per field. Remaining payload fields are a
    last deterministic tie-break, so exact copies collapse to one row.
    """
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(f"p{i}") for i, c in enumerate(payload)]
    best = F.max(F.struct(*fields)).alias("best")
    out = df.groupBy(*keys).agg(best)
    cols = [F.col(k) for k in keys]
    for i, c in enumerate(payload):
        cols.append(F.col(f"best.p{i}").alias(c))
    return out.select(*cols)


def compact(bronze: DataFrame) -> DataFrame:
    """Typed, deduplicated silver rows from bronze rows."""
    typed = type_observations(bronze)
    payload = VERSION_ORDER + [c for c in SILVER_COLUMNS if c not in VERSION_ORDER + ["source", "observation_id"]]
    kept = latest_version(typed, ["source", "observation_id"], [], payload)
    return kept.select(*SILVER_COLUMNS)


def dedup_observations(bronze: DataFrame) -> DataFrame:
    """Latest version of each (source, observation_id) as the raw bronze record."""
    ordered = bronze.select(
        "*",
        X.parse_instant("ingested_at").alias("_ingested"),
        X.parse_instant("result_time").alias("_received"),
        X.parse_instant(X.interval_start("phenomenon_time")).alias("_observed"),
        X.parse_instant(X.interval_end("phenomenon_time")).alias("_until"),
        X.json_text("result").alias("_result"),
    )
    order = ["_ingested", "_received", "_observed", "_until", "datastream_id", "_result"]
    raw = ["result", "phenomenon_time", "result_time", "parameters", "ingested_at"]
    kept = latest_version(ordered, ["source", "observation_id"], [], order + raw)
    return kept.select(
        "observation_id", "source", "datastream_id", "result", "phenomenon_time", "result_time", "parameters",
        "ingested_at",
    )


def _utc_month(instant: datetime) -> int:
    """The partition month of an instant given in any zone, counted from year 0."""
    utc = instant.astimezone(timezone.utc)
    return utc.year * 12 + utc.month


def time_range(silver: DataFrame, start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Rows with ``start <= observed_at < end`` (either side optional).

    Adds ``(year, month)`` predicates implied by the range so a partitioned silver scan reads
    only the partitions the range can touch.
    """
    out = silver.where(F.col("observed_at").isNotNull())
    ym = F.col("year") * 12 + F.col("month")
    if start is not None:
        out = out.where(F.col("observed_at") >= F.lit(start)).where(ym >= _utc_month(start))
    if end is not None:
        out = out.where(F.col("observed_at") < F.lit(end)).where(ym <= _utc_month(end - timedelta(microseconds=1)))
    return out


def bike_observations(silver: DataFrame, source: str = config.BIKE_SOURCE) -> DataFrame:
    """Bike-share silver rows with the reading as whole available bikes (halves to even)."""
    bikes = X.half_even("numeric_result")
    in_range = bikes.between(-(2**31), 2**31 - 1)
    return silver.where(F.col("source") == source).select(
        "observation_id",
        "datastream_id",
        F.when(in_range, bikes.cast("int")).alias("available_bikes"),
        "observed_at",
        "received_at",
        "ingested_at",
        "year",
        "month",
    )


def stage_observations(bikes: DataFrame) -> DataFrame:
    """Valid bike readings with their UTC hour and reporting latency in crossed seconds."""
    return bikes.where(
        F.col("observation_id").isNotNull() & F.col("datastream_id").isNotNull() & (F.col("available_bikes") >= 0)
    ).select(
        "observation_id",
        "datastream_id",
        "available_bikes",
        "observed_at",
        "received_at",
        "ingested_at",
        F.date_trunc("hour", "observed_at").alias("observed_hour"),
        (X.epoch_seconds("received_at") - X.epoch_seconds("observed_at")).alias("source_latency_seconds"),
    )


def hourly_figures() -> list[Column]:
    """Counts, mean/min/max bikes and mean latency of one hour's staged readings."""
    return [
        F.count(F.lit(1)).alias("observation_count"),
        X.round_n(F.avg("available_bikes"), 2).alias("avg_available_bikes"),
        F.min("available_bikes").alias("min_available_bikes"),
        F.max("available_bikes").alias("max_available_bikes"),
        X.round_n(F.avg("source_latency_seconds"), 2).alias("avg_source_latency_seconds"),
    ]


def hourly_availability(staged: DataFrame) -> DataFrame:
    """The hourly mart: one row per (observed_hour, datastream_id)."""
    return staged.groupBy("observed_hour", "datastream_id").agg(*hourly_figures())
