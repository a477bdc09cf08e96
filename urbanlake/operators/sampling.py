"""Stratified recent sample over all sources, its manifest and its audit.

Per source with a positive target T: the ``stream_limit`` lowest channel ids, the newest
``ceil(T / channels taken)`` records of each, then the T best by per-channel rank (ties to the
lower channel id). The chosen channels are at most ``stream_limit`` per source, so they are
broadcast; the per-channel top-n prunes each channel to its newest days before ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanlake import config
from urbanlake.functions import exprs as X
from urbanlake.operators.catalog import first_streams
from urbanlake.operators.series import newest_per_key

SAMPLE_COLUMNS = ["source", "datastream_id", "observation_id", "phenomenon_time", "result_time", "result", "parameters"]


def sample_channels(streams: DataFrame, sources: DataFrame, stream_limit: int = config.SAMPLE_STREAM_LIMIT) -> DataFrame:
    """Channels chosen per source with positive target, and each channel's row quota."""
    if stream_limit < 1:
        raise ValueError("stream_limit must be at least 1")
    targets = sources.where(F.col("sample_target") > 0).select(F.col("source_id").alias("source"), "sample_target")
    chosen = first_streams(streams, sources, stream_limit).join(F.broadcast(targets), "source")
    per_source = Window.partitionBy("source")
    return chosen.select(
        "source",
        "datastream_id",
        "sample_target",
        F.ceil(F.col("sample_target") / F.count(F.lit(1)).over(per_source)).cast("int").alias("quota"),
    )


def stratified_sample(records: DataFrame, channels: DataFrame, max_quota: int) -> DataFrame:
    """The sample rows from deduplicated raw records; ``max_quota`` bounds every channel quota."""
    chans = F.broadcast(channels.withColumnRenamed("source", "_sample_source"))
    recs = records.join(chans, "datastream_id").withColumn(
        "_observed", X.parse_instant(X.interval_start("phenomenon_time"))
    )
    ranked = newest_per_key(recs, ["datastream_id"], max_quota, "_observed", "observation_id")
    kept = ranked.where(F.col("rank") <= F.col("quota"))
    w = Window.partitionBy("_sample_source").orderBy("rank", "datastream_id")
    cut = kept.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= F.col("sample_target"))
    return cut.select(
        F.col("_sample_source").alias("source"),
        "datastream_id",
        "observation_id",
        "phenomenon_time",
        "result_time",
        "result",
        "parameters",
    )


def sample_manifest(sample: DataFrame, channels: DataFrame, sources: DataFrame) -> DataFrame:
    """One row: row count, rows and chosen channels per source (zeros included), first and last
    non-empty phenomenon time by text order."""
    ids = sources.select(F.col("source_id").alias("source"))
    rows = sample.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    chans = channels.groupBy("source").agg(F.count(F.lit(1)).alias("k"))
    per = ids.join(rows, "source", "left").join(chans, "source", "left").select(
        "source", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), F.coalesce("k", F.lit(0)).cast("bigint").alias("k")
    )
    maps = per.agg(
        F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("source_rows"),
        F.map_from_entries(F.collect_list(F.struct("source", "k"))).alias("sampled_streams"),
    )
    times = sample.where(F.col("phenomenon_time").isNotNull() & (F.col("phenomenon_time") != "")).agg(
        F.min("phenomenon_time").alias("first_observation"), F.max("phenomenon_time").alias("last_observation")
    )
    count = sample.agg(F.count(F.lit(1)).alias("row_count"))
    return count.crossJoin(maps).crossJoin(times).select(
        "row_count", "source_rows", "sampled_streams", "first_observation", "last_observation"
    )


def export_order(sample: DataFrame) -> list:
    """Sort order of the exported file: source, time text (null as ''), id (null as 0)."""
    return [F.col("source"), F.coalesce(F.col("phenomenon_time"), F.lit("")), F.coalesce(F.col("observation_id"), F.lit(0))]
