"""Channel catalog: source tagging, counts, coverage and volume estimates.

``sources`` is the feed configuration, one row per feed, so it is broadcast freely; the
channel catalog is joined to it without a shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanlake import config
from urbanlake.functions import exprs as X


def tag_streams(streams: DataFrame, sources: DataFrame) -> DataFrame:
    """Channels with the ``source`` whose service name equals theirs and whose layer name is
    null or equal to theirs; channels of no known source are dropped."""
    src = sources.select(
        F.col("source_id").alias("source"),
        F.col("service_name").alias("_svc"),
        F.col("layer_name").alias("_layer"),
        F.col("position").alias("_position"),
    )
    cond = (streams["service_name"] == src["_svc"]) & (
        src["_layer"].isNull() | (src["_layer"] == streams["layer_name"])
    )
    return streams.join(F.broadcast(src), cond, "inner").drop("_svc", "_layer", "_position")


def stream_catalog_scan(streams: DataFrame, sources: DataFrame) -> DataFrame:
    return tag_streams(streams, sources).select("datastream_id", "source", "name", "service_name", "layer_name")


def stream_counts(streams: DataFrame, sources: DataFrame) -> DataFrame:
    """Exact channel count per source, zero included."""
    counts = tag_streams(streams, sources).groupBy("source").agg(F.count(F.lit(1)).alias("streams"))
    return (
        sources.select(F.col("source_id").alias("source"))
        .join(counts, "source", "left")
        .select("source", F.coalesce("streams", F.lit(0)).cast("bigint").alias("streams"))
    )


def first_streams(streams: DataFrame, sources: DataFrame, n: int | None = 5) -> DataFrame:
    """The ``n`` lowest channel ids of each source (all when ``n`` is None or 0)."""
    w = Window.partitionBy("source").orderBy("datastream_id")
    ranked = tag_streams(streams, sources).select(
        "source", "datastream_id", F.row_number().over(w).alias("rank")
    )
    return ranked if not n else ranked.where(F.col("rank") <= n)


def stream_coverage(streams: DataFrame, sources: DataFrame) -> DataFrame:
    """Coverage start and end of each tagged channel; channels without a valid interval are left out."""
    tagged = tag_streams(streams, sources)
    start = X.parse_instant(X.interval_start("phenomenon_time"))
    end = X.parse_instant(X.after_first_slash("phenomenon_time"))
    return (
        tagged.where(F.col("phenomenon_time").contains("/"))
        .select("datastream_id", "source", start.alias("coverage_start"), end.alias("coverage_end"))
        .where(F.col("coverage_start").isNotNull() & F.col("coverage_end").isNotNull())
    )


def coverage_estimate(coverage: DataFrame, source: str = config.BIKE_SOURCE, cadence_seconds: int = 300) -> DataFrame:
    """Earliest start, latest end and the sum of whole cadence slots, floored per channel.

    Fails if ``source`` has no channel with a valid interval.
    """
    rows = coverage.where(F.col("source") == source)
    micros = X.epoch_micros("coverage_end") - X.epoch_micros("coverage_start")
    slots = F.greatest(F.lit(0), F.floor(micros / F.lit(cadence_seconds * 1_000_000)))
    found = rows.agg(
        F.min("coverage_start").alias("first_observation"),
        F.max("coverage_end").alias("newest_observation"),
        F.sum(slots).cast("bigint").alias("estimated_rows"),
    )
    missing = F.raise_error(F.lit(f"no channel of {source} has a valid coverage interval"))
    return found.select(*(F.when(F.col(c).isNotNull(), F.col(c)).otherwise(missing).alias(c) for c in found.columns))


def _slots_since(coverage_start, cadence_minutes, as_of: datetime):
    micros = X.epoch_micros(F.lit(as_of)) - X.epoch_micros(coverage_start)
    return F.greatest(F.lit(0), F.floor(micros / (cadence_minutes.cast("bigint") * F.lit(60_000_000))))


def cadence_estimate(counts: DataFrame, sources: DataFrame, as_of: datetime) -> DataFrame:
    """Rows each scheduled source should have produced since its coverage start; null when event-driven."""
    s = sources.select(F.col("source_id").alias("source"), "coverage_start", "cadence_minutes")
    out = s.join(counts, "source", "left")
    est = F.when(
        F.col("cadence_minutes").isNotNull(),
        F.col("streams") * _slots_since(F.col("coverage_start"), F.col("cadence_minutes"), as_of),
    )
    return out.select("source", F.col("streams").cast("bigint"), est.cast("bigint").alias("estimated_rows"))


def source_catalog(
    sources: DataFrame,
    counts: DataFrame,
    bike_estimate: DataFrame | None,
    as_of: datetime,
    known_sources: tuple[str, ...] = (config.BIKE_SOURCE,),
) -> DataFrame:
    """The catalog in position order: resolved stream count and its status, cadence, coverage
    start and row estimate. The count is the known live count (for ``known_sources``), else the
    refreshed count, else the verified one; 0 is a value."""
    known = counts.where(F.col("source").isin(*known_sources)).select(
        "source", F.col("streams").alias("_known")
    )
    out = sources.withColumnRenamed("source_id", "source").join(F.broadcast(known), "source", "left")
    if bike_estimate is not None:
        est = bike_estimate.select(F.col("estimated_rows").alias("_coverage_estimate"))
        out = out.crossJoin(F.broadcast(est)).withColumn(
            "_coverage_estimate", F.when(F.col("source") == config.BIKE_SOURCE, F.col("_coverage_estimate"))
        )
    else:
        out = out.withColumn("_coverage_estimate", F.lit(None).cast("bigint"))
    count = F.coalesce("_known", "refreshed_stream_count", "verified_stream_count")
    status = F.when(F.col("_known").isNotNull() | F.col("refreshed_stream_count").isNotNull(), "live").otherwise(
        "verified snapshot"
    )
    scheduled = F.when(
        F.col("cadence_minutes").isNotNull(),
        count * _slots_since(F.col("coverage_start"), F.col("cadence_minutes"), as_of),
    )
    est = F.when(F.col("source") == config.BIKE_SOURCE, F.col("_coverage_estimate")).otherwise(scheduled)
    return out.select(
        "position",
        "source",
        count.cast("bigint").alias("stream_count"),
        status.alias("count_status"),
        "cadence_minutes",
        "coverage_start",
        est.cast("bigint").alias("estimated_rows"),
    )


def universe_summary(catalog: DataFrame, sample_rows: DataFrame | None, as_of: datetime) -> DataFrame:
    """Headline figures: sources, streams, estimated rows, sample rows, earliest coverage, years."""
    agg = catalog.agg(
        F.count(F.lit(1)).alias("sources"),
        F.sum("stream_count").cast("bigint").alias("streams"),
        F.coalesce(F.sum("estimated_rows"), F.lit(0)).cast("bigint").alias("estimated_rows"),
        F.min("coverage_start").alias("earliest_coverage"),
    )
    if sample_rows is None:
        agg = agg.withColumn("sample_rows", F.lit(0).cast("bigint"))
    else:
        agg = agg.crossJoin(sample_rows.select(F.col("sample_rows").cast("bigint")))
    years = F.greatest(F.lit(1), F.lit(as_of.year) - F.year("earliest_coverage")).cast("int")
    return agg.select(
        "sources", "streams", "estimated_rows", "sample_rows", "earliest_coverage", years.alias("coverage_years")
    )


def annual_capacity(catalog: DataFrame, years: range | list[int]) -> DataFrame:
    """Per year: sources already covering it, the yearly capacity of the scheduled ones, and
    the domain count (plus the map layers from their first year on)."""
    spark = catalog.sparkSession
    ys = spark.createDataFrame([(int(y),) for y in years], "year int")
    active = ys.join(catalog, F.year(catalog["coverage_start"]) <= ys["year"], "left")
    capacity = F.when(
        F.col("cadence_minutes").isNotNull(), F.col("stream_count") * F.lit(525600.0) / F.col("cadence_minutes")
    )
    out = active.groupBy("year").agg(
        F.count("source").alias("active_sources"),
        F.coalesce(F.sum(capacity), F.lit(0.0)).alias("annual_capacity"),
    )
    domains = F.col("active_sources") + F.when(F.col("year") >= config.GEO_LAYERS_SINCE, config.GEO_LAYERS).otherwise(0)
    return out.select("year", "active_sources", "annual_capacity", domains.cast("bigint").alias("domains"))
