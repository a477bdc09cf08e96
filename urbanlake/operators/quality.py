"""Data-contract checks and volume/latency monitors over silver."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlake import config
from urbanlake.functions import exprs as X

CONTRACT_CHECKS = ["missing_keys", "duplicate_ids", "negative_values", "invalid_timestamps"]


def _passed(*cols: str):
    return reduce(lambda a, b: a & b, [F.col(c) == 0 for c in cols])


def quality_report(silver: DataFrame, bike_source: str = config.BIKE_SOURCE) -> DataFrame:
    """One row of contract counts over silver, with coverage bounds and a pass flag.

    Counts are taken per (source, observation_id) first: that aggregation is partial on the
    map side and yields the distinct non-null keys without a separate distinct shuffle.
    """
    per_key = silver.groupBy("source", "observation_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("datastream_id").isNull()).alias("null_streams"),
        F.count_if((F.col("source") == bike_source) & (F.col("numeric_result") < 0)).alias("negatives"),
        F.count_if(F.col("observed_at").isNull()).alias("bad_times"),
        F.min("observed_at").alias("first"),
        F.max("observed_at").alias("last"),
    )
    key_null = F.col("source").isNull() | F.col("observation_id").isNull()
    report = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(key_null, F.col("n")).otherwise(F.col("null_streams"))), F.lit(0))
        .cast("bigint")
        .alias("missing_keys"),
        F.coalesce(F.sum("n") - F.count_if(~key_null), F.lit(0)).cast("bigint").alias("duplicate_ids"),
        F.coalesce(F.sum("negatives"), F.lit(0)).cast("bigint").alias("negative_values"),
        F.coalesce(F.sum("bad_times"), F.lit(0)).cast("bigint").alias("invalid_timestamps"),
        F.count_distinct("source").cast("bigint").alias("sources"),
        F.min("first").alias("first_observation"),
        F.max("last").alias("last_observation"),
    )
    return report.withColumn("passed", _passed(*CONTRACT_CHECKS))


def quality_by_source_month(silver: DataFrame, bike_source: str = config.BIKE_SOURCE) -> DataFrame:
    """The contract counts per (source, year, month) of silver."""
    out = silver.groupBy("source", "year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("observation_id").isNull() | F.col("datastream_id").isNull()).alias("missing_keys"),
        (F.count(F.lit(1)) - F.count_distinct("observation_id")).alias("duplicate_ids"),
        F.count_if((F.col("source") == bike_source) & (F.col("numeric_result") < 0)).alias("negative_values"),
        F.count_if(F.col("observed_at").isNull()).alias("invalid_timestamps"),
    )
    return out.withColumn("passed", _passed(*CONTRACT_CHECKS))


def model_tests(staging: DataFrame, mart: DataFrame) -> DataFrame:
    """Seven column tests, one failure count each: not_null counts null rows, unique counts
    the distinct non-null values that occur more than once."""
    not_null_staging = ["observation_id", "datastream_id", "observed_at", "available_bikes"]
    not_null_mart = ["observed_hour", "datastream_id"]

    def not_null(df: DataFrame, model: str, cols: list[str]) -> DataFrame:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        return counts.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(model).alias("model"),
                            F.lit(c).alias("column"),
                            F.lit("not_null").alias("test"),
                            F.col(c).cast("bigint").alias("failures"),
                        )
                        for c in cols
                    ]
                )
            ).alias("t")
        ).select("t.*")

    def unique(df: DataFrame, model: str, c: str) -> DataFrame:
        repeated = df.where(F.col(c).isNotNull()).groupBy(c).count().where(F.col("count") > 1)
        return repeated.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
            F.lit(model).alias("model"), F.lit(c).alias("column"), F.lit("unique").alias("test"), "failures"
        )

    return (
        unique(staging, "staging", "observation_id")
        .unionByName(not_null(staging, "staging", not_null_staging))
        .unionByName(not_null(mart, "mart", not_null_mart))
    )


def superseded_versions(bronze: DataFrame, silver: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """Per source and month of the kept version: landed records, kept rows, exact copies and
    superseded versions (landed - exact copies - kept).

    ``landed`` is the full landed table (all columns count for an exact copy); without it the
    bronze rows are used.
    """
    records = landed if landed is not None else bronze
    key_source = "source"
    if landed is not None:
        from urbanlake.sources.bronze import path_source

        records = landed.withColumn("_key_source", path_source(F.col("file_path")))
        key_source = "_key_source"
    copies = records.groupBy(*records.columns).count()
    per_key = copies.groupBy(F.col(key_source).alias("source"), "observation_id").agg(
        F.sum("count").alias("landed"), F.sum(F.col("count") - 1).alias("exact_copies")
    )
    kept = silver.select("source", "observation_id", "year", "month")
    joined = kept.join(
        per_key,
        (kept["source"] == per_key["source"]) & kept["observation_id"].eqNullSafe(per_key["observation_id"]),
        "left",
    )
    out = joined.groupBy(kept["source"], kept["year"], kept["month"]).agg(
        F.coalesce(F.sum("landed"), F.lit(0)).cast("bigint").alias("landed"),
        F.count(F.lit(1)).alias("kept"),
        F.coalesce(F.sum("exact_copies"), F.lit(0)).cast("bigint").alias("exact_copies"),
    )
    return out.withColumn("superseded", F.col("landed") - F.col("exact_copies") - F.col("kept"))


def latency_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per source: exact row count and approximate p50, p90, p99 of reporting latency (seconds).

    ``percentile_approx`` is a mergeable sketch, so it aggregates partially on every
    executor; its rank error is at most ``rows / accuracy``.
    """
    lat = X.epoch_seconds("received_at") - X.epoch_seconds("observed_at")
    rows = silver.where(F.col("observed_at").isNotNull() & F.col("received_at").isNotNull())
    q = F.percentile_approx(lat, [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("source").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "source",
        "rows",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_active_channels(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per source and UTC day: exact rows and a HyperLogLog estimate of distinct channels."""
    rows = silver.where(F.col("observed_at").isNotNull() & F.col("datastream_id").isNotNull())
    return rows.groupBy("source", F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("datastream_id", rsd).cast("bigint").alias("active_channels"),
    )


def source_volume_daily(silver: DataFrame) -> DataFrame:
    """Exact daily volume per source: rows, channels, numeric rows, null results, mean value."""
    rows = silver.where(F.col("observed_at").isNotNull())
    return rows.groupBy("source", F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("datastream_id").alias("channels"),
        F.count("numeric_result").alias("numeric_rows"),
        F.count_if(F.col("result").isNull()).alias("null_results"),
        F.avg("numeric_result").alias("mean_value"),
    )


def stream_completeness(silver: DataFrame, sources: DataFrame) -> DataFrame:
    """Per scheduled channel and day: observations against the count its cadence promises.

    ``sources`` is the feed configuration (one row per feed), so broadcasting it is bounded.
    """
    sched = sources.where(F.col("cadence_minutes").isNotNull()).select(
        F.col("source_id").alias("source"), "cadence_minutes"
    )
    rows = silver.where(F.col("observed_at").isNotNull())
    daily = rows.groupBy("source", "datastream_id", F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("observed")
    )
    out = daily.join(F.broadcast(sched), "source")
    expected = F.floor(F.lit(1440) / F.col("cadence_minutes")).cast("bigint")
    return out.select(
        "source",
        "datastream_id",
        "day",
        "observed",
        expected.alias("expected"),
        (F.col("observed") / expected).alias("completeness"),
    )


def age_label(latest, as_of: datetime):
    """Whole seconds from ``latest`` to ``as_of`` (at least 0) shown as seconds, minutes or hours."""
    s = F.greatest(F.lit(0), F.floor((X.epoch_micros(F.lit(as_of)) - X.epoch_micros(latest)) / F.lit(1_000_000)))
    value = F.when(s < 60, s).when(s < 3600, F.floor(s / 60)).otherwise(F.floor(s / 3600)).cast("bigint")
    unit = F.when(s < 60, "seconds").when(s < 3600, "minutes").otherwise("hours")
    return value, unit


def freshness_age(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Age of the newest observation per source at ``as_of``."""
    latest = silver.where(F.col("observed_at").isNotNull()).groupBy("source").agg(
        F.max("observed_at").alias("latest_observation")
    )
    value, unit = age_label(F.col("latest_observation"), as_of)
    return latest.select("source", "latest_observation", value.alias("age_value"), unit.alias("age_unit"))
