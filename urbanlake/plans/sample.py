"""Sample job: draw the stratified sample, export it sorted as gzip JSON Lines, write its
manifest with per-file sizes and SHA-256 digests, and audit a written sample."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.operators import sampling as SM


@dataclass
class SamplePaths:
    base: str

    @property
    def data(self) -> str:
        return f"{self.base}/sample"

    @property
    def manifest(self) -> str:
        return f"{self.base}/manifest"


def export_sample(sample: DataFrame, path: str, files: int = 4) -> None:
    """Write the sample globally sorted (range-partitioned, sorted within each file) as gzip
    JSON Lines, null fields written out, no ingestion time."""
    order = SM.export_order(sample)
    (
        sample.select(*SM.SAMPLE_COLUMNS)
        .repartitionByRange(files, *order)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("compression", "gzip")
        .option("ignoreNullFields", "false")
        .json(path)
    )


def file_digests(spark: SparkSession, path: str) -> DataFrame:
    """Size and SHA-256 of every written part file (files are bounded by the sample size)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "part-*")
        .load(path)
        .select(
            F.regexp_extract("path", r"([^/]+)$", 1).alias("file"),
            F.col("length").alias("compressed_bytes"),
            F.sha2("content", 256).alias("sha256"),
        )
    )


def write_manifest(spark: SparkSession, manifest: DataFrame, digests: DataFrame, path: str, generated_at: datetime) -> DataFrame:
    files = digests.agg(F.sort_array(F.collect_list(F.struct("file", "compressed_bytes", "sha256"))).alias("files"))
    doc = manifest.crossJoin(files).select(
        F.lit(generated_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")).alias("generatedAt"),
        F.lit("jsonl.gz").alias("format"),
        F.col("row_count").alias("rowCount"),
        F.col("source_rows").alias("sourceRows"),
        F.col("sampled_streams").alias("sampledStreams"),
        F.col("first_observation").alias("firstObservation"),
        F.col("last_observation").alias("lastObservation"),
        "files",
    )
    doc.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return spark.read.json(path)


def run_sample(
    spark: SparkSession,
    records: DataFrame,
    streams: DataFrame,
    sources: DataFrame,
    paths: SamplePaths,
    stream_limit: int = 5,
    generated_at: datetime | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Draw, export and describe the sample; returns (sample rows as written, manifest)."""
    channels = SM.sample_channels(streams, sources, stream_limit)
    # The targets are configuration (one row per feed), so their maximum is a driver-side bound.
    max_quota = int(sources.agg(F.coalesce(F.max("sample_target"), F.lit(0))).first()[0] or 0)
    sample = SM.stratified_sample(records, channels, max(max_quota, 1))
    export_sample(sample, paths.data)
    written = spark.read.schema(",".join(f"{c} {t}" for c, t in [
        ("source", "string"), ("datastream_id", "bigint"), ("observation_id", "bigint"), ("phenomenon_time", "string"),
        ("result_time", "string"), ("result", "string"), ("parameters", "string")])).json(paths.data)
    manifest = SM.sample_manifest(written, channels, sources)
    doc = write_manifest(spark, manifest, file_digests(spark, paths.data), paths.manifest, generated_at or datetime.now(timezone.utc))
    return written, doc


def verify_manifest(spark: SparkSession, paths: SamplePaths, min_rows: int = 100_000) -> DataFrame:
    """Audit a written sample against its manifest: five checks, each with its detail."""
    doc = spark.read.json(paths.manifest)
    lines = spark.read.text(paths.data).agg(F.count(F.lit(1)).alias("lines"))
    digests = file_digests(spark, paths.data)
    listed = doc.select(F.explode("files").alias("f")).select("f.file", F.col("f.sha256").alias("listed"), F.col("f.compressed_bytes").alias("listed_bytes"))
    mismatched = listed.join(digests, "file", "full_outer").where(
        F.col("listed").isNull() | F.col("sha256").isNull() | (F.col("listed") != F.col("sha256"))
        | (F.col("listed_bytes") != F.col("compressed_bytes"))
    ).agg(F.count(F.lit(1)).alias("bad_files"))
    src = doc.select("rowCount", F.explode(F.map_entries(F.from_json(F.to_json("sourceRows"), "map<string,bigint>"))).alias("e"))
    sums = src.groupBy("rowCount").agg(F.sum("e.value").alias("total"), F.count_if(F.col("e.value") <= 0).alias("empty"))
    row = doc.select("rowCount").crossJoin(lines).crossJoin(mismatched).crossJoin(sums.drop("rowCount"))
    checks = F.array(
        F.struct(F.lit("enough_rows").alias("check"), (F.col("rowCount") >= min_rows).alias("passed"),
                 F.format_string("%d rows, at least %d", F.col("rowCount"), F.lit(min_rows)).alias("detail")),
        F.struct(F.lit("source_counts_add_up").alias("check"), (F.col("total") == F.col("rowCount")).alias("passed"),
                 F.format_string("%d by source, %d in total", F.col("total"), F.col("rowCount")).alias("detail")),
        F.struct(F.lit("no_empty_source").alias("check"), (F.col("empty") == 0).alias("passed"),
                 F.format_string("%d empty sources", F.col("empty")).alias("detail")),
        F.struct(F.lit("digests_match").alias("check"), (F.col("bad_files") == 0).alias("passed"),
                 F.format_string("%d files differ", F.col("bad_files")).alias("detail")),
        F.struct(F.lit("line_count_matches").alias("check"), (F.col("lines") == F.col("rowCount")).alias("passed"),
                 F.format_string("%d lines, %d rows", F.col("lines"), F.col("rowCount")).alias("detail")),
    )
    return row.select(F.explode(checks).alias("c")).select("c.*")
