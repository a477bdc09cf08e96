"""Bronze: raw observation records as landed, in gzip JSON Lines under
``source=S/year=YYYY/month=MM/`` folders, optionally one level deeper by ``stream_id=N``.

Year and month name the request window, not the record. The record's own ``source`` field
is unreliable (sometimes absent), so the source always comes from the folder path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from urbanlake import schemas

RAW_COLUMNS = [f.name for f in schemas.RAW_RECORD.fields]
BRONZE_COLUMNS = [f.name for f in schemas.BRONZE.fields]


def path_source(path: Column) -> Column:
    return F.nullif(F.regexp_extract(path, r"source=([^/]+)", 1), F.lit(""))


def path_year(path: Column) -> Column:
    return F.regexp_extract(path, r"year=(\d+)", 1).try_cast("int")


def path_month(path: Column) -> Column:
    return F.regexp_extract(path, r"month=(\d+)", 1).try_cast("int")


def from_landed(landed: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Landed records with their file path -> bronze rows (source and window from the path)."""
    path = F.col(path_col)
    return landed.select(
        "observation_id",
        path_source(path).alias("source"),
        "datastream_id",
        "result",
        "phenomenon_time",
        "result_time",
        "parameters",
        "ingested_at",
        path_year(path).alias("window_year"),
        path_month(path).alias("window_month"),
    )


def read_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file under ``root``, both layouts, as records with their file path.

    Partition discovery cannot read a root where some folders hold a ``stream_id=`` level and
    others do not, so files are listed recursively and the path is parsed instead.
    """
    return (
        spark.read.schema(schemas.RAW_RECORD)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json*")
        .json(root)
        .select(*RAW_COLUMNS, F.col("_metadata.file_path").alias("file_path"))
    )


def bronze_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read all bronze files under ``root`` as bronze rows."""
    return from_landed(read_landed_files(spark, root))


def bronze_write(df: DataFrame, root: str, by_stream: bool = False, max_records_per_file: int = 1_000_000, mode: str = "append") -> int:
    """Append bronze rows (with ``window_year``/``window_month``) as gzip JSON Lines.

    Folders are ``source=/year=YYYY/month=MM[/stream_id=N]``. Gzip is not splittable, so files
    are capped by record count to keep later scans parallel. Returns the rows written.
    """
    out = df.select(
        *[c for c in RAW_COLUMNS if c != "source"],
        F.col("source"),
        F.lpad(F.col("window_year").cast("string"), 4, "0").alias("year"),
        F.lpad(F.col("window_month").cast("string"), 2, "0").alias("month"),
        *([F.col("datastream_id").alias("stream_id")] if by_stream else []),
    )
    parts = ["source", "year", "month"] + (["stream_id"] if by_stream else [])
    obs = Observation("bronze_write")
    (
        out.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode(mode)
        .partitionBy(*parts)
        .option("compression", "gzip")
        .option("ignoreNullFields", "false")
        .option("maxRecordsPerFile", max_records_per_file)
        .json(root)
    )
    return int(obs.get.get("rows", 0))
