"""Writers of the lakehouse tables and documents."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from urbanlake import schemas
from urbanlake.operators.lakehouse import SILVER_COLUMNS

SILVER_PARTITIONS = ["source", "year", "month"]
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def open_folders(spark: SparkSession, most: int = 100) -> Iterator[None]:
    """Writes that run in here keep the files of up to ``most`` folders open in each task, instead
    of sorting all its rows by folder first. Rows of further folders are still sorted."""
    before = spark.conf.get(_OPEN_FILES)
    spark.conf.set(_OPEN_FILES, most)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES, before)


def _counted_write(df: DataFrame, name: str):
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def silver_write(df: DataFrame, root: str, mode: str = "overwrite") -> int:
    """Write silver as Zstandard Parquet partitioned by source, year, month; replace it in
    full by default. Returns the rows written.

    Rows are rebalanced by the partition columns first: adaptive execution merges the parts of
    small partitions and splits large ones, so the number of files follows the data and not the
    number of tasks, and no task writes a whole skewed partition.
    """
    balanced = df.select(*SILVER_COLUMNS).hint("rebalance", *map(F.col, SILVER_PARTITIONS))
    out, obs = _counted_write(balanced, "silver_write")
    (
        out.write.mode(mode)
        .option("maxRecordsPerFile", 5_000_000)
        .partitionBy(*SILVER_PARTITIONS)
        .option("compression", "zstd")
        .parquet(root)
    )
    return int(obs.get.get("rows", 0))


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver as written: partition columns declared, so year/month predicates prune folders."""
    return spark.read.schema(schemas.SILVER).parquet(root).select(*SILVER_COLUMNS)


def table_write(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> int:
    """Write a result table as Parquet; returns the rows written."""
    out, obs = _counted_write(df, "table_write")
    w = out.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return int(obs.get.get("rows", 0))


def document_write(df: DataFrame, path: str) -> None:
    """Write a small document DataFrame (one row, or a few) as JSON text, nulls kept."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def complete_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders in ``root`` whose write ended."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root}/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().getName() for status in found or [])
