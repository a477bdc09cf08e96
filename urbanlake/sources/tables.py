"""Readers of the lakehouse tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanlake import schemas


#: Most bytes in one task, of table files or of shuffled rows. Landed records unpack to many times
#: their size, and aggregations by key sort or hash all that a task reads.
TASK_BYTES = 32 << 20
#: Bytes of table files for each shuffle partition. Landed records take two to three times the size
#: of their files in a shuffle.
SHUFFLE_SHARE = 8 << 20


def bound_tasks(spark: SparkSession, path: str) -> None:
    """Keep the tasks of queries over the table at ``path`` from growing with it.

    Lowers the session's sizes of a task's input to ``TASK_BYTES`` and raises the number of shuffle
    partitions that adaptive execution starts from; stricter settings stay.
    """
    jvm = spark.sparkContext._jvm
    for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        if jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(name)) > TASK_BYTES:
            spark.conf.set(name, TASK_BYTES)
    table = jvm.org.apache.hadoop.fs.Path(path)
    fs = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    partitions = fs.getContentSummary(table).getLength() // SHUFFLE_SHARE if fs.exists(table) else 0
    if partitions > spark._jsparkSession.sessionState().conf().numShufflePartitions():
        spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", partitions)


def use_utc(spark: SparkSession) -> SparkSession:
    """Hours, days and months are UTC everywhere; the session zone decides them."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root`` with its declared schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    use_utc(spark)
    bound_tasks(spark, path)
    schema = schemas.TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


class Tables:
    """Lazy access to the tables of one lakehouse root: ``Tables(spark, root).sources``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` under ``root`` as a file stream: new Parquet files become new batches.

    A table stored as one file is streamed from its folder with a name filter.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    use_utc(spark)
    bound_tasks(spark, path)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.isDirectory(hpath):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
