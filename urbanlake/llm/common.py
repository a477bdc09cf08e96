"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from urbanlake.session import remove_own, run_folder


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` stored as Parquet under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


#: Removes a query's shuffle files when it ends, not when the JVM happens to collect its plan.
_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _written_to(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    before = spark.conf.get(_CLEAN_SHUFFLES, "false")
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared work folder and read back.

    Later steps start from the files, so a lost executor costs no earlier work.
    """
    return _written_to(spark, df, run_folder(spark, name))


class Scratch:
    """Written tables that are removed together, once all that is made from them is written too."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.path = spark, run_folder(spark, name)

    def written(self, df: DataFrame, name: str) -> DataFrame:
        return _written_to(self.spark, df, f"{self.path}/{name}")

    def remove(self) -> None:
        remove_own(self.spark, self.path)


def small_batches(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` bytes, so that few texts are Python objects at once."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
        for begin in range(0, batch.num_rows, rows):
            yield batch.slice(begin, rows)


def map_columns(df: DataFrame, schema: str, start: Callable[[], Callable[..., Iterator[dict] | dict]]) -> DataFrame:
    """Run a column function over Arrow batches of ``df``.

    ``start`` runs once per task and returns a function that takes the batch's columns as
    Python lists and returns (or yields) dictionaries of output columns in ``schema`` order.
    """
    fields = df.sparkSession.createDataFrame([], schema).schema
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in small_batches(batches):
            out = work(*(c.to_pylist() for c in batch.columns))
            for part in [out] if isinstance(out, dict) else out:
                yield pa.RecordBatch.from_arrays([pa.array(part[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, fields)


def in_portions(texts: list[str | None], chars: int = 500_000) -> Iterator[tuple[int, int]]:
    """Index ranges of ``texts`` that hold about ``chars`` characters each, whole texts only."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= chars:
            yield begin, i + 1
            begin, size = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)


def numbered(df: DataFrame, keys: list[str], order: list[str], name: str, block_rows: int = 20_000) -> DataFrame:
    """``df`` with a gapless number from 0 within each value of ``keys`` in column ``name``.

    Rows are dealt into hash blocks; a block's first number is the count of the key's rows in
    earlier blocks. So no task has to hold all rows of one key, however frequent it is. ``df``
    must give the same rows each time it is read. Equal rows are interchangeable.
    """
    blocks = max(1, -(-df.count() // block_rows))
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_n")).select(*keys, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy(*keys, "_block").orderBy(*order)
    return dealt.join(firsts, [*keys, "_block"]).withColumn(name, F.col("_first") + F.row_number().over(within) - 1).drop("_block", "_first")


def texts_of(docs: DataFrame, ids: DataFrame, flags: int = 1 << 20) -> DataFrame:
    """``doc_id`` and ``text`` of the documents in ``ids``, and of few others.

    A table of at most ``flags`` hash values is broadcast, however many ids there are, so that
    most texts nobody asked for are dropped before the join that follows.
    """
    flag = F.pmod(F.xxhash64("doc_id"), F.lit(flags)).cast("int")
    asked = ids.select(flag.alias("_flag")).distinct()
    return docs.select("doc_id", "text", flag.alias("_flag")).join(F.broadcast(asked), "_flag", "left_semi").select("doc_id", "text")
