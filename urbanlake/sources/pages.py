"""Recorded responses of the sensor API: which pages belong to a channel window, and their records.

Only the first page of a window names it; every page links to the next. Chains are not walked
page by page: each round joins the pages reached so far with links twice as long as before, so a
chain of 1,000 pages takes ten rounds, and all windows advance together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanlake.session import run_folder

WINDOW = ["source", "datastream_id", "window_start", "window_end"]


def _object(text: str) -> Column:
    """JSON text as a variant; null unless it is a whole JSON object."""
    parsed = F.try_parse_json(text)
    return F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed)


def _records(body: Column) -> Column:
    return F.try_variant_get(body, "$.value", "array<variant>")


def page_links(pages: DataFrame) -> DataFrame:
    """``page_url``, ``next_url``, ``readable`` (the body is whole) and ``row_count`` of every recorded page."""
    body = pages.select("page_url", _object("body").alias("body"))
    return body.select(
        "page_url",
        F.try_variant_get("body", "$['@iot.nextLink']", "string").alias("next_url"),
        F.col("body").isNotNull().alias("readable"),
        F.coalesce(F.size(_records(F.col("body"))), F.lit(0)).cast("bigint").alias("row_count"),
    )


def _written(df: DataFrame, name: str) -> DataFrame:
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def follow_pages(pages: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Every page of every window in reading order, and whether the window was read to its end.

    Returns ``source``, ``datastream_id``, ``window_start``, ``window_end``, ``place`` (from 1),
    ``page_url``, ``row_count``, ``truncated`` and ``stopped_by``. The last two are the same for
    all pages of a window: it ends too early by a ``missing page``, a ``cut body``, a ``loop`` back
    to one of its pages, or the ``page cap`` ``max_pages``. A missing page has a row of its own.
    Pages that no window leads to are left out.
    """
    starts = pages.where(F.col("source").isNotNull()).select("page_url", *WINDOW)
    links = _written(page_links(pages), "page_links")
    reached = _written(starts.select(F.col("page_url").alias("start"), "page_url", F.lit(1).cast("bigint").alias("place")), "pages_reached")
    jumps = links.where("next_url is not null").select("page_url", "next_url")
    step = 1
    while not jumps.isEmpty() and (max_pages is None or step < max_pages):
        further = reached.join(jumps, "page_url").select("start", F.col("next_url").alias("page_url"), (F.col("place") + step).alias("place"))
        # A page that is reached again lies on a loop; its first place counts.
        found = _written(reached.union(further).groupBy("start", "page_url").agg(F.min("place").alias("place")), "pages_reached")
        if found.count() == reached.count():
            break
        after = jumps.select(F.col("page_url").alias("next_url"), F.col("next_url").alias("far_url"))
        jumps = _written(jumps.join(after, "next_url").select("page_url", F.col("far_url").alias("next_url")), "page_links")
        reached, step = found, 2 * step

    read = reached.join(links, "page_url", "left")
    if max_pages is not None:
        read = read.where(F.col("place") <= max_pages)
    # The last page tells how the window ended: a link on it can only lead back, or beyond the cap.
    last = read.groupBy("start").agg(F.max_by(F.struct("place", "readable", "next_url"), "place").alias("last")).select("start", "last.*")
    stopped_by = (
        F.when(F.col("readable").isNull(), "missing page")
        .when(~F.col("readable"), "cut body")
        .when(F.col("next_url").isNotNull(), F.when(F.col("place") == F.lit(max_pages), "page cap").otherwise("loop"))
    )
    windows = starts.withColumnRenamed("page_url", "start").join(last.select("start", stopped_by.alias("stopped_by")), "start")
    return read.join(windows, "start").select(
        *WINDOW, "place", "page_url", F.coalesce("row_count", F.lit(0)).alias("row_count"), F.col("stopped_by").isNotNull().alias("truncated"), "stopped_by"
    )


def page_records(pages: DataFrame, ingested_at: str) -> DataFrame:
    """One bronze row for each record on ``pages`` (``WINDOW`` columns and ``body``).

    Fields that are absent or null in the response are null; results and parameters stay JSON text.
    """
    record = F.col("record")

    def text(name: str) -> Column:
        return F.nullif(F.to_json(F.try_variant_get(record, f"$.{name}", "variant")), F.lit("null"))

    return (
        pages.select(*WINDOW, F.explode(_records(_object("body"))).alias("record"))
        .where(F.schema_of_variant(record).startswith("OBJECT"))
        .select(
            F.try_variant_get(record, "$['@iot.id']", "bigint").alias("observation_id"),
            "source",
            "datastream_id",
            text("result").alias("result"),
            F.try_variant_get(record, "$.phenomenonTime", "string").alias("phenomenon_time"),
            F.try_variant_get(record, "$.resultTime", "string").alias("result_time"),
            text("parameters").alias("parameters"),
            F.lit(ingested_at).alias("ingested_at"),
            F.year("window_start").alias("window_year"),
            F.month("window_start").alias("window_month"),
        )
    )
