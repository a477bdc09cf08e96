"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlake.llm.common import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it can reach, for every node in ``links`` (``a``, ``b``).

    Each round gives a node the least label among its neighbours, then that label's own label,
    so the distance covered doubles. Labels are written after each round.
    """
    spark = links.sparkSession
    both = written(spark, links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = written(spark, both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        least = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("least"))
        jump = labels.select(F.col("node").alias("least"), F.col("label").alias("far"))
        step = least.join(jump, "least").select("node", F.least("least", "far").alias("label"), (F.least("least", "far") < F.col("label")).alias("moved"))
        step = written(spark, step, "labels")
        labels = step.drop("moved")
        if step.where("moved").isEmpty():
            return labels
