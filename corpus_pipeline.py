"""From raw documents to packed training sequences, one written table for each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.llm import jaccard, packing, quality, suffixes, tiling
from urbanlake.llm.common import read_corpus, written
from urbanlake.llm.queries import tokenizer


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the base rules and the model fitted on the labels."""
    return quality.keep_good(docs, quality.fit_quality(docs, read_corpus(spark, root, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return jaccard.keep_one_of_each(docs).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents without the passages of over 50 words that occur twice; ``n_chars`` follows the text."""
    cut = suffixes.without_passages(docs, min_words=51)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return tiling.drop_contaminated(docs, read_corpus(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces of all documents and their places in sequences of 2048."""
    return packing.pack_documents(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; each starts from its predecessor's files."""
    docs = read_corpus(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, root), f"corpus/{name.replace(' ', '_')}")
    return docs
