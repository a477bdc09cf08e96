"""The corpus operators with production settings, as functions of (spark, tables_root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.llm import jaccard, kernels, packing, phrases, quality, sharding, suffixes, tiling, token_counts, urls, warc
from urbanlake.llm.common import read_corpus, written
from urbanlake.session import run_folder


def tokenizer(name: str) -> str:
    """File ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 512."""
    return token_counts.count_tokens(read_corpus(spark, root, "documents"), tokenizer("byte_bpe_50k.json"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return sharding.shard_documents(read_corpus(spark, root, "documents"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages' addresses are allowed."""
    return urls.judge_urls(read_corpus(spark, root, "pages"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return tiling.contaminated(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces in sequences of 2048."""
    return packing.pack_documents(read_corpus(spark, root, "documents"), tokenizer("word_bpe_49k.json"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, then read every record back."""
    path = run_folder(spark, "page_archives")
    warc.write_archives(read_corpus(spark, root, "pages"), path)
    return warc.read_archives(spark, path).drop("payload", "url")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    docs = read_corpus(spark, root, "documents")
    return quality.judge_quality(docs, quality.fit_quality(docs, read_corpus(spark, root, "labels")))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return jaccard.near_duplicates(read_corpus(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses when strings of 400 bytes that occur twice are cut, and its
    repeated passages of over 50 words."""
    return suffixes.repeats_and_passages(read_corpus(spark, root, "documents"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is good. A quarter of the labels is held out for tests."""
    stats = written(spark, kernels.with_statistics(read_corpus(spark, root, "documents")), "statistics")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = kernels.fit_scores(stats, read_corpus(spark, root, "labels").where(~held_out))
    return kernels.score_documents(stats, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def corpus_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest 2000 phrases of each language."""
    return phrases.collocations(read_corpus(spark, root, "documents"))
