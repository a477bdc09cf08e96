"""Collocations: phrases whose words occur together far more often than by chance.

Phrases are counted by stripes. Each prefix keys an associative counter of the words that follow
it; every task combines the stripes of its texts, and a shuffle brings the stripes of one prefix
together, where they are merged elementwise. Longer phrases grow from shorter ones: only where
both shorter parts are frequent is a stripe entry worth sending.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanlake.llm.common import small_batches, written
from urbanlake.llm.words import hashed_words, mixed, run_hashes

#: Bytes that end a piece of text; blanks and tabs only end a word.
PIECE_END = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
IN_WORD = ~PIECE_END & np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8), invert=True)
NO_LANGUAGE = "und"

#: A prefix with at least this share of all words is split by the word that follows. There are
#: at most 1 / HOT_SHARE such prefixes, whatever the size of the corpus.
HOT_SHARE = 1 / 1000
HOT_PARTS = 256
#: Size of the table that marks frequent phrases by hash. False marks cost time, not correctness.
FLAGS = 1 << 25


class _Words:
    """The words of some texts: a 64-bit id for each language and word, and the piece each is in."""

    def __init__(self, texts: list[bytes], langs: list[str], seed: int):
        self.langs = langs
        self.raw = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
        hashes, self.begins, self.ends = hashed_words(self.raw, IN_WORD)
        self.text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), self.begins, side="right")
        salts = {lang: int.from_bytes(hashlib.blake2b(f"{seed} {lang}".encode(), digest_size=8).digest()) for lang in set(langs)}
        self.ids = mixed(hashes + np.array([salts[lang] for lang in langs], np.uint64)[self.text])
        self.pieces = np.cumsum(PIECE_END[self.raw], dtype=np.int32)[self.begins]

    def spelled(self, at: np.ndarray) -> pa.Array:
        """The words at the given places as text."""
        sizes = self.ends[at] - self.begins[at]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        letters = self.raw[np.arange(offsets[-1]) + np.repeat(self.begins[at] - offsets[:-1], sizes)]
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))


def _words_of(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[_Words]:
    for batch in small_batches(batches):
        langs, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()
        yield _Words([t or b"" for t in texts], [NO_LANGUAGE if x is None else x for x in langs], seed)


def _word_counts(docs: DataFrame) -> tuple[DataFrame, int]:
    """``id``, ``lang``, ``word`` and ``a`` (occurrences) of every word, and the seed of the ids.

    Should two words share an id, all ids are made anew from the next seed.
    """
    for seed in count():

        def run(batches: Iterator[pa.RecordBatch], seed: int = seed) -> Iterator[pa.RecordBatch]:
            for words in _words_of(batches, seed):
                ids, first, times = np.unique(words.ids, return_index=True, return_counts=True)
                langs = pa.array(words.langs, pa.string()).take(pa.array(words.text[first]))
                yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), langs, words.spelled(first), pa.array(times)], ["id", "lang", "word", "n"])

        counted = docs.mapInArrow(run, "id long, lang string, word string, n long").groupBy("id", "lang", "word").agg(F.sum("n").alias("a"))
        table = written(docs.sparkSession, counted, "words")
        if table.groupBy("id").count().where("count > 1").isEmpty():
            return table, seed


def _differs(rows: np.ndarray) -> np.ndarray:
    """Whether each row but the first differs from the row before it."""
    return np.logical_or.reduce([column[1:] != column[:-1] for column in rows.T])


def _combined(phrases: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct row of ``phrases`` once with the sum of its ``times``, sorted by a hash of the prefix."""
    if not len(phrases):
        return phrases, times
    length = phrases.shape[1]
    low = np.uint64(0xFFFFFFFF)
    key = (run_hashes(phrases.ravel(), length - 1)[::length] & ~low) | (run_hashes(phrases.ravel(), length)[::length] & low)
    order = np.argsort(key)
    key, sorted_phrases = key[order], phrases[order]
    differs = _differs(sorted_phrases)
    if (differs & (key[1:] == key[:-1])).any():  # two phrases share a key, so equal ones may lie apart
        order = np.lexsort(phrases.T[::-1])
        sorted_phrases = phrases[order]
        differs = _differs(sorted_phrases)
    new = np.flatnonzero(np.concatenate([[True], differs]))
    return sorted_phrases[new], np.add.reduceat(times[order], new)


def _packed(ids: np.ndarray) -> pa.Array:
    """Rows of ids as binary values, eight bytes for each id."""
    offsets = np.arange(len(ids) + 1, dtype=np.int32) * 8 * ids.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype(">u8", order="C"))])


def _unpacked(column: pa.Array, words: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), ">u8").astype(np.uint64).reshape(-1, words)


def _stripes(phrases: np.ndarray, times: np.ndarray, hot: np.ndarray) -> pa.RecordBatch:
    """Combined phrases as stripes: a row for each prefix with the words that follow it."""
    prefixes, last = phrases[:, :-1], phrases[:, -1]
    marks = run_hashes(prefixes.ravel(), prefixes.shape[1])[:: prefixes.shape[1]]
    part = np.where(np.isin(marks, hot), last % np.uint64(HOT_PARTS), np.uint64(0)).astype(np.int32)
    stripe = np.cumsum(np.concatenate([[0], _differs(prefixes)])) * HOT_PARTS + part
    order = np.argsort(stripe, kind="stable")
    new = np.flatnonzero(np.diff(stripe[order], prepend=-1))
    prefixes, part = prefixes[order], part[order]
    borders = pa.array(np.append(new, len(part)).astype(np.int32))
    follow = pa.ListArray.from_arrays(borders, pa.array(last[order].view(np.int64)))
    return pa.RecordBatch.from_arrays([_packed(prefixes[new]), pa.array(part[new]), follow, pa.ListArray.from_arrays(borders, pa.array(times[order]))], ["prefix", "part", "words", "times"])


def _texts_to_stripes(length: int, seed: int, flags: Broadcast, hot: np.ndarray, at_once: int = 750_000) -> Callable:
    """Stripes of the phrases of ``length`` words whose two shorter parts may be frequent.

    A task combines ``at_once`` phrases or little more at a time, which takes about 200 bytes for each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = np.frombuffer(flags.value, np.uint8)
        waiting, size = [], 0
        for words in _words_of(batches, seed):
            marks = run_hashes(words.ids, length - 1) % np.uint64(FLAGS)
            common = (frequent[marks >> np.uint64(3)] >> (marks & np.uint64(7)).astype(np.uint8)) & 1 == 1
            at = np.flatnonzero(common[:-1] & common[1:] & (words.pieces[: len(common) - 1] == words.pieces[length - 1 :])) if len(common) else np.zeros(0, int)
            waiting.append(words.ids[at[:, None] + np.arange(length)])
            size += len(at)
            if size >= at_once:
                yield _stripes(*_combined(np.concatenate(waiting), np.ones(size, np.int64)), hot)
                waiting, size = [], 0
        if size:
            yield _stripes(*_combined(np.concatenate(waiting), np.ones(size, np.int64)), hot)

    return run


def _merged_stripes(length: int, min_count: int) -> Callable:
    """Merge sorted stripes elementwise and give the phrases that reach ``min_count``."""

    def frequent(phrases: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        often = times >= min_count
        marks = run_hashes(phrases[often].ravel(), length)[::length]
        return pa.RecordBatch.from_arrays([_packed(phrases[often]), pa.array(times[often]), pa.array(marks.view(np.int64))], ["phrase", "a", "mark"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, times = np.zeros((0, length), np.uint64), np.zeros(0, np.int64)
        for batch in small_batches(batches):
            prefixes, follow = _unpacked(batch.column(0), length - 1), batch.column(2)
            rows = np.repeat(prefixes, np.diff(follow.offsets.to_numpy()), axis=0)
            more = np.column_stack([rows, follow.flatten().to_numpy().view(np.uint64)])
            phrases, times = _combined(np.concatenate([phrases, more]), np.concatenate([times, batch.column(3).flatten().to_numpy()]))
            open_stripe = np.logical_and.reduce([c == v for c, v in zip(phrases.T, prefixes[-1])])  # the next batch may go on with it
            yield frequent(phrases[~open_stripe], times[~open_stripe])
            phrases, times = phrases[open_stripe], times[open_stripe]
        yield frequent(phrases, times)

    return run


def _flags_of(frequent: DataFrame) -> bytes:
    """A bit table of fixed size that holds the marks of all ``frequent`` phrases."""
    place = F.pmod("mark", F.lit(FLAGS))
    rows = frequent.select(place.alias("place")).groupBy(F.expr("place div 32768").alias("block")).agg(F.bitmap_construct_agg(F.col("place") % 32768).alias("bits"))
    table = bytearray(FLAGS // 8)
    for block, bits in rows.collect():
        table[block * 4096 : (block + 1) * 4096] = bits
    return bytes(table)


def _part(phrase: str, first: int | str, words: int | str) -> str:
    """SQL of the phrase that starts at word ``first`` (from 0) of ``phrase`` and has ``words`` words."""
    return f"substring({phrase}, cast(8 * ({first}) + 1 as int), cast(8 * ({words}) as int))"


def frequent_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10) -> tuple[DataFrame, DataFrame]:
    """All words, and all phrases of up to ``max_words`` words that occur ``min_count`` times.

    The first table has ``id``, ``lang``, ``word`` and ``a``; the second ``phrase`` (the ids of its
    words, eight bytes each), ``size`` in words and ``a``, for single words too.
    """
    spark, docs = docs.sparkSession, docs.select("lang", "text")
    words, seed = _word_counts(docs)
    n = words.agg(F.sum("a")).first()[0] or 0
    found = [words.where(F.col("a") >= min_count).select(F.unhex(F.lpad(F.hex("id"), 16, "0")).alias("phrase"), "a", F.col("id").alias("mark"))]
    for length in range(2, max_words + 1):
        flags = spark.sparkContext.broadcast(_flags_of(found[-1]))
        hot = np.array([r.mark for r in found[-1].where(F.col("a") >= HOT_SHARE * n).select("mark").collect()], np.int64).view(np.uint64)
        stripes = docs.mapInArrow(_texts_to_stripes(length, seed, flags, hot), "prefix binary, part int, words array<long>, times array<long>")
        together = stripes.repartition("prefix", "part").sortWithinPartitions("prefix", "part")
        found.append(written(spark, together.mapInArrow(_merged_stripes(length, min_count), "phrase binary, a long, mark long"), "phrases"))
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    return words, phrases.select("phrase", F.expr("cast(length(phrase) / 8 as int)").alias("size"), "a")


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, subsumed_pct: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than by chance.

    Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line ends, and into words at
    blanks and tabs. Everything is counted for each ``lang``; null is ``und``. A phrase of 2 to
    ``max_words`` words that occurs ``a`` >= ``min_count`` times is cut in two where its score,
    floor(1000000 * a * a / (l * r)), is lowest (ties: the first such place); ``l`` and ``r`` are the
    occurrences of the two parts. A phrase inside a longer one that has at least ``subsumed_pct``
    per cent of its occurrences is dropped.

    Returns ``lang``, ``rank`` (from 1, by score, ``a`` and phrase), ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (words of the language) and ``score``. Null and empty texts hold no words; repeated rows
    count each; an empty table gives no rows.
    """
    words, frequent = frequent_phrases(docs, max_words, min_count)
    parts = F.expr("explode(flatten(transform(sequence(2, size - 1), w -> transform(sequence(0, size - w), i -> " + _part("phrase", "i", "w") + "))))")
    longer = frequent.where("size > 2").select(parts.alias("phrase"), "a").groupBy("phrase").agg(F.max("a").alias("longest"))
    alone = frequent.where("size > 1").join(longer, "phrase", "left").where(F.coalesce(100 * F.col("longest") < subsumed_pct * F.col("a"), F.lit(True)))

    cuts = alone.select("phrase", "a", F.expr("explode(sequence(1, size - 1))").alias("k"), "size")
    cuts = cuts.select("phrase", "a", "k", F.expr(_part("phrase", 0, "k")).alias("left"), F.expr(_part("phrase", "k", "size - k")).alias("right"))
    left, right = (frequent.select(F.col("phrase").alias(side), F.col("a").alias(side[0])) for side in ("left", "right"))
    score = F.expr("(1000000 * cast(a as decimal(15,0)) * cast(a as decimal(15,0))) div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    scored = cuts.join(left, "left").join(right, "right").withColumn("score", score)
    best = scored.groupBy("phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("phrase", "a", "cut.*")

    spelled = words.where(F.col("a") >= min_count).select(F.unhex(F.lpad(F.hex("id"), 16, "0")).alias("key"), "lang", "word")
    ranked = best.withColumn("key", F.expr(_part("phrase", 0, 1))).join(spelled.drop("word"), "key")
    order = [F.desc("score"), F.desc("a")]
    # Ties are kept here, so that only phrases that can be among the first are spelled out.
    ranked = ranked.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    for i in range(max_words):
        ranked = ranked.withColumn("key", F.expr(_part("phrase", i, 1))).join(spelled.select("key", F.col("word").alias(f"word{i}")), "key", "left")
    ranked = ranked.withColumn("phrase", F.concat_ws(" ", *(f"word{i}" for i in range(max_words))))
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
