"""Removing repeated passages by prefix doubling over sampled suffixes.

A suffix array sorts all positions by the text that follows them. To find strings of L bytes that
occur twice, positions need ranks only up to L bytes, and those whose shorter prefix is unique
need none. Here a window picks positions by their content, so equal texts pick equal positions,
and each round ranks longer strings: with windows of 256, L - 255, L - 15 and L bytes. A rank is the string's hash, so
a round needs no ranks of other positions; Spark brings equal ranks together.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlake.llm.common import Scratch, in_portions, map_columns, small_batches, texts_of, written
from urbanlake.llm.words import ALPHANUMERIC, hashed_words, mixed

#: The content that decides which position a window picks.
_PICKED_BY = 32
#: Passages of many words are searched as strings of so many bytes; those with fewer bytes by their words.
_PASSAGE_BYTES = 160
#: The longest substring that hashes tell apart.
_LONGEST = 1_023
_PLACE = np.uint64((1 << 28) - 1)
_BYTES = mixed(np.arange(257, 513, dtype=np.uint64))
_BASE = 0xD1342543DE82EF95


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        out = np.full(size + 1, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


class Strings:
    """Hashes of any substrings of a buffer in constant time each.

    The polynomial is taken modulo 2^64, which tells strings apart up to 1,023 bytes.
    """

    def __init__(self, raw: bytes):
        self.size = len(raw)
        powers, self._inverse = _powers(1 << max(16, self.size.bit_length()))
        values = _BYTES[np.frombuffer(raw, np.uint8)] * powers[: self.size]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])

    def ranks(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[begins]) * self._inverse[begins])

    def all_ranks(self, length: int) -> np.ndarray:
        return mixed((self._sums[length:] - self._sums[:-length]) * self._inverse[: self.size + 1 - length])


def widths(length: int) -> tuple[int, int, int]:
    """How many successive positions a ranked string stands for, round by round.

    The first is the window, at most 256. All that it reads must lie within ``length`` bytes, else
    equal strings could pick different positions.
    """
    fitting = [w for w in (256, 128, 64, 32) if w + _PICKED_BY - 1 <= length <= _LONGEST + 1 - w]
    if not fitting:
        raise ValueError(f"length must be from {32 + _PICKED_BY - 1} to {_LONGEST + 1 - 32} bytes, not {length}")
    return fitting[0], 16, 1


def _node_ranks(strings: Strings, at: np.ndarray, width: int, length: int, begin: np.ndarray | int, end: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of what the strings at ``at`` to ``at + width - 1`` have in common, and of all they cover.

    Where a text's ``begin`` or ``end`` cuts the latter off, the missing lengths are part of it.
    """
    if width == 1:
        return strings.ranks(at, at + length // 2), strings.ranks(at + length // 2, at + length)
    first, last = np.maximum(at, begin), np.minimum(at + width - 1 + length, end)
    cut = ((first - at) * 65_536 + (at + width - 1 + length - last)).astype(np.uint64)
    return strings.ranks(at + width - 1, at + length), mixed(strings.ranks(first, last) + cut)


def picked_positions(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """The positions that windows pick in each text, ranked: ``text`` (its index), ``at`` (the first
    position it may stand for), ``lo`` and ``hi`` (those it stands for here), ``core`` and ``cover``."""
    width, raw = widths(length)[0], b"".join(texts)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    if len(raw) < length:
        none = np.zeros(0, np.int64)
        return {k: none for k in ("text", "at", "lo", "hi", "core", "cover")}
    strings = Strings(raw)
    keys = strings.all_ranks(_PICKED_BY)
    keys = (keys & ~_PLACE) | (_PLACE - np.arange(len(keys), dtype=np.uint64))
    span = 1
    while span < width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    steps = np.zeros(len(raw) + 1, np.int8)
    long = sizes >= length
    np.add.at(steps, begins[long], 1)
    np.add.at(steps, ends[long] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(steps[:-1], dtype=np.int8))
    picked = (_PLACE - (keys[starts] & _PLACE)).astype(np.int64)
    first = np.flatnonzero(np.diff(picked, prepend=-1))
    last = np.concatenate([first[1:], [len(picked)]])[: len(first)] - 1
    text = np.searchsorted(ends, starts[first], side="right")
    at = picked[first] - width + 1
    core, cover = _node_ranks(strings, at, width, length, begins[text], ends[text])
    return {"text": text, "at": at - begins[text], "lo": starts[first] - begins[text], "hi": starts[last] - begins[text], "core": core, "cover": cover}


def _first_ranks(docs: DataFrame, length: int) -> DataFrame:
    def start():
        def work(ids, texts):
            for a, b in in_portions(texts):
                found = picked_positions([(t or "").encode() for t in texts[a:b]], length)
                of = found.pop("text")
                yield {"doc_id": [ids[a + i] for i in of], **found, "core": found["core"].astype(np.int64), "cover": found["cover"].astype(np.int64)}

        return work

    return map_columns(docs.select("doc_id", "text"), "doc_id long, at int, lo int, hi int, core long, cover long", start)


def _next_ranks(docs: DataFrame, nodes: DataFrame, before: int, width: int, length: int) -> DataFrame:
    """Split each of ``nodes``, which stands for ``before`` positions, into parts of ``width`` and rank these."""
    asked = nodes.groupBy("doc_id").agg(F.collect_list("at").alias("at"), F.collect_list("lo").alias("lo"), F.collect_list("hi").alias("hi"))

    def start():
        def one(raw, at, lo, hi):
            parts = (np.array(at)[:, None] + np.arange(0, before, width)).ravel()
            low, high = np.repeat(lo, before // width), np.repeat(hi, before // width)
            inside = (parts + width > low) & (parts <= high)
            parts, order = np.unique(parts[inside], return_index=True)
            low, high = np.maximum(parts, low[inside][order]), np.minimum(parts + width - 1, high[inside][order])
            core, cover = _node_ranks(Strings(raw), parts, width, length, 0, len(raw))
            return parts, low, high, core.astype(np.int64), cover.astype(np.int64)

        def work(ids, texts, *asked):
            for row in zip(ids, texts, *asked):
                found = one(row[1].encode(), *row[2:])
                yield {"doc_id": [row[0]] * len(found[0]), **dict(zip(("at", "lo", "hi", "core", "cover"), found))}

        return work

    rows = texts_of(docs.where("text is not null"), asked).join(asked, "doc_id")
    return map_columns(rows, "doc_id long, at int, lo int, hi int, core long, cover long", start)


def repeated_spans(docs: DataFrame, length: int = 400, ids: DataFrame | None = None) -> DataFrame:
    """Byte ranges (``doc_id``, ``begin``, ``end``) that strings of ``length`` bytes occurring twice
    cover; they overlap, and ``end`` can lie beyond the text.

    A round's row stands for several successive positions. If all its positions cover occurs
    elsewhere, all are repeated. If what they have in common occurs nowhere else, none is. Otherwise
    they are split for the next round; of rows that cover equal text, one goes on for all.

    Most rows have nothing in common with others and are dropped by one count. A round's tables are
    removed when it ends; its spans and the rows to split stay.

    With ``ids``, only the documents in it are compared. Later rounds ask for none but these anyway.
    """
    spark, spans, nodes, before = docs.sparkSession, [], None, None
    compared = docs if ids is None else texts_of(docs, ids).join(ids, "doc_id", "left_semi")
    for width in widths(length):
        scratch = Scratch(spark, "suffix_ranks")
        ranked = _first_ranks(compared, length) if nodes is None else _next_ranks(docs, nodes, before, width, length)
        ranked = scratch.written(ranked, "ranked")
        cores = ranked.groupBy("core").agg(F.count(F.lit(1)).alias("n"), (F.min("cover") != F.max("cover")).alias("differ"))
        # From a written table, the join is free to split a rank that very many positions share.
        shared = scratch.written(ranked.join(scratch.written(cores.where("n > 1").drop("n"), "cores"), "core"), "shared")
        differing = shared.where("differ")
        kinds = written(spark, differing.groupBy("core", "cover").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "at", "lo", "hi")).alias("node")), "suffix_nodes")
        again = shared.where("not differ").unionByName(differing.join(kinds.where("n > 1").select("core", "cover"), ["core", "cover"]))
        spans.append(written(spark, again.select("doc_id", F.greatest("at", F.lit(0)).alias("begin"), (F.col("at") + (width - 1 + length)).alias("end")), "repeated_spans"))
        nodes, before = kinds.select("node.*"), width
        scratch.remove()
    return reduce(DataFrame.unionAll, spans)


def short_passages(docs: DataFrame, words: int, length: int) -> DataFrame:
    """Byte ranges (``doc_id``, ``begin``, ``end``) of runs of ``words`` words that occur twice and have under ``length`` bytes."""

    def start():
        def one(ids, texts):
            raw = [(t or "").encode() for t in texts]
            hashes, begins, ends = hashed_words(np.frombuffer(b" ".join(raw) + b" ", np.uint8), ALPHANUMERIC)
            borders = np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw])])
            text = np.searchsorted(borders, begins, side="right") - 1
            first = np.arange(max(0, len(hashes) - words + 1))
            last = first + words - 1
            first = first[(text[first] == text[last]) & (ends[last] - begins[first] < length)]
            rank = np.zeros(len(first), np.uint64)
            for i in range(words):
                rank = mixed(rank * np.uint64(3) + hashes[first + i])
            begin = borders[text[first]]
            return {"doc_id": [ids[t] for t in text[first]], "begin": begins[first] - begin, "end": ends[first + words - 1] - begin, "rank": rank.astype(np.int64)}

        def work(ids, texts):
            for a, b in in_portions(texts):
                yield one(ids[a:b], texts[a:b])

        return work

    found = written(docs.sparkSession, map_columns(docs.select("doc_id", "text"), "doc_id long, begin int, end int, rank long", start), "short_passages")
    repeated = written(docs.sparkSession, found.groupBy("rank").count().where("count > 1").select("rank"), "repeated_ranks")
    return found.join(repeated, "rank").select("doc_id", "begin", "end")


def _spans_by_document(docs: DataFrame, length: int, min_words: int = 0, ids: DataFrame | None = None) -> DataFrame:
    """The repeated spans of each document as lists: ``_doc``, ``_begins``, ``_ends``."""
    named = docs.where("doc_id is not null")
    found = repeated_spans(named, length, ids)
    if min_words:
        found = found.unionByName(short_passages(named, min_words, length))
    return found.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list("begin").alias("_begins"), F.collect_list("end").alias("_ends"))


def _with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    return docs.join(spans, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")


def _covered(size: int, begins: list[int], ends: list[int]) -> np.ndarray:
    """Which of ``size`` bytes the spans cover."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, np.array(begins, np.int64), 1)
    np.add.at(steps, np.minimum(np.array(ends, np.int64), size), -1)
    return np.cumsum(steps[:-1]) > 0


def _runs(covered: np.ndarray) -> np.ndarray:
    """Begin and end of every run of covered bytes."""
    return np.flatnonzero(np.diff(covered, prepend=False, append=False)).reshape(-1, 2)


def repeated_runs(raw: bytes, begins: list[int] | None, ends: list[int] | None, min_words: int = 0) -> np.ndarray:
    """Begin and end of the separate runs that the spans cover in ``raw``.

    With ``min_words``, only runs of 400 bytes or so many words.
    """
    runs = _runs(_covered(len(raw), begins or [], ends or []))
    if not min_words:
        return runs
    words = lambda run: len(re.findall(r"\w+", raw[slice(*run)].decode(errors="ignore")))
    return runs[[run[1] - run[0] >= 400 or words(run) >= min_words for run in runs]] if len(runs) else runs


def without_runs(raw: bytes, runs: np.ndarray) -> bytes:
    borders = [0, *runs.ravel().tolist(), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(borders[::2], borders[1::2]))


def removed_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """What every document loses and keeps: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``.

    Every byte is removed that lies in a string of ``length`` UTF-8 bytes which also starts
    anywhere else, in another row or the same text. Strings do not cross texts. Null texts are
    empty and shorter ones stay whole; repeated rows repeat each other. Rows without ``doc_id``
    are left out of the comparison and stay whole.
    """
    return _removals(_with_spans(docs.select("doc_id", "text"), _spans_by_document(docs, length)))


def _removals(rows: DataFrame, min_words: int = 0) -> DataFrame:
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"

    def start():
        def one(text, begins, ends, *passages):
            raw = (text or "").encode()
            runs = repeated_runs(raw, begins, ends)
            kept = without_runs(raw, runs)
            found = [repeated_runs(raw, *passages, min_words)] if passages else []
            return len(raw), len(raw) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(), *(n for f in found for n in (len(f), int(np.diff(f).sum())))

        def work(ids, *columns):
            return {"doc_id": ids, **dict(zip(("n_bytes", "n_removed", "n_spans", "kept_sha256", "n_passages", "passage_bytes"), zip(*map(one, *columns))))}

        return work

    return map_columns(rows, schema + ", n_passages long, passage_bytes long" * bool(min_words), start)


def repeats_and_passages(docs: DataFrame, length: int = 400, min_words: int = 51) -> DataFrame:
    """The columns of ``removed_repeats``, and the repeated passages that ``without_repeats`` cuts
    with ``min_words``: their number ``n_passages`` and size ``passage_bytes``.

    These have fewer bytes than ``length`` as a rule and are searched first. A string of ``length``
    bytes can only occur twice where they leave so long a run, so only such documents are searched
    for it.
    """
    if length < _PASSAGE_BYTES:
        raise ValueError(f"length must be {_PASSAGE_BYTES} bytes or more, not {length}")

    def start():
        def work(ids, begins, ends):
            runs = (np.diff(_runs(_covered(max(e), b, e))) for b, e in zip(begins, ends))
            return {"doc_id": ids, "longest": [int(r.max()) for r in runs]}

        return work

    passages = written(docs.sparkSession, _spans_by_document(docs, _PASSAGE_BYTES, min_words), "passages")
    long = map_columns(passages, "doc_id long, longest long", start).where(F.col("longest") >= length).select("doc_id")
    searched = written(docs.sparkSession, long, "long_passages")
    rows = _with_spans(docs.select("doc_id", "text"), _spans_by_document(docs, length, ids=searched))
    return _removals(_with_spans(rows, passages.withColumnsRenamed({"_begins": "_passage_begins", "_ends": "_passage_ends"})), min_words)


def without_repeats(docs: DataFrame, length: int = 400, min_words: int = 0) -> DataFrame:
    """``docs`` with the repeated strings cut from ``text`` (see ``removed_repeats``); a character
    that a cut runs through goes with it.

    With ``min_words``, a run of repeated strings goes only if it has so many words or, as in
    scripts without spaces, 400 bytes. Runs of so many words are also found if they have fewer
    bytes than ``length``.
    """
    rows = _with_spans(docs, _spans_by_document(docs, length, min_words))
    names, at = docs.columns, docs.columns.index("text")

    def cut(text, begins, ends):
        if not text or not begins:
            return text
        raw = text.encode()
        return without_runs(raw, repeated_runs(raw, begins, ends, min_words)).decode(errors="ignore")

    def run(batches):
        for batch in small_batches(batches):
            *columns, begins, ends = batch.columns
            columns[at] = pa.array(map(cut, columns[at].to_pylist(), begins.to_pylist(), ends.to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return rows.mapInArrow(run, docs.schema)


def without_passages(docs: DataFrame, min_words: int = 51) -> DataFrame:
    """``docs`` without the passages of ``min_words`` words or more that occur twice."""
    return without_repeats(docs, _PASSAGE_BYTES, min_words)
