"""Benchmark decontamination by greedy string tiling."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlake.llm.common import in_portions, map_columns, small_batches
from urbanlake.llm.words import ALPHANUMERIC, run_hashes, word_hashes


#: So many pairs of a text's and an item's equal word runs are looked at together.
_PAIRS = 1 << 20


def _outside(runs: np.ndarray, along: int, begin: int, words: int, min_words: int) -> np.ndarray:
    """What is left of ``runs`` where they don't touch a tile of ``words`` words from ``begin``, in
    the text (``along`` 0) or the item (1)."""
    ahead = begin - runs[along]
    left = np.clip(ahead - min_words + 1, 0, runs[2])
    skip = np.clip(ahead + words, 0, runs[2])
    parts = np.hstack([[runs[0], runs[1], left], [runs[0] + skip, runs[1] + skip, runs[2] - skip]])
    return parts[:, parts[2] > 0]


def greedy_tiles(runs: np.ndarray, min_words: int) -> list[tuple[int, int, int]]:
    """Non-overlapping matches (text position, item position, words), longest first.

    Each column of ``runs`` is a text position, an item position and the number of successive
    positions from there on at which ``min_words`` words are equal. Each time the longest run is
    marked, and whatever touches it in text or item is cut off the others.
    """
    tiles = []
    while runs.shape[1]:
        runs = runs[:, np.lexsort((runs[0], runs[0] - runs[1]))]
        i, j, n = (int(x) for x in runs[:, runs[2].argmax()])
        tiles.append((i, j, n + min_words - 1))
        for along, begin in enumerate((i, j)):
            runs = _outside(runs, along, begin, n + min_words - 1, min_words)
    return tiles


def _neighbours(runs: np.ndarray, at: np.ndarray, first: np.ndarray, last: np.ndarray, none: int) -> tuple[np.ndarray, np.ndarray]:
    """The run before and after each of those at ``at``; ``none`` beyond the ``first`` and ``last`` of its text."""
    before = np.where(at > first, runs[at - 1], np.uint64(none))
    return before, np.where(at < last, runs[np.minimum(at + 1, len(runs) - 1)], np.uint64(none))


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number from ``first`` to before ``last`` of each pair, and the pair's index."""
    counts = last - first
    pair = np.repeat(np.arange(len(first)), counts)
    return np.arange(len(pair)) + (first - np.cumsum(counts) + counts)[pair], pair


@dataclass(frozen=True)
class SeedIndex:
    """Every run of ``min_words`` words of a block of benchmark items, sorted by hash.

    ``before`` and ``after`` are the runs beside it in its item. ``short`` has the items of fewer
    words: for each number of words, their sorted hashes and indexes.
    """

    min_words: int
    ids: list[int]
    sizes: np.ndarray
    seeds: np.ndarray
    items: np.ndarray
    places: np.ndarray
    before: np.ndarray
    after: np.ndarray
    present: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, rows: list[tuple[int, str]], min_words: int) -> SeedIndex:
        hashes, borders = word_hashes([t.lower().encode() for _, t in rows], ALPHANUMERIC)
        sizes, short = np.diff(borders), {}
        for words in range(1, min_words):
            items = np.flatnonzero(sizes == words)
            if len(items):
                whole = run_hashes(hashes, words)[borders[items]]
                short[words] = np.sort(whole), items[np.argsort(whole)]
        runs = run_hashes(hashes, min_words)
        item = np.searchsorted(borders, np.arange(len(runs)), side="right") - 1
        whole = np.arange(len(runs)) + min_words <= borders[item + 1] if len(runs) else np.zeros(0, bool)
        order = np.flatnonzero(whole)[np.argsort(runs[whole], kind="stable")]
        item = item[order]
        before, after = _neighbours(runs, order, borders[item], borders[item + 1] - min_words, 1)
        present = np.zeros(1 << 20, bool)
        present[(runs[order] >> np.uint64(44)).astype(np.int64)] = True
        return cls(min_words, [i for i, _ in rows], sizes, runs[order], item, order - borders[item], before, after, present, short)

    def matches(self, texts: list[str | None], min_share: float) -> list[tuple[int, int, int, int]]:
        """(text index, item index, tiles, words covered) where the tiles cover ``min_share`` of an item."""
        hashes, borders = word_hashes([(t or "").lower().encode() for t in texts], ALPHANUMERIC)
        runs = run_hashes(hashes, self.min_words)
        hits = np.flatnonzero(self.present[(runs >> np.uint64(44)).astype(np.int64)])
        hits, first, last, text = self._equal(runs, hits, borders, self.seeds, self.min_words)
        before, after = _neighbours(runs, hits, borders[text], borders[text + 1] - self.min_words, 0)
        found = self._short_matches(hashes, borders)
        for t in np.unique(text):
            rows = slice(*np.searchsorted(text, [t, t + 1]))
            equal = self._equal_runs(hits[rows] - borders[t], first[rows], last[rows], before[rows], after[rows])
            for own in np.split(equal, np.flatnonzero(np.diff(equal[0])) + 1, axis=1):
                i = own[0, 0]
                touched = np.zeros(self.sizes[i] + 1, np.int64)
                np.add.at(touched, own[2], 1)
                np.add.at(touched, own[2] + own[3] + self.min_words - 1, -1)
                if np.count_nonzero(np.cumsum(touched)) < min_share * self.sizes[i]:
                    continue
                tiles = greedy_tiles(own[1:], self.min_words)
                covered = sum(n for _, _, n in tiles)
                if covered >= min_share * self.sizes[i]:
                    found.append((int(t), int(i), len(tiles), covered))
        return found

    @staticmethod
    def _equal(runs: np.ndarray, hits: np.ndarray, borders: np.ndarray, seeds: np.ndarray, words: int) -> tuple[np.ndarray, ...]:
        """Those of ``hits`` that lie within one text and equal ``seeds``: position, first and last equal seed, text."""
        first, last = np.searchsorted(seeds, runs[hits]), np.searchsorted(seeds, runs[hits], side="right")
        text = np.searchsorted(borders, hits, side="right") - 1
        good = (last > first) & (hits + words <= borders[text + 1])
        return hits[good], first[good], last[good], text[good]

    def _equal_runs(self, at: np.ndarray, first: np.ndarray, last: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Maximal runs of equal words: item, text position, item position and length, by item.

        Only their ends are kept of all pairs of equal seeds, so many repeats in both cost no memory.
        """
        ends = [], []
        part = np.cumsum(last - first) // _PAIRS
        for rows in np.split(np.arange(len(at)), np.flatnonzero(np.diff(part)) + 1):
            seed, row = _ranges(first[rows], last[rows])
            row = rows[row]
            for kept, own, other in zip(ends, (before, after), (self.before, self.after)):
                edge = own[row] != other[seed]
                kept.append(np.stack([self.items[seed[edge]], at[row[edge]], self.places[seed[edge]]]))
        begin, end = (e[:, np.lexsort((e[1], e[1] - e[2], e[0]))] for e in map(np.hstack, ends))
        return np.vstack([begin, end[1] - begin[1] + 1])

    def _short_matches(self, hashes: np.ndarray, borders: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Items of under ``min_words`` words whose whole sequence stands in a text."""
        found = set()
        for words, (seeds, items) in self.short.items():
            runs = run_hashes(hashes, words)
            _, first, last, text = self._equal(runs, np.arange(len(runs)), borders, seeds, words)
            for t, a, b in np.unique(np.stack([text, first, last]), axis=1).T.tolist():
                found.update((t, int(i), 1, words) for i in items[a:b])
        return sorted(found)


def seed_blocks(benchmark: DataFrame, min_words: int, block_bytes: int) -> Iterator[Broadcast[SeedIndex]]:
    """Indexes over all items, each of about ``block_bytes`` bytes of text and broadcast.

    The driver makes one when it is asked for and keeps none, so its memory holds one block.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes)
    dealt = items.withColumn("_block", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks))))
    for b in range(blocks):
        yield benchmark.sparkSession.sparkContext.broadcast(SeedIndex.of([tuple(r) for r in dealt.where(F.col("_block") == b).drop("_block").orderBy("item_id", "text").collect()], min_words))


def contaminated(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.6, min_words: int = 5, block_bytes: int = 16 << 20) -> DataFrame:
    """Documents that hold a benchmark item, in whatever order its parts stand.

    Words are runs of letters and digits, in lower case. Tiles of at least ``min_words`` words
    are marked longest first, none overlapping another; an item is held if they cover
    ``min_share`` of its words. One row for each such pair: ``doc_id``, ``item_id``, ``n_tiles``,
    ``covered_words``, ``item_words``, ``coverage``. The benchmark is compared in blocks of
    ``block_bytes``, each against all rows. Items shorter than a tile are held where all their
    words stand in a row, so leave common words out of the benchmark. Null texts, null item ids
    and items without words match nothing; repeated documents are reported each, repeated items once.
    """
    schema = "doc_id long, item_id long, n_tiles int, covered_words int, item_words int, coverage double"
    found = []
    for index in seed_blocks(benchmark, min_words, block_bytes):

        def start(index=index):
            def work(ids, texts):
                for a, b in in_portions(texts):
                    rows = [
                        (ids[a + t], index.value.ids[i], tiles, covered, int(index.value.sizes[i]), covered / float(index.value.sizes[i]))
                        for t, i, tiles, covered in index.value.matches(texts[a:b], min_share)
                    ]
                    if rows:
                        yield dict(zip(("doc_id", "item_id", "n_tiles", "covered_words", "item_words", "coverage"), zip(*rows)))

            return work

        found.append(map_columns(docs.select("doc_id", "text"), schema, start))
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.6, min_words: int = 5, block_bytes: int = 16 << 20) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item (see ``contaminated``), with all their columns."""
    at = docs.columns.index("text")
    for index in seed_blocks(benchmark, min_words, block_bytes):

        def run(batches, index=index):
            for batch in small_batches(batches):
                texts = batch.column(at).to_pylist()
                clean = np.ones(len(texts), bool)
                for a, b in in_portions(texts):
                    clean[[a + t for t, *_ in index.value.matches(texts[a:b], min_share)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
