"""Packing token pieces into sequences of fixed capacity, by a configuration linear program."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlake.llm.chunks import bare_chunks, packed_ids, shared_word_encoder
from urbanlake.llm.common import in_portions, map_columns, numbered, written

#: Copies of each length in one sequence, longest first: ((length, copies), ...).
Pattern = tuple[tuple[int, int], ...]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Every document's ids and a closing ``end_id``, cut into pieces of at most ``capacity``.

    The tokeniser must drop white space. A null or empty text gives the closing id alone.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    end = packed_ids([end_id])

    def start():
        encoder = shared_word_encoder(spec.value)

        def work(ids, texts):
            for a, b in in_portions(texts):
                chunks = [bare_chunks(t) if t else [] for t in texts[a:b]]
                known = encoder.learn(set().union(*chunks)).__getitem__
                rows = []
                for doc_id, parts in zip(ids[a:b], chunks):
                    stream = b"".join(map(known, parts)) + end
                    for piece, at in enumerate(range(0, len(stream), 4 * capacity)):
                        cut = stream[at : at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(cut) // 4, zlib.crc32(cut)))
                yield dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), zip(*rows)))

        return work

    return map_columns(docs.select("doc_id", "text"), "doc_id long, piece int, start long, length long, ids_crc32 long", start)


def _dearest_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> dict[int, int]:
    """The pattern of highest total price that fits, by dynamic programming over the capacity."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(int(sizes[0]), capacity + 1):
        n = fitting[room]
        gains = best[room - sizes[:n]] + prices[:n]
        k = int(gains.argmax())
        if gains[k] > best[room - 1]:
            best[room], last[room] = gains[k], k
        else:
            best[room] = best[room - 1]
    pattern: dict[int, int] = {}
    room = capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
            continue
        pattern[int(last[room])] = pattern.get(int(last[room]), 0) + 1
        room -= int(sizes[last[room]])
    return pattern


def fractional_patterns(histogram: Mapping[int, int], capacity: int, rounds: int = 400, step: float = 0.25) -> list[tuple[float, Pattern]]:
    """An approximate solution of the configuration program: cover every length's count with
    the least total amount of patterns.

    Multiplicative weights price each length by how little of it is covered; the knapsack
    program answers with the best pattern for these prices, which is added in a small amount.
    """
    sizes = np.array(sorted(histogram))
    counts = np.array([histogram[int(s)] for s in sizes], dtype=float)
    covered = np.zeros(len(sizes))
    amounts: dict[Pattern, float] = {}
    for _ in range(rounds):
        if covered.min() >= 1:
            break
        prices = sizes * np.exp(-4 * covered) * (covered < 1)
        chosen = _dearest_pattern(sizes, prices, capacity)
        if not chosen:
            break
        at, copies = np.array(list(chosen)), np.array(list(chosen.values()))
        amount = step * float((counts[at] / copies).min())
        covered[at] += copies * amount / counts[at]
        pattern = tuple(sorted(((int(sizes[i]), c) for i, c in chosen.items()), reverse=True))
        amounts[pattern] = amounts.get(pattern, 0.0) + amount
    return sorted(((a, p) for p, a in amounts.items()), reverse=True)


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[tuple[int, Pattern]]:
    """Whole numbers of patterns that place each length exactly as often as it occurs.

    The fractional amounts are rounded down; what is left over goes, longest first, where it
    leaves the least room, in sequences already opened or new ones.
    """
    left = dict(histogram)
    opened: dict[int, list[tuple[int, Pattern]]] = {}
    rooms: list[int] = []

    def put(room: int, n: int, pattern: Pattern) -> None:
        if n:
            if not opened.get(room):
                insort(rooms, room)
            opened.setdefault(room, []).append((n, pattern))

    for amount, pattern in fractional_patterns(histogram, capacity) if histogram else []:
        n = min(int(amount), *(left[size] // copies for size, copies in pattern))
        for size, copies in pattern:
            left[size] -= n * copies
        put(capacity - sum(s * c for s, c in pattern), n, pattern)
    for size in sorted(left, reverse=True):
        while left[size]:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                put(capacity, -(-left[size] // (capacity // size)), ())
                continue
            room = rooms[at]
            n, pattern = opened[room].pop()
            if not opened[room]:
                rooms.pop(at)
            copies = min(room // size, left[size])
            filled = min(n, left[size] // copies)
            put(room, n - filled, pattern)
            put(room - copies * size, filled, (*pattern, (size, copies)))
            left[size] -= filled * copies
    return [(n, p) for groups in opened.values() for n, p in groups if p]


def _places(plan: list[tuple[int, Pattern]]) -> dict[int, np.ndarray]:
    """For each length, rows (first number, first sequence, offset, copies) sorted by number."""
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for n, pattern in plan:
        offset = 0
        for size, copies in pattern:
            places.setdefault(size, []).append((used.get(size, 0), sequence, offset, copies))
            used[size] = used.get(size, 0) + n * copies
            offset += size * copies
        sequence += n
    return {size: np.array(rows, dtype=np.int64) for size, rows in places.items()}


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in a sequence of ``capacity`` tokens.

    Only the histogram of lengths, at most ``capacity`` rows, reaches the driver; the plan made
    from it gives the k-th piece of a length its place. Sequences are filled from 0 without gaps.
    ``pieces`` (columns ``doc_id``, ``piece``, ``length`` and others) must be a written table.
    An empty table gives an empty result.
    """
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan_sequences(histogram, capacity)))
    ranked = numbered(pieces, ["length"], ["doc_id", "piece"], "_number")
    at = ranked.columns.index("length"), ranked.columns.index("_number")

    def run(batches):
        for batch in batches:
            lengths, numbers = (batch.column(i).to_numpy(zero_copy_only=False) for i in at)
            sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
            for size in np.unique(lengths):
                rows = np.flatnonzero(lengths == size)
                table = places.value[int(size)]
                first, base, begin, copies = table[np.searchsorted(table[:, 0], numbers[rows], side="right") - 1].T
                sequence[rows] = base + (numbers[rows] - first) // copies
                offset[rows] = begin + (numbers[rows] - first) % copies * size
            kept = [c for i, c in enumerate(batch.columns) if i != at[1]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], names=[*(n for n in batch.schema.names if n != "_number"), "sequence_id", "offset"])

    return ranked.mapInArrow(run, ranked.drop("_number").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Tokenise, cut and pack all ``docs``; one row for each piece.

    Repeated documents are packed each; null and empty texts take one token, the closing id.
    """
    pieces = written(docs.sparkSession, token_pieces(docs, tokenizer_path, capacity), "token_pieces")
    return pack_pieces(pieces, capacity)
