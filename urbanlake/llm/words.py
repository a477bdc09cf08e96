"""Vectorised hashes of the words of many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Which bytes are in words: all but ASCII white space; or letters, digits and all beyond ASCII.
VISIBLE = np.isin(np.arange(256), np.frombuffer(b"\t\n\x0b\x0c\r ", np.uint8), invert=True)
ALPHANUMERIC = np.array([chr(i).isalnum() or i > 127 for i in range(256)])
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def hashed_words(raw: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The 64-bit hash, first byte and end of every run of bytes of ``raw`` that ``inside`` marks; the last byte is outside."""
    size = 1 << max(16, int(len(raw)).bit_length())
    powers, inverse = _powers(size)
    word = inside[raw]
    edges = np.flatnonzero(np.diff(word, prepend=False, append=False))
    begins, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[raw] * powers[: len(raw)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[begins]) * inverse[begins] + (ends - begins).astype(np.uint64)), begins, ends


def word_hashes(texts: list[bytes], inside: np.ndarray = VISIBLE) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word of ``texts`` in order, and where each text's words begin.

    The second array has one entry more than ``texts``.
    """
    hashes, begins, _ = hashed_words(np.frombuffer(b" ".join(texts) + b" ", np.uint8), inside)
    borders = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return hashes, np.searchsorted(begins, borders)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words, also of those that cross texts."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, length):
        out = mixed(out * np.uint64(3) + hashes[i : i + n])
    return out
