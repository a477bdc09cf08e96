"""Tokenising by remembered chunks.

A split-then-merge tokeniser never merges across the borders of its pre-tokens. Where a run of
white space begins after a visible character there is always such a border, so a text can be
cut there, each distinct chunk encoded once by the tokeniser itself, and the results joined.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from typing import Any

import numpy as np

#: Python counts these control characters as white space; tokeniser patterns do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_CHUNK = re.compile(r"\s*\S+|\s+")
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_EXACT_CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def spaced_chunks(text: str) -> list[str]:
    """``text`` cut before every white-space run; the chunks join to the text."""
    return (_EXACT_CHUNK if _SEPARATORS.search(text) else _CHUNK).findall(text)


def bare_chunks(text: str) -> list[str]:
    """``text`` cut at blanks and line ends, which are dropped; for tokenisers that ignore white space."""
    return [c for c in text.replace("\n", " ").split(" ") if c]


class ChunkEncoder:
    """Remembers ``measure(ids)`` of chunks; ``known`` entries are never forgotten.

    The memory is a cache: it starts anew beyond ``limit`` characters, which changes no result.
    """

    def __init__(self, tokenizer_json: str, measure: Callable[[list[int]], Any], known: dict[str, Any], limit: int = 6_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._measure, self._known, self._limit = measure, known, limit
        self._seen, self._chars = dict(known), 0

    def _measured(self, chunks: list[str]) -> Iterable[Any]:
        return (self._measure(e.ids) for e in self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False))

    def learn(self, chunks: set[str]) -> dict[str, Any]:
        """A mapping that holds every one of ``chunks``."""
        missing = list(chunks.difference(self._seen))
        if missing:
            if self._chars > self._limit:
                self._seen, self._chars = dict(self._known), 0
                missing = list(chunks.difference(self._seen))
            self._seen.update(zip(missing, self._measured(missing)))
            self._chars += sum(map(len, missing))
        return self._seen


def packed_ids(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, dtype="<u4").tobytes()


class WordEncoder(ChunkEncoder):
    """Remembers the packed ids of words for a tokeniser that drops white space.

    New words are encoded together, with a separator between them that is a token of its own.
    Words that hold this separator are encoded alone.
    """

    def __init__(self, tokenizer_json: str, separator: str = "\x01", together: int = 200):
        super().__init__(tokenizer_json, packed_ids, {})
        self._separator, self._together = separator, together
        (self._separator_id,) = self._tokenizer.encode(separator, add_special_tokens=False).ids

    def _measured(self, words: list[str]) -> Iterable[bytes]:
        groups = [words[i : i + self._together] for i in range(0, len(words), self._together)]
        joined = [f" {self._separator} ".join(group) for group in groups]
        for group, encoded in zip(groups, self._tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(encoded.ids, dtype="<u4")
            ends = (4 * np.flatnonzero(ids == self._separator_id)).tolist()
            if len(ends) != len(group) - 1:
                yield from super()._measured(group)
                continue
            packed = ids.tobytes()
            yield from (packed[a:b] for a, b in zip([0, *(end + 4 for end in ends)], [*ends, len(packed)]))


@lru_cache(maxsize=2)
def shared_word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each Python worker."""
    return WordEncoder(tokenizer_json)


@lru_cache(maxsize=4)
def shared_encoder(tokenizer_json: str, measure: Callable[[list[int]], Any], known: tuple[str, ...] = ()) -> ChunkEncoder:
    """One encoder for each Python worker; ``known`` chunks encode to a single token."""
    return ChunkEncoder(tokenizer_json, measure, dict.fromkeys(known, 1))
