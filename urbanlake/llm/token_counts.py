"""Exact token counts with a whole-token shortcut."""

from __future__ import annotations

from pyspark.sql import DataFrame

from urbanlake.llm.chunks import shared_encoder, spaced_chunks
from urbanlake.llm.common import in_portions, map_columns


def whole_tokens(tokenizer_json: str) -> tuple[str, ...]:
    """The vocabulary's strings that the tokeniser encodes, alone, as one token.

    Not every entry qualifies: some are pieces of characters, and merges can end elsewhere.
    Each string is proved once by encoding it.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = sorted({tokenizer.decode([i], skip_special_tokens=False) for i in tokenizer.get_vocab().values()} - {""})
    encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return tuple(t for t, e in zip(texts, encoded) if len(e.ids) == 1 and "\ufffd" not in t)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Tokens of every whole text, as the tokeniser at ``tokenizer_path`` (byte-level BPE) gives them.

    Chunks that are a proven whole token count one without merging; the others are encoded once
    per worker and remembered. Returns one row for each input row: ``doc_id``, ``n_bytes``
    (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens). Null and empty texts
    have none of either; repeated rows are counted each; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((spec, whole_tokens(spec)))

    def start():
        encoder = shared_encoder(shared.value[0], len, shared.value[1])

        def work(ids, texts):
            for a, b in in_portions(texts):
                chunks = [spaced_chunks(t) if t else [] for t in texts[a:b]]
                tokens = encoder.learn(set().union(*chunks)).__getitem__
                counts = [sum(map(tokens, c)) for c in chunks]
                yield {
                    "doc_id": ids[a:b],
                    "n_bytes": [len(t.encode()) if t else 0 for t in texts[a:b]],
                    "n_tokens": counts,
                    "over_limit": [n > limit for n in counts],
                }

        return work

    return map_columns(docs.select("doc_id", "text"), "doc_id long, n_bytes long, n_tokens long, over_limit boolean", start)
