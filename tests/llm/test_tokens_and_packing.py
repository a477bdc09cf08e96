import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from urbanlake.llm.chunks import WordEncoder, packed_ids
from urbanlake.llm.common import read_corpus
from urbanlake.llm.packing import pack_documents, plan_sequences
from urbanlake.llm.token_counts import count_tokens


def test_counts_equal_the_tokenizer(spark, odd_documents, no_documents, tokenizers_dir, data_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    real = read_corpus(spark, f"{data_dir}/sf0.001", "documents")
    for docs in (odd_documents, real):
        want = sorted((r.doc_id or -1, len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())
        rows = count_tokens(docs, path).collect()
        assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in rows) == want
        assert all(r.over_limit == (r.n_tokens > 512) for r in rows)
    assert count_tokens(no_documents, path).count() == 0


@pytest.mark.parametrize("capacity", [64, 2048])
def test_packed_pieces_hold_every_token_once(spark, odd_documents, no_documents, tokenizers_dir, data_dir, capacity):
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    real = read_corpus(spark, f"{data_dir}/sf0.001", "documents")
    for docs in (odd_documents, real):
        want = []
        for r in docs.collect():
            ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
            want += [(r.doc_id or -1, i // capacity, i, len(ids[i : i + capacity]), zlib.crc32(ids[i : i + capacity].tobytes())) for i in range(0, len(ids), capacity)]
        rows = pack_documents(docs, path, capacity).collect()
        assert sorted((r.doc_id or -1, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(want)
        sequences = defaultdict(list)
        for r in rows:
            sequences[r.sequence_id].append((r.offset, r.length))
        for pieces in sequences.values():
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end
                end += length
            assert end <= capacity
        assert len(sequences) <= -(-sum(r.length for r in rows) // capacity) * 1.03 + 1
    assert pack_documents(no_documents, path, capacity).count() == 0


def test_words_encoded_together_keep_their_ids(tokenizers_dir):
    with open(f"{tokenizers_dir}/word_bpe_49k.json", encoding="utf-8") as f:
        spec = f.read()
    words = ["The", "cat's", "\x01", "a\x01b", "\u0301x", "ΑΣ", "12,5", "<|endoftext|>", "\xa0", "é🙂", "\x00", *(f"w{i}é" for i in range(500))]
    learnt = WordEncoder(spec, together=7).learn(set(words))
    tokenizer = Tokenizer.from_str(spec)
    assert {w: learnt[w] for w in words} == {w: packed_ids(tokenizer.encode(w, add_special_tokens=False).ids) for w in words}


def test_plan_uses_the_fewest_sequences_where_that_is_known():
    plan = plan_sequences({60: 1000, 40: 1000, 50: 500, 25: 1000}, 100)
    assert sum(n for n, _ in plan) == 1500
    assert {size: sum(n * c for n, p in plan for s, c in p if s == size) for size in (25, 40, 50, 60)} == {60: 1000, 40: 1000, 50: 500, 25: 1000}
    assert plan_sequences({}, 100) == []
