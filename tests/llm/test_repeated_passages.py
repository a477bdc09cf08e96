import hashlib
import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from urbanlake.llm.common import read_corpus
from urbanlake.llm.suffixes import removed_repeats, repeated_spans, repeats_and_passages, widths, without_passages, without_repeats
from urbanlake.session import work_root


def slow_removal(rows, length):
    """Count every string of the given length in all texts."""
    raw = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(hash(b[p : p + length]) for _, b in raw for p in range(len(b) - length + 1))
    out = []
    for doc_id, b in raw:
        kept, runs, gone_until, last = bytearray(), 0, 0, False
        for p in range(len(b)):
            if p + length <= len(b) and seen[hash(b[p : p + length])] > 1:
                gone_until = p + length
            gone = p < gone_until
            runs += gone and not last
            last = gone
            if not gone:
                kept.append(b[p])
        out.append((doc_id, len(b), len(b) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_removal_equals_a_count_of_all_strings(spark, data_dir):
    docs = read_corpus(spark, f"{data_dir}/sf0.001", "documents")
    assert sorted(tuple(r) for r in removed_repeats(docs).collect()) == slow_removal([(r.doc_id, r.text) for r in docs.collect()], 400)


def test_passages_at_any_place_and_of_border_lengths(spark):
    random.seed(6)
    noise = lambda n: "".join(random.choices("abcdé \n", k=n))
    a, b, c = noise(900), noise(401), noise(400)
    texts = [a, noise(50) + a, a[:500] + noise(30) + a[500:], noise(10) + b[1:] + noise(700), b, c[:399], "é" + c, c + noise(300) + c, "xy" * 600, "q" * 401, "q" * 400 + "r"]
    texts += [a[:i] + "#" + a[i:] for i in range(380, 900, 37)] + [None, ""]
    rows = list(enumerate(texts)) + [(500, "w" + noise(600))] * 2
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, at int").repartition(4)
    want = slow_removal(rows, 400)
    assert sorted(tuple(r) for r in removed_repeats(docs).collect()) == want
    cut = without_repeats(docs)
    left = {r.doc_id: r.text for r in cut.collect()}
    assert cut.columns == docs.columns and left[0] == "" and left[len(texts) - 2] is None and left[500] == ""


def test_ranks_are_removed_when_their_round_ends(spark, odd_documents):
    folder = f"{work_root(spark).removeprefix('file:')}/urbanlake/suffix_ranks"
    there = lambda: set(os.listdir(folder)) if os.path.isdir(folder) else set()
    before = there()
    assert repeated_spans(odd_documents).count() > 0 and there() == before


def test_only_named_documents_are_compared(spark):
    random.seed(8)
    text = "".join(random.choices("abcd ", k=900))
    docs = spark.createDataFrame([(1, text), (2, text[:600]), (3, text), (None, text)], "doc_id long, text string")
    found = lambda *ids: {r.doc_id for r in repeated_spans(docs, 400, spark.createDataFrame([(i,) for i in ids], "doc_id long")).collect()}
    assert found(1, 2) == {1, 2} and found(3) == set()


def test_odd_rows(odd_documents, no_documents):
    got = {r.doc_id: (r.n_bytes, r.n_removed) for r in removed_repeats(odd_documents).collect()}
    assert got[1] == (0, 0) and got[8] == (15_000, 15_000) and got[9] == (5_000, 5_000) and got[None] == (1, 0)
    assert removed_repeats(no_documents).count() == 0 and without_repeats(no_documents).count() == 0


@pytest.mark.parametrize("length", [63, 160, 250, 700])
def test_other_lengths(spark, length):
    random.seed(length)
    noise = lambda n: "".join(random.choices("abcdé \n", k=n))
    passages = [noise(length + i % 3) for i in range(30)]
    rows = list(enumerate([noise(i * 7) + p + noise(400) for i, p in enumerate(passages)] + [noise(90) + p + noise(i) for i, p in enumerate(passages)]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert sorted(tuple(r) for r in removed_repeats(docs, length).collect()) == slow_removal(rows, length)


def test_lengths_that_windows_cannot_serve():
    for length in (62, 993):
        with pytest.raises(ValueError):
            widths(length)


def test_the_pipeline_cuts_repeated_passages_of_over_50_words(spark):
    random.seed(8)
    words = lambda n, k=5: " ".join("".join(random.choices("abcdefghijkl", k=k)) for _ in range(n))
    long, short, few = words(51), words(51, 3), words(40)
    around = [(f"{words(80)} {i}", f"{i} {words(80)}") for i in range(6)]
    texts = [a + p + b for p, (a, b) in zip([long, long, short, short, few, few], around)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert [left[i] for i in range(6)] == [a + b for a, b in around[:4]] + texts[4:]


def test_passages_of_very_short_words_are_found_by_their_words(spark, odd_documents, no_documents):
    random.seed(9)
    letters = lambda n: " ".join(random.choices("abcdefghijkl", k=n))
    long, few, spaced = letters(51), letters(50), letters(60)
    around = [(f"one{i} ", f" two{i}") for i in range(6)]
    passages = [long, long, few, few, spaced, spaced.replace(" ", "\n")]
    docs = spark.createDataFrame([(i, a + p + b) for i, ((a, b), p) in enumerate(zip(around, passages))], "doc_id long, text string")
    want = {i: "".join(around[i]) if i not in (2, 3) else around[i][0] + few + around[i][1] for i in range(6)}
    assert {r.doc_id: r.text for r in without_passages(docs).collect()} == want
    told = {r.doc_id: (r.n_removed, r.n_passages, r.passage_bytes) for r in repeats_and_passages(docs).collect()}
    assert told == {0: (0, 1, 101), 1: (0, 1, 101), 2: (0, 0, 0), 3: (0, 0, 0), 4: (0, 1, 119), 5: (0, 1, 119)}
    assert repeats_and_passages(odd_documents).count() == odd_documents.count() and repeats_and_passages(no_documents).count() == 0


def test_strings_are_the_same_when_passages_are_searched_first(spark, data_dir):
    docs = read_corpus(spark, f"{data_dir}/sf0.001", "documents")
    first = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert sorted(tuple(r) for r in repeats_and_passages(docs).select(first).collect()) == slow_removal([(r.doc_id, r.text) for r in docs.collect()], 400)
