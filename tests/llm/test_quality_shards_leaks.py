import random
import re
import weakref
from collections import Counter, defaultdict

import numpy as np

from urbanlake.llm.common import read_corpus
from urbanlake.llm.quality import _features, fit_quality, fit_trees, judge_quality, keep_good, labelled_statistics, text_statistics
from urbanlake.llm.sharding import shard_documents
from urbanlake.llm.tiling import SeedIndex, contaminated, drop_contaminated

SPACE = "\x20\t-\r"


def slow_statistics(text):
    words = re.findall(f"[^{SPACE}]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines, seen, dup = (text or "").split("\n"), set(), 0
    for line in lines:
        if re.search(f"[^{SPACE}]", line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(covered)


def test_statistics_equal_a_plain_count(odd_documents):
    texts = [r.text for r in odd_documents.collect()] + ["a b a b a b a c\na b\n\n \na b\r\n#x|\xa0y", "a a a a", "p q r\x1cs p q r\x1cs"]
    assert [text_statistics(t)[:5] for t in texts] == [slow_statistics(t) for t in texts]


def test_quality_model_is_accurate_on_held_out_documents_and_monotone(spark, data_dir, odd_documents, no_documents):
    docs, labels = (read_corpus(spark, f"{data_dir}/sf0.1", t) for t in ("documents", "labels"))
    model = fit_quality(docs, labels.where("doc_id % 3 > 0"))
    stats, low = labelled_statistics(docs, labels.where("doc_id % 3 = 0"), 100_000)
    assert np.mean((model.probability(_features(stats)) > 0.5) == low) > 0.97
    x = np.repeat(_features(stats)[:50], 40, axis=0)
    for feature in (2, 3, 4):
        moved = x.copy()
        moved[:, feature] = np.tile(np.linspace(0, 2, 40), 50)
        assert (np.diff(model.probability(moved).reshape(50, 40)) >= -1e-12).all()
    judged = judge_quality(odd_documents, model)
    assert judged.count() == odd_documents.count() and judged.where("n_words < 50 and kept").count() == 0
    assert keep_good(odd_documents, model).columns == odd_documents.columns
    assert keep_good(odd_documents, model).count() == judged.where("kept").count()
    assert judge_quality(no_documents, fit_quality(docs, labels.limit(0))).count() == 0
    assert fit_trees(np.zeros((3, 6)), np.zeros(3), (0,) * 6).probability(np.zeros((1, 6)))[0] < 0.5


def test_shards_are_even_and_keep_copies_together(spark, data_dir, odd_documents, no_documents):
    docs = read_corpus(spark, f"{data_dir}/sf0.01", "documents")
    rows = shard_documents(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.collect())
    size, slots = Counter(), defaultdict(list)
    for r in rows:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert sorted(size) == list(range(8)) and max(size.values()) < 1.05 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(Counter(c for c, _ in {(r.text_crc32, r.shard) for r in rows}).values()) == 1
    odd = shard_documents(odd_documents).collect()
    assert len(odd) == odd_documents.count() and len({r.shard for r in odd if r["size"] == 2}) == 1
    assert shard_documents(no_documents).count() == 0


def test_reordered_passages_are_found_and_others_are_not(spark, no_documents):
    random.seed(4)
    word = lambda: "".join(random.choices("abcdefghij", k=6))
    items = [[word() for _ in range(30)] for _ in range(3)]
    text = lambda *parts: " ".join(w for p in parts for w in p)
    noise = [word() for _ in range(50)]
    docs = [
        (1, text(noise, items[0], noise)), (2, text(items[1][15:], noise, items[1][:15]).upper()), (3, text(noise, items[2][:10])), (4, None), (5, ""),
        (6, text(items[0][:10], noise, items[0][:10], noise, items[0][:10])), (7, text(items[0], items[2])), (7, text(items[0], items[2])), (None, text(items[1])),
    ]
    docs = spark.createDataFrame([(*d, 0.5) for d in docs], "doc_id long, text string, coverage double").repartition(3)
    bench = spark.createDataFrame([(i, text(w)) for i, w in enumerate(items)] + [(0, text(items[0])), (8, None), (9, "too short"), (None, "x")], "item_id long, text string")
    for size in (100, 1 << 20):
        found = contaminated(docs, bench, block_bytes=size).collect()
        assert sorted((r.doc_id or 0, r.item_id, r.n_tiles) for r in found) == [(0, 1, 1), (1, 0, 1), (2, 1, 2), (7, 0, 1), (7, 0, 1), (7, 2, 1), (7, 2, 1)]
        clean = drop_contaminated(docs, bench, block_bytes=size)
        assert sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6] and clean.columns == docs.columns
    assert contaminated(no_documents, bench).count() == 0 and contaminated(docs, bench.limit(0)).count() == 0


def test_the_driver_holds_one_block_of_the_benchmark(spark, monkeypatch):
    bench = spark.createDataFrame([(i, " ".join(f"w{i}x{k}" for k in range(20))) for i in range(40)], "item_id long, text string")
    made, alive, build = [], [], SeedIndex.of

    def watched(rows, min_words):
        alive.append(sum(ref() is not None for ref in made))
        index = build(rows, min_words)
        made.append(weakref.ref(index))
        return index

    monkeypatch.setattr(SeedIndex, "of", watched)
    docs = bench.withColumnRenamed("item_id", "doc_id")
    found = contaminated(docs, bench, block_bytes=1000)
    assert drop_contaminated(docs, bench, block_bytes=1000).count() == 0
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(40)]
    assert len(alive) > 4 and max(alive) == 0
