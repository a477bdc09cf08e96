import random
import re
from itertools import combinations

from urbanlake.llm import jaccard
from urbanlake.llm.common import read_corpus
from urbanlake.llm.jaccard import keep_one_of_each, near_duplicates


def slow_classes(rows):
    """Every pair compared, then links followed."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall("[^\x20\t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b]) if sets[a] and sets[b] else 0
        if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
            root[max(find(a), find(b))] = min(find(a), find(b))
    return sorted((d, len(s), find(d)) for d, s in sets.items())


def test_classes_equal_all_pairs_on_documents(spark, data_dir):
    docs = read_corpus(spark, f"{data_dir}/sf0.01", "documents")
    got = sorted(tuple(r) for r in near_duplicates(docs).collect())
    assert got == slow_classes([(r.doc_id, r.text) for r in docs.collect()])


def test_chains_and_borderline_pairs_are_linked(spark):
    random.seed(5)
    word = lambda: random.choice("abcdefghijklmnopqrstuvwxyz") + random.choice("aeiou") + random.choice("lmnrst")
    passage, rows = [word() for _ in range(40)], []
    for base in range(12):
        words = [word() for _ in range(random.choice([3, 6, 12, 60, 150]))]
        for copy in range(12):
            if copy % 2:
                words = list(words)
                words[random.randrange(len(words))] = word()
            rows.append((100 * base + 7 * copy % 100, " ".join(words + passage * (copy % 5 == 4))))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int").repartition(5)
    assert sorted(tuple(r) for r in near_duplicates(docs).collect()) == slow_classes(rows)


def test_rows_compared_grow_with_a_family(spark, monkeypatch):
    """A family of made-up near copies five times as large gives about five times the rows, not 25 times."""
    made = {}

    def counting(spark, df, name, write=jaccard.written):
        table = write(spark, df, name)
        made.setdefault(name, []).append(table.count())
        return table

    monkeypatch.setattr(jaccard, "written", counting)
    for size in (300, 1500):
        rng = random.Random(1)
        original = [f"w{rng.randrange(10**6)}" for _ in range(200)]
        rows = []
        for i in range(size):
            words = list(original)
            for _ in range(rng.randrange(1, 6)):
                words[rng.randrange(200)] = f"v{rng.randrange(10**6)}"
            rows.append((i, " ".join(words)))
        classes = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).groupBy("component_id").count().collect()
        assert max(r["count"] for r in classes) > 0.8 * size
    for name, counts in made.items():
        small, large = sum(counts[: len(counts) // 2]), sum(counts[len(counts) // 2 :])
        assert large <= 7 * small + 100, name


def test_odd_rows_have_a_class(odd_documents, no_documents):
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(odd_documents).collect()}
    assert {(0, 0, 0), (1, 0, 1), (2, 0, 2), (3, 1, 3), (None, 1, 3), (8, 1, 8), (9, 1, 9)} <= got
    assert near_duplicates(no_documents).count() == 0
    kept = keep_one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns and sorted(r.doc_id for r in kept.collect()) == list(range(10))


def test_rows_without_id_or_with_a_shared_one_are_kept_if_their_text_is_new(spark):
    texts = [(1, "one two"), (None, "one two"), (None, "three"), (None, "three"), (2, "four"), (2, "five"), (2, "five")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    assert sorted(r.text for r in keep_one_of_each(docs).collect()) == ["five", "four", "one two", "three"]
