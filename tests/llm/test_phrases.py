import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from urbanlake.llm import phrases
from urbanlake.llm.phrases import collocations


def expected(rows, min_count, top=2000, max_words=3):
    """Every phrase counted one by one."""
    counts, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < min_count:
            continue
        inside = lambda other: any(other[i : i + len(words)] == tuple(words) for i in range(len(other) - len(words) + 1))
        if any(o[0] == lang and len(o) - 1 > len(words) and b >= min_count and 100 * b >= 50 * a and inside(o[1:]) for o, b in counts.items()):
            continue
        cuts = [(1000000 * a * a // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.append((lang, -score, -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])]))
    out, ranks = [], Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


def odd_texts():
    """Made-up texts over few words, so that phrases repeat, with odd rows among them."""
    rng = random.Random(5)
    vocabulary = ["New", "york", "city", "ÉTÉ", "été", "a", "of", "x\x0by", "\xa0", "the", "end", "\x1c"]
    ends = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "!?", "\r\n"]
    rows = []
    for lang in ["en", "de", None, "und", ""]:
        for _ in range(30):
            rows.append((lang, "".join(rng.choice(vocabulary) + rng.choice(ends) for _ in range(rng.randrange(60)))))
    return rows + [("en", None), (None, ""), ("en", " \n"), ("fr", "new york city " * 3000), ("fr", "new york, city")] + [("es", "uno dos tres")] * 12


def check(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, lang, 1, 2, "p") for i, (lang, t) in enumerate(rows)], "doc_id long, text string, lang string, n long, a long, phrase string")
    got = sorted(map(tuple, collocations(docs.repartition(5), **options).collect()))
    assert got == expected(rows, options["min_count"], options.get("top", 2000))
    return got


def test_collocations_equal_a_plain_count(spark):
    assert len(check(spark, odd_texts(), min_count=4)) > 100
    check(spark, odd_texts(), min_count=10, top=7)


def test_stripes_merge_across_batches_and_parts(spark, monkeypatch):
    # Every prefix is hot, and the stripes arrive in several batches.
    monkeypatch.setattr(phrases, "HOT_SHARE", 0)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        check(spark, odd_texts(), min_count=4)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_an_empty_table_has_no_collocations(spark, no_documents):
    assert collocations(no_documents).isEmpty()


def test_a_task_combines_a_bounded_number_of_phrases():
    texts = pa.array([" ".join(map(str, range(i, i + 1000))) for i in range(1600)])
    batches = iter(pa.RecordBatch.from_arrays([pa.nulls(100, pa.string()), texts[i : i + 100]], ["lang", "text"]) for i in range(0, 1600, 100))
    all_common = SimpleNamespace(value=b"\xff" * (phrases.FLAGS // 8))
    sizes = [int(np.sum(stripes.column(3).flatten().to_numpy())) for stripes in phrases._texts_to_stripes(2, 0, all_common, np.zeros(0, np.uint64))(batches)]
    assert sum(sizes) == 1600 * 999 and max(sizes) < 1_000_000
