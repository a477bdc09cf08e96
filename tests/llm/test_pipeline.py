"""The whole corpus pipeline, on small texts made up for the test."""

import random

import corpus_pipeline


def test_every_stage_takes_effect_and_clean_documents_stay(spark, scratch):
    random.seed(12)
    vocabulary = ["".join(random.choices("abcdefghijklmnop", k=random.randint(2, 9))) for _ in range(3000)]
    text = lambda n: " ".join(random.choices(vocabulary, k=n))
    clean = {i: f"{text(90)}.\n{text(90)}." for i in range(60)}
    passage, item = text(70), text(30)
    docs = dict(clean)
    docs[100], docs[101] = clean[0], clean[1] + " more"
    docs[102], docs[103] = (f"{text(100)}\n{passage}\n{text(100)}" for _ in range(2))
    docs[104] = f"{text(80)} {item} {text(80)}"
    docs[105], docs[106], docs[107] = "spam spam spam " * 100, None, ""
    rows = [(i, t, "here", 0.5) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, piece string, length double").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in pieces} == {*clean, 102, 103}
    plain = {r.doc_id: r.length for r in corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch).collect()}
    sizes = {r.doc_id: r.length for r in pieces}
    assert all(sizes[i] == plain[i] for i in clean) and all(sizes[i] < plain[i] for i in (102, 103))
