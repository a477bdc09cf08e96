import numpy as np
from pyspark.sql import functions as F

from urbanlake.llm.common import read_corpus, written
from urbanlake.llm.kernels import FourierFeatures, fit_scores, isotonic, normal_equations, score_documents, with_statistics
from urbanlake.llm.queries import document_scores


def test_features_approximate_the_gaussian_kernel():
    x = np.random.default_rng(1).normal(size=(60, 5))
    z = FourierFeatures(np.zeros(5), np.ones(5), 20_000, 2.0)(x)[:, 1:]
    exact = np.exp(-((x[:, None] - x[None]) ** 2).sum(axis=2) / 8)
    assert np.abs(z @ z.T - exact).max() < 0.05


def test_partition_sums_equal_one_matrix_product(spark):
    rng = np.random.default_rng(2)
    rows = [(rng.normal(size=3).tolist(), float(rng.integers(2)), int(rng.integers(4))) for _ in range(200)]
    features = FourierFeatures(np.zeros(3), np.ones(3), 10, 1.0)
    got = normal_equations(spark.createDataFrame(rows, "stats array<double>, label double, fold long").repartition(7), features)
    for fold in range(4):
        part = [r for r in rows if r[2] == fold]
        v = np.column_stack([features(np.array([r[0] for r in part])), [r[1] for r in part]])
        assert np.allclose(got[fold], v.T @ v)


def test_isotonic_curve_pools_neighbours_out_of_order():
    x, y = isotonic(np.arange(5.0), np.array([0.0, 0.5, 0.2, 0.2, 1.0]), np.array([1, 1, 1, 1, 9]))
    assert np.allclose(np.interp([0, 2, 4], x, y), [0, 0.3, 1]) and (np.diff(y) >= 0).all()


def test_held_out_labels_are_predicted(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    scored = document_scores(spark, root)
    held = scored.join(read_corpus(spark, root, "labels"), "doc_id").where("held_out").select("score", "predicted", "quality").collect()
    right = np.mean([r.predicted == r.quality for r in held])
    good, bad = ([r.score for r in held if r.quality == q] for q in (1, 0))
    assert len(held) > 500 and right > 0.97 and np.mean([[g > b for b in bad] for g in good]) > 0.98


def test_odd_documents_and_missing_labels(spark, odd_documents, no_documents):
    stats = written(spark, with_statistics(odd_documents), "statistics")
    some = spark.createDataFrame([(1, 0, "x"), (3, 1, "x"), (4, None, "x"), (None, 1, "x"), (99, 1, "x")], "doc_id long, quality int, stats string")
    for labels in (some, some.limit(0), some.where("quality = 1")):
        scored = score_documents(stats, fit_scores(stats, labels)).collect()
        assert len(scored) == odd_documents.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in scored)
    assert score_documents(with_statistics(no_documents), fit_scores(stats, some)).isEmpty()
