"""Quality scores from a Gaussian kernel over document statistics.

Random Fourier features turn kernel regression into a linear one, whose normal equations are
sums over rows. Every task sums its own part, and Spark adds the parts up. The sums are kept for
each of a few folds, so models that leave one fold out cost no further pass: they choose the
ridge penalty, and their scores of the rows they have not seen calibrate the final model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlake.llm.common import map_columns, written

#: Kinds of bytes whose shares are counted.
KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "blank": b" \t\r\x0b\x0c",
    "line_end": b"\n",
    "stop": b".!?",
    "comma": b",;:",
    "quote": b"'\"()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
STATISTICS = ("log_bytes", "log_words", "word_bytes", "distinct_words", "repeated_lines", *KINDS)
_KINDS = np.array([np.isin(np.arange(256), np.frombuffer(k, np.uint8)) for k in KINDS.values()], float).T

FOLDS = 4
PENALTIES = (1e-3, 1e-2, 1e-1, 1.0, 10.0, 100.0)


def document_statistics(text: str | None) -> list[float]:
    """``STATISTICS`` of one text: sizes as logarithms, the rest as shares. Null is empty."""
    raw = (text or "").encode()
    size, words, lines = max(1, len(raw)), raw.split(), [line for line in raw.split(b"\n") if line.strip()]
    kinds = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _KINDS / size
    n = max(1, len(words))
    return [np.log1p(len(raw)), np.log1p(len(words)), sum(map(len, words)) / n, len(set(words)) / n, 1 - len(set(lines)) / max(1, len(lines)), *kinds]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` (the ``STATISTICS``) of every row of ``docs``."""
    return map_columns(docs.select("doc_id", "text"), "doc_id long, stats array<double>", lambda: lambda ids, texts: {"doc_id": ids, "stats": [document_statistics(t) for t in texts]})


@dataclass(frozen=True)
class FourierFeatures:
    """Cosines of random projections; their inner products approximate exp(-|x - y|^2 / (2 width^2))."""

    mean: np.ndarray
    scale: np.ndarray
    size: int
    width: float

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(0)
        directions = rng.normal(0, 1 / self.width, (len(self.mean), self.size))
        shifts = rng.uniform(0, 2 * np.pi, self.size)
        x = np.clip((stats - self.mean) / self.scale, -8, 8)
        return np.column_stack([np.ones(len(x)), np.sqrt(2 / self.size) * np.cos(x @ directions + shifts)])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def normal_equations(rows: DataFrame, features: FourierFeatures) -> np.ndarray:
    """For each fold the sum of v v' over its rows, where v holds the features and the label.

    ``rows`` has ``stats``, ``label`` and ``fold``. A task holds one matrix for each fold; rows of
    these matrices are then added up in parallel, so only the totals reach the driver.
    """
    size = features.size + 2

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, size, size))
        for batch in batches:
            v = np.column_stack([features(_matrix(batch.column(0))), batch.column(1).to_numpy()])
            for fold in range(FOLDS):
                part = v[batch.column(2).to_numpy() == fold]
                total[fold] += part.T @ part
        places = np.arange(FOLDS * size)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.FixedSizeListArray.from_arrays(total.ravel(), size).cast(pa.list_(pa.float64()))], ["place", "part"])

    def added(parts: pa.Table) -> pa.Table:
        total = sum(_matrix(c).sum(axis=0) for c in parts.column("part").chunks)
        return pa.table({"place": parts.column("place")[:1], "part": pa.array([total], pa.list_(pa.float64()))})

    schema = "place long, part array<double>"
    out = np.zeros((FOLDS * size, size))
    for place, part in rows.select("stats", "label", "fold").mapInArrow(sums, schema).groupBy("place").applyInArrow(added, schema).collect():
        out[place] = part
    return out.reshape(FOLDS, size, size)


def _weights(sums: np.ndarray, penalty: float) -> np.ndarray:
    ridge = np.diag([1e-9] + [penalty] * (len(sums) - 2))
    return np.linalg.solve(sums[:-1, :-1] + ridge, sums[:-1, -1])


def fit_ridge(folds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights from all folds, and for each fold the weights from the others.

    The penalty is the one whose models have the least squared error on the folds they left out.
    """

    def others(penalty: float) -> np.ndarray:
        return np.array([_weights(folds.sum(axis=0) - fold, penalty) for fold in folds])

    def error(penalty: float) -> float:
        signed = np.column_stack([others(penalty), -np.ones(FOLDS)])
        return float(np.einsum("fi,fij,fj->", signed, folds, signed))

    penalty = min(PENALTIES, key=error)
    return _weights(folds.sum(axis=0), penalty), others(penalty)


def isotonic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the rising curve nearest to means ``y`` of ``n`` rows each at sorted ``x``.

    Neighbours out of order are pooled. The curve goes on to 0 and 1 far outside the data.
    """
    pools: list[tuple[float, float, float]] = []
    for pool in zip(x, y, n):
        while pools and pools[-1][1] >= pool[1]:
            (ax, ay, an), (bx, by, bn) = pools.pop(), pool
            pool = ((ax * an + bx * bn) / (an + bn), (ay * an + by * bn) / (an + bn), an + bn)
        pools.append(pool)
    places, values, _ = np.array([(-10.0, 0.0, 0.0), *pools, (10.0, 1.0, 0.0)]).T
    return places, values


@dataclass(frozen=True)
class KernelModel:
    """P(label 1) from document statistics."""

    features: FourierFeatures
    weights: np.ndarray
    knots: tuple[np.ndarray, np.ndarray]

    def probability(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, *self.knots)


def fit_scores(stats: DataFrame, labels: DataFrame, label: str = "quality", size: int = 384, width: float = 3.0) -> KernelModel:
    """The model of column ``label`` (0 or 1) of ``labels``, fitted on every labelled row of ``stats``.

    ``stats`` comes from ``with_statistics`` and should be a written table, as it is read a few
    times. Null labels and ids are left out. Without any label every score is 0.5.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("double").alias("label"))
    rows = written(stats.sparkSession, stats.join(known, "doc_id").select("stats", "label", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).alias("fold")), "labelled")
    each = [F.get("stats", F.lit(i)) for i in range(len(STATISTICS))]
    moments = np.array(rows.select(F.array(*map(F.avg, each)), F.array(*map(F.stddev_pop, each))).first(), dtype=float)
    if np.isnan(moments).any():
        return KernelModel(FourierFeatures(np.zeros(len(each)), np.ones(len(each)), 1, 1.0), np.zeros(2), (np.zeros(1), np.full(1, 0.5)))
    features = FourierFeatures(moments[0], np.maximum(moments[1], 1e-6), size, width)
    weights, others = fit_ridge(normal_equations(rows, features))

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (features(_matrix(batch.column(0))) * others[batch.column(2).to_numpy()]).sum(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(np.clip(np.rint(scores * 1000), -2000, 3000).astype(np.int32)), batch.column(1)], ["bin", "label"])

    # Scores are rounded to thousandths, so the driver gets at most 5001 rows.
    bins = rows.mapInArrow(unseen, "bin int, label double").groupBy("bin").agg(F.avg("label"), F.count("label")).orderBy("bin")
    x, y, n = np.array(bins.collect(), dtype=float).T
    return KernelModel(features, weights, isotonic(x / 1000, y, n))


def score_documents(stats: DataFrame, model: KernelModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``predicted`` (1 from ``threshold`` on) of every row of ``stats``.

    Empty texts are scored by their statistics like all others; repeated rows are scored each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.probability(_matrix(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array((score >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    return stats.select("doc_id", "stats").mapInArrow(run, "doc_id long, score double, predicted int")
