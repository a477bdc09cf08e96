"""Quality rules: plain limits on document statistics and a monotone gradient-boosted model."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlake.llm.common import map_columns, small_batches

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: What the model sees, with the direction in which P(low quality) may move: 1 up, -1 down, 0 free.
FEATURES = {
    "log_words": 0,
    "mean_word_chars": 0,
    "symbols_per_word": 1,
    "dup_line_share": 1,
    "repeat_share": 1,
    "words_per_line": 0,
}


def text_statistics(text: str | None) -> tuple[int, int, int, int, int, int]:
    """``STATISTICS`` of one text and its number of lines with a word; zeros for null."""
    if not text:
        return 0, 0, 0, 0, 0, 0
    raw = text.encode()
    words = raw.split()
    visible = raw.translate(None, SPACES)
    word_chars = len(text) - (len(raw) - len(visible))
    symbols = len(visible) - len(visible.translate(None, SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        often = Counter(windows)
        end = 0
        for i, window in enumerate(windows):
            if often[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return len(words), word_chars, symbols, len(lines) - len(set(lines)), repeated, len(lines)


def _features(stats: np.ndarray) -> np.ndarray:
    words, chars, symbols, dup_lines, repeats, lines = stats.T.astype(float)
    some, rows = np.maximum(words, 1), np.maximum(lines, 1)
    return np.column_stack([np.log1p(words), chars / some, symbols / some, dup_lines / rows, repeats / some, words / rows])


def _base_failed(stats: np.ndarray, min_words: int, max_repeat_pct: int) -> np.ndarray:
    return (stats[:, 0] < min_words) | (100 * stats[:, 4] > max_repeat_pct * stats[:, 0])


@dataclass(frozen=True)
class TreeModel:
    """Trees flattened into arrays: node i of tree t tests ``feature[t, i] <= threshold[t, i]``.

    Children of node i are 2i+1 and 2i+2; a leaf points every row left to itself by feature -1.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        score = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(int(np.log2(len(feature) + 1)) - 1):
                split = feature[node]
                right = x[rows, np.maximum(split, 0)] > threshold[node]
                node = np.where(split < 0, node, 2 * node + 1 + right)
            score += value[node]
        return 1 / (1 + np.exp(-score))


def fit_trees(x: np.ndarray, y: np.ndarray, directions: tuple[int, ...], trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 48, smooth: float = 5.0) -> TreeModel:
    """Boosted trees for P(y = 1) on quantile bins, monotone where ``directions`` says so.

    A split on a constrained feature must order its two leaf values that way, and the middle of
    the two bounds everything below, so the whole model is monotone in that feature. Without
    rows, or with one class only, the model is a constant.
    """
    nodes = 2 ** (depth + 1) - 1
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share))) if len(y) else -20.0
    feature, threshold, value = np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes))
    if len(np.unique(y)) < 2:
        return TreeModel(base, feature[:0], threshold[:0], value[:0])
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(x.shape[1])]
    binned = [np.searchsorted(c, x[:, j]) for j, c in enumerate(cuts)]
    score = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        grad, hess = y - p, p * (1 - p)

        def grow(node: int, rows: np.ndarray, low: float, high: float, t: int = t, grad: np.ndarray = grad, hess: np.ndarray = hess) -> None:
            g, h = grad[rows].sum(), hess[rows].sum()
            leaf = float(np.clip(g / (h + smooth), low, high))
            best = (1e-6, None)
            for j, c in enumerate(cuts) if 2 * node + 2 < nodes else ():
                at = binned[j][rows]
                gl = np.cumsum(np.bincount(at, grad[rows], len(c) + 1))[:-1]
                hl = np.cumsum(np.bincount(at, hess[rows], len(c) + 1))[:-1]
                left, right = np.clip(gl / (hl + smooth), low, high), np.clip((g - gl) / (h - hl + smooth), low, high)
                gain = gl**2 / (hl + smooth) + (g - gl) ** 2 / (h - hl + smooth) - g**2 / (h + smooth)
                gain[(right - left) * directions[j] < 0] = 0
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (float(gain[k]), (j, k, float(left[k] + right[k]) / 2))
            if best[1] is None:
                value[t, node] = rate * leaf
                score[rows] += rate * leaf
                return
            j, k, middle = best[1]
            feature[t, node], threshold[t, node] = j, cuts[j][k]
            goes_left = binned[j][rows] <= k
            up, down = directions[j] > 0, directions[j] < 0
            grow(2 * node + 1, rows[goes_left], middle if down else low, middle if up else high)
            grow(2 * node + 2, rows[~goes_left], middle if up else low, middle if down else high)

        grow(0, np.arange(len(y)), -4.0, 4.0)
    return TreeModel(base, feature, threshold, value)


def labelled_statistics(docs: DataFrame, labels: DataFrame, max_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and low-quality flags of at most ``max_rows`` labelled documents, chosen by hash."""
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .select("doc_id", F.col("quality").alias("_quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "_quality")
        .limit(max_rows)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("_quality").cast("long"))

    def start():
        return lambda ids, texts, quality: {"id": ids, "quality": quality, "stats": [text_statistics(t) for t in texts]}

    found = sorted((r.id, r.quality, tuple(r.stats)) for r in map_columns(rows, "id long, quality long, stats array<long>", start).collect())
    stats = np.array([r[2] for r in found], dtype=np.int64).reshape(-1, len(STATISTICS) + 1)
    return stats, np.array([r[1] == 0 for r in found], dtype=float)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> TreeModel:
    """The model of P(low quality), fitted on a sample of at most ``max_rows`` labelled documents."""
    stats, low = labelled_statistics(docs, labels, max_rows)
    return fit_trees(_features(stats), low, tuple(FEATURES.values()))


def judge_quality(docs: DataFrame, model: TreeModel, min_words: int = 50, max_repeat_pct: int = 50, max_low: float = 0.5) -> DataFrame:
    """Statistics and verdict of every row: ``doc_id``, ``STATISTICS``, ``base_failed``, ``kept``, ``p_low``.

    Words are runs without ASCII white space. A document fails the base rules with fewer than
    ``min_words`` words, or if over ``max_repeat_pct`` per cent of them lie in three-word windows
    that occur again; it is kept if it passes them and the model gives it at most ``max_low``.
    Null and empty texts have no words and fail. Repeated rows are judged each.
    """

    def start():
        def work(ids, texts):
            stats = np.array([text_statistics(t) for t in texts], dtype=np.int64).reshape(-1, len(STATISTICS) + 1)
            failed, low = _base_failed(stats, min_words, max_repeat_pct), model.probability(_features(stats))
            columns = {name: stats[:, i] for i, name in enumerate(STATISTICS)}
            return {"doc_id": ids, **columns, "base_failed": failed, "kept": ~failed & (low <= max_low), "p_low": low}

        return work

    columns = ", ".join(f"{c} long" for c in STATISTICS)
    return map_columns(docs.select("doc_id", "text"), f"doc_id long, {columns}, base_failed boolean, kept boolean, p_low double", start)


def keep_good(docs: DataFrame, model: TreeModel, min_words: int = 50, max_repeat_pct: int = 50, max_low: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    at = docs.columns.index("text")

    def run(batches):
        for batch in small_batches(batches):
            stats = np.array([text_statistics(t) for t in batch.column(at).to_pylist()], dtype=np.int64).reshape(-1, len(STATISTICS) + 1)
            good = ~_base_failed(stats, min_words, max_repeat_pct) & (model.probability(_features(stats)) <= max_low)
            yield batch.filter(pa.array(good))

    return docs.mapInArrow(run, docs.schema)
