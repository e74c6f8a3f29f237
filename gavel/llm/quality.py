"""Score document quality with gradient-boosted trees over text statistics.

Each whole text becomes a row of simple statistics. Trees are grown on histograms
of binned values from a bounded sample of labelled documents, then flattened into
arrays so that a batch of documents walks all trees in a few numpy steps.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

STATISTICS = (
    "log_bytes", "upper", "lower", "digit", "blank", "line_break", "beyond_ascii", "sentence_marks",
    "other_marks", "log_words", "word_length", "distinct_words", "repeated_next", "top_word",
    "distinct_lines", "words_per_line", "ends_in_mark",
)

_CLASS = np.full(256, 7, np.uint8)
for _chars, _number in ((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 0), (b"abcdefghijklmnopqrstuvwxyz", 1),
                        (b"0123456789", 2), (b" \t", 3), (b"\r\n", 4), (b".,;:?'\"-()", 6)):
    _CLASS[list(_chars)] = _number
_CLASS[128:] = 5


def statistics(text: str) -> list[float]:
    """The values named in STATISTICS for one whole text; all 0 for an empty one."""
    raw = text.encode("utf-8", "replace")
    if not raw:
        return [0.0] * len(STATISTICS)
    shares = np.bincount(_CLASS[np.frombuffer(raw, np.uint8)], minlength=8) / len(raw)
    words, lines = text.split(), text.splitlines()
    counts, n = Counter(words), max(1, len(words))
    last = [w[-1] for w in words]
    return [
        np.log1p(len(raw)), *shares, np.log1p(len(words)), sum(map(len, words)) / n,
        len(counts) / n, sum(a == b for a, b in zip(words, words[1:])) / n,
        max(counts.values(), default=0) / n, len(set(lines)) / max(1, len(lines)),
        np.log1p(n / max(1, len(lines))), sum(not c.isalnum() for c in last) / n,
    ]


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth, stored as (tree, node) arrays."""

    base: float
    depth: int
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - (2**self.depth - 1)]
        return 1 / (1 + np.exp(-total))


def grow_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
    bins: int = 64, smooth: float = 2.0,
) -> BoostedTrees:
    """Boost log loss: each tree fits the gradients that the earlier ones leave."""
    n, width = x.shape
    share = np.clip(y.mean() if n else 0.5, 0.01, 0.99)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    feature = np.zeros((trees, inner), np.int64)
    limit = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, 2**depth))
    if n == 0 or y.min() == y.max():
        return BoostedTrees(base, depth, feature, limit, leaf)
    edges = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, bins)[1:-1])) for k in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, k]) for k, e in enumerate(edges)], 1)
    cell, total = binned + bins * np.arange(width), np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight, node = p - y, p * (1 - p), np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            slot = ((node - first)[:, None] * width * bins + cell).ravel()
            shape = (nodes, width, bins)
            g, h = (
                np.bincount(slot, np.repeat(v, width), nodes * width * bins).reshape(shape).cumsum(2)
                for v in (slope, weight)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g**2 / (all_h + smooth)
            gain[(h < 1) | (all_h - h < 1)] = 0
            best = gain.reshape(nodes, -1).argmax(1)
            for k, at in enumerate(best):
                f, b = divmod(int(at), bins)
                if gain[k, f, b] > 1e-6 and b < len(edges[f]):
                    feature[t, first + k], limit[t, first + k] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(n), feature[t][node]] > limit[t][node])
        ends = node - inner
        leaf[t] = -rate * np.bincount(ends, slope, 2**depth) / (np.bincount(ends, weight, 2**depth) + smooth)
        total += leaf[t][ends]
    return BoostedTrees(base, depth, feature, limit, leaf)


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, seed: int = 13) -> BoostedTrees:
    """Fit on at most ``max_rows`` documents with a label, chosen by a seeded hash.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality (0 or 1). Only
    statistics reach the driver. Null labels are left out. Without labels, or
    with one value only, every document gets the same score.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", "quality")
        .orderBy(F.xxhash64(F.lit(seed), F.col("doc_id")), "doc_id")
        .limit(max_rows)
    )
    schema = "doc_id long, quality double, x array<double>"

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = [statistics(t) for t in b["text"].fillna("")]
            yield pd.DataFrame({"doc_id": b["doc_id"], "quality": b["quality"].astype(float), "x": x})

    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .mapInPandas(measure, schema).toPandas().sort_values(["doc_id", "quality"])
    )
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(STATISTICS))
    return grow_trees(x, rows["quality"].to_numpy(float))


def score_quality(docs: DataFrame, trees: BoostedTrees, name: str = "quality_score") -> DataFrame:
    """Add the probability of good quality from the whole ``text``; null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = [statistics(t) for t in texts.fillna("")]
            yield pd.Series(trees.predict(np.array(rows, float).reshape(len(rows), len(STATISTICS))))

    return docs.withColumn(name, score("text"))
