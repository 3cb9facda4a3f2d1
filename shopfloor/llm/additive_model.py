"""Score text quality with a generalised additive model with pairwise terms.

Boosting goes round the features in a cycle. Each step fits a shallow tree to
one feature, or to one pair of features, and adds it to that feature's lookup
table. A text's score is the sum of its table entries, so it can be read off
feature by feature, and a batch is scored by a few array additions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.features import bin_edges, binned, labelled_features, text_statistics
from shopfloor.llm.texts import map_texts

#: Labelled documents used for training at most, and the score from which a document counts as good.
TRAINING_ROWS, GOOD_FROM = 20_000, 0.3


@dataclass
class AdditiveModel:
    """Lookup tables over binned features."""

    bins: int = 32
    pair_bins: int = 8
    pairs: int = 6
    rounds: int = 150
    rate: float = 0.1
    ridge: float = 1.0
    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_tables: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        """Learn from ``x`` and 0/1 labels; without rows, every score is one half."""
        self.edges, self.coarse = bin_edges(x, self.bins), bin_edges(x, self.pair_bins)
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        if not len(y):
            return self
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.intercept = float(np.log(share / (1 - share)))
        b, c = binned(x, self.edges), binned(x, self.coarse)
        score = np.full(len(y), self.intercept)
        for _ in range(self.rounds):
            for j, table in enumerate(self.tables):
                score += self._grow(table, (b[:, j],), score, y)
        width = [len(e) + 1 for e in self.coarse]
        gains = {}
        for i, j in combinations(range(x.shape[1]), 2):
            g, h = self._sums((c[:, i], c[:, j]), (width[i], width[j]), score, y)
            gains[i, j] = best_quadrants(g, h, self.ridge)[0]
        self.pair_tables = {p: np.zeros((width[p[0]], width[p[1]])) for p in sorted(gains, key=gains.get)[::-1][: self.pairs]}
        for _ in range(self.rounds // 3):
            for (i, j), table in self.pair_tables.items():
                score += self._grow(table, (c[:, i], c[:, j]), score, y)
        return self

    def _sums(self, at: tuple[np.ndarray, ...], shape: tuple[int, ...], score: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient and curvature of the log loss, summed per table entry."""
        p = 1 / (1 + np.exp(-score))
        flat, size = np.ravel_multi_index(at, shape), int(np.prod(shape))
        return np.bincount(flat, y - p, size).reshape(shape), np.bincount(flat, p * (1 - p), size).reshape(shape)

    def _grow(self, table: np.ndarray, at: tuple[np.ndarray, ...], score: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Add one shallow tree to ``table``; return what each row's score gains."""
        g, h = self._sums(at, table.shape, score, y)
        step = self.rate * (shallow_tree(g, h, self.ridge) if g.ndim == 1 else best_quadrants(g, h, self.ridge)[1])
        table += step
        return step[at]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        b, c = binned(x, self.edges), binned(x, self.coarse)
        total = np.full(len(x), self.intercept)
        for j, table in enumerate(self.tables):
            total += table[b[:, j]]
        for (i, j), table in self.pair_tables.items():
            total += table[c[:, i], c[:, j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def shallow_tree(g: np.ndarray, h: np.ndarray, ridge: float, depth: int = 2) -> np.ndarray:
    """Values of a regression tree over the bins of one feature."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = left_g**2 / (left_h + ridge) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + ridge)
        k = int(np.argmax(gain)) + 1
        if gain[k - 1] > g.sum() ** 2 / (h.sum() + ridge) + 1e-9:
            return np.concatenate([shallow_tree(g[:k], h[:k], ridge, depth - 1), shallow_tree(g[k:], h[k:], ridge, depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + ridge))


def best_quadrants(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """The best cut of a pair's table into four parts: its gain and the values."""
    best, cut = 0.0, None
    cum_g, cum_h = (np.pad(a.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for a in (g, h))
    part = lambda c, r, s: np.stack([c[r, s], c[-1, s] - c[r, s], c[r, -1] - c[r, s], c[-1, -1] - c[-1, s] - c[r, -1] + c[r, s]])
    r, s = np.meshgrid(np.arange(1, g.shape[0]), np.arange(1, g.shape[1]), indexing="ij")
    if r.size:
        sums, curves = part(cum_g, r, s), part(cum_h, r, s)
        gain = (sums**2 / (curves + ridge)).sum(axis=0) - g.sum() ** 2 / (h.sum() + ridge)
        k = np.unravel_index(int(np.argmax(gain)), gain.shape)
        best, cut = float(gain[k]), (r[k], s[k])
    if cut is None or best <= 1e-9:
        return 0.0, np.zeros_like(g)
    v = part(cum_g, *cut) / (part(cum_h, *cut) + ridge)
    values = np.empty_like(g)
    values[: cut[0], : cut[1]], values[cut[0] :, : cut[1]], values[: cut[0], cut[1] :], values[cut[0] :, cut[1] :] = v
    return best, values


def held_out() -> F.Column:
    """True for the fifth of the document ids that training never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """A model of ``labels.quality``, from at most ``max_rows`` labelled documents outside the held-out fifth."""
    return AdditiveModel().fit(*labelled_features(docs, labels.filter(~held_out()), "quality", max_rows))


def score_quality(docs: DataFrame, model: AdditiveModel, keep: Sequence[str] = ("doc_id",), name: str = "score") -> DataFrame:
    """``keep`` and the score, as ``name``, of every document; a null text is scored as an empty one."""
    load = lambda: lambda texts: (None, [model.score(np.array([text_statistics(t)[1] for t in texts], np.float64))])
    return map_texts(docs, load, {name: pa.float64()}, keep)


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that a model of ``labels`` scores below GOOD_FROM."""
    scored = score_quality(docs, train(docs, labels), docs.columns, "__score")
    return scored.filter(F.col("__score") >= GOOD_FROM).drop("__score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of each document, with the held-out documents marked."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scored = score_quality(docs, train(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
