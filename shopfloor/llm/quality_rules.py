"""Keep or drop documents by their statistics.

Two fixed rules drop a document: fewer than 50 words, or more than half of its
words in repeated three-word windows. The rest is judged by gradient-boosted
trees over text statistics. For features that can only speak against a text
(symbols, repeats), the trees are held to scores that never rise with them.
The trees are flattened into node arrays, which score a batch level by level.

A null or empty text has no words, so it is dropped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopfloor.llm.features import FEATURES, bin_edges, binned, labelled_features, text_statistics
from shopfloor.llm.texts import map_texts

TRAINING_ROWS = 20_000
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
#: A document whose chance of being good is lower is dropped.
GOOD_FROM = 0.3
#: Features of which more can only lower the score.
FALLING = ("symbol_share", "pipe_share", "exclamation_share", "same_next_share", "repeat_share", "dup_line_share")


@dataclass
class BoostedTrees:
    """Trees as arrays with one row per tree. Node k has the children 2k+1 and 2k+2."""

    depth: int = 3
    trees: int = 80
    rate: float = 0.15
    ridge: float = 1.0
    bins: int = 32
    signs: np.ndarray = field(default_factory=lambda: np.array([-(f in FALLING) for f in FEATURES]))
    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    feature: np.ndarray = field(default_factory=lambda: np.zeros((0, 7), np.int64))
    cut: np.ndarray = field(default_factory=lambda: np.zeros((0, 7), np.int64))
    value: np.ndarray = field(default_factory=lambda: np.zeros((0, 8)))

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Learn from ``x`` and 0/1 labels; without rows, every score is one half."""
        self.edges = bin_edges(x, self.bins)
        if not len(y):
            return self
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.intercept = float(np.log(share / (1 - share)))
        inner, leaves = 2**self.depth - 1, 2**self.depth
        self.feature, self.cut = np.zeros((self.trees, inner), np.int64), np.full((self.trees, inner), self.bins)
        self.value = np.zeros((self.trees, leaves))
        b, score = binned(x, self.edges), np.full(len(y), self.intercept)
        for t in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            self._split(t, 0, b, np.arange(len(y)), y - p, p * (1 - p), -np.inf, np.inf)
            score += self.value[t][self._leaves(b, t, t + 1)[:, 0]]
        return self

    def _split(self, t: int, node: int, b: np.ndarray, rows: np.ndarray, g: np.ndarray, h: np.ndarray, low: float, high: float) -> None:
        """Fill tree ``t`` below ``node``, with leaf values from ``low`` to ``high``."""
        total_g, total_h = g[rows].sum(), h[rows].sum()
        if node >= 2**self.depth - 1:
            self.value[t, node - 2**self.depth + 1] = self.rate * np.clip(total_g / (total_h + self.ridge), low, high)
            return
        best, found = total_g**2 / (total_h + self.ridge) + 1e-9, None
        for f, edges in enumerate(self.edges):
            sums = [np.cumsum(np.bincount(b[rows, f], a[rows], len(edges) + 1))[:-1] for a in (g, h)]
            left, right = sums[0] / (sums[1] + self.ridge), (total_g - sums[0]) / (total_h - sums[1] + self.ridge)
            gain = sums[0] * left + (total_g - sums[0]) * right
            gain[(right - left) * self.signs[f] < 0] = -np.inf
            if len(gain) and gain.max() > best:
                best, found = gain.max(), (f, int(np.argmax(gain)), left, right)
        if found:
            f, k, left, right = found
            self.feature[t, node], self.cut[t, node] = f, k
            middle = float(np.clip((left[k] + right[k]) / 2, low, high))
            goes_left = b[rows, f] <= k
            falls, rises = self.signs[f] < 0, self.signs[f] > 0
            self._split(t, 2 * node + 1, b, rows[goes_left], g, h, middle if falls else low, middle if rises else high)
            self._split(t, 2 * node + 2, b, rows[~goes_left], g, h, middle if rises else low, middle if falls else high)
        else:  # every row goes left
            self._split(t, 2 * node + 1, b, rows, g, h, low, high)

    def _leaves(self, b: np.ndarray, first: int, last: int) -> np.ndarray:
        """The leaf of each row in each tree from ``first`` to ``last``."""
        trees, at = np.arange(first, last)[None, :], np.zeros((len(b), last - first), np.int64)
        for _ in range(self.depth):
            at = 2 * at + 1 + (np.take_along_axis(b, self.feature[trees, at], axis=1) > self.cut[trees, at])
        return at - 2**self.depth + 1

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        leaves = self._leaves(binned(x, self.edges), 0, len(self.value))
        total = self.intercept + self.value[np.arange(len(self.value))[None, :], leaves].sum(axis=1)
        return 1 / (1 + np.exp(-total))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Per document: its counts, whether a fixed rule drops it, its score and whether it is kept."""

    def statistics(texts: list[str]) -> tuple[None, list]:
        counts, features = zip(*map(text_statistics, texts), strict=True)
        c, score = np.array(counts, np.int64), model.score(np.array(features, np.float64))
        failed = (c[:, 0] < MIN_WORDS) | (100 * c[:, 4] > MAX_REPEATED_PERCENT * c[:, 0])
        return None, [*c.T, failed, ~failed & (score >= GOOD_FROM), score]

    columns = dict.fromkeys(COUNTS, pa.int64()) | {"base_failed": pa.bool_(), "kept": pa.bool_(), "score": pa.float64()}
    return map_texts(docs, lambda: statistics, columns)


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict for each document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labelled = labelled_features(docs, spark.read.parquet(f"{root}/labels.parquet"), "quality", TRAINING_ROWS)
    return judge(docs, BoostedTrees().fit(*labelled))
