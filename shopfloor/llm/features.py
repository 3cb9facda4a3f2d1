"""Numbers that describe a text, and the labelled rows that models learn from."""

from __future__ import annotations

from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.texts import map_texts

FEATURES = (
    "log_words",
    "chars_per_word",
    "symbol_share",
    "pipe_share",
    "exclamation_share",
    "upper_share",
    "digit_share",
    "stop_share",
    "distinct_share",
    "same_next_share",
    "repeat_share",
    "dup_line_share",
    "words_per_line",
)

SYMBOLS, UPPER, DIGITS, SPACE = b"#*$%&|<>", bytes(range(65, 91)), b"0123456789", b" \t\n\v\f\r"


def text_statistics(text: str) -> tuple[tuple[int, int, int, int, int], list[float]]:
    """Counts (words, characters in words, symbols, repeated lines, words in
    repeated three-word windows) and the values of FEATURES.

    Words are divided by ASCII white space. A line counts as repeated when it
    has a word and equals an earlier line.
    """
    raw = text.encode()
    words = raw.split()
    n, size = len(words), max(1, len(raw))
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    word_chars = len(text) - without(SPACE)
    symbols = without(SYMBOLS)
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    dup_lines = len(lines) - len(set(lines))
    repeated = repeated_words(words)
    w = max(1, n)
    return (n, word_chars, symbols, dup_lines, repeated), [
        float(np.log1p(n)),
        word_chars / w,
        symbols / size,
        raw.count(b"|") / w,
        raw.count(b"!") / w,
        without(UPPER) / size,
        without(DIGITS) / size,
        raw.count(b".") / w,
        len(set(words)) / w,
        sum(map(eq, words, words[1:])) / w,
        repeated / w,
        dup_lines / max(1, len(lines)),
        n / max(1, len(lines)),
    ]


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    count = covered = 0
    for at, window in enumerate(windows):
        if seen[window] > 1:
            count += at + 3 - max(at, covered)
            covered = at + 3
    return count


def labelled_features(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and 0/1 labels of at most ``max_rows`` labelled documents.

    The sample is the labelled ids with the smallest hashes, so it is the same
    in every run. Ids with contradicting labels are left out, and an id that
    several documents share gives one row. Only the sample reaches the driver.
    """
    agreed = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(label).alias("__y"), F.max(label).alias("__top"))
    sample = agreed.filter("__y = __top").select("doc_id", "__y").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # At most max_rows ids, 12 bytes each, are sent to every executor.
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    load = lambda: lambda texts: (None, [[text_statistics(t)[1] for t in texts]])
    rows = map_texts(chosen, load, {"x": pa.list_(pa.float64())}, ("doc_id", "__y"))
    got = rows.groupBy("doc_id").agg(F.min("__y").alias("y"), F.min("x").alias("x")).orderBy("doc_id").toPandas()
    return np.array(got["x"].tolist(), np.float64).reshape(-1, len(FEATURES)), got["y"].to_numpy(np.float64)


def bin_edges(x: np.ndarray, bins: int) -> list[np.ndarray]:
    """Cut points between about equally many values, per feature."""
    return [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.empty(0) for c in x.T]


def binned(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """The bin of each value: the number of cut points below it."""
    return np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T, strict=True)], axis=1) if len(x) else np.empty(x.shape, np.int64)
