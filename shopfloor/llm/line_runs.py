"""Delete passages that other documents, or earlier parts of a text, hold already.

A text is a sequence of line numbers, where equal lines have equal numbers.
Prefix doubling names the runs of 1, 2, 4, ... lines from every line onwards:
the name of a run is made of the names of its halves, so a run of any length
has a name made of two that overlap. Suffixes that share a name form an
interval of the suffix array with that common prefix. It is enough to look at
the shortest runs of MIN_WORDS words from each line onwards and up to each
line, as every longer repeated run is a union of those. Where an interval
holds more than one place, all but the first are deleted, and overlapping
deletions add up to the maximal repeated run.

The order of places is by document id, then text, then line. Shorter runs, such as a
common greeting, stay. Lines without a word neither count nor break a run.
Null texts stay null. Rows that agree in id and text are one document: what
is deleted from one is deleted from each.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.texts import map_texts
from shopfloor.session import materialize

#: Words from which a repeated run of lines is deleted.
MIN_WORDS = 50
MIX, TURN = np.uint64(0x9E3779B97F4A7C15), np.uint64(29)


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The name of a run from the names of its first and its last part."""
    c = (a ^ (a >> TURN)) * MIX + b
    return (c ^ (c >> TURN)) * MIX


def shortest_runs(text: str, min_words: int = MIN_WORDS) -> list[tuple[int, int, int, int]]:
    """Name, check value, first and last line of each shortest run of
    ``min_words`` words that starts or ends at a line of ``text``."""
    lines = [(k, line, n) for k, line in enumerate(text.encode().split(b"\n")) if (n := len(line.split()))]
    total = np.cumsum([0, *(n for _, _, n in lines)])
    if total[-1] < min_words:
        return []
    names = [np.array([xxhash.xxh3_64_intdigest(line) for _, line, _ in lines], np.uint64)]
    to = np.searchsorted(total, total[:-1] + min_words)
    start = np.searchsorted(total, total[1:] - min_words, "right") - 1
    runs = {(i, int(e)) for i, e in enumerate(to) if e < len(total)} | {(int(s), e + 1) for e, s in enumerate(start) if s >= 0}
    first, end = np.array(sorted(runs), np.int64).T
    level = np.frexp((end - first).astype(np.float64))[1] - 1  # the largest power of two that fits
    for k in range(level.max()):
        half = 1 << k
        names.append(joined(names[-1][:-half], names[-1][half:]))
    head, tail = np.empty(len(first), np.uint64), np.empty(len(first), np.uint64)
    for k in np.unique(level):
        at = level == k
        head[at], tail[at] = names[k][first[at]], names[k][end[at] - (1 << int(k))]
    number = np.array([k for k, _, _ in lines])
    check = (joined(tail, head) >> np.uint64(33)).astype(np.int64) ^ (end - first)
    return list(zip(joined(head, tail).view(np.int64).tolist(), check.tolist(), number[first].tolist(), number[end - 1].tolist(), strict=True))


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The stretches of lines to delete: doc_id, text_hash and runs, an array
    of (first, last) in order that don't touch each other."""

    def load() -> Callable:
        def runs(texts: list[str]) -> tuple[list[int], list]:
            found = [(row, *r) for row, t in enumerate(texts) for r in shortest_runs(t, min_words)]
            return [f[0] for f in found], [[f[i] for f in found] for i in range(1, 5)]

        return runs

    columns = {"name": pa.int64(), "check": pa.int64(), "first": pa.int32(), "last": pa.int32()}
    known = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    runs = materialize(map_texts(known, load, columns, ("doc_id", "text_hash")), "runs")
    place = F.struct("doc_id", "text_hash", "first", "last")
    # A copy that begins inside the first one shares lines with it, and the first one stays whole.
    same_text = F.col("doc_id").eqNullSafe(F.col("original.doc_id")) & (F.col("text_hash") == F.col("original.text_hash"))
    in_original = same_text & (F.col("first") <= F.col("original.last"))
    shared = runs.groupBy("name", "check").agg(F.min(place).alias("original"), F.max(place).alias("latest")).filter("original <> latest").drop("latest")
    later = runs.join(shared, ["name", "check"]).filter(~in_original).select("doc_id", "text_hash", "first", "last").distinct()
    # Join overlapping and neighbouring runs of a document.
    in_order = Window.partitionBy("doc_id", "text_hash").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = later.withColumn("new", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")).withColumn("run", F.sum("new").over(in_order))
    whole = apart.groupBy("doc_id", "text_hash", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return whole.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))


def drop_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated runs deleted from the text, and
    two more columns: removed_lines and removed (first-last, comma-joined)."""
    runs = repeated_runs(docs, min_words).select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("runs").alias("__runs"))
    found = docs.join(runs, docs["doc_id"].eqNullSafe(F.col("__id")) & (F.xxhash64(docs["text"]) == F.col("__hash")), "left")
    lines, n = F.split("text", "\n", -1), F.size("__runs")
    # What stays lies between one run's last line and the next one's first.
    bounds = F.transform(F.sequence(F.lit(0), n), lambda i: F.struct(
        F.when(i > 0, F.get("__runs", i - 1)["last"] + 1).otherwise(0).alias("from"),
        F.when(i < n, F.get("__runs", i)["first"]).otherwise(F.size("__lines")).alias("to"),
    ))
    kept = F.flatten(F.transform("__kept", lambda b: F.slice("__lines", b["from"] + 1, b["to"] - b["from"])))
    cut = found.withColumn("__lines", F.when(n > 0, lines)).withColumn("__kept", F.when(n > 0, bounds))
    removed = F.aggregate("__runs", F.lit(0), lambda total, r: total + r["last"] - r["first"] + 1)
    return cut.select(
        *[F.when(n > 0, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text") if c == "text" else docs[c] for c in docs.columns if c not in ("removed_lines", "removed")],
        F.coalesce(removed, F.lit(0)).alias("removed_lines"),
        F.coalesce(F.array_join(F.transform("__runs", lambda r: F.concat_ws("-", r["first"].cast("string"), r["last"].cast("string"))), ","), F.lit("")).alias("removed"),
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text without the passages that an earlier place holds."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return drop_repeated_runs(docs.select("doc_id", "text"))
