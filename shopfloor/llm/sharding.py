"""Deal documents out to shards of near equal size, equal texts together.

Karmarkar-Karp differencing: a partial partition has one sum for each shard.
The two with the largest spread are combined, the larger sums of one with the
smaller sums of the other, until one is left. Groups of equal texts are first
combined in blocks of bounded size, then the blocks' partial partitions are
combined in the same way, level by level. No task and no driver sees all
groups.

Rows with a null text form one group of size 1 each. A group that is larger
than a shard's share stays whole, and the other shards share the rest.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.session import materialize

#: Partial partitions that one task combines.
BLOCK = 20_000


def difference(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions, one per row of ``sums``.

    Returns the place of each row's sums in the combined partition, and the
    combined sums in ascending order.
    """
    n, shards = sums.shape
    placed = np.argsort(sums, axis=1, kind="stable")
    tree: list[tuple[int, int, list[int]]] = []  # (left, right, where right's ordered sums went)
    ordered = np.take_along_axis(sums, placed, axis=1).tolist()
    heap = [(s[0] - s[-1], i, s) for i, s in enumerate(ordered)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, a = heapq.heappop(heap)
        _, j, b = heap[0]
        both = [x + y for x, y in zip(a, reversed(b), strict=True)]
        order = sorted(range(shards), key=both.__getitem__)
        tree.append((i, j, order))
        s = [both[k] for k in order]
        heapq.heapreplace(heap, (s[0] - s[-1], n + len(tree) - 1, s))
    # From the last combination down: where each partition's ordered sums end up.
    where = {heap[0][1]: list(range(shards))} if heap else {}
    for k in range(len(tree) - 1, -1, -1):
        i, j, order = tree[k]
        up, mine = where.pop(n + k), [0] * shards
        for place, old in enumerate(order):
            mine[old] = up[place]
        where[i], where[j] = mine, mine[::-1]
    result = np.empty_like(placed)
    for i, up in where.items():
        result[i, placed[i]] = up
    return result, np.array(heap[0][2] if heap else [0] * shards, np.int64)


def combine(parts: DataFrame, shards: int) -> tuple[DataFrame, DataFrame]:
    """One level: ``parts`` (block, id, sums) to the place of each part's sums
    (id, block, place), and the blocks' own partitions (id, sums)."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        place, total = difference(np.array(rows["sums"].tolist(), np.int64).reshape(-1, shards))
        out = rows[["id", "block"]].assign(place=list(place), sums=None)
        out.at[0, "sums"] = total  # once for the block
        return out

    done = materialize(parts.groupBy("block").applyInPandas(run, "id long, block long, place array<long>, sums array<long>"), "partial-partitions")
    return done.select("id", "block", "place"), done.filter("sums IS NOT NULL").select(F.col("block").alias("id"), "sums")


def balanced_groups(groups: DataFrame, shards: int, block: int = BLOCK) -> DataFrame:
    """``groups`` (id, bytes; ids unique) to id and shard."""
    start = F.concat(F.array(F.col("bytes")), F.array_repeat(F.lit(0).cast("long"), shards - 1))
    parts, levels, n = groups.select("id", start.alias("sums")), [], groups.count()
    while True:
        blocks = -(-n // block) or 1
        level, parts = combine(parts.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))), shards)
        levels.append(level)
        if blocks == 1:
            break
        n = blocks
    out = levels[0].select("id", "block", F.element_at("place", 1).alias("shard"))
    for level in levels[1:]:
        up = level.select(F.col("id").alias("block"), F.col("block").alias("next"), "place")
        out = out.join(up, "block").select("id", F.col("next").alias("block"), F.element_at("place", (F.col("shard") + 1).cast("int")).alias("shard"))
    return out.select("id", F.col("shard").cast("int").alias("shard"))


def number_rows(rows: DataFrame, by: str, name: str) -> DataFrame:
    """``rows`` numbered from 0 without gaps within each value of ``by``.

    Each task numbers its own rows; what the tasks before it hold is added
    afterwards, so no value's rows meet in one place.
    """
    columns = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            values = batch.column(columns.index(by)).to_numpy(zero_copy_only=False)
            at = np.empty(len(values), np.int64)
            for v in np.unique(values):
                of_v = np.flatnonzero(values == v)
                at[of_v] = np.arange(len(of_v)) + seen.get(v, 0)
                seen[v] = seen.get(v, 0) + len(of_v)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at), pa.array(np.full(len(at), task))], names=[*columns, "__at", "__task"])

    schema = T.StructType([*rows.schema, T.StructField("__at", T.LongType()), T.StructField("__task", T.LongType())])
    numbered = materialize(rows.mapInArrow(run, schema), "numbered")
    # One row for each task and value: the window sums counts, never rows.
    earlier = Window.partitionBy(by).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    held = numbered.groupBy(by, "__task").count().select(by, "__task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__before"))
    return numbered.join(held, [by, "__task"]).select(*columns, (F.col("__at") + F.col("__before")).alias(name))


def shard_by_bytes(docs: DataFrame, shards: int = 16) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (place in the shard) of every
    document. The size is the text's bytes and one for the row."""
    size = F.coalesce(F.octet_length("text").cast("long"), F.lit(0)) + 1
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64("text", F.crc32(text)).alias("id")), "sizes")
    groups = materialize(rows.groupBy("id").agg(F.sum("size").alias("bytes")), "groups")
    dealt = rows.join(balanced_groups(groups, shards), "id").drop("id")
    return number_rows(dealt, "shard", "slot")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards with near equal bytes."""
    dealt = shard_by_bytes(spark.read.parquet(f"{root}/documents.parquet"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
