"""Exact search for the vectors with the highest inner products.

The distances from every vector to a few pivots are computed once and stored.
By the triangle inequality the largest difference of two vectors' distances to
a pivot is a lower bound of how far they are apart, and with their lengths it
bounds their inner product. Vectors are dealt to the cell of their nearest
pivot, and large cells to blocks of bounded size.

Each query first searches a block of its own cell. The score that it has to
beat from then on rules out whole cells. In every block that is left,
candidates are scored in the order of their bounds until these fall below that
score, so the result is exact. Candidates are sent to their block once, and
queries pass by them in a stream. How much is ruled out depends on the data:
much among clustered vectors, hardly anything among random ones.

A query takes every row as a candidate but those with its own id. Vectors that
are null, hold a null or a non-finite component, or have no other vector of
their length take no part. Equal rows count once. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.session import materialize

#: Pivots for each length of vector, besides the origin. They come from the SAMPLE vectors with the lowest hashes.
PIVOTS, SAMPLE = 24, 4096
#: Candidates of a block, on average.
BLOCK = 16_384
#: Candidates scored between two looks at the bound.
STEP = 512


def scaled(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, v (components times ``scale``, rounded down) and n (how many)
    of the vectors that take part."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    v = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.filter(F.col("vec_id").isNotNull() & usable).select("vec_id", v.alias("v"), F.size("embedding").alias("n")).distinct()


def far_apart(x: np.ndarray, count: int) -> np.ndarray:
    """The origin and up to ``count`` rows of ``x``, each far from those before it."""
    chosen = [np.zeros(x.shape[1])]
    nearest = (x**2).sum(axis=1)
    while len(chosen) <= count and nearest.max() > 0:
        chosen.append(x[nearest.argmax()])
        nearest = np.minimum(nearest, ((x - chosen[-1]) ** 2).sum(axis=1))
    return np.stack(chosen)


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (x**2).sum(axis=1)[:, None] - 2 * x @ pivots.T + (pivots**2).sum(axis=1)
    return np.sqrt(np.maximum(squared, 0))


def choose_pivots(usable: DataFrame) -> dict[int, np.ndarray]:
    """Pivots for each length of vector in a sample of bounded size."""
    by_length: dict[int, list] = {}
    for row in usable.orderBy(F.xxhash64("vec_id", "v"), "vec_id").limit(SAMPLE).collect():
        by_length.setdefault(row["n"], []).append(row["v"])
    return {n: far_apart(np.array(v, np.float64).reshape(len(v), n), PIVOTS) for n, v in by_length.items()}


def with_distances(usable: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """``usable`` with at (distances to the pivots, the origin first), home
    (the nearest one's number) and kind (the length, or -1 if the sample has
    none of it; then the origin is the only pivot)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("n").to_numpy()
            for n in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == n))
                at = distances(rows.column("v").flatten().to_numpy().reshape(-1, n).astype(np.float64) if n else np.zeros((len(rows), 0)), pivots.get(n, np.zeros((1, n))))
                kind = np.full(len(at), n if n in pivots else -1, np.int32)
                added = [pa.array(list(at)), pa.array(at.argmin(axis=1).astype(np.int32)), pa.array(kind)]
                yield pa.RecordBatch.from_arrays([*rows.columns, *added], names=["vec_id", "v", "n", "at", "home", "kind"])

    return usable.mapInArrow(measure, "vec_id long, v array<long>, n int, at array<double>, home int, kind int")


def highest_products(length: np.ndarray | float, other: np.ndarray | float, apart: np.ndarray) -> np.ndarray:
    """The most that the inner product can be of vectors of two lengths that
    are at least ``apart``. A margin covers rounding."""
    squares = length**2 + other**2
    return (squares - apart**2) / 2 + 1e-6 * squares + 1


def best_in_block(query: tuple, block: tuple, k: int, least: float) -> tuple[np.ndarray, np.ndarray, int]:
    """Ids and scores of the ``k`` best candidates that score ``least`` or
    more, ties to the smaller id, and how many had to be scored.

    The query and the block each have ids, vectors and distances to the pivots.
    """
    (own, vector, to_pivots), (ids, x, at) = query, block
    bound = highest_products(to_pivots[0], at[:, 0], np.abs(at - to_pivots).max(axis=1))
    order = np.flatnonzero((bound >= least) & (ids != own))
    order = order[np.argsort(-bound[order])]
    found, scores, start = np.empty(0, np.int64), np.empty(0, np.int64), 0
    while start < len(order) and bound[order[start]] >= least:
        part = order[start : start + STEP]
        found, scores = np.append(found, ids[part]), np.append(scores, (x[part] @ vector).astype(np.int64))
        top = np.lexsort((found, -scores))[:k]
        found, scores, start = found[top], scores[top], start + len(part)
        if len(scores) == k:
            least = max(least, scores[-1])
    return found[scores >= least], scores[scores >= least], start


def search_blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best candidates of each query. Rows come block by block, candidates
    before queries. One block is held at a time."""
    current, held = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy() for c in ("n", "home", "part", "asks")], axis=1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(keys)]):
            *key, asks = keys[start].tolist()
            if key != current:
                current, held = key, []
            ids, v, at, least = (batch.column(c).slice(start, end - start) for c in ("vec_id", "v", "at", "least"))
            v = v.flatten().to_numpy().reshape(len(ids), key[0])
            rows = ids.to_numpy(), v, at.flatten().to_numpy().reshape(len(ids), -1)
            if not asks:
                held.append(rows)
            elif held:
                held = [tuple(np.concatenate(c) for c in zip(*held, strict=True))]
                block = held[0]
                # Sums below 2 to the power 53 are exact as floating-point numbers, which multiply faster.
                if rows[2][:, 0].max() * block[2][:, 0].max() < 2**52:
                    rows, block = ((i, x.astype(np.float64), a) for i, x, a in (rows, block))
                found = [best_in_block(q, block, k, s)[:2] for q, s in zip(zip(*rows, strict=True), least.to_numpy(), strict=True)]
                query_ids = np.repeat(rows[0], [len(i) for i, _ in found])
                columns = [query_ids, *(np.concatenate(c) for c in zip(*found, strict=True))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])


def open_cells(queries: DataFrame, cells: DataFrame) -> DataFrame:
    """Each query with the cells that can hold a score of ``least`` or more."""
    apart = F.array_max(F.transform("at", lambda x, p: F.greatest(x - F.get("most", p), F.get("fewest", p) - x, F.lit(0.0))))
    reach = highest_products(F.get("at", F.lit(0)), F.get("most", F.lit(0)), apart)
    return queries.join(F.broadcast(cells.withColumnRenamed("home", "cell")), "kind").filter(reach >= F.col("least"))


def summarise_cells(placed: DataFrame) -> DataFrame:
    """Per cell: the number of its blocks, and the range of its vectors'
    distances to each pivot. There are no more cells than sampled vectors and
    origins, whatever the size of the table."""
    ends = [f(F.get("at", F.lit(p))).alias(f"{name}{p}") for name, f in (("fewest", F.min), ("most", F.max)) for p in range(PIVOTS + 1)]
    together = [F.array_compact(F.array(*(f"{name}{p}" for p in range(PIVOTS + 1)))).alias(name) for name in ("fewest", "most")]
    return placed.groupBy("kind", "home").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"), *ends).select("kind", "home", "parts", *together)


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` vectors with the
    highest inner product with each query, among integer vectors."""
    usable = materialize(scaled(vectors, scale), "vectors")
    placed = materialize(with_distances(usable, choose_pivots(usable)), "distances")
    cells = materialize(summarise_cells(placed), "cells")
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = ["n", "home", "part", "asks", "vec_id", "v", "at", "least"]

    own_part = F.pmod(F.xxhash64("vec_id", "v"), "parts").cast("int")
    dealt = placed.join(F.broadcast(cells.select("kind", "home", "parts")), ["kind", "home"]).withColumn("part", own_part).drop("parts")
    candidates = dealt.withColumns({"asks": F.lit(0), "least": F.lit(0.0)}).select(*columns)
    queries = dealt.filter(is_query).withColumn("asks", F.lit(1))

    def search(visits: DataFrame) -> DataFrame:
        rows = candidates.unionByName(visits.select(*columns)).repartition(parts, "n", "home", "part")
        found = rows.sortWithinPartitions("n", "home", "part", "asks").mapInArrow(partial(search_blocks, k=k), "query_id long, vec_id long, score long")
        return best(found)

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    near = materialize(search(queries.withColumn("least", F.lit(float("-inf")))), "near")
    to_beat = near.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least"))
    informed = queries.join(to_beat, "vec_id", "left").fillna(float("-inf"), "least")
    visits = open_cells(informed, cells).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    visits = visits.filter((F.col("cell") != F.col("home")) | (F.col("other") != F.col("part")))
    far = search(visits.drop("home", "part").withColumnsRenamed({"cell": "home", "other": "part"}))
    return best(near.unionByName(far).drop("rank")).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest products for each vector whose id is divisible by 100."""
    return top_products(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
