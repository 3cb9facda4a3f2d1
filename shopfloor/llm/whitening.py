"""Whiten embeddings: turn them to their main directions and give each of
these variance one.

Vectors are rounded to whole numbers, so sums and deviations are exact and
equal vectors are recognised; each distinct vector counts once for the fit.
Every task reduces its centred vectors to one small triangle by QR, and the
triangles are reduced again until few are left, so no row leaves its task. The
last triangle has the singular values and directions of the whole table.

Vectors that are null, empty, or hold a null or a non-finite entry take no
part, nor do those of another length than most have (of the longer one, if
tied). Repeated rows are returned as often as they occur. Where fewer
directions vary than asked for, only those are returned; a table without
variance gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.llm.singular_values import leading_directions
from shopfloor.session import materialize

#: Triangles that meet in one task, and in the end on the driver.
FAN_IN = 32
PLACES = "component int, n bigint, deviation bigint, whitened double, explained double"


def scaled(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and x (entries times ``scale``, rounded down) of the vectors that take part."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("embedding") > 0)
    x = vectors.filter(usable).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("x"))
    usual = x.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return x.filter(F.size("x") == (usual["d"] if usual else 0))


def as_rows(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def sums_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch of vectors and dimension k: how many, their sum and the largest size."""
    for batch in batches:
        if batch.num_rows:
            x = as_rows(batch.column(0))
            d = x.shape[1]
            columns = [pa.array(np.arange(d, dtype=np.int32)), pa.array(np.full(d, len(x))), pa.array(x.sum(axis=0)), pa.array(np.abs(x).max(axis=0))]
            yield pa.RecordBatch.from_arrays(columns, names=["k", "n", "s", "most"])


def triangle(rows: np.ndarray) -> np.ndarray:
    """The square R of the QR factors of ``rows``."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])


def reduce_rows(fit: DataFrame, mean: np.ndarray) -> np.ndarray:
    """R of the QR factors of all vectors of ``fit`` less ``mean``."""
    d = len(mean)

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.empty((0, d))
        for batch in batches:
            if batch.num_rows:
                r = triangle(np.vstack([r, as_rows(batch.column(0)) - mean]))
        if len(r):
            yield pa.RecordBatch.from_arrays([pa.array([r.ravel()])], names=["r"])

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"r": [triangle(np.vstack([np.reshape(r, (d, d)) for r in rows["r"]])).ravel()]})

    parts = materialize(fit.select("x").mapInArrow(own, "r array<double>"), "triangles")
    while (n := parts.count()) > FAN_IN:
        group = F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(-(-n // FAN_IN)))
        parts = materialize(parts.groupBy(group).applyInPandas(joined, parts.schema), "triangles")
    return triangle(np.vstack([np.zeros((1, d)), *(np.reshape(r["r"], (d, d)) for r in parts.toLocalIterator())]))


def whiten(vectors: DataFrame, count: int = 4, scale: int = 256) -> DataFrame:
    """A row for each vector and each of the ``count`` main directions:

    - vec_id, component (from 1, by falling variance) and n (distinct vectors)
    - deviation: squared distance from the mean, times n squared
    - whitened: the vector's place along the direction, in standard deviations
    - explained: the direction's share of all variance
    - identity_error: how far the covariance of the whitened vectors is from the identity
    """
    rows = materialize(scaled(vectors, scale), "scaled-vectors")
    fit = materialize(rows.select("x").distinct(), "distinct-vectors")
    spread = fit.select("x").mapInArrow(sums_of_batches, "k int, n bigint, s bigint, most bigint").groupBy("k")
    stats = spread.agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.max("most").alias("most")).orderBy("k").collect()  # one row per dimension
    schema = T.StructType([rows.schema["vec_id"], *T.StructType.fromDDL(PLACES)])
    nothing = vectors.sparkSession.createDataFrame([], schema).withColumn("identity_error", F.lit(0.0))
    if not stats:
        return nothing
    n, sums = stats[0]["n"], [r["s"] for r in stats]
    if sum((n * r["most"] + abs(r["s"])) ** 2 for r in stats) >= 2**63:
        raise OverflowError("the squared deviations of so many vectors don't fit a long; take a smaller scale")
    total, mean = np.array(sums), np.array(sums) / n
    r = reduce_rows(fit, mean)
    squares, directions = leading_directions(r, count)
    k = len(squares)
    if not k:
        return nothing
    explained = squares / (r**2).sum()
    project = directions * np.sqrt(n / squares)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_rows(batch.column(1))
            away = ((n * x - total) ** 2).sum(axis=1)
            columns = [
                batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(k * len(x), n)),
                pa.array(np.repeat(away, k)),
                pa.array(((x - mean) @ project).ravel()),
                pa.array(np.tile(explained, len(x))),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((k, k))
        for batch in batches:
            w = (as_rows(batch.column(0)) - mean) @ project
            found += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array([i for i in range(k) for _ in range(k)]), pa.array([*range(k)] * k), pa.array(found.ravel())], names=["i", "j", "product"])

    covariance = fit.select("x").mapInArrow(products, "i bigint, j bigint, product double").groupBy("i", "j").agg((F.sum("product") / n).alias("c"))
    error = covariance.agg(F.max(F.abs(F.col("c") - (F.col("i") == F.col("j")).cast("double")))).first()[0]
    return rows.mapInArrow(place, schema).withColumn("identity_error", F.lit(float(error)))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings along their four main directions."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
