"""Exact group medians without gathering a group into one task.

``percentile`` and ``median`` hold every value of a group, which breaks when
one machine and state have a third of all readings. Here rows stay as they
are, and each aggregate combines within its task before the shuffle:

1. per group and column, approximate quantiles just below and above the
   middle rank (off by at most n / accuracy);
2. the number of values below that narrow band;
3. the distinct values inside the band with their counts, whose running total
   reaches the middle ranks.

The result is the exact median: the mean of the two middle values for an even
count, and null where a column has no values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 1_000


def exact_medians(df: DataFrame, keys: Sequence[str], values: Sequence[str], accuracy: int = ACCURACY) -> DataFrame:
    """One row per group of ``keys`` with the exact median of each of
    ``values``, under its name. ``df`` is read three times."""
    margin = 3.0 / accuracy
    quantiles = [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)]
    band = df.groupBy(*keys).agg(*[F.percentile_approx(F.col(v).cast("double"), quantiles, accuracy).alias(f"_{v}") for v in values])
    x = df.join(band, list(keys))
    one = lambda v, *more: F.struct(F.lit(v).alias("column"), *more)
    counts = x.groupBy(*keys).agg(*[F.struct(F.count(v).alias("n"), F.count_if(F.col(v) < F.col(f"_{v}")[0]).alias("below")).alias(v) for v in values])
    ranks = counts.select(*keys, F.explode(F.array(*[one(v, F.col(v)["n"].alias("n"), F.col(v)["below"].alias("below")) for v in values])).alias("r")).select(*keys, "r.*")
    inside = [F.when(F.col(v).between(F.col(f"_{v}")[0], F.col(f"_{v}")[1]), one(v, F.col(v).cast("double").alias("value"))) for v in values]
    near = x.select(*keys, F.explode(F.array_compact(F.array(*inside))).alias("r")).groupBy(*keys, "r.column", "r.value").agg(F.count("*").alias("c"))
    in_order = Window.partitionBy(*keys, "column").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    placed = near.withColumn("to", F.sum("c").over(in_order)).join(ranks, [*keys, "column"])
    # Ranks from 0; a value holds those from below + to - c up to below + to - 1.
    last = F.col("below") + F.col("to") - 1
    holds = lambda rank: (last - F.col("c") < rank) & (rank <= last)
    middle = [F.max(F.when(holds(rank), F.col("value"))) for rank in (F.floor((F.col("n") - 1) / 2), F.ceil((F.col("n") - 1) / 2))]
    return placed.groupBy(*keys).pivot("column", list(values)).agg((middle[0] + middle[1]) / 2)
