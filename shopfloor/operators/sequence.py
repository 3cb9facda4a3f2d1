"""Ordered per-machine sequence primitives that scale past one hot machine.

A plain ``Window.partitionBy("machine_id")`` puts every row of a machine in
one task; a machine holding a third of all readings would then sort a third
of the data on one core. These helpers partition by ``(key, time bucket)``
instead. Each bucket is ordered locally, and the value that crosses a bucket
edge (the previous row, the next row, the last non-null value, or a prefix
sum) comes from a per-bucket summary with one row per key and bucket. Only
that summary is ordered per key, and it has as many rows as a key has
buckets, not readings.

``fill_forward`` keeps the bucket of rows that hold it already (see
``with_bucket``), so later steps by the same keys and buckets need no shuffle.

All helpers take ``order`` as a list of columns giving a total order within
a key (for example ``["ts", "event_id"]``), and ``ts`` as the time column the
bucket is taken from; rows must be ordered by ``ts`` first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.expressions import bucket_id

DEFAULT_BUCKET_S = 3600

BUCKET = _B = "_seq_bucket"


def with_bucket(df: DataFrame, ts: str = "ts", bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Rows with the time bucket that they are partitioned by."""
    return df if _B in df.columns else df.withColumn(_B, bucket_id(ts, bucket_s))


def _inner(keys: Sequence[str], order: Sequence[str]) -> Window:
    return Window.partitionBy(*keys, _B).orderBy(*order)


def _outer(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(_B)


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "prev_",
    ts: str = "ts",
    bucket_s: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Add ``prefix + v`` for each value: that column on the previous row of
    the same key in ``order`` (NULL on the key's first row), like ``lag``."""
    df = with_bucket(df, ts, bucket_s)
    packed = F.struct(*[F.col(v) for v in values])
    df = df.withColumn("_seq_prev", F.lag(packed).over(_inner(keys, order)))
    last = (
        df.groupBy(*keys, _B)
        .agg(F.max(F.struct(*[F.col(o) for o in order], packed.alias("v"))).alias("_seq_last"))
        .withColumn("_seq_seed", F.lag("_seq_last.v").over(_outer(keys)))
        .select(*keys, _B, "_seq_seed")
    )
    df = df.join(last, [*keys, _B], "left")
    out = F.coalesce(F.col("_seq_prev"), F.col("_seq_seed"))
    for v in values:
        df = df.withColumn(prefix + v, out[v])
    return df.drop("_seq_prev", "_seq_seed", _B)


def next_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "next_",
    ts: str = "ts",
    bucket_s: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Add ``prefix + v``: the value on the next row of the key, like ``lead``."""
    df = with_bucket(df, ts, bucket_s)
    packed = F.struct(*[F.col(v) for v in values])
    df = df.withColumn("_seq_next", F.lead(packed).over(_inner(keys, order)))
    first = (
        df.groupBy(*keys, _B)
        .agg(F.min(F.struct(*[F.col(o) for o in order], packed.alias("v"))).alias("_seq_first"))
        .withColumn("_seq_seed", F.lead("_seq_first.v").over(_outer(keys)))
        .select(*keys, _B, "_seq_seed")
    )
    df = df.join(first, [*keys, _B], "left")
    out = F.coalesce(F.col("_seq_next"), F.col("_seq_seed"))
    for v in values:
        df = df.withColumn(prefix + v, out[v])
    return df.drop("_seq_next", "_seq_seed", _B)


def _as_list(x) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def fill_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value,
    out,
    ts: str = "ts",
    bucket_s: int = DEFAULT_BUCKET_S,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row of the
    key (strictly before when ``inclusive`` is false). ``value`` and ``out``
    may be lists to carry several columns in one pass.

    This is the as-of join: union the two sides, carry the right side's
    values (NULL on left rows), then fill forward."""
    values, outs = _as_list(value), _as_list(out)
    kept = _B in df.columns
    df = with_bucket(df, ts, bucket_s)
    end = 0 if inclusive else -1
    w = _inner(keys, order).rowsBetween(Window.unboundedPreceding, end)
    for v, o in zip(values, outs):
        df = df.withColumn(f"_seq_in_{o}", F.last(F.col(v), ignorenulls=True).over(w))
    okeys = [F.col(o) for o in order]
    aggs = [
        F.max(F.when(F.col(v).isNotNull(), F.struct(*okeys, F.col(v).alias("v")))).alias(f"_seq_last_{o}")
        for v, o in zip(values, outs)
    ]
    ow = _outer(keys).rowsBetween(Window.unboundedPreceding, -1)
    last = df.groupBy(*keys, _B).agg(*aggs)
    for o in outs:
        last = last.withColumn(f"_seq_seed_{o}", F.last(F.col(f"_seq_last_{o}.v"), ignorenulls=True).over(ow))
    last = last.select(*keys, _B, *[f"_seq_seed_{o}" for o in outs])
    df = df.join(last, [*keys, _B], "left")
    for o in outs:
        df = df.withColumn(o, F.coalesce(F.col(f"_seq_in_{o}"), F.col(f"_seq_seed_{o}")))
    return df.drop(*[f"_seq_in_{o}" for o in outs], *[f"_seq_seed_{o}" for o in outs], *[_B] * (not kept))


def fill_backward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    ts: str = "ts",
    bucket_s: int = DEFAULT_BUCKET_S,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: the first non-null ``value`` at or after each row of the
    key (strictly after when ``inclusive`` is false); a forward as-of join.

    Rows are gone through from the last to the first, so the frame only grows;
    a frame that ends with the bucket would be read anew for each of its rows."""
    df = with_bucket(df, ts, bucket_s)
    backward = Window.partitionBy(*keys, _B).orderBy(*[F.desc(o) for o in order])
    w = backward.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    df = df.withColumn("_seq_in", F.last(F.col(value), ignorenulls=True).over(w))
    later = Window.partitionBy(*keys).orderBy(F.desc(_B)).rowsBetween(Window.unboundedPreceding, -1)
    found = F.when(F.col(value).isNotNull(), F.struct(*[F.col(o) for o in order], F.col(value).alias("v")))
    first = (
        df.groupBy(*keys, _B)
        .agg(F.min(found).alias("_seq_first"))
        .withColumn("_seq_seed", F.last(F.col("_seq_first.v"), ignorenulls=True).over(later))
        .select(*keys, _B, "_seq_seed")
    )
    df = df.join(first, [*keys, _B], "left")
    df = df.withColumn(out, F.coalesce(F.col("_seq_in"), F.col("_seq_seed")))
    return df.drop("_seq_in", "_seq_seed", _B)


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    ts: str = "ts",
    bucket_s: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and
    including this one. NULL values count as 0."""
    return _running(df, keys, order, value, out, ts, bucket_s, F.sum, lambda v: F.coalesce(v, F.lit(0)))


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    ts: str = "ts",
    bucket_s: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Add ``out``: the largest non-null ``value`` over the key's rows up to
    and including this one (NULL before the first non-null value)."""
    return _running(df, keys, order, value, out, ts, bucket_s, F.max, lambda v: v)


def _running(df, keys, order, value, out, ts, bucket_s, agg, prep) -> DataFrame:
    df = with_bucket(df, ts, bucket_s)
    v = prep(F.col(value))
    w = _inner(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_seq_in", agg(v).over(w))
    totals = (
        df.groupBy(*keys, _B)
        .agg(agg(v).alias("_seq_total"))
        .withColumn("_seq_seed", agg("_seq_total").over(_outer(keys).rowsBetween(Window.unboundedPreceding, -1)))
        .select(*keys, _B, "_seq_seed")
    )
    df = df.join(totals, [*keys, _B], "left")
    if agg is F.sum:
        combined = F.col("_seq_in") + F.coalesce(F.col("_seq_seed"), F.lit(0))
    else:
        combined = F.greatest(F.col("_seq_in"), F.col("_seq_seed"))
    df = df.withColumn(out, combined)
    return df.drop("_seq_in", "_seq_seed", _B)
