"""Marked stretches of a text: their column type, counts, digests and removal."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: kind, start and end (code points, end exclusive) and a score from 0 to 1.
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def apart(spans: Sequence[tuple], taken: Sequence[tuple]) -> list[tuple]:
    """Those of ``spans`` that overlap none of ``taken`` and no better one of their own."""
    starts, ends = [], []  # of the stretches in use, which don't overlap
    for _, start, end, _ in sorted(taken, key=lambda s: s[1]):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    kept: list[tuple] = []
    for s in sorted(spans, key=lambda s: (-s[3], s[1], s[0])):
        at = bisect_right(ends, s[1])
        if at == len(ends) or s[2] <= starts[at]:
            kept.append(s)
            starts.insert(at, s[1])
            ends.insert(at, s[2])
    return kept


def summarise_spans(found: DataFrame, kinds: Sequence[str], counts: Sequence[str]) -> DataFrame:
    """Per row of ``found`` (doc_id, spans): the number of spans of each of
    ``kinds``, a SHA-256 over those kinds, and all spans as text."""
    label = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    of_kind = lambda k: F.filter("spans", lambda s: s["kind"] == k)
    return found.select(
        "doc_id",
        *[F.size(of_kind(k)).cast("long").alias(n) for k, n in zip(kinds, counts, strict=True)],
        F.sha2(F.concat_ws(",", F.transform(base, label)), 256).alias("base_sha256"),
        F.concat_ws(",", F.transform("spans", label)).alias("spans"),
    )
