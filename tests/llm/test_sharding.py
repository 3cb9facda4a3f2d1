"""Sharding against a plain version that carries the members of every sum."""

import zlib

import numpy as np
import pytest

from shopfloor.llm import sharding


def plainly_dealt(sizes, shards):
    """Members of each shard: combine the two partial partitions of largest spread, oppositely ordered."""
    parts = [[(0, ())] * (shards - 1) + [(size, (i,))] for i, size in enumerate(sizes)]
    while len(parts) > 1:
        parts.sort(key=lambda p: p[-1][0] - p[0][0])
        a, b = parts.pop(), parts.pop()
        parts.append(sorted(((x + y, m + n) for (x, m), (y, n) in zip(a, reversed(b), strict=True)), key=lambda s: s[0]))
    return parts[0]


@pytest.mark.parametrize("shards", [2, 3, 16])
def test_differencing_equals_a_plain_version(shards):
    sizes = np.random.default_rng(shards).choice(10**9, 200, replace=False) + 1
    sums = np.zeros((len(sizes), shards), np.int64)
    sums[:, 0] = sizes
    place, total = sharding.difference(sums)
    dealt = [sorted(np.flatnonzero(place[:, 0] == k).tolist()) for k in range(shards)]
    want = plainly_dealt(sizes.tolist(), shards)
    assert total.tolist() == [s for s, _ in want]
    assert sorted(dealt) == sorted(sorted(m) for _, m in want)


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_every_document_has_its_size_checksum_and_a_place(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    got = sharding.sharded_documents(spark, root).collect()
    order = lambda rows: sorted(rows, key=str)
    raw = [(d.doc_id, (d.text or "").encode()) for d in docs]
    assert order((r.doc_id, r["size"], r.text_crc32) for r in got) == order((i, len(t) + 1, zlib.crc32(t)) for i, t in raw)
    assert {(r.law, r.grown_shard) for r in got} == {("bytes", None)}
    shard_of, slots = {}, {}
    text_of = {(i, len(t) + 1, zlib.crc32(t)): t for i, t in raw if t}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
        if (text := text_of.get((r.doc_id, r["size"], r.text_crc32))) is not None:
            assert shard_of.setdefault(text, r.shard) == r.shard
    assert set(slots) <= set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
