"""Link documents whose sets of word n-grams have a high Jaccard similarity.

Two sets can only be similar if they differ in few elements. For each band of
set sizes, elements are dealt by hash to more segments than that, so similar
sets agree in at least one. Each set is indexed under its segments. Where it
is cheaper, a segment is also indexed with each one element left out, which
allows for one difference in it and saves segments. A cost estimate chooses
the numbers of both kinds. There are a few segments to spare, so that a set
may leave out those with hardly any elements, which too many others share.

Sets with a common index entry form clusters. Chance matches chain unrelated
sets together, so clusters are split by sketches first: one bit per bucket of
elements says whether their number is odd. Two sets differ in at least as many
elements as their sketches differ in bits, so no link is cut. Inside what is
left, every pair is compared exactly. Both comparisons run in blocks of bounded
size, and only a spanning forest of the links leaves a task. So copies are
never expanded into pairs and no link is lost.

A text with fewer words than n has its whole sequence as the one element. A
text without words has an empty set and is linked with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import combinations_with_replacement, groupby, islice, product
from math import exp, factorial, lgamma, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.components import connected_components
from shopfloor.llm.texts import map_texts
from shopfloor.session import materialize

#: The largest size of a band over its smallest, and what a false candidate costs, in index entries.
BAND_GROWTH, CANDIDATE_COST = 1.2, 20
#: What it costs, in false candidates, if a set can't skip its sparse segments.
STUCK_COST = 10_000
#: Sets and elements of a block of a cluster.
BLOCK_SETS, BLOCK_ELEMENTS = 1500, 1_000_000
#: Sketches of a block of a cluster, and their bytes.
BLOCK_SKETCHES, BLOCK_SKETCH_BYTES = 12_000, 16_000_000
CACHED_WORDS = 300_000
#: Buckets of text hashes; at most so many numbers are sent to every executor.
FILTER_BUCKETS = 1 << 20
MIX, TURN = np.uint64(0x9E3779B97F4A7C15), np.uint64(29)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> TURN)) * MIX
    return (x ^ (x >> TURN)) * MIX


class WordHashes(dict):
    """64-bit hashes of words, kept for the next time."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def shingles(text: str, n: int, hashes: WordHashes) -> np.ndarray:
    """The distinct runs of ``n`` words as sorted 64-bit hashes."""
    words = text.encode().lower().split()  # lowers A-Z only
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = min(n, len(h))
    s = mixed(h[: len(h) - n + 1])
    for k in range(1, n):
        s = mixed(s + h[k : len(h) - n + 1 + k])
    return np.unique(s)


@cache
def band_start(band: int) -> int:
    """The smallest size of a set in a band."""
    return 1 if band == 0 else max(band_start(band - 1) + 1, int(band_start(band - 1) * BAND_GROWTH))


@cache
def bands(size: int, percent: int) -> list[int]:
    """The bands in which a set of ``size`` can meet similar ones that are as large or larger."""
    own = 0
    while band_start(own + 1) <= size:
        own += 1
    found, band = [own], own + 1
    while 100 * size >= percent * band_start(band):
        found.append(band)
        band += 1
    return found


@cache
def allocation(band: int, percent: int) -> tuple[int, int, int]:
    """For a band: segments indexed whole, segments indexed with one element
    left out, and how many sparse segments a set may skip. (0, 0, 0) if similar sets are equal."""
    largest = band_start(band + 1) - 1
    differ = (100 - percent) * 2 * largest // (100 + percent)
    if not differ:
        return 0, 0, 0
    best = (float("inf"), (0, 0, 0))
    for spare in {0, 1, 2, 4, *(differ * k // 16 for k in range(17))}:
        for open_ones in {(differ + 1 + spare) * k // 16 for k in range(9)}:
            whole = differ + 1 + spare - 2 * open_ones
            n = whole + open_ones
            mean = largest / n
            chance = [exp(-mean) * mean**k / factorial(k) for k in range(12)]
            # A segment of k elements agrees by chance with half to the power k.
            false = n * sum(c / 2**k for k, c in enumerate(chance) if k > 1)
            # A set with too many sparse segments must use them all, and meets many others there. The smallest have most.
            least = percent * band_start(band) / 100 / n
            few = [exp(-least) * least**k / factorial(k) for k in range(4)]
            sparse = whole * sum(few[:2]) + 2 * open_ones * sum(few)
            stuck = 1 - sum(exp(k * log(sparse) - sparse - lgamma(k + 1)) for k in range(spare + 1)) if sparse > 0 else 0
            cost = n + open_ones * mean + CANDIDATE_COST * (false + STUCK_COST * max(0.0, stuck))
            best = min(best, (cost, (whole, open_ones, spare)))
    return best[1]


def index_entries(s: np.ndarray, percent: int) -> np.ndarray:
    """Hashes under which a set is indexed; similar sets have one in common.

    Segments agree with a total weight of more than ``spare``, where one with
    room for a difference weighs 2. Such a segment can be larger by one
    element in the other set, so it is skipped at two elements or fewer but
    counted as sparse at three. If the sparse ones weigh ``spare`` or less,
    an agreeing segment is left that neither set skips.
    """
    out = []
    for band in bands(len(s), percent) if len(s) else ():
        whole, open_ones, spare = allocation(band, percent)
        n = whole + open_ones
        if not n:
            continue
        value = mixed(s + np.uint64(band))
        segment = ((value >> np.uint64(33)) % np.uint64(n)).astype(np.int64)
        total, size = np.zeros(n, np.uint64), np.bincount(segment, minlength=n)
        np.add.at(total, segment, value)
        used = np.ones(n, bool)
        if (size[:whole] < 2).sum() + 2 * (size[whole:] < 4).sum() <= spare:
            used[:whole], used[whole:] = size[:whole] > 1, size[whole:] > 2
        label = mixed(np.arange(n, dtype=np.uint64) + np.uint64(band << 32))
        out.append(mixed(total[used] ^ label[used]))
        if open_ones:
            left_out = (segment >= whole) & used[segment]
            out.append(mixed((total[segment[left_out]] - value[left_out]) ^ label[segment[left_out]]))
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def parity_sketches(s: np.ndarray, percent: int) -> list[bytes]:
    """The size of a set and its sketch, as 64-bit words. The sketch has a bit
    for each element or more, by powers of two. It comes in half the width too
    if a similar set can be small enough for that."""
    bits = 64
    while bits < len(s):
        bits *= 2
    buckets = (mixed(s) & np.uint64(bits - 1)).astype(np.int64)
    sketch = np.packbits((np.bincount(buckets, minlength=bits) & 1).astype(np.uint8))
    widths = [sketch]
    if bits > 64 and percent * len(s) <= 50 * bits:
        widths.append(sketch[: bits // 16] ^ sketch[bits // 16 :])
    return [np.uint64(len(s)).tobytes() + w.tobytes() for w in widths]


def set_hash(s: np.ndarray) -> int:
    return int(np.int64(xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63)))


def document_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, set_hash (null for an empty set), index entries and sketches of each document."""

    def load() -> Callable:
        seen: set[int] = set()
        known = WordHashes()

        def sets(texts: list[str]) -> tuple[None, list]:
            sizes, hashes, entries, sketches = [], [], [], []
            for t in texts:
                s = shingles(t, n, known)
                h = set_hash(s) if len(s) else None
                new = h is not None and h not in seen  # equal sets of one task are indexed once
                if len(seen) > 200_000:
                    seen.clear()
                seen.add(h)
                sizes.append(len(s))
                hashes.append(h)
                entries.append(index_entries(s, percent).view(np.int64) if new else None)
                sketches.append(parity_sketches(s, percent) if new else None)
            return None, [sizes, hashes, entries, sketches]

        return sets

    known = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    columns = {"n_shingles": pa.int64(), "set_hash": pa.int64(), "entries": pa.list_(pa.int64()), "sketches": pa.list_(pa.binary())}
    return map_texts(known, load, columns, ("doc_id", "text_hash"))


def entry_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows (entry, set_hash) in order: each set with the first of its entry."""
    last_entry, hub = None, 0
    for batch in batches:
        entry, of = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if not len(entry):
            continue
        new = np.r_[entry[0] != last_entry, entry[1:] != entry[:-1]]
        first = np.where(new, np.arange(len(entry)), 0)
        np.maximum.accumulate(first, out=first)
        hubs = of[first]
        if not new[0]:
            hubs[: int(np.argmax(new)) if new.any() else None] = hub
        last_entry, hub = entry[-1], hubs[-1]
        pairs = np.unique(np.stack([hubs, of], axis=1)[hubs != of], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def linked(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``left`` are similar to which of ``right``."""
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    flat = [np.concatenate(side) for side in (left, right)]
    row = [np.repeat(np.arange(len(n)), n) for n in sizes]
    common = np.intersect1d(np.unique(flat[0]), np.unique(flat[1]), assume_unique=True)
    at = [np.searchsorted(common, f) for f in flat]
    inside = [np.append(common, 0)[a] == f if len(common) else np.zeros(len(f), bool) for a, f in zip(at, flat, strict=True)]
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common), 4096):
        part = []
        for k in (0, 1):
            use = inside[k] & (at[k] >= start) & (at[k] < start + 4096)
            m = np.zeros((len(sizes[k]), min(4096, len(common) - start)), np.float32)
            m[row[k][use], at[k][use] - start] = 1
            part.append(m)
        shared += part[0] @ part[1].T
    return 100 * shared >= percent * (sizes[0][:, None] + sizes[1][None, :] - shared) - 1e-3


def near(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sketches of ``left`` can belong to sets similar to those of which of ``right``."""
    a, b = np.stack(left), np.stack(right)
    # Similar sets differ in at most this many elements.
    most = (100 - percent) * (a[:, :1] + b[:, 0]) // (100 + percent)
    out = np.empty(most.shape, bool)
    for at in range(0, len(a), 128):
        differ = np.zeros((len(a[at : at + 128]), len(b)), np.uint32)
        for word in range(1, a.shape[1]):
            differ += np.bitwise_count(a[at : at + 128, word, None] ^ b[:, word])
        out[at : at + 128] = differ <= most[at : at + 128]
    return out


def forest(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Edges from every set to the smallest that its links lead to."""
    top = np.iinfo(np.int64).max
    a, b = left.copy(), right.copy()
    while True:
        new_b = np.minimum(b, np.where(links, a[:, None], top).min(axis=0))
        new_a = np.minimum(a, np.where(links, new_b[None, :], top).min(axis=1))
        if (new_a == a).all() and (new_b == b).all():
            return list({(int(x), int(y)) for n, r in ((left, a), (right, b)) for x, y in zip(n, r, strict=True) if x != y})
        a, b = new_a, new_b


def compare_in_blocks(sets: DataFrame, compare: Callable[[list[np.ndarray], list[np.ndarray]], np.ndarray]) -> DataFrame:
    """Edges (a, b) that connect what ``compare`` links within a component.

    ``sets`` has component, set_hash, blocks (into how many the component is
    split) and elements, which ``compare`` gets as 64-bit words.
    """
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A set meets its own block and every other one of its component.
    block = F.pmod(F.xxhash64("set_hash"), "blocks").cast("int")
    other = sets.withColumn("own", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keyed = other.select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") <= F.col("other")).alias("left"), "set_hash", "elements")

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for at in range(0, batch.num_rows, 256) for r in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns), strict=True))
        for (_, i, j), group in groupby(rows, key=lambda r: r[:3]):
            sides: tuple[dict, dict] = ({}, {})
            for _, _, _, is_left, h, elements in group:
                sides[not is_left][h] = np.frombuffer(elements, np.uint64)
            tiles = [[list(islice(side, at, at + BLOCK_SETS)) for at in range(0, len(side), BLOCK_SETS)] for side in sides]
            pairs = combinations_with_replacement(tiles[0], 2) if i == j else product(*tiles)
            for left, right in pairs:
                links = compare([sides[0][h] for h in left], [sides[i != j][h] for h in right])
                if left is right:
                    np.fill_diagonal(links, False)
                some = links.any(axis=1), links.any(axis=0)
                if some[0].any():
                    found = forest(links[np.ix_(*some)], np.array(left, np.int64)[some[0]], np.array(right, np.int64)[some[1]])
                    a, b = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return keyed.repartition(parts, "component", "i", "j").sortWithinPartitions("component", "i", "j").mapInArrow(edges, "a long, b long")


def split_by_sketches(clusters: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``clusters`` (node, component) without links that the sketches rule out."""
    one_each = sets.filter("sketches IS NOT NULL").select("set_hash", "sketches").dropDuplicates(["set_hash"])
    rows = clusters.join(one_each, clusters["node"] == one_each["set_hash"]).select("component", "set_hash", F.explode("sketches").alias("elements"))
    # Sketches of one width are compared with each other.
    rows = materialize(rows.select(F.struct("component", F.length("elements").alias("width")).alias("component"), "set_hash", "elements"), "sketches")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_SKETCHES), F.ceil(F.sum("component.width") / BLOCK_SKETCH_BYTES)).cast("int")
    sizes = rows.groupBy("component").agg(blocks.alias("blocks"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return connected_components(compare_in_blocks(rows.join(sizes, "component"), partial(near, percent=percent)))


def similar_sets(docs: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """Edges (a, b) between set hashes that connect exactly what links connect."""
    entries = sets.filter("entries IS NOT NULL").select(F.explode("entries").alias("entry"), "set_hash")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = entries.repartition(parts, "entry").sortWithinPartitions("entry", "set_hash").mapInArrow(entry_links, "a long, b long")
    clusters = split_by_sketches(connected_components(candidates), sets, percent)
    one_each = sets.groupBy("set_hash").agg(F.min(F.struct("doc_id", "text_hash", "n_shingles")).alias("of"))
    members = materialize(clusters.join(one_each, clusters["node"] == one_each["set_hash"]).select("component", "set_hash", "of.*"), "members")
    sizes = members.groupBy("component").agg(F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_ELEMENTS)).cast("int").alias("blocks"))
    wanted = members.join(sizes, "component").select(F.col("doc_id").alias("__id"), "text_hash", "set_hash", "component", "blocks")
    # Most texts are in no cluster. Those whose hash falls in no member's bucket go before the shuffle.
    bucket = lambda h: F.pmod(h, F.lit(FILTER_BUCKETS)).alias("bucket")
    filled = members.select(bucket(F.col("text_hash"))).distinct()
    texts = docs.select("doc_id", "text").withColumn("__hash", F.xxhash64("text"))
    texts = texts.withColumn("bucket", bucket(F.col("__hash"))).join(F.broadcast(filled), "bucket", "left_semi")
    found = texts.hint("merge").join(wanted, (F.col("__hash") == F.col("text_hash")) & F.col("doc_id").eqNullSafe(F.col("__id")))

    def load() -> Callable:
        hashes = WordHashes()
        return lambda t: (None, [[shingles(x, n, hashes).tobytes() for x in t]])

    with_sets = map_texts(found, load, {"elements": pa.binary()}, ("component", "set_hash", "blocks"))
    return compare_in_blocks(with_sets, partial(linked, percent=percent))


def link_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, text_hash, n_shingles, component_id (the smallest
    id that links lead to) and is_first (whether it comes first in its
    component, by id, then by text).

    Documents link when their sets of ``n``-word shingles share ``percent``
    per cent of their union or more.
    """
    sets = materialize(document_sets(docs, n, percent), "sets")
    groups = connected_components(similar_sets(docs, sets, n, percent))
    rows = sets.select("doc_id", "text_hash", "n_shingles", "set_hash").join(groups, F.col("set_hash") == F.col("node"), "left")
    # Sets without a link to another stand for themselves.
    rows = rows.select("doc_id", "text_hash", "n_shingles", F.coalesce("component", "set_hash").alias("group"))
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    first = rows.filter("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("smallest"), F.min(place).alias("first"))
    return rows.join(first, "group", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.coalesce("smallest", "doc_id").alias("component_id"),
        F.coalesce(place.eqNullSafe(F.col("first")) | F.col("group").isNull(), F.lit(True)).alias("is_first"),
    )


def drop_similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component, the first. Documents
    without words stay, but rows that agree in id and text become one."""
    first = link_documents(docs, n, percent).filter("is_first").select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__first")).distinct()
    known = docs.withColumns({"__hash": F.xxhash64("text"), "__key": F.coalesce(F.col("doc_id"), F.lit(-1))}).dropDuplicates(["__hash", "__key"])
    kept = known.join(first, (F.col("__hash") == F.col("__first")) & (F.col("__key") == F.coalesce(F.col("__id"), F.lit(-1))), "left_semi")
    return kept.select(*docs.columns)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return link_documents(spark.read.parquet(f"{root}/documents.parquet"), n=3, percent=90).drop("text_hash", "is_first")
