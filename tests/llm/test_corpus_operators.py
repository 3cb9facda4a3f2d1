"""Operators that compare rows with each other, against brute force."""

import numpy as np
from pyspark.sql import functions as F

from shopfloor.llm import line_runs, sharding, shingle_join, vector_search


def test_shards_are_even_and_keep_equal_texts_together(odd_docs, spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text").unionByName(odd_docs.select("doc_id", "text"))
    got = sharding.shard_by_bytes(docs, 4).toPandas()
    assert len(got) == docs.count() and got.groupby(["text_crc32", "size"])["shard"].nunique().max() == 1
    size = got.groupby("shard")["size"].sum()
    assert size.max() - size.min() < 0.001 * size.sum()
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_blocks_of_groups_combine_level_by_level(spark):
    groups = spark.range(3000).selectExpr("id", "1 + id * 37 % 1000 AS bytes")
    got = sharding.balanced_groups(groups, 5, block=30).join(groups, "id").groupBy("shard").agg(F.sum("bytes").alias("b")).toPandas()["b"]
    assert len(got) == 5 and got.max() - got.min() < 0.01 * got.sum()


def test_vector_search_is_exact(spark):
    rng = np.random.default_rng(3)
    vectors = [(int(i), [float(v) for v in rng.normal(size=6)]) for i in range(700)] + [(900, [1.0] * 6), (901, [1.0] * 6), (901, [1.0] * 6)]
    odd = [(1000, None), (1001, [float("nan")] * 6), (1002, [None] * 6), (None, [1.0] * 6), (1100, [1.0] * 5)]
    table = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<double>")
    got = [tuple(r) for r in vector_search.top_products(table, F.col("vec_id") % 100 == 0, 10).orderBy("query_id", "rank").collect()]
    usable = sorted({(i, tuple(np.floor(1024 * np.array(v)).astype(int))) for i, v in vectors})
    want = []
    for i, v in usable:
        if i % 100 == 0:
            best = sorted((-int(np.dot(v, w)), j) for j, w in usable if j != i)[:10]
            want += [(i, k + 1, j, -s) for k, (s, j) in enumerate(best)]
    assert got == want


def test_pivots_rule_out_far_clusters(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 16)) * 4
    vectors = [(i, [float(x) for x in centres[i % 12] + rng.normal(size=16) * 0.05]) for i in range(6000)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    usable = vector_search.scaled(table, 1024)
    placed = vector_search.with_distances(usable, vector_search.choose_pivots(usable))
    rows = placed.orderBy("vec_id").collect()
    ids, x, at = (np.array([r[c] for r in rows]) for c in ("vec_id", "v", "at"))
    queries = placed.filter("vec_id % 100 = 0")
    scored, exact = 0, {}
    for q in range(0, 6000, 100):
        products = np.where(ids == q, -(2**62), x @ x[q])
        order = np.lexsort((ids, -products))[:10]
        exact[q] = float(products[order[-1]])
        found, scores, count = vector_search.best_in_block((q, x[q], at[q]), (ids, x, at), 10, float("-inf"))
        assert found.tolist() == ids[order].tolist() and scores.tolist() == products[order].tolist()
        scored += count
    assert scored < 0.35 * 60 * 6000
    to_beat = spark.createDataFrame(list(exact.items()), "vec_id long, least double")
    cells = vector_search.summarise_cells(placed)
    assert vector_search.open_cells(queries.join(to_beat, "vec_id"), cells).count() < 0.35 * 60 * cells.count()


def test_vector_search_of_odd_tables(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 40)  # several blocks for each cell
    copies = [(i, [0.5, -0.25, 1.0], 7, "x") for i in range(300)] + [(i, [], 0, "") for i in (600, 601)] + [(700, [1e6] * 4, 1, "far"), (701, [2e6] * 4, 1, "far")]
    names = "vec_id long, embedding array<double>, part int, home string"
    got = vector_search.top_products(spark.createDataFrame(copies, names), F.col("vec_id") % 100 == 0, 3).orderBy("query_id", "rank")
    near = 512 * 512 + 256 * 256 + 1024 * 1024
    want = [(q, k + 1, v, near) for q, best in ((0, (1, 2, 3)), (100, (0, 1, 2)), (200, (0, 1, 2))) for k, v in enumerate(best)]
    assert [tuple(r) for r in got.collect()] == [*want, (600, 1, 601, 0), (700, 1, 701, 4 * 1_024_000_000 * 2_048_000_000)]
    assert vector_search.top_products(spark.createDataFrame([], names), F.col("vec_id") % 100 == 0).count() == 0


def linked_by_hand(rows, n, percent):
    """Each row's component id, from all pairs."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    ids = [[i for (i, _), h in zip(rows, group, strict=True) if h == g and i is not None] for g in group]
    return sorted((str(i), len(s), str(min(m, default=None))) for (i, _), s, m in zip(rows, sets, ids, strict=True))


def test_shingle_join_finds_every_link(odd_docs):
    rng = np.random.default_rng(5)
    words = [f"w{k}" for k in range(400)]
    rows = [(r.doc_id, r.text) for r in odd_docs.select("doc_id", "text").collect()]
    for size in (4, 12, 60, 300):
        base = list(rng.choice(words, size))
        for copy in range(25):
            changed = [str(rng.choice(words)) if rng.random() < 0.02 * (copy % 3) else w for w in base]
            rows.append((1000 + len(rows), " ".join(changed)))
    docs = odd_docs.sparkSession.createDataFrame(rows, "doc_id long, text string")
    for n, percent in ((3, 90), (5, 80)):
        got = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in shingle_join.link_documents(docs, n, percent).collect())
        assert got == linked_by_hand(rows, n, percent)
    kept = shingle_join.drop_similar_documents(odd_docs)
    assert kept.columns == odd_docs.columns and kept.filter("text LIKE 'word%'").count() == 1


def test_sketches_never_rule_out_similar_sets():
    rng = np.random.default_rng(8)
    for size in (1, 9, 60, 64, 70, 500, 1030):
        whole = rng.integers(1, 2**63, size, dtype=np.uint64)
        for drop in range(0, size // 5 + 1, max(1, size // 40)):
            part = whole[drop:]
            a, b = ({len(x): np.frombuffer(x, np.uint64) for x in shingle_join.parity_sketches(s, 80)} for s in (whole, part))
            common = a.keys() & b.keys()
            assert common and all(shingle_join.near([a[w]], [b[w]], 80).all() for w in common)
    unrelated = [np.frombuffer(shingle_join.parity_sketches(rng.integers(1, 2**63, 500, dtype=np.uint64), 80)[0], np.uint64) for _ in range(20)]
    assert shingle_join.near(unrelated, unrelated, 80).sum() == 20


def test_later_copies_of_passages_go(odd_docs, spark):
    long, short = " ".join(f"p{k}" for k in range(40)), "good day"
    rows = [(1, f"{short}\n{long}\n\n{long} b\nend"), (2, f"{short}\nnew\n{long}\n\n{long} b"), (3, f"{long}\n{short}"), (4, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.text) for r in line_runs.drop_repeated_runs(docs).collect()}
    assert got == {rows[0], (2, f"{short}\nnew"), rows[2], rows[3], rows[4]}
    assert line_runs.drop_repeated_runs(odd_docs).count() == odd_docs.count()


def test_first_copies_stay_whole_where_copies_overlap(spark):
    line = " ".join(f"p{k}" for k in range(30))
    docs = spark.createDataFrame([(1, "\n".join([line] * 4)), (2, f"{line}\n{line}\nnew")], "doc_id long, text string")
    assert {tuple(r)[:2] for r in line_runs.drop_repeated_runs(docs).collect()} == {(1, f"{line}\n{line}"), (2, "new")}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.shard_by_bytes(none).count() == 0
    assert shingle_join.link_documents(none).count() == 0
    assert line_runs.drop_repeated_runs(none).count() == 0
