"""All stages of the corpus pipeline, one after the other, over real texts and odd rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopfloor.session import materialize

#: Made up for the test.
KEY = "q8Zt3LmX0vRb7KcY2nWd"


@pytest.fixture(scope="module")
def stages(spark, data_dir, tmp_path_factory):
    """The documents and what each stage made of them, and the id of the text that the copies repeat."""
    source, root = f"{data_dir}/sf0.01", str(tmp_path_factory.mktemp("corpus"))
    docs, labels = (spark.read.parquet(f"{source}/{t}.parquet") for t in ("documents", "labels"))
    good = docs.join(labels.where("quality = 1"), "doc_id", "left_semi").where("size(split(text, ' ')) > 200").orderBy("doc_id").select("doc_id", "text").limit(2).collect()
    text, other = good[0].text, good[1].text
    # No line of this copy is repeated, but its shingles are.
    near_copy = "\n".join(" ".join(["changed", *line.split()[1:]]) for line in text.split("\n"))
    rows = [
        (900_001, text),
        (900_002, near_copy),
        (900_003, f'api_key = "{KEY}" ' + " ".join(reversed(other.split()))),
        (900_004, None),
        (900_005, ""),
        (900_006, " \n\t\n"),
        (900_006, " \n\t\n"),
        (None, " ".join(other.split()[::2])),
    ]
    odd = spark.createDataFrame([(i, t, None, None, None if t is None else len(t)) for i, t in rows], docs.schema)
    docs.unionByName(odd).write.parquet(f"{root}/documents.parquet")
    labels.write.parquet(f"{root}/labels.parquet")
    out = [spark.read.parquet(f"{root}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        out.append(materialize(stage(spark, out[-1], root), name.replace(" ", "-")))
    return out, labels, good[0].doc_id


def test_stages_keep_the_columns_and_make_no_documents(stages):
    tables, _, _ = stages
    for before, after in zip(tables[:-2], tables[1:-1], strict=True):
        assert after.dtypes == before.dtypes
        assert 0 < after.count() <= before.count()
        assert after.select("doc_id").exceptAll(before.select("doc_id")).count() == 0


def test_good_documents_stay_and_poor_ones_go(stages):
    tables, labels, _ = stages
    held_out = labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    kept = tables[1].select("doc_id", F.lit(1).alias("kept"))
    share = {r.quality: r.share for r in held_out.join(kept, "doc_id", "left").groupBy("quality").agg((F.count("kept") / F.count("*")).alias("share")).collect()}
    assert share[1] > 0.95 and share[0] < 0.3


def test_one_copy_stays(stages):
    tables, _, original = stages
    ids = [{r.doc_id for r in t.select("doc_id").collect()} for t in tables]
    assert {original, 900_001, 900_002} <= ids[1]
    assert original in ids[2] and 900_001 not in ids[2] and 900_002 in ids[2]  # equal lines go first
    assert original in ids[3] and 900_002 not in ids[3]


def test_credentials_are_masked(stages):
    tables, _, _ = stages
    assert [t.where(F.contains("text", F.lit(KEY))).count() for t in tables[3:5]] == [1, 0]


def test_every_document_left_is_packed_whole(stages):
    tables, _, _ = stages
    left, pieces = tables[4], tables[5].toPandas()
    assert set(pieces["doc_id"].dropna()) == {r.doc_id for r in left.select("doc_id").collect() if r.doc_id is not None}
    for _, p in pieces.dropna(subset=["doc_id"]).sort_values("piece").groupby("doc_id"):
        if p["piece"].is_unique:  # not a repeated row
            assert p["start"].tolist() == [0, *p["length"].cumsum()[:-1]]
    for _, s in pieces.sort_values("offset").groupby("sequence_id"):
        assert s["offset"].tolist() == [0, *s["length"].cumsum()[:-1]] and s["length"].sum() <= 2048
