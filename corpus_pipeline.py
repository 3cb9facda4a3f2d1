"""Turn a table of documents into packed training sequences.

Poor documents go, then passages that an earlier document holds, then near
copies. Credentials are masked, and what is left is packed into sequences.
Each stage is a function of (spark, docs, folder of the source tables); its
result is written and becomes the next one's ``docs``.

Null and empty texts are scored like others; those that stay are linked with
nothing, and are packed as a closing mark alone. Rows that agree in id and text
become one in the search for near copies. Of equal texts the smallest id stays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import additive_model, line_runs, packing, secrets_scan, shingle_join
from shopfloor.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    return additive_model.drop_poor_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that an earlier place holds, and documents of which nothing is left."""
    cut = line_runs.drop_repeated_runs(docs)
    left = cut.filter((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^ \t\n\x0B\f\r]"))
    size = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return left.withColumn("n_chars", size).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return shingle_join.drop_similar_documents(docs, n=5, percent=80)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secrets_scan.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2,048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("secret scans", mask_credentials),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
