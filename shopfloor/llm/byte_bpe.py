"""Encode texts with byte-level BPE, and decode the ids again.

A long text is divided into chunks that overlap, and the chunks are spread
over the cluster. Each is divided into pre-tokens and encoded by itself. Two
neighbours may disagree about the first pre-tokens of their overlap; they are
joined where both have a boundary, so the ids are those of the whole text.
Chunks end where a word ends, which is a boundary from wherever one starts,
so such a place exists in every overlap. Decoding concatenates the bytes of the ids.

A null or empty text has no ids. Repeated rows are encoded each by itself.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.texts import map_texts

#: What the vocabulary's merges never cross.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PRE_TOKENS = regex.compile(PRE_TOKEN)
CHUNK_CHARS, OVERLAP_CHARS = 32_768, 256
WORD_END = regex.compile(r"\S(?=\s)")
NOT_SPACE = regex.compile(r"\S")


@cache
def encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary in a file of ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})


@cache
def token_lengths(enc: tiktoken.Encoding) -> np.ndarray:
    """Bytes of each token, by id."""
    lengths = np.zeros(enc.n_vocab, np.int64)
    for token in enc.token_byte_values():
        lengths[enc.encode_single_token(token)] = len(token)
    return lengths


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def overlapping_chunks(text: str, size: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[tuple[int, int]]:
    """Start and end of each chunk. An end lies ``overlap`` or more characters
    behind the next start, after a word; only the last chunk ends with the text."""
    chunks, start = [], 0
    while True:
        end = WORD_END.search(text, start + size + overlap)
        if not end:
            return [*chunks, (start, len(text))]
        chunks.append((start, end.end()))
        start = end.end() - overlap


def pre_token_ends(text: str, overlap: int) -> Iterator[int]:
    """Where pre-tokens end in the first and last ``overlap`` characters.
    What lies between is skipped: the end of a word shortly before the last
    characters is a boundary too, so they are divided from there."""
    last, at = len(text) - overlap, 0
    for m in PRE_TOKENS.finditer(text):
        at = m.end()
        if at > overlap:
            break
        yield at
    else:
        return
    word = WORD_END.search(text, max(at, last - overlap) - 1, max(at, last))
    if at >= last:
        yield at
    for m in PRE_TOKENS.finditer(text, word.end() if word else at):
        if m.end() >= last:
            yield m.end()


def encode_chunk(enc: tiktoken.Encoding, text: str, overlap: int = OVERLAP_CHARS) -> tuple[bytes, list[int]]:
    """Ids of a chunk, and the pre-token boundaries in its first and last
    ``overlap`` characters: each place in the chunk, then the number of ids before it.
    White space is divided by what follows it, so only boundaries behind other
    characters count: up to there a part has the ids that it has in the whole text."""
    ids = enc.encode_ordinary(text)
    ends = [0, *(e for e in pre_token_ends(text, overlap) if NOT_SPACE.match(text, e - 1))]
    # No token crosses a boundary, so the bytes before it tell the tokens before it.
    places = np.cumsum([len(text[a:b].encode()) for a, b in pairwise([0, *ends])])
    before = np.searchsorted(np.cumsum(token_lengths(enc)[ids]), places, "right")
    return as_bytes(ids), [x for mark in zip(ends, before.tolist(), strict=True) for x in mark]


def stitch(chunks: list[tuple[bytes, list[int]]]) -> bytes:
    """Ids of a text from the ids and boundaries of its chunks, in order."""
    out, skip = [], 0
    for k, (ids, marks) in enumerate(chunks):
        if k + 1 == len(chunks):
            out.append(ids[4 * skip :])
            break
        here = dict(zip(marks[::2], marks[1::2], strict=True))
        after = chunks[k + 1][1]
        place, next_skip = next((p, n) for p, n in zip(after[::2], after[1::2], strict=True) if p in here and here[p] >= skip)
        out.append(ids[4 * skip : 4 * here[place]])
        skip = next_skip
    return b"".join(out)


def encode(docs: DataFrame, ranks: str, size: int = CHUNK_CHARS) -> DataFrame:
    """doc_id and ids (little-endian 32-bit integers) of every document."""
    long = F.length("text") > size
    short_ids = lambda: lambda texts: (None, [[as_bytes(encoding(ranks).encode_ordinary(t)) for t in texts]])
    short = map_texts(docs.filter(F.coalesce(~long, F.lit(True))), short_ids, {"ids": pa.binary()})

    def cut() -> Callable:
        def chunks(texts: list[str]) -> tuple[list[int], list[list]]:
            found = [(row, k, a, t[a:b]) for row, t in enumerate(texts) for k, (a, b) in enumerate(overlapping_chunks(t, size))]
            return [f[0] for f in found], [[f[i] for f in found] for i in (1, 2, 3)]

        return chunks

    # A row is known by its text, its id and the task that read it; equal rows of one task are counted apart below.
    known = docs.filter(long).withColumns({"__row": F.xxhash64("doc_id", "text"), "__task": F.spark_partition_id()})
    parts = map_texts(known, cut, {"k": pa.int32(), "start": pa.int64(), "chunk": pa.string()}, ("doc_id", "__row", "__task"))

    def encode_chunks() -> Callable:
        enc = encoding(ranks)
        return lambda texts: (None, list(zip(*(encode_chunk(enc, t) for t in texts), strict=True)) or [[], []])

    spread = parts.repartition("__row", "__task", "k")
    coded = map_texts(spread, encode_chunks, {"ids": pa.binary(), "marks": pa.list_(pa.int64())}, ("doc_id", "__row", "__task", "k", "start"), "chunk")

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        copies = int((rows["k"] == 0).sum())
        once = rows.drop_duplicates("k").sort_values("k")
        placed = [(ids, [m + start * (i % 2 == 0) for i, m in enumerate(marks)]) for ids, marks, start in zip(once["ids"], once["marks"], once["start"], strict=True)]
        return pd.DataFrame({"doc_id": [rows["doc_id"].iloc[0]] * copies, "ids": [stitch(placed)] * copies})

    return short.unionByName(coded.groupBy("__row", "__task").applyInPandas(join, short.schema))


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` with the bytes that its ids stand for."""
    columns = encoded.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoding(ranks)
        for batch in batches:
            texts = [enc.decode_bytes(np.frombuffer(ids, "<u4").tolist()) for ids in batch.column(columns.index("ids")).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*columns, "decoded"])

    return encoded.mapInArrow(run, encoded.withColumn("decoded", F.lit(b"").cast("binary")).schema)


def token_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of each document, and digests of its ids and of the text they decode to."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = decode(encode(spark.read.parquet(f"{root}/documents.parquet"), ranks), ranks)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
