"""Token counts against the library that owns the vocabulary."""

import os
import random

import pytest
from tokenizers import Tokenizer

from shopfloor.llm import token_counts


@pytest.fixture(scope="module")
def vocabulary(tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    return path, lambda text: len(library.encode(text, add_special_tokens=False))


def test_every_character_is_counted_as_the_library_does(vocabulary):
    count, library = token_counts.token_counter(vocabulary[0]), vocabulary[1]
    for start in range(0, 0x40000, 64):
        text = " ".join(f"a{chr(c)}b 1{chr(c)}2 .{chr(c)}.{chr(c)}{chr(c)}x" for c in range(start, start + 64) if not 0xD800 <= c < 0xE000)
        assert count(text) == library(text), hex(start)


def test_random_texts(vocabulary):
    count, library = token_counts.token_counter(vocabulary[0]), vocabulary[1]
    draw = random.Random(1)
    pieces = ["a", "b", "the", "<|endoftext|>", "<|", "|>", "endoftext", " ", "  ", "\n", "\n\n", "é", "ß", "1", "23", "'s", "'", "漢", "\U0001f600", "\U00010450", "\x1c", "\x85", "!?"]
    for _ in range(5000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 14)))
        assert count(text) == library(text), repr(text)
    assert count("ab" * 100_000) == library("ab" * 100_000)  # one word


def test_every_row_is_counted(odd_docs, vocabulary):
    got = sorted(map(str, token_counts.count_tokens(odd_docs, vocabulary[0]).collect()))
    want = [f"Row(doc_id={r.doc_id}, n_bytes={len((r.text or '').encode())}, n_tokens={vocabulary[1](r.text or '')})" for r in odd_docs.collect()]
    assert got == sorted(want)
    assert token_counts.count_tokens(odd_docs.limit(0), vocabulary[0]).count() == 0


def test_documents(spark, data_dir, vocabulary):
    got = {r.doc_id: tuple(r)[1:] for r in token_counts.token_counts(spark, f"{data_dir}/odd").collect()}
    for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").collect():
        n = vocabulary[1](r.text or "")
        assert got.pop(r.doc_id) == (len((r.text or "").encode()), n, n > 512)
    assert not got
