"""Count the tokens that a byte-level BPE vocabulary makes of each text.

Only counts are needed, so no ids are made: a word starts as its bytes, every
merge joins two neighbours, and what is left are bytes minus merges. A heap
holds the neighbours that can be joined, lowest rank first, and a linked list
what stands beside what, so even a word of a million letters takes little more
than linear time. Words that were counted before are looked up.

Names of special tokens inside a text count as one token each, as the
vocabulary's own library has it. A null or empty text has no tokens. Rows are
counted each by itself, so repeated rows, a hot source or a very long text
need no care, and nothing is shuffled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from heapq import heapify, heappop, heappush
from operator import itemgetter

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.texts import map_texts

#: What merges never cross.
WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Letters that the tokenizer library's older Unicode tables may not know as such; its own splitter takes texts with them.
RARE_LETTER = regex.compile(
    r"(?V1)[\u0558\u058B\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7F1\uAB6C\uAB6D[[\p{L}\p{N}]&&[\U00010000-\U0010FFFF]]]"
)
#: Words whose counts a task keeps at hand, and the longest of them.
CACHED_WORDS, CACHED_LENGTH = 300_000, 40
#: The characters that stand for bytes in a vocabulary file: printable ones for themselves, the others from 256 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
STAND_INS = {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*PRINTABLE}))}


@dataclass(frozen=True)
class Merges:
    """Merges by rank. Symbols are numbered: bytes first, then merged ones."""

    ranks: dict[int, int]  # by left symbol << 32 | right symbol
    joined: list[int]  # the symbol that a merge makes, by rank

    @classmethod
    def of(cls, pairs: list[tuple[str, str]]) -> Merges:
        number = dict(STAND_INS)
        for a, b in pairs:
            number.setdefault(a + b, len(number))
        return cls({number[a] << 32 | number[b]: rank for rank, (a, b) in enumerate(pairs)}, [number[a + b] for a, b in pairs])

    def count(self, word: bytes) -> int:
        """How many symbols are left of ``word`` once all merges are done,
        lowest rank first and from the left among equals."""
        symbols, n = list(word), len(word)
        rank_of = self.ranks.get
        ranks = [rank_of(a << 32 | b, -1) for a, b in zip(symbols, word[1:])]  # of a symbol with the next; -1: none
        ranks.append(-1)
        heap = [r * n + i for i, r in enumerate(ranks) if r >= 0]
        if not heap:
            return n
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        left = n
        while heap:
            r, i = divmod(heappop(heap), n)
            if ranks[i] != r:
                continue  # one of the two has been joined with another since
            symbol = symbols[i] = self.joined[r]
            left -= 1
            j = after[i]
            ranks[j] = -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                r = ranks[i] = rank_of(symbol << 32 | symbols[k], -1)
                if r >= 0:
                    heappush(heap, r * n + i)
            else:
                ranks[i] = -1
            h = before[i]
            if h >= 0:
                r = ranks[h] = rank_of(symbols[h] << 32 | symbol, -1)
                if r >= 0:
                    heappush(heap, r * n + h)
        return left


class WordCounts(dict):
    """The number of tokens of a word, made when first asked for."""

    def __init__(self, merges: Merges) -> None:
        self.merges = merges

    def __missing__(self, word: str) -> int:
        count = self.merges.count(word.encode())
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = count
        return count


@cache
def token_counter(path: str) -> Callable[[str], int]:
    """A function from a text to its number of tokens, by the vocabulary file
    at ``path``; tasks of one worker share it."""
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = spec["added_tokens"]
    if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in special):
        raise ValueError(f"{path} is no plain byte-level vocabulary")
    counts = WordCounts(Merges.of(spec["model"]["merges"]))
    splitter = Tokenizer.from_file(path).pre_tokenizer
    names = sorted((t["content"] for t in special), key=len, reverse=True)
    any_name = regex.compile("|".join(map(regex.escape, names)) or r"(?!)")

    def count_part(text: str) -> int:
        if not text.isascii() and RARE_LETTER.search(text):
            words = (text[a:b] for _, (a, b) in splitter.pre_tokenize_str(text))
        else:
            words = map(itemgetter(0), WORD.finditer(text))
        return sum(map(counts.__getitem__, words))

    def count(text: str) -> int:
        parts = any_name.split(text)
        return sum(map(count_part, parts)) + len(parts) - 1

    return count


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, n_bytes (of the text in UTF-8) and n_tokens of every document."""

    def load() -> Callable:
        count = token_counter(path)
        return lambda texts: (None, [[len(t.encode()) for t in texts], [count(t) for t in texts]])

    return map_texts(docs, load, {"n_bytes": pa.int64(), "n_tokens": pa.int64()})


def token_counts(spark: SparkSession, root: str, tokenizers: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than ``limit`` tokens."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(spark.read.parquet(f"{root}/documents.parquet"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
