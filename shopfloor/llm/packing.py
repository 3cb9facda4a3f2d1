"""Pack tokenised documents into training sequences of a fixed length.

Documents are cut only where they are longer than a sequence. The pieces of
each partition are packed by vector best fit: a sequence has room for tokens,
for documents and for attention cost (the sum of squared piece lengths), and
a piece, longest first, goes to the sequence that suits all three best.

Each task packs the pieces of its own rows, a bounded number at a time, so a
hot source or a very long document costs no more than its share. Only pieces of
sequences that stay part-filled are shuffled, and packed again. Sequence numbers are unique but not consecutive. A null or empty
text is one piece that holds only the separator; repeated rows are packed as
often as they occur.
"""

from __future__ import annotations

import os
import struct
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.llm.texts import map_texts
from shopfloor.session import materialize

#: Distinct words whose ids a task keeps at hand, and pieces that it packs together.
CACHED_WORDS, PIECES_AT_ONCE = 400_000, 40_000
SEPARATOR = b"\0\0\0\0"


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds. The defaults for documents and attention cost
    are the most that ``tokens`` allows, so only tokens limit."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048

    def __post_init__(self) -> None:
        if self.documents < 1 or self.attention < self.tokens**2:
            raise ValueError("a sequence must have room for one piece of full length")


def little_endian(ids: list[int]) -> bytes:
    return struct.pack("<%dI" % len(ids), *ids)


class WordIds(dict):
    """The ids of a word in UTF-8, as little-endian 32-bit integers, made when
    first asked for.

    The tokenizer lowers case, never joins what white space divides, and takes
    a run of letters as one unit. So a text's ids are those of its words, and a
    word of Latin letters needs only the merges, not the normaliser.
    """

    #: The characters that stand for bytes which have no printable one of their own.
    STAND_INS = {b: 256 + i for i, b in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}
    LAST_LATIN = "\u024f"

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        #: Special tokens, which the tokenizer also finds by name inside a text.
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merges = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:  # short words are the frequent ones
            short = [(w, ids) for w, ids in self.items() if len(w) <= 8]
            self.clear()
            self.update(short[: CACHED_WORDS // 2])
        if word[-1:] in (b".", b",") and word[-2:-1].isalnum():
            ids = self[word[:-1]] + self[word[-1:]]
        elif word.isalpha():  # ASCII letters only
            ids = little_endian([t.id for t in self.merges.tokenize(word.decode().lower())])
        else:
            text = word.decode()
            lower = text.lower()  # a dotted capital I becomes a letter and a mark, which the tokenizer divides
            if text.isalpha() and lower.isalpha() and max(text) <= self.LAST_LATIN and unicodedata.is_normalized("NFC", text):
                units = lower.encode().decode("latin-1").translate(self.STAND_INS)
                ids = little_endian([t.id for t in self.merges.tokenize(units)])
            else:
                ids = little_endian(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = ids
        return ids


@cache
def word_ids(path: str) -> Callable[[str], bytes]:
    """A function from a text to its ids; tasks of one worker share it."""
    known = WordIds(path)

    def ids(text: str) -> bytes:
        if any(name in text for name in known.special):
            return little_endian(known.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(known.__getitem__, text.encode().split()))

    return ids


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048) -> DataFrame:
    """Each document's ids and a closing separator, cut into pieces of at most
    ``length``: doc_id, piece, start, length, ids_crc32."""

    def load() -> Callable:
        ids = word_ids(tokenizer)

        def cut(texts: list[str]) -> tuple[list[int], list[list[int]]]:
            rows: list[int] = []
            out: list[tuple[int, int, int, int]] = []
            for row, text in enumerate(texts):
                all_ids = ids(text) + SEPARATOR
                for piece, at in enumerate(range(0, len(all_ids), 4 * length)):
                    part = all_ids[at : at + 4 * length]
                    rows.append(row)
                    out.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            return rows, list(zip(*out, strict=True)) or [[]] * 4

        return cut

    return map_texts(docs, load, {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()})


def best_fit(lengths: np.ndarray, capacity: Capacity, by: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece.

    ``by`` names what picks a sequence among those with room in every
    capacity: ``norm`` the least room left over (as a vector), ``dot`` the
    room that points most in the direction of the piece.
    """
    most = np.array([capacity.tokens, capacity.documents, capacity.attention], np.float64)
    sequence, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    whole = lengths == capacity.tokens  # each fills a sequence
    sequence[whole] = np.arange(whole.sum())
    order = np.argsort(-lengths, kind="stable")[whole.sum() :]
    least = int(lengths.min(initial=capacity.tokens))
    room, number, n_open, n_made = np.empty((3, 1024)), np.empty(1024, np.int64), 0, int(whole.sum())
    weight = np.array([1.0, 0.01, 0.01])[:, None]  # tokens first; the others break near ties
    for i in order:
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2]) / most
        left = room[:, :n_open] - need[:, None]
        fits = np.flatnonzero(left.min(axis=0) >= -1e-12) if n_open else ()
        if len(fits):
            if by == "norm":
                k = fits[np.argmin((weight * left[:, fits] ** 2).sum(axis=0))]
            else:
                k = fits[np.argmax((weight * room[:, fits] * need[:, None]).sum(axis=0))]
            offset[i] = round((1 - room[0, k]) * capacity.tokens)
            sequence[i] = number[k]
            room[:, k] = left[:, k]
        else:
            sequence[i] = n_made
            n_made += 1
            if n_open == room.shape[1]:
                room, number = np.concatenate([room, np.empty_like(room)], axis=1), np.concatenate([number, number])
            k, n_open = n_open, n_open + 1
            number[k], room[:, k] = sequence[i], 1 - need
        if room[0, k] * capacity.tokens < least - 0.5 or room[:, k].min() <= 1e-12:  # full: the last open one takes its place
            n_open -= 1
            room[:, k], number[k] = room[:, n_open], number[n_open]
    return sequence, offset


def pack(pieces: DataFrame, capacity: Capacity | None = None, by: str = "norm") -> DataFrame:
    """``pieces`` with sequence_id and offset. Each task packs its own pieces
    first. Those whose sequence is not full are packed once more in as few
    tasks as hold them, so small partitions cost no extra sequences."""
    capacity = capacity or Capacity()

    def within_tasks(rows: DataFrame, first_id: int) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            first, held, n = first_id + (TaskContext.get().partitionId() << 36), [], 0

            def packed() -> pd.DataFrame:
                nonlocal first
                part = pd.concat(held, ignore_index=True)
                lengths = part["length"].to_numpy()
                sequence, offset = best_fit(lengths, capacity, by)
                part["sequence_id"], part["offset"] = first + sequence, offset
                part["__full"] = np.bincount(sequence, lengths)[sequence] == capacity.tokens
                first += int(sequence.max()) + 1
                return part

            for batch in batches:
                if len(batch):
                    held.append(batch)
                    n += len(batch)
                if n >= PIECES_AT_ONCE:
                    yield packed()
                    held, n = [], 0
            if n:
                yield packed()

        added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()), T.StructField("__full", T.BooleanType())]
        return rows.mapInPandas(run, T.StructType([*pieces.schema, *added]))

    placed = materialize(within_tasks(pieces, 0), "packed")
    rest = placed.filter(~F.col("__full")).select(*pieces.columns)
    again = within_tasks(rest.repartition(max(1, -(-rest.count() // PIECES_AT_ONCE))), 1 << 62)
    return placed.filter("__full").unionByName(again).drop("__full")


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of 2,048 tokens."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(spark.read.parquet(f"{root}/documents.parquet"), path))
