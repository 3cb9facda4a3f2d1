"""Repair conversations whose turns were lost, repeated, emptied or mislabelled.

A sound conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn. A turn may be kept, given another role, deleted,
or inserted without text; the cheapest edits win, and among equally cheap ones
the first in the alphabet.

The edits are found by parsing. The grammar has a symbol for every way from
one state of a conversation to another ("after a user turn" to "after an
assistant turn"), and each symbol is two others in a row. A cell holds, for a
span of turns and a symbol, the least cost and its audit: the initials of the
edits, with insertions closed over. Cells are combined from short spans to long
ones. As a state says all that matters about what came before, every split of a
span gives the same cell, so one is enough and the work grows with the number
of turns. Audits of one cost are never the beginning of each other, so the
least of a span is made of the least of its parts.

Conversations are cut into blocks of turns, spread over the cluster however
long one is. Only a letter for each turn's role and fault meets in one place.
Turns of equal number are taken by role, then text. Nulls read as one space in
roles and texts, turns without number come first, and turns without
conversation belong to one of their own. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.session import materialize

SPACE = " \t\n\x0b\x0c\r"
RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
#: How a turn moves a conversation on, by the initial of its role; states are the initials seen last.
MOVES = {"s": [("", "s")], "u": [("", "u"), ("s", "u"), ("a", "u")], "a": [("u", "a")]}
STATES = ("", "s", "u", "a")
#: Faults: blank, duplicate, truncated or none.
BLANK, COPY, CUT, SOUND = "bct-"
#: Most turns and characters of a block.
BLOCK_TURNS, BLOCK_CHARS = 512, 2_000_000

Cell = dict[tuple[str, str], tuple[int, str]]  # from and to which state: least cost and its audit


def least(found: list[tuple[tuple[str, str], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for way, edits in found:
        if way not in cell or edits < cell[way]:
            cell[way] = edits
    return cell


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    both = [((a, c), (x[0] + right[b, c][0], x[1] + right[b, c][1])) for (a, b), x in left.items() for c in STATES if (b, c) in right]
    return least(both)


def inserted() -> Cell:
    """The cell of a span without turns: what insertions alone can do."""
    once = least([((s, s), (0, "")) for s in STATES] + [(way, (INSERT, "I")) for role in ROLES for way in MOVES[role]])
    return joined(once, once)


@cache
def turn_cell(initial: str, fault: str) -> Cell:
    """The cell of one turn and what may be inserted behind it."""
    found = [((s, s), (DELETE, "D")) for s in STATES]
    if fault in (CUT, SOUND):
        extra = TRUNCATED * (fault == CUT)
        found += [(way, (extra, "K")) for way in MOVES.get(initial, [])]
        found += [(way, (extra + RELABEL, "R")) for role in ROLES for way in MOVES[role]]
    return joined(least(found), inserted())


@lru_cache(100_000)
def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and audit of the best repair of turns with these roles and faults."""
    cells = [turn_cell(i, f) for i, f in zip(initials, faults, strict=True)]
    while len(cells) > 1:
        rest = cells[len(cells) & ~1 :]
        cells = [joined(a, b) for a, b in zip(cells[::2], cells[1::2])] + rest
    whole = joined(inserted(), cells[0]) if cells else inserted()
    return min(whole[way] for way in (("", ""), ("", "a")) if way in whole)


def edited(audit: str, initials: str, state: str) -> Iterator[tuple[str, int, str]]:
    """Each edit of ``audit``, the position of its turn (for insertions the
    next one's) and the state behind it."""
    at = 0
    for edit in audit:
        if edit == "K":
            state = initials[at]
        elif edit != "D":
            state = "a" if state == "u" else "u"
        yield edit, at, state
        at += edit != "I"


def in_blocks(turns: DataFrame) -> DataFrame:
    """The turns in order, many to a row: conv_id, block (rising), initials
    and faults (a letter each), roles, texts, and the lowest, highest and
    number of different turn numbers."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    rows = turns.select("conv_id", "turn", text("role"), text("text")).withColumn("digest", F.sha2("text", 256))
    # Only texts that a conversation holds twice are looked up; min() of a struct takes null as lowest.
    again = rows.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d"))
    twice = again.agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))
    later = F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)).alias("later")
    marked = rows.join(twice, same, "left").select("conv_id", "turn", "role", "text", later)
    # The beginning of a text is enough to spread turns; whole texts would be sampled to the driver.
    spread = marked.withColumn("start", F.substring("text", 1, 16)).repartitionByRange("conv_id", "turn", "role", "start")
    ordered = spread.sortWithinPartitions("conv_id", "turn", "role", "text").drop("start")
    columns = "block bigint, initials string, faults string, roles array<string>, texts array<string>, low bigint, high bigint, numbers bigint"
    schema = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL(columns)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, size, before = TaskContext.get().partitionId() << 36, [], 0, None

        def out() -> pa.RecordBatch:
            numbers = [h[1] for h in held if h[1] is not None]
            row = [held[0][0], block, *("".join(h[i] for h in held) for i in (2, 3)), *([h[i] for h in held] for i in (4, 5))]
            row += [min(numbers, default=None), max(numbers, default=None), len(set(numbers))]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names=schema.names)

        for batch in batches:
            types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.string()), *[pa.int64()] * 3]
            for conv, number, role, text, later in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and (held[0][0] != conv or len(held) == BLOCK_TURNS or size > BLOCK_CHARS):
                    yield out()
                    block, held, size = block + 1, [], 0
                here = conv, number, role, text
                said = text.rstrip(SPACE)
                fault = BLANK if not said else COPY if later or here == before else SOUND if said[-1] in ".!?" else CUT
                held.append((conv, number, role[:1] if role[:1] in MOVES else "-", fault, role, text))
                size += len(text)
                before = here
        if held:
            yield out()

    return ordered.mapInArrow(cut, schema)


def parsed(blocks: DataFrame) -> DataFrame:
    """A row for each conversation: what is wrong with it, cost and audit of
    its repair, and ``pieces``: each block's share of the audit, the state
    before it and the number of repaired turns before it."""
    parts = F.sort_array(F.collect_list(F.struct("block", "initials", "faults", "low", "high", "numbers")))
    whole = blocks.groupBy("conv_id").agg(parts.alias("parts"))
    piece = "pieces array<struct<block: bigint, audit: string, state: string, turns: bigint>>"
    counts = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    schema = T.StructType([blocks.schema["conv_id"], *T.StructType.fromDDL(counts + piece)])

    def review(parts: list[dict]) -> tuple:
        initials, faults = ("".join(p[k] for p in parts) for k in ("initials", "faults"))
        cost, audit = cheapest_edits(initials, faults)
        numbered = [p for p in parts if p["numbers"]]
        shared = sum(a["high"] == b["low"] for a, b in zip(numbered, numbered[1:]))
        gaps = numbered[-1]["high"] - numbered[0]["low"] + 1 - sum(p["numbers"] for p in numbered) + shared if numbered else 0
        illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
        pieces, steps = [], edited(audit, initials, "")
        block_of = [p["block"] for p in parts for _ in p["initials"]]
        turns, state = 0, ""
        # An insertion belongs to the turn before it, or to the first.
        for block, group in groupby(steps, lambda s: block_of[max(0, s[1] - (s[0] == "I"))]):
            group = list(group)
            share = "".join(s[0] for s in group)
            pieces.append({"block": block, "audit": share, "state": state, "turns": turns})
            turns, state = turns + len(share) - share.count("D"), group[-1][2]
        return gaps, *(faults.count(f) for f in (BLANK, COPY, CUT)), illegal, cost, audit, pieces

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.struct([("block", pa.int64()), ("audit", pa.string()), ("state", pa.string()), ("turns", pa.int64())]))]
        for batch in batches:
            rows = [review(p) for p in batch.column(1).to_pylist()]
            made = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=schema.names)

    return whole.mapInArrow(run, schema)


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``turns`` (conv_id, turn, role, text) to

    - a report: conv_id, gaps (missing turn numbers), blank, duplicate and
      truncated turns, illegal (neighbours that don't follow each other), cost and audit
    - the repaired turns: conv_id, turn (from 0), role, text
    """
    blocks = materialize(in_blocks(turns), "turn-blocks")
    found = materialize(parsed(blocks), "parsed-conversations")
    shares = found.select(F.explode("pieces").alias("p")).select("p.*").withColumnRenamed("turns", "first")
    schema = T.StructType([blocks.schema["conv_id"], *T.StructType.fromDDL("turn bigint, role string, text string")])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                initials, roles, texts, audit, state, first = (c[i].as_py() for c in batch.columns[1:])
                kept = [
                    (roles[at] if edit == "K" else ROLES[now], "" if edit == "I" else texts[at])
                    for edit, at, now in edited(audit, initials, state)
                    if edit != "D"
                ]
                conv = batch.column(0).take(pa.array([i] * len(kept), pa.int64()))
                made = [pa.array(range(first, first + len(kept)), pa.int64()), *(pa.array([k[j] for k in kept], pa.string()) for j in (0, 1))]
                yield pa.RecordBatch.from_arrays([conv, *made], names=schema.names)

    joined_blocks = blocks.join(shares, "block").select("conv_id", "initials", "roles", "texts", "audit", "state", "first")
    return found.drop("pieces"), joined_blocks.mapInArrow(apply, schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of the conversation's ``role:text`` lines. A
    digest needs its lines in order, so one task reads a conversation, a batch at a time."""
    schema = T.StructType([turns.schema["conv_id"], T.StructField("sha256", T.StringType())])
    ordered = turns.select("conv_id", F.concat_ws(":", "role", "text").alias("line"), "turn").repartition("conv_id").sortWithinPartitions("conv_id", "turn")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        out = lambda kind: pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([digest.hexdigest()])], names=schema.names)
        for batch in batches:
            kind = batch.schema.field(0).type
            for here, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if digest is None or here != conv:
                    if digest is not None:
                        yield out(kind)
                    conv, digest = here, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
        if digest is not None:
            yield out(kind)

    return ordered.mapInArrow(run, schema)
