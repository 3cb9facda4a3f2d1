"""Conversation repair against trying every repair. All turns are made up for the test."""

import hashlib
import random
import re
from itertools import product

from shopfloor.llm import conversations

SOUND = re.compile(r"(s?(ua)+)?")


def by_trial(initials: str, faults: str) -> tuple[int, str]:
    """The cheapest edits among all that use at most two insertions in a row."""
    runs = ["", "u", "a", "ua", "au"]
    options = []
    for role, fault in zip(initials, faults, strict=True):
        extra = 3 * (fault == "t")
        edits = [(4, "D", "")]
        if fault in "t-":
            edits += [(extra, "K", role), (extra + 3, "R", "u"), (extra + 3, "R", "a")]
        options.append([(c + 3 * len(r), e + "I" * len(r), out + r) for c, e, out in edits for r in runs])
    tried = product([(3 * len(r), "I" * len(r), r) for r in runs], *options)
    return min((sum(x[0] for x in t), "".join(x[1] for x in t)) for t in tried if SOUND.fullmatch("".join(x[2] for x in t)))


def test_cheapest_edits_of_all():
    kinds = list(product("sua-", "bct-"))
    cases = [(), *((k,) for k in kinds), *product(kinds, kinds)]
    draw = random.Random(4)
    cases += [tuple(draw.choices(kinds, k=3)) for _ in range(60)]
    for case in cases:
        initials, faults = "".join(k[0] for k in case), "".join(k[1] for k in case)
        assert conversations.cheapest_edits(initials, faults) == by_trial(initials, faults), (initials, faults)


def plainly_repaired(rows):
    """Report and lines of one conversation, turn by turn from the left."""
    spaced = lambda x: " " if x is None else x
    rows = sorted((n is not None, n or 0, spaced(r), spaced(t)) for n, r, t in rows)
    initials, faults, seen = "", "", set()
    for _, _, role, text in rows:
        said = text.strip(" \t\n\x0b\x0c\r")
        faults += "b" if not said else "c" if (role, text) in seen else "-" if said[-1] in ".!?" else "t"
        initials += role[0] if role[:1] in ("s", "u", "a") else "-"
        seen.add((role, text))
    best = {"": (0, "", [])}  # by the initial seen last
    moves = {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")}
    names = {"u": "user:", "a": "assistant:"}

    def with_insertions(states):
        for _ in range(2):
            more = [(b, (c + 3, e + "I", out + [names[b]])) for a, (c, e, out) in states.items() for b in "ua" if (a, b) in moves]
            for b, x in more:
                states[b] = min(states.get(b, x), x)
        return states

    with_insertions(best)
    for (_, _, role, text), i, f in zip(rows, initials, faults, strict=True):
        found = [(a, (c + 4, e + "D", out)) for a, (c, e, out) in best.items()]
        if f in "t-":
            extra = 3 * (f == "t")
            found += [(i, (c + extra, e + "K", [*out, f"{role}:{text}"])) for a, (c, e, out) in best.items() if (a, i) in moves]
            found += [(b, (c + extra + 3, e + "R", [*out, names[b] + text])) for a, (c, e, out) in best.items() for b in "ua" if (a, b) in moves]
        best = {}
        for b, x in found:
            best[b] = min(best.get(b, x), x)
        with_insertions(best)
    cost, audit, lines = min(best[s] for s in ("", "a") if s in best)
    numbers = {n for known, n, _, _ in rows if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *(faults.count(f) for f in "bct"), illegal, cost, audit), lines


def test_repair_equals_the_plain_way(spark):
    draw = random.Random(9)
    texts = ["Yes.", "No!", "Why?  ", "cut off", "", " \n", None, "Yes.", *(f"word {i}." for i in range(8))]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    rows = [(c, draw.choice([*range(12), None]), draw.choice(roles), draw.choice(texts)) for c in [1, None, *range(2, 60)] for _ in range(draw.randint(1, 9))]
    rows += [(77, i, ("user", "assistant")[i % 2], f"line {i % 900}.") for i in range(1500)]  # longer than a block
    rows += [(78, None, "user", "Same.")] * 700
    turns = spark.createDataFrame([(*r, 5) for r in rows], "conv_id long, turn long, role string, text string, block int").repartition(7)
    report, repaired = conversations.repair(turns)
    want = {}
    for c, *turn in rows:
        want.setdefault(c, []).append(turn)
    want = {c: plainly_repaired(t) for c, t in want.items()}
    assert {r.conv_id: tuple(r)[1:] for r in report.collect()} == {c: w[0] for c, w in want.items()}
    lines = {}
    for r in repaired.orderBy("conv_id", "turn").collect():
        lines.setdefault(r.conv_id, []).append((r.turn, f"{r.role}:{r.text}"))
    assert lines == {c: list(enumerate(w[1])) for c, w in want.items() if w[1]}
    digests = {r.conv_id: r.sha256 for r in conversations.conversation_digests(repaired).collect()}
    assert digests == {c: hashlib.sha256("\n".join(w[1]).encode()).hexdigest() for c, w in want.items() if w[1]}


def test_no_turns(spark):
    report, repaired = conversations.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == 0 and repaired.count() == 0 and conversations.conversation_digests(repaired).count() == 0
