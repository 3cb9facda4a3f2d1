"""Find credentials in texts.

Three patterns are always reported: a value assigned to a telling name
(assign), cloud access keys (access) and long hexadecimal strings (hex).
Other long strings near a telling word are reported (novel) when they add
nearly as many compressed bytes as random characters would. The compressor is
primed with common identifiers and given the text around the candidate, so
names, paths and repeated values come out cheap. Such a string is taken to its
full end, with the lines or parts that continue it.

A null or empty text has no spans, and repeated rows get equal results.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from functools import cache, partial
from itertools import pairwise

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.spans import SPANS, summarise_spans
from shopfloor.llm.texts import each, map_texts

KINDS = ("assign", "access", "hex")
ORDER = {k: i for i, k in enumerate((*KINDS, "novel"))}

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
SENSITIVE = re.compile(r"(?:passw|secret|token|credential|private|bearer|auth|api.?key|access.?key)", re.IGNORECASE | re.ASCII)

#: Words that code and configuration repeat; they prime the compressor.
IDENTIFIERS = (
    b"password secret token api_key access_key private_key client_secret authorization bearer basic credential username "
    b"configuration application environment production development localhost database connection string default value "
    b"function return import export class public static const package module request response header content-type "
    b"application/json https://www. http:// .example.com /usr/local/lib/python/site-packages /home/user/ index.html "
    b"get_user_name set_property_value initialize controller service manager handler factory component container "
    b"abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 aaaaaaaaaaaaaaaa 0000000000000000 ----------------"
)
#: What may stand between the parts of one credential: line breaks, also escaped ones, quotes and dots.
GAP = re.compile(r"""(?:[\s"'+,>.~\\]|\\r)*""")
SOLID = re.compile(r"[A-Za-z0-9+/_=-](?:.*[A-Za-z0-9+/_=-])?", re.DOTALL)
#: The short line that closes a wrapped key, and whether an end mark follows.
LAST_LINE = re.compile(r"(?:\s{1,64}|(?:\\r)?\\n)([A-Za-z0-9+/_=-]++)(?=(?:\s|\\r|\\n)*(-----END)|[ \t]*(?:[\r\n]|\Z))")
#: Least width of a wrapped key, and the usual widths of base64 lines.
WRAPPED_CHARS, WRAPS = 40, (64, 76)
#: Length from which a string is looked at, and how much of it is judged at a time.
LEAST_CHARS, STRETCH_CHARS = 16, 256
CONTEXT_CHARS = 64
#: Marginal compressed bytes per character from which a string counts as random. Base64 gives 0.75, hexadecimal 0.5.
NOVEL_BYTES = 0.6


@cache
def compressor() -> zstandard.ZstdCompressor:
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=9, dict_data=primed, write_content_size=False, write_checksum=False)


def novelty(around: str, candidate: str) -> float:
    """Compressed bytes that ``candidate`` adds to ``around``, per character."""
    size = lambda s: len(compressor().compress(s.encode()))
    return (size(f"{around}{candidate}") - size(around)) / len(candidate)


def novel_from(text: str, start: int, end: int, inner: list[tuple[int, int]]) -> tuple[int, float] | None:
    """Where a string begins to look random, and its score: at ``start`` or
    behind one of the telling words ``inner`` that it holds. Long strings are
    judged stretch by stretch, so a regular part doesn't hide a random one."""
    starts = [start, *(b for _, b in inner)]
    stops = [*(a for a, _ in inner), end]
    for at, stop in zip(starts, stops, strict=True):
        for a in range(at, max(stop, at + 1), STRETCH_CHARS):
            for b in sorted({min(a + STRETCH_CHARS, end), min(a + STRETCH_CHARS, stop)}):
                if b - a >= LEAST_CHARS:
                    around = text[max(0, a - 2 * CONTEXT_CHARS) : a] + text[b : b + CONTEXT_CHARS]
                    if (score := novelty(around, text[a:b])) >= NOVEL_BYTES:
                        return at, round(min(1.0, score), 2)
    return None


def find_novel(text: str) -> list[tuple[str, int, int, float]]:
    """Random strings with a telling word on either side or in them. Those
    that adjoin, such as the lines of a key, are one span."""
    words = [m.span() for m in SENSITIVE.finditer(text)]
    runs = [m.span() for m in CANDIDATE.finditer(text)] if words else []
    word_starts, word_ends = [a for a, _ in words], [b for _, b in words]
    joins = [False, *(b[0] - a[1] <= CONTEXT_CHARS and bool(GAP.fullmatch(text, a[1], b[0])) for a, b in pairwise(runs)), False]
    judged: dict[int, tuple[int, float] | None] = {}
    found: dict[int, tuple[int, float]] = {}

    def take(i: int, beside: int) -> None:
        start, end = runs[i]
        told = words[bisect_left(word_ends, start - CONTEXT_CHARS) : bisect_right(word_starts, end + CONTEXT_CHARS)]
        adjoins = beside in found and joins[max(i, beside)]
        if i in found or not (told or adjoins):
            return
        if i not in judged:
            judged[i] = novel_from(text, start, end, [w for w in told if start <= w[0] and w[1] <= end])
        if judged[i]:
            found[i] = judged[i]
        elif adjoins and end - start == runs[beside][1] - runs[beside][0] >= WRAPPED_CHARS:  # another line of the same key
            found[i] = start, found[beside][1]

    for i in range(len(runs)):
        take(i, i - 1)
    for i in reversed(range(len(runs))):
        take(i, i + 1)
    spans: list[tuple[str, int, int, float]] = []
    for i in sorted(found):
        (start, score), end = found[i], runs[i][1]
        width = end - runs[i][0]
        rest = LAST_LINE.match(text, end) if width >= WRAPPED_CHARS else None
        if rest and len(rest[1]) < width and (rest[2] or width in WRAPS and len(rest[1]) % 4 == 0):
            end = rest.end(1)
        if spans and (i - 1 in found and joins[i] or start < spans[-1][2]):
            _, start, before, best = spans.pop()
            end, score = max(before, end), max(best, score)
        spans.append(("novel", start, end, score))
    return spans


def beside(text: str, spans: list[tuple], taken: list[tuple]) -> list[tuple]:
    """What is left of ``spans`` outside ``taken``. The few characters before
    an assignment belong to its name and are left out."""
    out: list[tuple] = []
    taken, k = sorted(taken, key=lambda s: s[1]), 0
    for kind, start, end, score in spans:
        while k < len(taken) and taken[k][1] < end:
            other, a, b, _ = taken[k]
            if a > start and (other != "assign" or a - start >= LEAST_CHARS):
                out.append((kind, start, a, score))
            start = max(start, b)
            if b > end:
                break
            k += 1
        if start < end:
            out.append((kind, start, end, score))
    parts = ((kind, SOLID.search(text, start, end), score) for kind, start, end, score in out)
    return [(kind, *part.span(), score) for kind, part, score in parts if part]


def find_secrets(text: str) -> list[tuple[str, int, int, float]]:
    """Spans (kind, start, end, score) by start."""
    base = [("assign", *m.span(), 1.0) for m in ASSIGN.finditer(text) if len(m[1]) >= 12] if "=" in text or ":" in text else []
    base += [("access", *m.span(), 1.0) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    base += [("hex", *m.span(), 1.0) for m in HEX.finditer(text)]
    return sorted([*base, *beside(text, find_novel(text), base)], key=lambda s: (s[1], ORDER[s[0]]))


def mark_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and the spans of credentials of every document."""
    return map_texts(docs, partial(each, lambda t: (find_secrets(t),), 1), {"spans": SPANS})


def masked(text: str) -> str:
    """``text`` with each stretch of credentials replaced by [secret]."""
    done, out = 0, []
    for _, start, end, _ in find_secrets(text):
        if end > done:
            if start >= done:
                out += [text[done:start], "[secret]"]
            done = end
    return "".join([*out, text[done:]])


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with credentials replaced in the text and n_chars adjusted.
    A null text comes out empty; other columns are unchanged."""
    keep = [c for c in docs.columns if c != "text"]
    out = map_texts(docs, partial(each, lambda t: (masked(t),), 1), {"text": pa.string()}, keep)
    if "n_chars" in keep:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def credentials(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of credentials in each document."""
    found = mark_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    return summarise_spans(found, KINDS, [f"n_{k}" for k in KINDS])
