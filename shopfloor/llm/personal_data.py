"""Find personal data in texts.

Regular expressions propose spans, checksums and number ranges confirm them,
and words nearby raise the score. Four kinds are reported whenever they are
confirmed (email, ip, card, phone). Three more need either a checksum or a
telling word beside them: iban (mod-97), national_id and local_phone.

A null or empty text has no spans. A repeated row gets the same result each
time. Every search is linear in the length of the text.
"""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shopfloor.llm.spans import SPANS, apart, summarise_spans
from shopfloor.llm.texts import each, map_texts

KINDS = ("email", "ip", "card", "phone")
ORDER = {k: i for i, k in enumerate((*KINDS, "iban", "national_id", "local_phone"))}

#: Score of a confirmed span without context, and the words nearby that add CONTEXT_GAIN.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "national_id": 0.3, "local_phone": 0.3}
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "payment", "debit"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
    "national_id": ("ssn", "social security", "national id", "taxpayer"),
    "local_phone": ("phone", "tel", "call", "mobile", "fax"),
}
CONTEXT_GAIN, CONTEXT_CHARS = 0.3, 40

DIGIT = re.compile("[0-9]")
BEFORE_AT = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A run of digits without three more parts is taken whole, so that no run is read twice.
IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN_START = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9])")
#: Length of an international account number by country code.
IBAN_LENGTHS = {
    code: n
    for n, codes in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
        26: "DZ IR IS TR",
        27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
        29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for code in codes.split()
}
#: The rest of a number by its length; None stands for countries whose length isn't known.
IBAN_REST = {n: re.compile(rf"(?: ?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])") for n in set(IBAN_LENGTHS.values())}
IBAN_REST[None] = re.compile(r"(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
NATIONAL_ID = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international account number leaves 1 when divided by 97."""
    s = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in s[4:] + s[:4])) % 97 == 1


def byte(part: str) -> bool:
    """Whether a run of digits is at most 255, however long it is."""
    significant = part.lstrip("0")
    return len(significant) < 3 or len(significant) == 3 and int(significant) <= 255


def digits_of(s: str) -> str:
    return "".join(DIGIT.findall(s))


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses, found from their @ outwards: the part before it reaches back
    to the first other character or to the end of the address before."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and BEFORE_AT.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            last = domain.end()
            found.append((start, last))
        else:
            last = at + 1  # what follows an @ can't begin before it
        at = text.find("@", last)
    return found


def accounts(text: str) -> list[tuple[int, int]]:
    """International account numbers, each as long as its country has them.
    Those of other countries count where they overlap none of these."""
    fixed, other = [], []
    for m in IBAN_START.finditer(text):
        n = IBAN_LENGTHS.get(m[1])
        rest = IBAN_REST[n].match(text, m.end())
        if rest and mod_97(text[m.start() : rest.end()]):
            (fixed if n else other).append(("iban", m.start(), rest.end(), 1.0))
    fixed = apart(fixed, ())
    return [(a, b) for _, a, b, _ in [*fixed, *apart(other, fixed)]]


def find_personal_data(text: str) -> list[tuple[str, int, int, float]]:
    """Spans (kind, start, end, score) by start."""
    hits = [("email", a, b) for a, b in emails(text)]
    more: list[tuple[str, int, int]] = []
    if DIGIT.search(text):
        hits += [("ip", *m.span()) for m in IP.finditer(text) if m[1] and all(byte(p) for p in m[0].split("."))]
        hits += [("card", *m.span()) for m in CARD.finditer(text) if 12 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
        hits += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
        more += [("iban", a, b) for a, b in accounts(text)]
        more += [("national_id", *m.span()) for m in NATIONAL_ID.finditer(text)]
        more += [("local_phone", *m.span()) for m in LOCAL_PHONE.finditer(text)]
    base = [scored(text, *h) for h in hits]
    extra = apart([s for h in more if (s := scored(text, *h))[3] >= 0.5], base)
    return sorted([*base, *extra], key=lambda s: (s[1], ORDER[s[0]]))


def scored(text: str, kind: str, start: int, end: int) -> tuple[str, int, int, float]:
    near = f"{text[max(0, start - CONTEXT_CHARS):start]} {text[end:end + CONTEXT_CHARS]}".lower()
    told = any(re.search(rf"\b{w}", near) for w in CONTEXT[kind])
    return kind, start, end, round(min(1.0, BASE_SCORE[kind] + CONTEXT_GAIN * told), 2)


def mark_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and the spans of personal data of every document."""
    return map_texts(docs, partial(each, lambda t: (find_personal_data(t),), 1), {"spans": SPANS})


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = mark_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    return summarise_spans(found, KINDS, [f"n_{k}" for k in KINDS])
