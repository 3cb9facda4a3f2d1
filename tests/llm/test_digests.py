"""The digests of personal data and credentials against plain patterns over whole tables."""

import hashlib
import re

import pytest

from shopfloor.llm import personal_data, secrets_scan


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits(text):
    return re.sub(r"[^0-9]", "", text)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15),
}
SECRETS = {
    "assign": (
        r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[1]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,rules", [(personal_data.personal_data, PERSONAL), (secrets_scan.credentials, SECRETS)], ids=["personal", "secrets"])
def test_counts_and_digests(spark, data_dir, table, job, rules):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/{table}/documents.parquet").collect()}
    got = {r.doc_id: r for r in job(spark, f"{data_dir}/{table}").collect()}
    assert got.keys() == docs.keys()
    found = 0
    for doc_id, text in docs.items():
        spans = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (pattern, ok)) in enumerate(rules.items()) for m in re.finditer(pattern, text) if ok(m)]
        labels = [s[2] for s in sorted(spans)]
        row = got[doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest(), (doc_id, labels, row.spans)
        assert [row[f"n_{kind}"] for kind in rules] == [sum(s[1] == i for s in spans) for i in range(len(rules))]
        assert set(labels) <= set(row.spans.split(",")) or not labels
        found += len(labels)
    assert found
