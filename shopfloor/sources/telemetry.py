"""Validation, conforming and deduplication of the landed telemetry streams.

Raw rows carry wire text: timestamps as strings, statuses in mixed case and
the old 'maintance' spelling, redelivered copies. ``violations`` lists the
broken wire rules of a row in a fixed code order; rows without a violation
are conformed (typed ``ts``, normalised enums) and deduplicated on
``(id, machine_id, ts)``, keeping the copy with the earliest ``ingested_at``.
Deduplication orders copies within each shuffled message key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import rules, schemas
from shopfloor.functions.expressions import normalize_status, parse_wire_ts

# Violation codes in report order.
VIOLATION_CODES = [
    "empty_machine_id",
    "bad_timestamp",
    "bad_id_prefix",
    "unknown_event_type",
    "unknown_status",
    "unknown_result",
    "bad_severity",
    "defect_on_ok",
    "missing_defect",
]

_STATUS_WORDS = rules.STATES + [rules.WIRE_MAINTENANCE]


def _norm(c) -> F.Column:
    return F.lower(F.trim(F.col(c)))


def violation_checks(kind: str) -> list[tuple[str, F.Column]]:
    """(code, condition) pairs for one stream, in code order; a condition is
    true when the row breaks that rule."""
    idc = schemas.ID_COLUMN[kind]
    checks = [
        ("empty_machine_id", F.coalesce(F.trim(F.col("machine_id")), F.lit("")) == ""),
        ("bad_timestamp", parse_wire_ts("timestamp").isNull()),
        ("bad_id_prefix", ~F.coalesce(F.col(idc).startswith(schemas.ID_PREFIX[kind]), F.lit(False))),
    ]
    if kind == schemas.MACHINE_EVENTS:
        checks.append(("unknown_event_type", ~F.coalesce(F.col("event_type").isin(rules.EVENT_TYPES), F.lit(False))))
        bad_status = ~F.coalesce(_norm("status").isin(_STATUS_WORDS), F.lit(False))
        bad_prev = F.col("previous_status").isNotNull() & ~_norm("previous_status").isin(_STATUS_WORDS)
        checks.append(("unknown_status", bad_status | bad_prev))
    if kind == schemas.QUALITY_EVENTS:
        result = _norm("result")
        checks.append(("unknown_result", ~F.coalesce(result.isin(rules.RESULTS), F.lit(False))))
        sev = F.col("defect_severity")
        checks.append(("bad_severity", sev.isNotNull() & ~sev.between(1, 5)))
        has_detail = F.col("defect_type").isNotNull() | sev.isNotNull()
        lacks_detail = F.col("defect_type").isNull() | sev.isNull()
        checks.append(("defect_on_ok", F.coalesce((result == "ok") & has_detail, F.lit(False))))
        checks.append(("missing_defect", F.coalesce((result == "nok") & lacks_detail, F.lit(False))))
    return checks


def is_valid(kind: str) -> F.Column:
    """True when a raw row breaks no wire rule (a plain boolean, so the scan
    filter stays inside whole-stage code generation)."""
    broken = None
    for _, cond in violation_checks(kind):
        c = F.coalesce(cond, F.lit(False))
        broken = c if broken is None else (broken | c)
    return ~broken


def with_violations(raw: DataFrame, kind: str) -> DataFrame:
    """Add ``violations``: the array of broken rule codes (empty when valid).
    Built with concat_ws (which skips NULLs) and split rather than a lambda
    over an array, so it is code-generated."""
    codes = F.concat_ws(",", *[F.when(cond, F.lit(code)) for code, cond in violation_checks(kind)])
    arr = F.when(codes == "", F.array().cast("array<string>")).otherwise(F.split(codes, ","))
    return raw.withColumn("violations", arr)


def validate_stream(raw: DataFrame, kind: str) -> DataFrame:
    """Rows of one raw stream that break at least one wire rule, with their codes."""
    idc = schemas.ID_COLUMN[kind]
    v = with_violations(raw, kind)
    return v.where(F.size("violations") > 0).select(
        F.lit(kind).alias("stream"),
        F.col(idc).alias("id"),
        "machine_id",
        "timestamp",
        "ingested_at",
        "violations",
    )


def validate_events(raws: dict[str, DataFrame]) -> DataFrame:
    """Quarantine report over all three raw streams."""
    parts = [validate_stream(raws[k], k) for k in schemas.STREAMS if k in raws]
    return reduce(DataFrame.unionByName, parts)


def _typed(valid: DataFrame, kind: str, source_tz: str = "UTC") -> DataFrame:
    """Type and normalise valid raw rows (before deduplication)."""
    cols = []
    for name, _ in schemas.WIRE_FIELDS[kind]:
        if name == "timestamp":
            ts = parse_wire_ts("timestamp")
            cols.append((ts if source_tz == "UTC" else F.to_utc_timestamp(ts, source_tz)).alias("ts"))
        elif name in ("status", "previous_status"):
            cols.append(normalize_status(name).alias(name))
        elif name == "result":
            cols.append(_norm("result").alias("result"))
        else:
            cols.append(F.col(name))
    cols.append(F.col("ingested_at"))
    return valid.select(*cols)


def message_key(kind: str) -> list[str]:
    """What tells messages of a stream apart; copies agree in it."""
    return [schemas.ID_COLUMN[kind], "machine_id", "ts"]


def copy_order(typed: DataFrame, kind: str) -> list[str]:
    """The columns that rank copies of a message; the lowest is kept."""
    return ["ingested_at", *(c for c in typed.columns if c not in (*message_key(kind), "ingested_at"))]


def dedup_messages(typed: DataFrame, kind: str, within: Sequence[str] = ()) -> DataFrame:
    """One row per message (id, machine_id, ts): the copy ingested first.
    Ties on ingested_at are broken by the remaining columns, so the result
    does not depend on input order.

    Redelivered copies are rare, so a map-side partial aggregate would
    shrink little and cost a sort in the scan tasks, and so would a filter on
    a rank, which Spark also applies before the shuffle. Asking for the row
    without one before it keeps the only sort on the parallel side.

    ``within`` names columns that copies agree in too. Rows that already lie
    by some of these columns are not shuffled again."""
    w = Window.partitionBy(*message_key(kind), *within).orderBy(*[F.col(c).asc_nulls_first() for c in copy_order(typed, kind)])
    return typed.withColumn("_earlier", F.lag(F.lit(True)).over(w)).where(F.col("_earlier").isNull()).drop("_earlier")


def _order(df: DataFrame, kind: str) -> DataFrame:
    names = [("ts" if n == "timestamp" else n) for n, _ in schemas.WIRE_FIELDS[kind]] + ["ingested_at"]
    return df.select(*names)


def valid_rows(raw: DataFrame, kind: str) -> DataFrame:
    """Raw rows with no violation."""
    return raw.where(is_valid(kind))


def typed_rows(raw: DataFrame, kind: str) -> DataFrame:
    """Valid rows, typed and normalised, with their redelivered copies."""
    return _typed(valid_rows(raw, kind), kind)


def conform(raw: DataFrame, kind: str, source_tz: str = "UTC") -> DataFrame:
    """Typed, normalised, deduplicated rows of one stream. Producers on a host
    with another clock write its local time, still with a 'Z': name that zone
    in ``source_tz``."""
    return _order(dedup_messages(_typed(valid_rows(raw, kind), kind, source_tz), kind), kind)


def conform_machine_events(raw: DataFrame) -> DataFrame:
    return conform(raw, schemas.MACHINE_EVENTS)


def conform_sensor_metrics(raw: DataFrame) -> DataFrame:
    return conform(raw, schemas.SENSOR_METRICS)


def conform_quality_events(raw: DataFrame) -> DataFrame:
    return conform(raw, schemas.QUALITY_EVENTS)
