"""Archived producer console logs: parse each line into a typed event,
pair fault start and end markers, and label every logged reading with the
fault it carries.

Lines are ordered by ``line_no`` within a run. A run can be as long as its
producer was up, so what carries over from line to line (the clock of the last
header, the fault in force) goes through ``operators.sequence``: blocks of
lines are ordered by themselves and joined by one summary row each. The helpers
cut by time, so a line number stands for a second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import rules
from shopfloor.operators import sequence
from shopfloor.session import materialize

#: A producer run's machine, and the lines of it that are ordered together.
RUN, BLOCK_LINES = ["run_id", "machine_id"], 5_000

T = r"(\d{2}:\d{2}:\d{2})"
MID = r"([^\s:|\[\]]+)"
NUM = r"(-?\d+(?:\.\d+)?)"

# Line forms of the producer console, anchored so a line matches wholly or not at all.
PATTERNS = {
    "transition": rf"^\[{T}\] {MID}: (\S+) -> (\S+) \(Reason: (.*)\)$",
    "cycle": rf"^\[{T}\] {MID}: Cycle #(\d+) completed$",
    "quality_ok": rf"^\[OK\] \[{T}\] {MID}: Quality check OK$",
    "quality_nok": rf"^\[NOK\] \[{T}\] {MID}: Quality check NOK - (\S+) \(severity: (\d+)\)$",
    "header": rf"^\[SENSORS\] \[{T}\] metrics collected:$",
    "reading": (
        rf"^\s+{MID}\s*\|\s*Temp:\s*{NUM}C\s*\|\s*Vib:\s*{NUM}mm/s\s*\|\s*Press:\s*{NUM}bar\s*"
        rf"\|\s*RPM:\s*(-?\d+)\s*\|\s*Power:\s*{NUM}kW\s*$"
    ),
    "fault_start": rf"^\[ANOMALY INJECTED\] {MID}: (\S+) for (\d+)s$",
    "fault_end": rf"^\[ANOMALY ENDED\] {MID}: (.*)$",
}


def _status(c) -> F.Column:
    s = F.lower(c)
    return F.when(s == rules.WIRE_MAINTENANCE, F.lit("maintenance")).otherwise(s)


def console_log_parse(logs: DataFrame) -> DataFrame:
    """One typed row per recognised console line (run_id, line_no, kind, ...)."""
    line = F.col("line")

    def g(kind, i):
        return F.regexp_extract(line, PATTERNS[kind], i)

    m = {k: line.rlike(p) for k, p in PATTERNS.items()}
    kind = (
        F.when(m["transition"], "transition")
        .when(m["cycle"], "cycle")
        .when(m["quality_ok"] | m["quality_nok"], "quality")
        .when(m["header"], "header")
        .when(m["reading"], "reading")
        .when(m["fault_start"], "fault_start")
        .when(m["fault_end"], "fault_end")
    )
    x = logs.withColumn("kind", kind).where(F.col("kind").isNotNull())
    k = F.col("kind")
    null_s = F.lit(None).cast("string")
    clock = (
        F.when(k == "transition", g("transition", 1))
        .when(k == "cycle", g("cycle", 1))
        .when(m["quality_ok"], g("quality_ok", 1))
        .when(m["quality_nok"], g("quality_nok", 1))
        .when(k == "header", g("header", 1))
    )
    machine = (
        F.when(k == "transition", g("transition", 2))
        .when(k == "cycle", g("cycle", 2))
        .when(m["quality_ok"], g("quality_ok", 2))
        .when(m["quality_nok"], g("quality_nok", 2))
        .when(k == "reading", g("reading", 1))
        .when(k == "fault_start", g("fault_start", 1))
        .when(k == "fault_end", g("fault_end", 1))
    )
    x = x.select(
        "run_id",
        "line_no",
        "kind",
        clock.alias("_clock"),
        machine.alias("machine_id"),
        F.when(k == "transition", _status(g("transition", 3))).alias("from_status"),
        F.when(k == "transition", _status(g("transition", 4))).alias("to_status"),
        F.when(k == "transition", g("transition", 5)).alias("reason"),
        F.when(k == "cycle", g("cycle", 3).cast("long")).alias("cycle_no"),
        F.when(m["quality_ok"], F.lit("ok")).when(m["quality_nok"], F.lit("nok")).otherwise(null_s).alias("result"),
        F.when(m["quality_nok"], g("quality_nok", 3)).alias("defect_type"),
        F.when(m["quality_nok"], g("quality_nok", 4).cast("int")).alias("severity"),
        F.when(k == "reading", g("reading", 2).cast("double")).alias("temperature"),
        F.when(k == "reading", g("reading", 3).cast("double")).alias("vibration"),
        F.when(k == "reading", g("reading", 4).cast("double")).alias("pressure"),
        F.when(k == "reading", g("reading", 5).cast("int")).alias("rpm"),
        F.when(k == "reading", g("reading", 6).cast("double")).alias("power"),
        F.when(k == "fault_start", g("fault_start", 2)).alias("fault_type"),
        F.when(k == "fault_start", g("fault_start", 3).cast("int")).alias("fault_duration_s"),
    )
    # A reading takes the clock of the run's latest earlier header.
    header = F.when(F.col("kind") == "header", F.col("_clock"))
    x = sequence.fill_forward(_by_line(x.withColumn("_header", header)), ["run_id"], ["line_no"], "_header", "_said", "_at", BLOCK_LINES, inclusive=False)
    x = x.withColumn("clock", F.when(F.col("kind") == "reading", F.col("_said")).otherwise(F.col("_clock")))
    cols = [
        "run_id", "line_no", "kind", "clock", "machine_id", "from_status", "to_status", "reason", "cycle_no", "result",
        "defect_type", "severity", "temperature", "vibration", "pressure", "rpm", "power", "fault_type", "fault_duration_s",
    ]
    return x.select(*cols)


def _by_line(lines: DataFrame) -> DataFrame:
    """``lines`` with a time that puts them in order."""
    return lines.withColumn("_at", F.timestamp_seconds("line_no"))


def _episode_bounds(parsed: DataFrame) -> DataFrame:
    """Fault starts with their end line, the last covered reading line
    (``cover_end``, NULL to the end of the run) and the covered count."""
    x = parsed.where(F.col("kind").isin("fault_start", "fault_end", "reading")).select(
        "run_id", "line_no", "kind", "machine_id", "fault_type", "fault_duration_s"
    )
    place = [RUN, ["line_no"]]
    is_r = F.col("kind") == "reading"
    x = _by_line(x).withColumns({"_one": is_r.cast("long"), "_end": F.when(F.col("kind") == "fault_end", F.col("line_no"))})
    x = sequence.running_sum(materialize(x, "log-lines"), *place, "_one", "_cum", "_at", BLOCK_LINES)
    x = materialize(x.withColumn("_reading", F.when(is_r, F.struct("line_no", "_cum"))), "log-lines")
    x = sequence.fill_backward(x, *place, "_end", "_end_line", "_at", BLOCK_LINES, inclusive=False)
    x = sequence.fill_backward(x, *place, "_reading", "_next_reading", "_at", BLOCK_LINES, inclusive=False)
    x = materialize(x.where(~is_r), "log-faults").join(x.groupBy(*RUN).agg(F.sum("_one").alias("_total")), RUN)
    ends = x.where(F.col("kind") == "fault_end").select(
        "run_id", "machine_id", F.col("line_no").alias("_end_line"), F.col("_next_reading").alias("_cover")
    )
    starts = x.where(F.col("kind") == "fault_start").join(ends, ["run_id", "machine_id", "_end_line"], "left")
    cover_cum = F.coalesce(F.col("_cover._cum"), F.col("_total"))
    return starts.select(
        "run_id",
        "machine_id",
        "fault_type",
        F.col("fault_duration_s").alias("declared_s"),
        F.col("line_no").alias("start_line"),
        F.col("_end_line").alias("end_line"),
        F.col("_cover.line_no").alias("cover_end"),
        (cover_cum - F.col("_cum")).alias("readings"),
    )


def log_fault_labels(parsed: DataFrame) -> DataFrame:
    """One row per logged fault start, paired with its end and the number of
    reading lines it covers (through the first reading after the end)."""
    return _episode_bounds(parsed).drop("cover_end")


def log_labelled_readings(parsed: DataFrame) -> DataFrame:
    """Every logged reading with its fault label ('normal' outside faults)."""
    ep = _episode_bounds(parsed)
    rd = parsed.where(F.col("kind") == "reading").select(
        "run_id", "line_no", "machine_id", "clock", "temperature", "vibration", "pressure", "rpm", "power",
        F.lit(None).cast("struct<fault_type:string,cover_end:bigint>").alias("_ep"),
    )
    st = ep.select(
        "run_id", F.col("start_line").alias("line_no"), "machine_id",
        F.lit(None).cast("string").alias("clock"),
        *[F.lit(None).cast(t).alias(c) for c, t in [("temperature", "double"), ("vibration", "double"), ("pressure", "double"), ("rpm", "int"), ("power", "double")]],
        F.struct("fault_type", "cover_end").alias("_ep"),
    )
    u = rd.unionByName(st).withColumn("_is_reading", F.col("_ep").isNull())
    u = sequence.fill_forward(_by_line(u), RUN, ["line_no"], "_ep", "_cur", "_at", BLOCK_LINES).where(F.col("_is_reading"))
    covered = F.col("_cur").isNotNull() & (F.col("_cur.cover_end").isNull() | (F.col("line_no") <= F.col("_cur.cover_end")))
    label = F.when(covered, F.col("_cur.fault_type")).otherwise(F.lit("normal"))
    return u.select(
        "run_id", "line_no", "machine_id", "clock", "temperature", "vibration", "pressure", "rpm", "power",
        label.alias("label"), (label != "normal").alias("anomalous"),
    )
