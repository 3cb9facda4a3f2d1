"""Machine state history: runs of one status, time per state and bucket,
the latest state, reason texts, transition audits, dwell audits, the
transition matrix and the downtime Pareto.

Input events are conformed machine events (``ts``, normalised status).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import rules
from shopfloor.functions.expressions import (
    US_PER_S,
    floor_instant,
    literal_map,
    reason_key,
    seconds_between,
)
from shopfloor.operators import sequence

M = "machine_id"


def as_of_lit(as_of) -> F.Column:
    """An as_of argument (ISO text, datetime or Column) as a timestamp column."""
    if isinstance(as_of, F.Column):
        return as_of
    return F.lit(as_of).cast("timestamp")


def state_intervals(me: DataFrame, as_of, bucket_s: int = sequence.DEFAULT_BUCKET_S) -> DataFrame:
    """Contiguous ``[start_ts, end_ts)`` runs of one status per machine.

    The status in force at an instant is that of the last event at or before
    it in ``(ts, event_id)`` order, whatever the event type, so a cycle event
    that replaced a status change still sets the status. Events after
    ``as_of`` are ignored and the last run is closed at ``as_of`` with
    ``is_open`` true."""
    end = as_of_lit(as_of)
    ev = me.where(F.col("ts") <= end)
    inst = (
        ev.groupBy(M, "ts")
        .agg(F.max(F.struct("event_id", "status", "reason")).alias("e"))
        .select(M, "ts", "e.event_id", "e.status", "e.reason")
    )
    inst = sequence.previous_row(inst, [M], ["ts"], ["status"], prefix="prev_", bucket_s=bucket_s)
    starts = inst.where(F.col("prev_status").isNull() | (F.col("prev_status") != F.col("status")))
    starts = sequence.next_row(starts, [M], ["ts"], ["ts"], prefix="next_", bucket_s=bucket_s)
    runs = starts.select(
        M,
        "status",
        F.col("ts").alias("start_ts"),
        F.coalesce(F.col("next_ts"), end).alias("end_ts"),
        "reason",
    ).where(F.col("end_ts") > F.col("start_ts"))
    return runs.select(
        M,
        "status",
        "start_ts",
        "end_ts",
        seconds_between("end_ts", "start_ts").alias("duration_s"),
        "reason",
        (F.col("end_ts") == end).alias("is_open"),
    )


def split_runs(iv: DataFrame, width_s: int, offset_s: int = 0, bucket_col: str = "bucket_start") -> DataFrame:
    """Cut runs at aligned bucket edges: one row per run and bucket it
    touches, with ``piece_us`` the microseconds of the run inside the bucket.
    A run yields as many rows as buckets it spans, so output grows with
    time covered, not with the square of anything."""
    w = width_s * US_PER_S
    s = F.unix_micros("start_ts")
    e = F.unix_micros("end_ts")
    first = F.unix_micros(floor_instant("start_ts", width_s, offset_s))
    last = F.unix_micros(floor_instant(F.timestamp_micros(e - F.lit(1)), width_s, offset_s))
    out = iv.withColumn("_b", F.explode(F.sequence(first, last, F.lit(w))))
    piece = F.least(e, F.col("_b") + F.lit(w)) - F.greatest(s, F.col("_b"))
    return out.withColumn("piece_us", piece).withColumn(bucket_col, F.timestamp_micros("_b")).drop("_b")


def time_in_state(iv: DataFrame, width_s: int = 3600, offset_s: int = 0, bucket_col: str = "hour_start") -> DataFrame:
    """Seconds per machine, bucket and state, with runs split at bucket edges."""
    pieces = split_runs(iv, width_s, offset_s, bucket_col)
    return (
        pieces.groupBy(M, bucket_col, "status")
        .agg(F.sum("piece_us").alias("_us"))
        .where(F.col("_us") > 0)
        .select(M, bucket_col, "status", (F.col("_us") / F.lit(float(US_PER_S))).alias("seconds"))
    )


def latest_state(me: DataFrame, iv: DataFrame | None = None) -> DataFrame:
    """Current status per machine: the event last in ``(ts, event_id)`` order.
    With runs given, ``status_since`` is the start of the machine's last run."""
    last = me.groupBy(M).agg(F.max(F.struct("ts", "event_id", "status")).alias("e"))
    out = last.select(M, F.col("e.status").alias("status"), F.col("e.ts").alias("last_ts"), F.col("e.event_id").alias("event_id"))
    if iv is None:
        return out
    since = iv.groupBy(M).agg(F.max("start_ts").alias("status_since"))
    return out.join(since, M, "left")


def _edge_map(d: dict) -> F.Column:
    return literal_map({f"{a}|{b}": v for (a, b), v in d.items()})


def transition_reasons(me: DataFrame) -> DataFrame:
    """Fill missing reasons with the standard texts of each transition."""
    key = F.concat_ws("|", F.col("previous_status"), F.col("status"))
    standard = F.try_element_at(_edge_map(rules.TRANSITION_REASONS), key)
    fallback = F.format_string("Transition from %s to %s", F.col("previous_status"), F.col("status"))
    change = F.when(F.col("previous_status").isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(standard, fallback))
    cycle = F.concat(F.lit("Cycle "), F.col("cycle_count").cast("string"), F.lit(" completed"))
    filled = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("event_type") == "cycle_complete", cycle)
        .when(F.col("event_type") == "status_change", change)
    )
    return me.select(
        "event_id",
        M,
        "ts",
        filled.alias("reason_filled"),
        (F.col("reason").isNull() & filled.isNotNull()).alias("filled"),
    )


def transition_audit(me: DataFrame, bucket_s: int = sequence.DEFAULT_BUCKET_S) -> DataFrame:
    """Label each status change legal, illegal or gap against the state graph.

    ``gap`` means the machine's previous event (any type, in ``(ts,
    event_id)`` order) shows a status other than ``previous_status``: a
    change went unreported."""
    legal = {f"{a}|{b}": True for a, bs in rules.LEGAL_EDGES.items() for b in bs}
    auto = {f"{a}|{b}": True for a, b in rules.AUTOMATIC_EDGES}
    ev = sequence.previous_row(me, [M], ["ts", "event_id"], ["status"], prefix="last_", bucket_s=bucket_s)
    key = F.concat_ws("|", F.col("previous_status"), F.col("status"))
    edge_legal = F.when(F.col("previous_status").isNull(), F.lit(False)).otherwise(
        F.coalesce(F.try_element_at(literal_map(legal), key), F.lit(False))
    )
    automatic = F.when(F.col("previous_status").isNull(), F.lit(False)).otherwise(
        F.coalesce(F.try_element_at(literal_map(auto), key), F.lit(False))
    )
    gap = F.col("last_status").isNotNull() & ~F.col("last_status").eqNullSafe(F.col("previous_status"))
    verdict = F.when(gap, "gap").when(edge_legal, "legal").otherwise("illegal")
    return ev.where(F.col("event_type") == "status_change").select(
        "event_id",
        M,
        "ts",
        "previous_status",
        "status",
        edge_legal.alias("edge_legal"),
        verdict.alias("verdict"),
        automatic.alias("automatic"),
    )


def dwell_audit(iv: DataFrame, profile: dict | None = None, tick_s: int = rules.TICK_S) -> DataFrame:
    """Mark closed runs short, normal or overrun against a dwell profile."""
    profile = profile or rules.DWELL_PROFILE
    lo = F.try_element_at(literal_map({k: float(v[0]) for k, v in profile.items()}), F.col("status"))
    hi = F.try_element_at(literal_map({k: float(v[1]) for k, v in profile.items()}), F.col("status"))
    d = F.col("duration_s")
    verdict = F.when(d < lo, "short").when(d > hi + F.lit(float(tick_s)), "overrun").when(lo.isNotNull(), "normal")
    progress = F.when(hi == 0, F.lit(0.0)).otherwise(F.least(F.lit(1.0), F.try_divide(d, hi)))
    return iv.where(~F.col("is_open")).select(
        M, "start_ts", "status", "duration_s", verdict.alias("verdict"), progress.alias("progress")
    )


def transitions(iv: DataFrame, bucket_s: int = sequence.DEFAULT_BUCKET_S) -> DataFrame:
    """Pairs of consecutive runs of a machine: (from run, to_status)."""
    nxt = sequence.next_row(iv, [M], ["start_ts"], ["status", "start_ts"], prefix="next_", ts="start_ts", bucket_s=bucket_s)
    return nxt


def transition_matrix(iv: DataFrame, bucket_s: int = sequence.DEFAULT_BUCKET_S) -> DataFrame:
    """Fleet transition counts, share of each source state's exits, and rate
    per hour spent in the source state."""
    pairs = transitions(iv, bucket_s).where(F.col("next_status").isNotNull())
    counts = pairs.groupBy(F.col("status").alias("from_status"), F.col("next_status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions")
    )
    hours = iv.groupBy(F.col("status").alias("from_status")).agg((F.sum("duration_s") / 3600.0).alias("_hours"))
    out = counts.join(F.broadcast(hours), "from_status", "left")
    share = F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_status"))
    return out.select(
        "from_status",
        "to_status",
        "transitions",
        share.alias("share"),
        F.try_divide(F.col("transitions"), F.col("_hours")).alias("rate_per_hour"),
    )


def downtime_pareto(iv: DataFrame, k: int = 3) -> DataFrame:
    """Top-k stop reasons per machine by time lost, with cumulative share."""
    stops = iv.where(F.col("status").isin(rules.STOP_STATES)).withColumn("_reason", reason_key("reason"))
    per = stops.groupBy(M, "_reason").agg(F.count(F.lit(1)).alias("stops"), F.sum("duration_s").alias("lost_s"))
    w = Window.partitionBy(M).orderBy(F.col("lost_s").desc(), F.col("_reason").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int"))
    ranked = ranked.withColumn("_cum", F.sum("lost_s").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    ranked = ranked.withColumn("_tot", F.sum("lost_s").over(Window.partitionBy(M)))
    return ranked.where(F.col("rank") <= k).select(
        M,
        "rank",
        F.col("_reason").alias("reason"),
        "stops",
        "lost_s",
        F.try_divide(F.col("_cum"), F.col("_tot")).alias("cumulative_share"),
    )
