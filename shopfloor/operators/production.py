"""Production: cycle counts from sampled counters, OEE per machine and
time bucket, OEE rollups, machine statistics, the fleet summary and hourly
throughput.

OEE components are kept as sums (``run_s``, ``planned_s``, ``cycles``,
``ideal_s``, ``ok``, ``inspected``) so every rollup recomputes ratios from
summed components and never averages ratios. Seconds are summed as integer
microseconds before dividing, so totals are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import rules
from shopfloor.functions.expressions import (
    HOUR_S,
    SHIFT_OFFSET_S,
    SHIFT_WIDTH_S,
    US_PER_S,
    floor_instant,
    round_half_up,
    seconds_between,
    shift_no,
)
from shopfloor.operators import sequence
from shopfloor.operators.states import split_runs

M = "machine_id"


def cycle_deltas(me: DataFrame, qe: DataFrame, bucket_s: int = sequence.DEFAULT_BUCKET_S) -> DataFrame:
    """Parts made between successive counter observations of each machine.

    Status events hold the count before that instant's part and inspections
    the count after it, so an observation is the largest counter among rows
    at one instant. The first observation gives 0; a drop is a controller
    reset and gives the new counter."""
    obs = (
        me.select(M, "ts", "cycle_count")
        .unionByName(qe.select(M, "ts", "cycle_count"))
        .groupBy(M, "ts")
        .agg(F.max("cycle_count").alias("cycle_count"))
    )
    obs = sequence.previous_row(obs, [M], ["ts"], ["cycle_count"], prefix="prev_", bucket_s=bucket_s)
    diff = F.col("cycle_count") - F.col("prev_cycle_count")
    restart = F.coalesce(diff < 0, F.lit(False))
    cycles = F.when(F.col("prev_cycle_count").isNull(), F.lit(0).cast("long")).when(restart, F.col("cycle_count")).otherwise(diff)
    return obs.select(M, "ts", "cycle_count", cycles.cast("long").alias("cycles"), restart.alias("is_restart"))


def _ratios(df: DataFrame) -> DataFrame:
    """Availability, performance, quality and OEE from summed components."""
    availability = F.try_divide(F.col("run_s"), F.col("planned_s"))
    performance = F.try_divide(F.col("ideal_s"), F.col("run_s"))
    quality = F.when(F.col("inspected") == 0, F.lit(1.0)).otherwise(F.try_divide(F.col("ok"), F.col("inspected")))
    oee = F.when((F.col("planned_s") > 0) & (F.col("run_s") == 0), F.lit(0.0)).otherwise(availability * performance * quality)
    return df.select(
        "*",
        availability.alias("availability"),
        performance.alias("performance"),
        quality.cast("double").alias("quality"),
        oee.alias("oee"),
    )


def oee_components(
    iv: DataFrame,
    cycles: DataFrame,
    qe: DataFrame,
    dim: DataFrame,
    width_s: int,
    offset_s: int,
    bucket_col: str,
    unplanned_states: list[str] | None = None,
) -> DataFrame:
    """OEE per catalogue machine and aligned time bucket with observed time."""
    unplanned = unplanned_states or rules.UNPLANNED_TIME_STATES
    pieces = split_runs(iv, width_s, offset_s, bucket_col)
    p = F.col("piece_us")
    time = pieces.groupBy(M, bucket_col).agg(
        F.sum(p).alias("_obs"),
        F.sum(F.when(F.col("status") == "running", p).otherwise(0)).alias("_run"),
        F.sum(F.when(~F.col("status").isin(unplanned), p).otherwise(0)).alias("_plan"),
    )
    time = time.where(F.col("_obs") > 0)
    cyc = cycles.groupBy(M, floor_instant("ts", width_s, offset_s).alias(bucket_col)).agg(F.sum("cycles").alias("cycles"))
    insp = (
        qe.where(F.col("result").isin(rules.RESULTS))
        .groupBy(M, floor_instant("ts", width_s, offset_s).alias(bucket_col))
        .agg(F.count(F.lit(1)).alias("inspected"), F.count_if(F.col("result") == "ok").alias("ok"))
    )
    d = dim.select(M, "cycle_time")
    out = time.join(d, M, "inner").join(cyc, [M, bucket_col], "left").join(insp, [M, bucket_col], "left")
    us = F.lit(float(US_PER_S))
    out = out.select(
        M,
        bucket_col,
        (F.col("_obs") / us).alias("observed_s"),
        (F.col("_run") / us).alias("run_s"),
        (F.col("_plan") / us).alias("planned_s"),
        F.coalesce(F.col("cycles"), F.lit(0)).cast("long").alias("cycles"),
        (F.coalesce(F.col("cycles"), F.lit(0)) * F.col("cycle_time")).cast("double").alias("ideal_s"),
        F.coalesce(F.col("ok"), F.lit(0)).cast("long").alias("ok"),
        F.coalesce(F.col("inspected"), F.lit(0)).cast("long").alias("inspected"),
    )
    return _ratios(out)


def oee_machine_shift(iv: DataFrame, cycles: DataFrame, qe: DataFrame, dim: DataFrame) -> DataFrame:
    """OEE per machine and clock shift (06:00, 14:00, 22:00 UTC; a night
    shift belongs to the day it starts)."""
    out = oee_components(iv, cycles, qe, dim, SHIFT_WIDTH_S, SHIFT_OFFSET_S, "shift_start")
    cols = [c for c in out.columns if c not in (M, "shift_start")]
    return out.select(M, "shift_start", shift_no("shift_start").alias("shift_no"), *cols)


def oee_hourly(iv: DataFrame, cycles: DataFrame, qe: DataFrame, dim: DataFrame) -> DataFrame:
    """OEE per machine and UTC hour, same components and rules as per shift."""
    return oee_components(iv, cycles, qe, dim, HOUR_S, 0, "hour_start")


def _sum_or_null(c: str) -> F.Column:
    """Sum that is NULL when any member is NULL."""
    return F.when(F.count_if(F.col(c).isNull()) > 0, F.lit(None).cast("double")).otherwise(F.sum(c))


def oee_rollup(oee: DataFrame, dim: DataFrame, plan: DataFrame) -> DataFrame:
    """OEE per line, machine type and fleet for each shift, from summed
    components, beside the members' mean planned shift efficiency.

    One grouping-sets aggregate computes all three levels in a single pass."""
    d = dim.select(M, "line", "machine_type")
    eff = plan.select(M, "start_minute", "efficiency")
    x = oee.join(d, M, "left").withColumn(
        "_minute", (F.pmod(F.unix_seconds("shift_start"), F.lit(86400)) / 60).cast("int")
    )
    per_start = eff.groupBy(M, F.col("start_minute").alias("_minute")).agg(F.avg("efficiency").alias("efficiency"))
    x = x.join(per_start, [M, "_minute"], "left")
    g = x.groupingSets(
        [["shift_start", "line"], ["shift_start", "machine_type"], ["shift_start"]], "shift_start", "line", "machine_type"
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("machines"),
        F.sum("run_s").alias("run_s"),
        F.sum("planned_s").alias("planned_s"),
        F.sum("cycles").alias("cycles"),
        _sum_or_null("ideal_s").alias("ideal_s"),
        F.sum("ok").alias("ok"),
        F.sum("inspected").alias("inspected"),
        F.avg("efficiency").alias("planned_efficiency"),
    )
    level = F.when(F.col("gid") == 1, "line").when(F.col("gid") == 2, "type").otherwise("fleet")
    group_value = F.when(F.col("gid") == 1, F.col("line")).when(F.col("gid") == 2, F.col("machine_type"))
    g = g.select(
        level.alias("level"),
        group_value.alias("group_value"),
        "shift_start",
        "machines",
        "run_s",
        "planned_s",
        F.col("cycles").cast("long").alias("cycles"),
        "ideal_s",
        F.col("ok").cast("long").alias("ok"),
        F.col("inspected").cast("long").alias("inspected"),
        "planned_efficiency",
    )
    r = _ratios(g)
    return r.select(
        "level",
        "group_value",
        "shift_start",
        "machines",
        "run_s",
        "planned_s",
        "cycles",
        "ideal_s",
        "ok",
        "inspected",
        "availability",
        "performance",
        "quality",
        "oee",
        "planned_efficiency",
    )


def latest_reading(sm: DataFrame, cols: list[str]) -> DataFrame:
    """Each machine's last reading in (ts, metric_id) order, skipping all-zero
    reset frames; one partial-aggregated max per machine."""
    from shopfloor.functions.expressions import is_reset_frame

    r = sm.where(~is_reset_frame())
    agg = r.groupBy(M).agg(F.max(F.struct("ts", "metric_id", *cols)).alias("r"))
    return agg.select(M, *[F.col(f"r.{c}").alias(c) for c in ["ts", "metric_id", *cols]])


def machine_stats(me: DataFrame, sm: DataFrame, qe: DataFrame, dim: DataFrame, cycles: DataFrame) -> DataFrame:
    """Per catalogue machine: current state, cycles (a lower bound), good and
    bad parts, quality rate and operating hours and wear as percentages."""
    state = me.groupBy(M).agg(F.max(F.struct("ts", "event_id", "status")).alias("e")).select(
        M, F.col("e.status").alias("current_state")
    )
    cyc = cycles.groupBy(M).agg(
        (F.sum("cycles") + F.min(F.struct("ts", "cycle_count"))["cycle_count"]).alias("total_cycles")
    )
    parts = qe.groupBy(M).agg(
        F.count_if(F.col("result") == "ok").alias("good_parts"), F.count_if(F.col("result") == "nok").alias("bad_parts")
    )
    hours = latest_reading(sm, ["operating_hours"]).select(M, F.col("operating_hours").alias("_hours"))
    base = dim.select(M)
    x = base.join(state, M, "left").join(cyc, M, "left").join(parts, M, "left").join(hours, M, "left")
    good = F.coalesce(F.col("good_parts"), F.lit(0)).cast("long")
    bad = F.coalesce(F.col("bad_parts"), F.lit(0)).cast("long")
    h = F.coalesce(F.col("_hours"), F.lit(0.0))
    quality = F.when(good + bad == 0, F.lit(100.0)).otherwise(round_half_up(F.lit(100.0) * good / (good + bad), 2))
    return x.select(
        M,
        F.coalesce(F.col("current_state"), F.lit("idle")).alias("current_state"),
        F.coalesce(F.col("total_cycles"), F.lit(0)).cast("long").alias("total_cycles"),
        good.alias("good_parts"),
        bad.alias("bad_parts"),
        quality.cast("double").alias("quality_rate"),
        round_half_up(h, 2).cast("double").alias("operating_hours"),
        round_half_up(F.lit(100.0) * F.least(F.lit(1.0), h / F.lit(rules.WEAR_HOURS)), 2).cast("double").alias("wear_factor"),
    )


def fleet_summary(stats: DataFrame) -> DataFrame:
    """Fleet totals with the pooled quality rate (0.0 when nothing was inspected)."""
    g = stats.agg(
        F.count(F.lit(1)).alias("machines"),
        F.coalesce(F.sum("total_cycles"), F.lit(0)).cast("long").alias("total_cycles"),
        F.coalesce(F.sum("good_parts"), F.lit(0)).cast("long").alias("good_parts"),
        F.coalesce(F.sum("bad_parts"), F.lit(0)).cast("long").alias("bad_parts"),
    )
    insp = F.col("good_parts") + F.col("bad_parts")
    return g.select(
        "machines",
        "total_cycles",
        insp.alias("inspected"),
        "good_parts",
        "bad_parts",
        F.when(insp == 0, F.lit(0.0)).otherwise(round_half_up(F.lit(100.0) * F.col("good_parts") / insp, 2)).cast("double").alias(
            "quality_rate"
        ),
    )


def hourly_throughput(cycles: DataFrame, tis: DataFrame, dim: DataFrame) -> DataFrame:
    """Parts per machine and UTC hour against the ideal output of the hour's
    running time (run_s / cycle_time)."""
    cyc = cycles.groupBy(M, floor_instant("ts", HOUR_S).alias("hour_start")).agg(F.sum("cycles").alias("cycles"))
    run = tis.where(F.col("status") == "running").select(M, "hour_start", F.col("seconds").alias("run_s"))
    x = cyc.join(run, [M, "hour_start"], "full")
    d = dim.select(M, "cycle_time")
    x = x.join(d, M, "left")
    run_s = F.coalesce(F.col("run_s"), F.lit(0.0))
    return x.select(
        M,
        "hour_start",
        F.coalesce(F.col("cycles"), F.lit(0)).cast("long").alias("cycles"),
        run_s.alias("run_s"),
        F.try_divide(run_s, F.col("cycle_time")).alias("ideal_cycles"),
    )


def oee_loss_seconds(oee: DataFrame) -> DataFrame:
    """Planned seconds of each machine and shift lost to availability,
    performance and quality. The losses and ``effective_s`` add up to
    ``planned_s``. Performance loss is negative where parts were counted in a
    later shift than they were made in; without a cycle time it is unknown."""
    ideal, inspected = F.col("ideal_s"), F.col("inspected")
    rejected = F.when(inspected == 0, F.lit(0.0)).otherwise(F.try_divide(inspected - F.col("ok"), inspected))
    return oee.select(
        M, "shift_start", "shift_no", "planned_s", "run_s", "ideal_s", "ok", "inspected",
        (F.col("planned_s") - F.col("run_s")).alias("availability_loss_s"),
        (F.col("run_s") - ideal).alias("performance_loss_s"),
        (ideal * rejected).alias("quality_loss_s"),
        (ideal - ideal * rejected).alias("effective_s"),
    )


def counter_gap_report(me: DataFrame, qe: DataFrame, dim: DataFrame, bucket_s: int = sequence.DEFAULT_BUCKET_S) -> DataFrame:
    """Spans between a catalogue machine's successive events in which its
    counter advanced by more than the part that the later event reports. After
    the last event, a later inspection can still show that parts were made.
    Parts are made only while running, so in any other status a change of
    state went unreported too."""
    at = (
        me.join(dim.select(M), M, "left_semi")
        .groupBy(M, "ts")
        .agg(
            F.max("cycle_count").alias("counter"),
            F.max(F.struct("event_id", "status"))["status"].alias("status"),
            F.max(F.col("event_type") == "cycle_complete").cast("long").alias("own_part"),
        )
    )
    at = sequence.next_row(at, [M], ["ts"], ["ts", "counter", "own_part"], bucket_s=bucket_s)
    inspected = qe.groupBy(M).agg(F.max(F.struct("ts", "cycle_count")).alias("_seen"))
    x = at.join(inspected, M, "left").withColumn("is_open", F.col("next_ts").isNull())
    end = F.when(~F.col("is_open"), F.col("next_ts")).when(F.col("_seen.ts") > F.col("ts"), F.col("_seen.ts"))
    x = x.withColumn("end_ts", end).where(F.col("end_ts").isNotNull())
    counter = F.when(F.col("is_open"), F.col("_seen.cycle_count")).otherwise(F.col("next_counter"))
    restart = counter < F.col("counter")
    made = F.when(restart, counter).otherwise(counter - F.col("counter")) - F.when(F.col("is_open"), F.lit(0)).otherwise(F.col("next_own_part"))
    return x.select(
        M,
        F.col("ts").alias("start_ts"),
        "end_ts",
        seconds_between("end_ts", "ts").alias("gap_s"),
        "status",
        made.cast("long").alias("unreported_cycles"),
        (F.col("status") != "running").alias("change_missed"),
        restart.alias("is_restart"),
        "is_open",
    ).where(F.col("unreported_cycles") > 0)
