"""How much late messages change the OEE figures that were already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.expressions import SHIFT_WIDTH_S, US_PER_S, shift_start
from shopfloor.operators.production import cycle_deltas, oee_machine_shift
from shopfloor.operators.states import as_of_lit, state_intervals
from shopfloor.session import materialize

M = "machine_id"
RATIOS = ["availability", "performance", "quality", "oee"]


def _later(instant, us: int) -> F.Column:
    return F.timestamp_micros(F.unix_micros(instant) + F.lit(us))


def _shift_end(start) -> F.Column:
    return _later(start, SHIFT_WIDTH_S * US_PER_S)


def oee_restatement(me: DataFrame, qe: DataFrame, dim: DataFrame, as_of, delay_s: int = 600) -> DataFrame:
    """Each closed shift's OEE as reported ``delay_s`` seconds after its end,
    beside its final value, and the number of rows that came too late for
    the report.

    All reports are computed in one pass. A report sees its shift's own rows
    that had arrived, and the status and counter carried into the shift. These
    come from the latest earlier row known by then, which is a running maximum
    over the shifts in which rows first became known. Every report has its own
    copy of the machine (``machine_id`` is then a pair of machine and shift),
    so the usual OEE operators do the rest, and a row is used in one report
    only, however many shifts there are."""
    final = oee_machine_shift(state_intervals(me, as_of), cycle_deltas(me, qe), qe, dim)
    final = materialize(final.where(_shift_end("shift_start") <= as_of_lit(as_of)).select(M, "shift_start", *RATIOS), "final-oee")

    no_event = F.lit(None).cast("struct<ts: timestamp, event_id: string, status: string>")
    counter = F.struct("ts", "cycle_count").alias("counter")
    rows = me.select(M, "ts", "ingested_at", "event_id", "status", "reason", "cycle_count", F.lit(None).cast("string").alias("result"),
                     F.struct("ts", "event_id", "status").alias("event"), counter)
    rows = rows.unionByName(qe.select(M, "ts", "ingested_at", "cycle_count", "result", no_event.alias("event"), counter), allowMissingColumns=True)
    # ``known`` is the first shift whose report is made after the row arrived.
    rows = rows.withColumn("shift_start", shift_start("ts")).withColumn("known", shift_start(_later("ingested_at", -delay_s * US_PER_S - 1)))
    late = rows.where(F.col("known") > F.col("shift_start")).groupBy(M, "shift_start").agg(F.count("*").alias("late_rows"))

    report = F.struct(M, "shift_start").alias(M)
    in_time = rows.where(F.col("known") <= F.col("shift_start")).select(report, "ts", "event_id", "status", "reason", "cycle_count", "result")
    # One row per machine and shift from here on.
    news = rows.groupBy(M, F.greatest(_shift_end("shift_start"), "known").alias("shift_start")).agg(F.max("event").alias("event"), F.max("counter").alias("counter"))
    asked = final.select(M, "shift_start", F.lit(True).alias("asked"))
    so_far = Window.partitionBy(M).orderBy("shift_start")
    carried = (
        news.unionByName(asked, allowMissingColumns=True)
        .groupBy(M, "shift_start")
        .agg(F.max("event").alias("event"), F.max("counter").alias("counter"), F.max("asked").alias("asked"))
        .select(M, "shift_start", "asked", F.max("event").over(so_far).alias("event"), F.max("counter").over(so_far).alias("counter"))
        .where("asked")
    )
    # What is carried in stands just before the shift, so that rows at its first instant follow it.
    before = _later("shift_start", -1).alias("ts")
    state = carried.where("event IS NOT NULL").select(report, before, F.lit("").alias("event_id"), F.col("event.status").alias("status"))
    count = carried.where("counter IS NOT NULL").select(report, before, F.col("counter.cycle_count").alias("cycle_count"))
    events = in_time.where("event_id IS NOT NULL").drop("result").unionByName(state, allowMissingColumns=True)
    inspections = in_time.where("event_id IS NULL").select(M, "ts", "cycle_count", "result").unionByName(count, allowMissingColumns=True)
    machines = asked.join(dim.select(M, "cycle_time"), M).select(report, "cycle_time")
    runs = state_intervals(events, _shift_end(F.col(f"{M}.shift_start")))
    published = oee_machine_shift(runs, cycle_deltas(events, inspections), inspections, machines)
    published = published.where(F.col("shift_start") == F.col(f"{M}.shift_start")).select(
        F.col(f"{M}.{M}").alias(M), "shift_start", *[F.col(c).alias(f"published_{c}") for c in RATIOS]
    )
    key = [M, "shift_start"]
    return final.join(published, key, "left").join(late, key, "left").select(
        *key,
        *[f"published_{c}" for c in RATIOS],
        *[F.col(c).alias(f"final_{c}") for c in RATIOS],
        (F.col("oee") - F.col("published_oee")).alias("oee_change"),
        F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
    )
