"""Unplanned stops: how many machines were failed at the same time, what came
before each stop, and which signals foretell stops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.expressions import US_PER_S, bucket_id, is_reset_frame, seconds_between
from shopfloor.operators import sequence
from shopfloor.operators.states import as_of_lit
from shopfloor.session import materialize

M = "machine_id"
STOPPED = "unplanned_downtime"


def concurrent_failures(iv: DataFrame, dim: DataFrame, as_of, bucket_s: int = sequence.DEFAULT_BUCKET_S) -> DataFrame:
    """Seconds for which exactly so many catalogue machines were failed, per
    production line and for the fleet, from the group's first run to ``as_of``.

    A sweep over the instants at which the number changes: a stop adds one at
    its start and takes it away at its end. Changes are summed per instant
    before they are ordered, and the order is kept per time bucket."""
    lines = dim.select(M, "line")
    stops = iv.where(F.col("status") == STOPPED).select(
        M, F.explode(F.array(F.struct(F.col("start_ts").alias("ts"), F.lit(1).alias("change")), F.struct(F.col("end_ts").alias("ts"), F.lit(-1).alias("change")))).alias("c")
    )
    first = iv.groupBy(M).agg(F.min("start_ts").alias("ts")).select(M, "ts", F.lit(0).alias("change"))
    x = stops.select(M, "c.*").unionByName(first).join(lines, M, "inner")
    # Keys of the sweep are never null; a missing line is a group of its own.
    groups = F.array(
        F.struct(F.lit("line").alias("level"), F.col("line").isNotNull().alias("named"), F.coalesce("line", F.lit("")).alias("name")),
        F.struct(F.lit("fleet").alias("level"), F.lit(False).alias("named"), F.lit("").alias("name")),
    )
    keys = ["level", "named", "name"]
    x = x.select("ts", "change", F.explode(groups).alias("g")).select("ts", "change", "g.*")
    x = x.groupBy(*keys, "ts").agg(F.sum("change").alias("change"))
    x = sequence.running_sum(x, keys, ["ts"], "change", "failed", bucket_s=bucket_s)
    x = sequence.next_row(x, keys, ["ts"], ["ts"], bucket_s=bucket_s)
    held = F.unix_micros(F.coalesce("next_ts", as_of_lit(as_of))) - F.unix_micros("ts")
    g = x.groupBy(*keys, "failed").agg(F.sum(held).alias("us")).where(F.col("us") > 0)
    return g.select(
        "level",
        F.when(F.col("named"), F.col("name")).alias("group_value"),
        F.col("failed").cast("long").alias("failed"),
        (F.col("us") / F.lit(float(US_PER_S))).alias("seconds"),
    )


def failure_review(
    iv: DataFrame,
    alerts: DataFrame,
    episodes: DataFrame,
    qe: DataFrame,
    sm: DataFrame,
    before_s: int = 3600,
    bucket_s: int = sequence.DEFAULT_BUCKET_S,
) -> DataFrame:
    """One row per unplanned stop: the states around it, the alerts, fault
    types and inspections of the ``before_s`` seconds before it, and the
    running hours since maintenance at the machine's last reading.

    Rows before a stop are found by machine and time slot of ``before_s``
    seconds: a stop looks back into two slots at most, so a row only meets
    stops that follow it closely."""
    runs = sequence.previous_row(iv, [M], ["start_ts"], ["status"], prefix="previous_", ts="start_ts", bucket_s=bucket_s)
    runs = sequence.next_row(runs, [M], ["start_ts"], ["status"], ts="start_ts", bucket_s=bucket_s)
    stops = runs.where(F.col("status") == STOPPED).drop("status", "end_ts")
    key = [M, "start_ts"]
    opens = F.timestamp_micros(F.unix_micros("start_ts") - F.lit(before_s * US_PER_S))
    slots = F.sequence(bucket_id("opens", before_s), bucket_id("start_ts", before_s))
    looks = stops.select(*key).withColumn("opens", opens).withColumn("slot", F.explode(slots))

    def preceding(rows: DataFrame) -> DataFrame:
        """Pairs of a stop and a row (with ``ts``) in the time before it."""
        near = rows.withColumn("slot", bucket_id("ts", before_s)).join(looks, [M, "slot"], "inner")
        return near.where((F.col("ts") >= F.col("opens")) & (F.col("ts") < F.col("start_ts")))

    warned = preceding(alerts.select(M, "ts", "level")).groupBy(*key).agg(
        F.count("*").alias("alerts"), F.count_if(F.col("level") == "critical").alias("critical"), F.min("ts").alias("first_alert")
    )
    checked = preceding(qe.select(M, "ts", "result")).groupBy(*key).agg(
        F.count("*").alias("inspected"), F.count_if(F.col("result") == "nok").alias("nok")
    )
    going = episodes.select(M, "fault_type", F.col("start_ts").alias("from"), F.col("end_ts").alias("to"))
    going = going.withColumn("slot", F.explode(F.sequence(bucket_id("from", before_s), bucket_id("to", before_s))))
    faulty = (
        going.join(looks, [M, "slot"], "inner")
        .where((F.col("from") < F.col("start_ts")) & (F.col("to") >= F.col("opens")))
        .groupBy(*key)
        .agg(F.sort_array(F.collect_set("fault_type")).alias("fault_types"))
    )
    # A stop sorts before readings of its own instant, so it gets the last one before it.
    hours = F.struct("operating_hours")
    readings = sm.where(~is_reset_frame()).select(M, "ts", F.lit(1).alias("_k"), F.col("metric_id").alias("_id"), hours.alias("_r"))
    ask = stops.select(M, F.col("start_ts").alias("ts"), F.lit(0).alias("_k"), F.lit("").alias("_id"), F.lit(None).cast(readings.schema["_r"].dataType).alias("_r"))
    worn = sequence.fill_forward(readings.unionByName(ask), [M], ["ts", "_k", "_id"], "_r", "_last", bucket_s=bucket_s)
    worn = worn.where(F.col("_k") == 0).select(M, F.col("ts").alias("start_ts"), F.col("_last.operating_hours").alias("operating_hours"))
    x = stops
    for part in (warned, checked, faulty, worn):
        x = x.join(part, key, "left")
    zero = F.lit(0).cast("long")
    return x.select(
        M, "start_ts", "duration_s", "is_open", "reason", "previous_status", "next_status",
        F.coalesce("alerts", zero).alias("alerts"),
        F.coalesce("critical", zero).alias("critical"),
        seconds_between("start_ts", "first_alert").alias("first_alert_s"),
        F.coalesce("fault_types", F.array().cast("array<string>")).alias("fault_types"),
        F.coalesce("inspected", zero).alias("inspected"),
        F.coalesce("nok", zero).alias("nok"),
        "operating_hours",
    )


def warning_signals(iv: DataFrame, alerts: DataFrame, episodes: DataFrame, as_of, before_s: int = 3600) -> DataFrame:
    """How well each kind of alert episode and fault episode foretells an
    unplanned stop within ``before_s`` seconds, against chance.

    ``precision`` is the share of episodes that a stop follows, ``base_rate``
    the share of all time that a stop follows, ``lift`` their ratio, and
    ``recall`` the share of stops that had such an episode before them.
    Episodes so recent that a stop could still follow count for recall only.

    Time is cut into slots as long as the warning time. What precedes a stop
    then lies in its own slot or the one before, and of each slot only the
    first and last instant matter, so no episode is paired with every stop."""
    us = before_s * US_PER_S
    earlier = lambda c: F.timestamp_micros(F.unix_micros(c) - F.lit(us))
    cut = earlier(as_of_lit(as_of))
    level = F.when(F.col("critical") > 0, "critical").otherwise("warning")
    signals = alerts.select(M, F.col("sensor").alias("signal"), level.alias("level"), "start_ts").unionByName(
        episodes.select(M, F.col("fault_type").alias("signal"), F.lit(None).cast("string").alias("level"), "start_ts")
    )
    signals = materialize(signals.withColumn("slot", bucket_id("start_ts", before_s)), "signals")
    stops = iv.where(F.col("status") == STOPPED).select(M, F.col("start_ts").alias("stop"), bucket_id("start_ts", before_s).alias("slot"))

    # Per slot: the last stop in it and the first one in the next.
    here = stops.groupBy(M, "slot").agg(F.max("stop").alias("last_here"))
    following = stops.groupBy(M, (F.col("slot") - 1).alias("slot")).agg(F.min("stop").alias("first_next"))
    ahead = here.join(following, [M, "slot"], "full")
    foretold = F.coalesce(F.col("last_here") > F.col("start_ts"), F.lit(False)) | F.coalesce(earlier("first_next") <= F.col("start_ts"), F.lit(False))
    counted = signals.where(F.col("start_ts") <= cut).join(ahead, [M, "slot"], "left").groupBy("signal", "level").agg(
        F.count("*").alias("episodes"), F.count_if(foretold).alias("followed")
    )

    # Per slot and signal: its first episode warns of stops in the slot, its last one of stops in the next.
    ends = signals.groupBy(M, "signal", "level", "slot").agg(F.min("start_ts").alias("first"), F.max("start_ts").alias("last"))
    own = ends.select(M, "signal", "level", "slot", "first")
    carried = ends.select(M, "signal", "level", (F.col("slot") + 1).alias("slot"), "last")
    before = own.unionByName(carried, allowMissingColumns=True).join(stops, [M, "slot"])
    warned = before.where((F.col("first") < F.col("stop")) | (F.col("last") >= earlier("stop"))).select(M, "stop", "signal", "level").distinct()
    warned = warned.groupBy("signal", "level").agg(F.count("*").alias("warned"))

    # The time before each stop, from the previous stop on, so that no time counts twice.
    spans = sequence.previous_row(stops.select(M, "stop"), [M], ["stop"], ["stop"], ts="stop").join(iv.groupBy(M).agg(F.min("start_ts").alias("since")), M)
    held = F.unix_micros(F.least("stop", cut)) - F.unix_micros(F.greatest(earlier("stop"), "prev_stop", "since"))
    near = spans.agg(F.count("*").alias("stops"), F.sum(F.greatest(held, F.lit(0))).alias("near"))
    observed = F.unix_micros(F.least("end_ts", cut)) - F.unix_micros("start_ts")
    whole = iv.agg(F.sum(F.greatest(observed, F.lit(0))).alias("whole"))

    groups = counted.unionByName(warned, allowMissingColumns=True).unionByName(signals.select("signal", "level").distinct(), allowMissingColumns=True)
    counts = ["episodes", "followed", "warned"]
    x = groups.groupBy("signal", "level").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    x = x.withColumn("stops", near.select("stops").scalar())
    x = x.withColumn("base_rate", F.try_divide(F.coalesce(near.select("near").scalar(), F.lit(0)), whole.scalar()))
    x = x.withColumn("precision", F.try_divide("followed", "episodes"))
    return x.select(
        "signal", "level", "episodes", "followed", "precision", "base_rate",
        F.try_divide("precision", "base_rate").alias("lift"),
        "stops", "warned",
        F.try_divide("warned", "stops").alias("recall"),
    )
