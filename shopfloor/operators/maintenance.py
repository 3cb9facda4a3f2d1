"""Reliability and maintenance: wear at the end of each state run, the
maintenance-due flag from reported operating hours, failure KPIs against
catalogue targets, a failure-age profile for choosing a service
interval, and a service plan per production line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import rules
from shopfloor.functions.expressions import bucket_id, is_reset_frame, wear
from shopfloor.operators import sequence

M = "machine_id"
DUE_HOURS = rules.MAINTENANCE_WEAR * rules.WEAR_HOURS


def wear_curve(iv: DataFrame, interval_hours: float = rules.WEAR_HOURS, bucket_s: int = sequence.DEFAULT_BUCKET_S) -> DataFrame:
    """Running hours since the last maintenance and wear at the end of each
    run. A running prefix sum of running seconds, minus its value at the
    latest maintenance run (carried forward), gives hours since service."""
    order = ["start_ts"]
    x = iv.withColumn("_run_s", F.when(F.col("status") == "running", F.col("duration_s")).otherwise(F.lit(0.0)))
    x = sequence.running_sum(x, [M], order, "_run_s", "_cum", ts="start_ts", bucket_s=bucket_s)
    x = x.withColumn("_base", F.when(F.col("status") == "maintenance", F.col("_cum")))
    x = sequence.fill_forward(x, [M], order, "_base", "_since", ts="start_ts", bucket_s=bucket_s)
    h = (F.col("_cum") - F.coalesce(F.col("_since"), F.lit(0.0))) / F.lit(3600.0)
    return x.select(
        M,
        "start_ts",
        "status",
        h.alias("running_h"),
        F.least(F.lit(1.0), h / F.lit(float(interval_hours))).alias("wear"),
        F.col("_since").isNotNull().alias("since_maintenance"),
    )


def maintenance_due(sm: DataFrame, bucket_s: int = sequence.DEFAULT_BUCKET_S) -> DataFrame:
    """Per machine: latest reported operating hours, wear, the due flag, when
    159.6 hours were crossed in the current maintenance segment, and hours
    left. A drop in operating_hours starts a new segment."""
    r = sm.where(F.col("operating_hours").isNotNull() & ~is_reset_frame()).select("metric_id", M, "ts", "operating_hours")
    r = sequence.previous_row(r, [M], ["ts", "metric_id"], ["operating_hours"], prefix="prev_", bucket_s=bucket_s)
    starts = F.col("prev_operating_hours").isNull() | (F.col("operating_hours") < F.col("prev_operating_hours"))
    # Per time bucket: its last segment start, and the first crossing from there on.
    at, bucket = F.struct("ts", "metric_id"), bucket_id("ts", bucket_s)
    r = r.withColumn("_bucket", bucket).withColumn("_at", F.when(starts, at))
    r = r.withColumn("_start", F.max("_at").over(Window.partitionBy(M, "_bucket")))
    since = F.col("_start").isNull() | (at >= F.col("_start"))
    buckets = r.groupBy(M, "_bucket").agg(
        F.max(F.struct("ts", "metric_id", "operating_hours")).alias("_last"),
        F.max("_start").alias("_start"),
        F.min(F.when(since & (F.col("operating_hours") >= DUE_HOURS), F.col("ts"))).alias("_crossed"),
    )
    # The current segment starts in the last bucket that has a start; this window holds buckets, not readings.
    current = F.max(F.when(F.col("_start").isNotNull(), F.col("_bucket"))).over(Window.partitionBy(M))
    per = buckets.withColumn("_current", current).groupBy(M).agg(
        F.max("_last").alias("_last"), F.min(F.when(F.col("_bucket") >= F.col("_current"), F.col("_crossed"))).alias("crossed_at")
    )
    latest = F.col("_last.operating_hours")
    w = wear(latest)
    return per.select(
        M,
        latest.alias("latest_hours"),
        w.alias("wear"),
        (w >= rules.MAINTENANCE_WEAR).alias("due"),
        "crossed_at",
        F.greatest(F.lit(0.0), F.lit(DUE_HOURS) - latest).alias("hours_left"),
    )


def maintenance_plan(due: DataFrame, latest: DataFrame, iv: DataFrame, dim: DataFrame, service_h: float = 4.0) -> DataFrame:
    """When each catalogue machine will need maintenance, in hours from now,
    and a start for its service: as late as possible but in time. Each
    production line has one crew, which serves one machine after the other in
    the order in which they fall due.

    ``due`` is the result of ``maintenance_due``, ``latest`` that of
    ``latest_state`` and ``iv`` the state runs up to now. A machine that
    doesn't run has no due time and no service. The windows are over machines,
    not over their rows.

    The latest start is the least over the machines from this one on of their
    due time less the services up to it; the start is the largest over the
    machines up to this one of their latest start plus the services since."""
    share = F.sum(F.when(F.col("status") == "running", F.col("duration_s")).otherwise(0.0)) / F.sum("duration_s")
    now = latest.select(M, F.col("status").alias("_now"))
    x = dim.select(M, "line").join(due.select(M, "hours_left"), M).join(iv.groupBy(M).agg(share.alias("pace")), M, "left").join(now, M, "left")
    x = x.withColumn("left_h", F.when(F.col("_now") == "maintenance", F.lit(DUE_HOURS)).otherwise(F.col("hours_left")))
    x = x.withColumn("due_h", F.when(F.col("left_h") == 0, F.lit(0.0)).otherwise(F.try_divide("left_h", "pace")))
    x = x.withColumn("_planned", F.col("due_h").isNotNull())
    order = Window.partitionBy("line", "_planned").orderBy("due_h", M)
    up_to, onwards = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(0, Window.unboundedFollowing)
    x = x.withColumn("_until", F.row_number().over(order) * F.lit(service_h))
    x = x.withColumn("latest_h", F.min(F.col("due_h") - F.col("_until")).over(onwards) + F.col("_until") - F.lit(service_h))
    from_now = F.when(F.col("_planned"), F.greatest("latest_h", F.lit(0.0)))
    x = x.withColumn("start_h", F.max(from_now - F.col("_until")).over(up_to) + F.col("_until"))
    late = F.col("start_h") + F.lit(service_h) > F.col("due_h") + F.lit(0.001)
    return x.select(M, "line", "left_h", "pace", "due_h", "latest_h", "start_h", late.alias("late"))


def failures(iv: DataFrame, bucket_s: int = sequence.DEFAULT_BUCKET_S) -> DataFrame:
    """Runs with ``is_failure``: an unplanned stop directly after running."""
    x = sequence.previous_row(iv, [M], ["start_ts"], ["status"], prefix="prev_", ts="start_ts", bucket_s=bucket_s)
    return x.withColumn(
        "is_failure", (F.col("status") == "unplanned_downtime") & F.coalesce(F.col("prev_status") == "running", F.lit(False))
    )


def reliability_kpis(iv: DataFrame, dim: DataFrame, bucket_s: int = sequence.DEFAULT_BUCKET_S) -> DataFrame:
    """Failures, MTBF, MTTR and uptime per machine beside catalogue targets."""
    x = failures(iv, bucket_s)
    running = F.col("status") == "running"
    closed_stop = (F.col("status") == "unplanned_downtime") & ~F.col("is_open")
    g = x.groupBy(M).agg(
        F.count_if("is_failure").alias("failures"),
        F.sum(F.when(running, F.col("duration_s")).otherwise(0.0)).alias("_run_s"),
        F.sum("duration_s").alias("_obs_s"),
        F.avg(F.when(closed_stop, F.col("duration_s"))).alias("_mttr_s"),
    )
    d = (
        dim.select(M, F.col("mtbf_hours").alias("mtbf_target_h"), F.col("mttr_hours").alias("mttr_target_h"), "base_uptime")
    )
    run_h = F.col("_run_s") / 3600.0
    return g.join(d, M, "left").select(
        M,
        "failures",
        run_h.alias("running_h"),
        F.when(F.col("failures") > 0, run_h / F.col("failures")).alias("mtbf_h"),
        (F.col("_mttr_s") / 3600.0).alias("mttr_h"),
        F.try_divide(F.col("_run_s"), F.col("_obs_s")).alias("uptime"),
        "mtbf_target_h",
        "mttr_target_h",
        "base_uptime",
    )


def maintenance_interval_profile(
    iv: DataFrame,
    band_h: float = 8.0,
    service_h: float = 4.0,
    bucket_s: int = sequence.DEFAULT_BUCKET_S,
) -> DataFrame:
    """Failure rate per running hour by age since maintenance, and the
    expected downtime per running hour if maintenance were done every
    ``band_end_h`` running hours.

    Age is running hours since the end of the last maintenance run (from
    ``wear_curve``). Each running run's age span is spread over fixed-width
    bands as exposure; each failure counts in the band of the age at which
    it struck. For a candidate interval T equal to a band's end, expected
    failures per cycle are the cumulative hazard up to T, and downtime per
    running hour is (failures x fleet MTTR + service_h) / T."""
    wc = wear_curve(iv, bucket_s=bucket_s)
    f = failures(iv, bucket_s).select(M, "start_ts", "is_failure", "duration_s", "is_open")
    x = wc.join(iv.select(M, "start_ts", "duration_s"), [M, "start_ts"], "inner")
    x = sequence.previous_row(x, [M], ["start_ts"], ["running_h"], prefix="prev_", ts="start_ts", bucket_s=bucket_s)
    x = x.join(f.select(M, "start_ts", "is_failure"), [M, "start_ts"], "inner")
    # Exposure: running runs spread over age bands.
    run = x.where(F.col("status") == "running").select(
        F.greatest(F.lit(0.0), F.col("running_h") - F.col("duration_s") / 3600.0).alias("a0"), F.col("running_h").alias("a1")
    )
    b0 = F.floor(F.col("a0") / band_h).cast("long")
    b1 = F.floor(F.greatest(F.col("a0"), F.col("a1") - F.lit(1e-9)) / band_h).cast("long")
    ex = run.withColumn("_band", F.explode(F.sequence(b0, b1)))
    lo = F.col("_band") * band_h
    ex = ex.select("_band", (F.least(F.col("a1"), lo + band_h) - F.greatest(F.col("a0"), lo)).alias("_h"))
    exposure = ex.groupBy("_band").agg(F.sum("_h").alias("exposure_h"))
    # Failures by age at onset (the running hours at the end of the run before).
    fl = x.where(F.col("is_failure")).select(F.floor(F.coalesce(F.col("prev_running_h"), F.lit(0.0)) / band_h).cast("long").alias("_band"))
    fcount = fl.groupBy("_band").agg(F.count(F.lit(1)).alias("failures"))
    mttr = f.where((F.col("is_failure")) & ~F.col("is_open")).agg((F.avg("duration_s") / 3600.0).alias("fleet_mttr_h"))
    prof = exposure.join(fcount, "_band", "full").select(
        "_band", F.coalesce("exposure_h", F.lit(0.0)).alias("exposure_h"), F.coalesce("failures", F.lit(0)).cast("long").alias("failures")
    )
    # The fleet MTTR is a one-row aggregate, attached by a broadcast equi-join on a constant.
    prof = prof.withColumn("_one", F.lit(1)).join(F.broadcast(mttr.withColumn("_one", F.lit(1))), "_one", "left").drop("_one")
    rate = F.try_divide(F.col("failures"), F.col("exposure_h"))
    prof = prof.withColumn("failure_rate_per_h", rate)
    # One row per age band, so this ordered window is over a handful of rows.
    w = Window.orderBy("_band").rowsBetween(Window.unboundedPreceding, 0)
    cum = F.sum(F.coalesce(F.col("failure_rate_per_h"), F.lit(0.0)) * F.lit(band_h)).over(w)
    end = (F.col("_band") + 1) * band_h
    return prof.select(
        (F.col("_band") * band_h).alias("band_start_h"),
        end.alias("band_end_h"),
        "exposure_h",
        "failures",
        "failure_rate_per_h",
        cum.alias("expected_failures"),
        "fleet_mttr_h",
        F.try_divide(cum * F.coalesce(F.col("fleet_mttr_h"), F.lit(0.0)) + F.lit(service_h), end).alias("downtime_per_running_h"),
    )
