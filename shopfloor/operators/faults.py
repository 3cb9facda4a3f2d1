"""Faults and alerts: rule-based fault flags, healthy-envelope checks,
fault and alert episodes, reproducible fault injection for labelled
training data, detection scores and the defect rate during faults."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import rules
from shopfloor.functions.expressions import US_PER_S, literal_map, seconds_between, wear
from shopfloor.operators import sequence
from shopfloor.session import materialize

M = "machine_id"

# Sensor each fault shows on, and whether its peak is the maximum (True) or minimum.
FAULT_SENSOR = {
    "temperature_spike": ("temperature", True),
    "vibration_anomaly": ("vibration", True),
    "pressure_drop": ("pressure", False),
    "speed_fluctuation": ("speed_rpm", True),
    "power_surge": ("power_consumption", True),
}


def _rpm_bounds(status, r) -> tuple[F.Column, F.Column, F.Column]:
    """(low, high, needs_r) of the healthy RPM range of a state, floored."""
    lo = hi = None
    for st, (a, b) in rules.RPM_RANGE.items():
        lo_v = F.floor(F.lit(a) * r) if a else F.lit(0)
        hi_v = F.floor(F.lit(b) * r) if b else F.lit(0)
        lo = (F.when(status == st, lo_v)) if lo is None else lo.when(status == st, lo_v)
        hi = (F.when(status == st, hi_v)) if hi is None else hi.when(status == st, hi_v)
    needs_r = status.isin([s for s, (a, b) in rules.RPM_RANGE.items() if a or b])
    return lo, hi, needs_r


def rule_fault_flags(readings: DataFrame, dim: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Flag each reading (with ``status``) for the five fault types by fixed
    rules; a flag is NULL when its reading, needed status or limit is NULL.
    Columns named in ``carry`` stay, so no join back to the readings is needed."""
    d = dim.select(M, "max_temperature", "max_vibration", "optimal_pressure", "rated_speed")
    x = readings.join(d, M, "left")
    st = F.col("status")
    temp = F.col("temperature") >= F.lit(1.05) * F.col("max_temperature")
    vib = F.col("vibration") >= F.lit(1.1) * F.col("max_vibration")
    pres = F.when(st.isNotNull() & F.col("pressure").isNotNull() & F.col("optimal_pressure").isNotNull(),
                  (st == "running") & (F.col("pressure") <= F.lit(0.6) * F.col("optimal_pressure")))
    lo, hi, needs_r = _rpm_bounds(st, F.col("rated_speed"))
    rpm = F.col("speed_rpm")
    speed = F.when(needs_r & F.col("rated_speed").isNull(), F.lit(None).cast("boolean")).otherwise((rpm < lo) | (rpm > hi))
    pmax = F.try_element_at(literal_map(rules.POWER_MAX), st)
    power = F.col("power_consumption") > pmax
    flags = {
        "temperature_spike": temp,
        "vibration_anomaly": vib,
        "pressure_drop": pres,
        "speed_fluctuation": speed,
        "power_surge": power,
    }
    any_fault = F.coalesce(F.greatest(*[F.coalesce(c, F.lit(False)) for c in flags.values()]), F.lit(False))
    return x.select(
        "metric_id", M, "ts", "status", *[c.alias(k) for k, c in flags.items()], any_fault.alias("any_fault"), *carry
    )


def envelope_check(readings: DataFrame, dim: DataFrame) -> DataFrame:
    """Readings outside the healthy range of their state; bounds other than
    RPM widen by 0.005 for rounding. Wear ``w`` from operating hours shifts
    the running temperature and vibration ranges."""
    d = dim.select(M, "rated_speed")
    x = readings.where(F.col("status").isNotNull()).join(d, M, "inner")
    st = F.col("status")
    w = wear("operating_hours")
    r = F.col("rated_speed")
    eps = F.lit(0.005)
    parts = []
    for sensor in ["temperature", "vibration", "speed_rpm", "pressure", "power_consumption"]:
        lo = hi = None
        for state in rules.STATES:
            if sensor == "speed_rpm":
                a, b = rules.RPM_RANGE[state]
                lv, hv = (F.floor(F.lit(x) * r) if x else F.lit(0) for x in (a, b))  # 0 whatever the rated speed
            elif state == "running" and sensor == "temperature":
                c = F.lit(45.0) * (F.lit(1.0) + F.lit(0.2) * w)
                lv, hv = c - F.lit(5.0) - eps, c + F.lit(8.0) + eps
            elif state == "running" and sensor == "vibration":
                c = F.lit(2.5) * (F.lit(1.0) + F.lit(0.5) * w)
                lv, hv = c - F.lit(0.5) - eps, c + F.lit(0.5) + eps
            else:
                a, b = rules.ENVELOPE[state][sensor]
                lv, hv = F.lit(float(a)) - eps, F.lit(float(b)) + eps
            lo = F.when(st == state, lv) if lo is None else lo.when(st == state, lv)
            hi = F.when(st == state, hv) if hi is None else hi.when(st == state, hv)
        v = F.col(sensor).cast("double")
        parts.append(
            F.struct(F.lit(sensor).alias("sensor"), v.alias("value"), lo.cast("double").alias("low"), hi.cast("double").alias("high"))
        )
    e = x.select("metric_id", M, "ts", "status", F.explode(F.array(*parts)).alias("e"))
    out = e.where(F.col("e.value").isNotNull() & ((F.col("e.value") < F.col("e.low")) | (F.col("e.value") > F.col("e.high"))))
    return out.select("metric_id", M, "ts", "status", "e.sensor", "e.value", "e.low", "e.high")


def fault_episodes(flags: DataFrame, max_gap_s: int = 300, bucket_s: int = sequence.DEFAULT_BUCKET_S) -> DataFrame:
    """Maximal runs of flagged readings per machine and fault type, with no
    unflagged reading between them and at most ``max_gap_s`` between
    successive flagged ones. Readings whose flag is NULL are skipped.
    ``flags`` holds the sensor values too.

    Runs are first made within each machine's time buckets, so readings are
    shuffled once, and not at all if they still lie by their bucket. Only the
    runs are stored; one that begins with its bucket may continue an earlier
    one. Each bucket also tells the last known flag in it, which decides that."""
    x = sequence.with_bucket(flags, bucket_s=bucket_s)
    within = Window.partitionBy(M, sequence.BUCKET).orderBy("ts", "metric_id")
    before, so_far = within.rowsBetween(Window.unboundedPreceding, -1), within.rowsBetween(Window.unboundedPreceding, 0)
    known = {k: F.when(F.col(k).isNotNull(), F.struct(F.col(k).alias("flag"), "ts")) for k in FAULT_SENSOR}
    x = x.withColumns({f"_prev_{k}": F.last(v, ignorenulls=True).over(before) for k, v in known.items()} | {"_last": F.lead(F.lit(False), 1, True).over(within)})
    starts = {k: F.col(k) & _starts_run(F.col(f"_prev_{k}"), max_gap_s) for k in FAULT_SENSOR}
    x = x.withColumns({f"_run_{k}": F.count_if(v).over(so_far) for k, v in starts.items()})
    parts = []
    for k, (sensor, _) in FAULT_SENSOR.items():
        flagged, final = F.coalesce(F.col(k), F.lit(False)), F.when(F.col("_last"), F.coalesce(known[k], F.col(f"_prev_{k}")))
        part = F.struct(
            F.lit(k).alias("fault_type"), F.col(f"_run_{k}").alias("run"),
            F.when(flagged, F.col("ts")).alias("at"), F.when(flagged, F.col(sensor).cast("double")).alias("value"),
            F.when(flagged, F.col(f"_prev_{k}").isNull()).alias("first"),
            final["flag"].alias("last_flag"), final["ts"].alias("last_ts"),
        )
        parts.append(F.when(flagged | final.isNotNull(), part))
    x = x.select(M, sequence.BUCKET, F.explode(F.array_compact(F.array(*parts))).alias("f")).select(M, sequence.BUCKET, "f.*")
    runs = x.groupBy(M, sequence.BUCKET, "fault_type", "run").agg(
        F.min("at").alias("start_ts"),
        F.max("at").alias("end_ts"),
        F.count("at").alias("readings"),
        F.max("value").alias("_max"),
        F.min("value").alias("_min"),
        F.max("first").alias("_first"),
        F.max("last_flag").alias("_flag"),
        F.max("last_ts").alias("_flag_ts"),
    )
    runs = materialize(runs.drop(sequence.BUCKET).withColumn("ts", F.coalesce("start_ts", "_flag_ts")), "fault-runs")

    by, order = [M, "fault_type"], ["ts", "run"]
    last = F.when(F.col("_flag_ts").isNotNull(), F.struct(F.col("_flag").alias("flag"), F.col("_flag_ts").alias("ts")))
    runs = sequence.fill_forward(runs.withColumn("_known", last), by, order, "_known", "_prev", bucket_s=bucket_s, inclusive=False)
    runs = runs.where(F.col("readings") > 0).withColumn("_start", (~F.col("_first") | _starts_run(F.col("_prev"), max_gap_s)).cast("int"))
    g = sequence.running_sum(runs, by, order, "_start", "_ep", bucket_s=bucket_s).groupBy(*by, "_ep").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("readings").alias("readings"),
        F.max("_max").alias("_max"),
        F.min("_min").alias("_min"),
    )
    peak = F.when(F.col("fault_type") == "pressure_drop", F.col("_min")).otherwise(F.col("_max"))
    return g.select(M, "fault_type", "start_ts", "end_ts", "readings", peak.alias("peak"))


def _starts_run(prev: F.Column, max_gap_s: int) -> F.Column:
    """Whether a flagged reading starts a run, by the last known flag before it."""
    return ~F.coalesce(prev["flag"], F.lit(False)) | (F.unix_micros("ts") - F.unix_micros(prev["ts"]) > max_gap_s * US_PER_S)


def alert_episodes(alerts: DataFrame, gap_s: int = 300, bucket_s: int = sequence.DEFAULT_BUCKET_S) -> DataFrame:
    """Threshold alerts merged per machine and sensor into episodes split by
    quiet gaps longer than ``gap_s``."""
    keys = [M, "sensor"]
    x = sequence.previous_row(alerts, keys, ["ts", "metric_id"], ["ts"], prefix="prev_", bucket_s=bucket_s)
    start = (F.col("prev_ts").isNull() | (seconds_between("ts", "prev_ts") > gap_s)).cast("int")
    x = sequence.running_sum(x.withColumn("_start", start), keys, ["ts", "metric_id"], "_start", "_ep", bucket_s=bucket_s)
    g = x.groupBy(M, "sensor", "_ep").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("level") == "critical").alias("critical"),
        F.max("ratio").alias("peak_ratio"),
    )
    return g.drop("_ep")


def _uniform(*parts) -> F.Column:
    """A reproducible uniform in [0, 1) from the md5 of the parts: the first
    8 hex digits as an unsigned 32-bit integer over 2^32."""
    h = F.md5(F.concat_ws("|", *[p if isinstance(p, F.Column) else F.lit(str(p)) for p in parts]))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def inject_faults(sm: DataFrame, dim: DataFrame, q: float = 0.2, seed: int = 42, slot_s: int = 300) -> DataFrame:
    """Labelled readings: inject the five fault effects into reproducible
    time slots. Whether a (machine, slot) has a fault, its type, duration
    (30-180 s) and offset inside the slot depend only on the hash of
    (seed, machine_id, slot); magnitudes hash the metric_id. No shuffle:
    every decision is a per-row expression after a broadcast join."""
    d = dim.select(M, "max_temperature", "max_vibration", "optimal_pressure", F.lit(True).alias("_known"))
    x = sm.join(d, M, "left")
    slot = F.floor(F.unix_micros("ts") / F.lit(slot_s * 1_000_000)).cast("long")
    x = x.withColumn("_slot", slot)
    s = F.col("_slot").cast("string")
    has = _uniform(seed, F.col(M), s, "occur") < F.lit(q)
    ftype = F.element_at(F.array(*[F.lit(t) for t in rules.FAULT_TYPES]), (F.floor(_uniform(seed, F.col(M), s, "type") * 5) + 1).cast("int"))
    dmin, dmax = rules.FAULT_DURATION_S
    dur = F.lit(dmin) + F.floor(_uniform(seed, F.col(M), s, "duration") * (dmax - dmin + 1))
    off = F.floor(_uniform(seed, F.col(M), s, "offset") * (F.lit(slot_s) - dur + 1))
    start_us = F.col("_slot") * F.lit(slot_s * 1_000_000) + off * F.lit(1_000_000)
    end_us = start_us + dur * F.lit(1_000_000)
    us = F.unix_micros("ts")
    inside = F.coalesce(F.col("_known"), F.lit(False)) & has & (us >= start_us) & (us < end_us)
    x = x.withColumn("_ft", F.when(inside, ftype))
    m = _uniform(seed, F.col("metric_id"), "magnitude")
    sign = F.when(_uniform(seed, F.col("metric_id"), "sign") < 0.5, F.lit(-1)).otherwise(F.lit(1))

    def scale(lo, hi):
        return F.lit(lo) + F.lit(hi - lo) * m

    ft = F.col("_ft")
    temperature = F.when(ft == "temperature_spike", F.round(F.col("max_temperature") * scale(1.05, 1.25), 2)).otherwise(F.col("temperature"))
    vibration = F.when(ft == "vibration_anomaly", F.round(F.col("max_vibration") * scale(1.1, 1.5), 2)).otherwise(F.col("vibration"))
    pressure = F.when(ft == "pressure_drop", F.round(F.col("optimal_pressure") * scale(0.3, 0.6), 2)).otherwise(F.col("pressure"))
    rpm_new = F.greatest(F.lit(0), (F.col("speed_rpm") + sign * F.floor(scale(200, 500))).cast("int"))
    speed = F.when((ft == "speed_fluctuation") & F.col("speed_rpm").isNotNull(), rpm_new).otherwise(F.col("speed_rpm"))
    power = F.when(ft == "power_surge", F.round(F.col("power_consumption") * scale(1.5, 2.5), 2)).otherwise(F.col("power_consumption"))
    episode = F.when(inside, F.concat(F.lit("flt_"), F.substring(F.md5(F.concat_ws("|", F.lit(str(seed)), F.col(M), s)), 1, 12)))
    return x.select(
        "metric_id",
        M,
        "ts",
        temperature.alias("temperature"),
        vibration.alias("vibration"),
        speed.cast("int").alias("speed_rpm"),
        pressure.alias("pressure"),
        power.alias("power_consumption"),
        "operating_hours",
        ft.alias("fault_type"),
        episode.alias("episode_id"),
    )


def detection_scores(flags: DataFrame) -> DataFrame:
    """Precision and recall of each fault flag against the injected ``fault_type``."""
    rows = []
    for t in rules.FAULT_TYPES:
        lab = F.coalesce(F.col("fault_type") == t, F.lit(False))
        flag = F.col(t)
        rows += [
            F.count_if(lab & F.coalesce(flag, F.lit(False))).alias(f"{t}__tp"),
            F.count_if(~lab & F.coalesce(flag, F.lit(False))).alias(f"{t}__fp"),
            F.count_if(lab & ~F.coalesce(flag, F.lit(False))).alias(f"{t}__fn"),
        ]
    g = flags.agg(*rows)
    arr = F.array(
        *[
            F.struct(F.lit(t).alias("fault_type"), F.col(f"{t}__tp").alias("tp"), F.col(f"{t}__fp").alias("fp"), F.col(f"{t}__fn").alias("fn"))
            for t in rules.FAULT_TYPES
        ]
    )
    e = g.select(F.explode(arr).alias("s")).select("s.*")
    return e.select(
        "fault_type",
        "tp",
        "fp",
        "fn",
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double").alias("precision"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double").alias("recall"),
    )


def fault_quality_impact(qe: DataFrame, episodes: DataFrame, bucket_s: int = sequence.DEFAULT_BUCKET_S) -> DataFrame:
    """Defect rates of inspections inside and outside fault episodes.

    An interval join without pairs: episodes and inspections are unioned per
    machine in time order, and a running maximum of episode ends tells
    whether any episode that started at or before an inspection is still
    going on at it."""
    ep = episodes.select(M, F.col("start_ts").alias("ts"), F.lit(0).alias("_k"), F.col("end_ts").alias("_end"), F.lit(None).cast("string").alias("result"))
    ins = qe.where(F.col("result").isin(rules.RESULTS)).select(M, "ts", F.lit(1).alias("_k"), F.lit(None).cast("timestamp").alias("_end"), "result")
    u = sequence.running_max(ep.unionByName(ins), [M], ["ts", "_k"], "_end", "_reach", bucket_s=bucket_s)
    u = u.where(F.col("_k") == 1).withColumn("_in", F.coalesce(F.col("_reach") >= F.col("ts"), F.lit(False)))
    nok = F.col("result") == "nok"
    g = u.agg(
        F.count_if(F.col("_in")).alias("i1"),
        F.count_if(F.col("_in") & nok).alias("n1"),
        F.count_if(~F.col("_in")).alias("i0"),
        F.count_if(~F.col("_in") & nok).alias("n0"),
    )
    arr = F.array(
        F.struct(F.lit(True).alias("in_fault"), F.col("i1").alias("inspections"), F.col("n1").alias("nok")),
        F.struct(F.lit(False).alias("in_fault"), F.col("i0").alias("inspections"), F.col("n0").alias("nok")),
    )
    e = g.select(F.explode(arr).alias("s")).select("s.*")
    return e.withColumn("defect_rate", F.try_divide(F.col("nok"), F.col("inspections")).cast("double"))
