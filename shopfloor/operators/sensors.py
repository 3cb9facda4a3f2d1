"""Sensor readings: windowed rollups, state as of each reading, catalogue
enrichment, threshold alerts, trailing features, percentiles, fleet
coverage and energy per state.

Readings are the largest table. Rollups are hash aggregates with map-side
partial aggregation; every ordered per-machine computation goes through
``sequence`` so one hot machine is split across time buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import rules, schemas
from shopfloor.functions.expressions import (
    HOUR_S,
    US_PER_S,
    bucket_id,
    floor_instant,
    seconds_between,
    shift_start,
)
from shopfloor.operators import sequence

M = "machine_id"

#: Trailing windows of the rolling features. The longer one holds a whole number of the shorter.
SHORT_S, LONG_S = 300, HOUR_S


def sensor_rollup(sm: DataFrame, width_s: int) -> DataFrame:
    """Count, min, max, mean and sample deviation of each sensor per machine
    and aligned window of ``width_s`` seconds."""
    aggs = [F.count(F.lit(1)).alias("readings")]
    for c in schemas.READINGS:
        v = F.col(c).cast("double")
        aggs += [
            F.min(v).alias(f"{c}_min"),
            F.max(v).alias(f"{c}_max"),
            F.avg(v).alias(f"{c}_avg"),
            F.stddev_samp(v).alias(f"{c}_std"),
        ]
    g = sm.groupBy(M, floor_instant("ts", width_s).alias("window_start")).agg(*aggs)
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(width_s * US_PER_S))
    return g.select(M, "window_start", end.alias("window_end"), *[c for c in g.columns if c not in (M, "window_start")])


def sensor_state_asof(
    sm: DataFrame,
    me: DataFrame,
    iv: DataFrame,
    bucket_s: int = sequence.DEFAULT_BUCKET_S,
    carry: list[str] | None = None,
    keep_bucket: bool = False,
) -> DataFrame:
    """Each reading with the machine state in force at its time.

    An as-of join done as union plus fill-forward: events, run starts and
    readings are ordered per machine by (ts, kind, id) with events and run
    starts before readings at the same instant, so events win ties. Reading
    columns named in ``carry`` ride along in the union, so no join back to
    the readings is needed. With ``keep_bucket`` they also keep their time
    bucket, so that steps by machine and bucket find them in place."""
    carry = list(carry or [])
    rd_types = {f.name: f.dataType for f in sm.schema.fields}
    nulls = [F.lit(None).cast(rd_types[c]).alias(c) for c in carry]
    ev_t = "struct<status:string,event_id:string>"
    ev = me.select(
        M, "ts", F.lit(0).alias("_k"), F.col("event_id").alias("_id"),
        F.struct("status", "event_id").alias("_ev"), F.lit(None).cast("timestamp").alias("_run"), *nulls,
    )
    runs = iv.select(
        M, F.col("start_ts").alias("ts"), F.lit(0).alias("_k"), F.lit("").alias("_id"),
        F.lit(None).cast(ev_t).alias("_ev"), F.col("start_ts").alias("_run"), *nulls,
    )
    rd = sm.select(
        M, "ts", F.lit(1).alias("_k"), F.col("metric_id").alias("_id"),
        F.lit(None).cast(ev_t).alias("_ev"), F.lit(None).cast("timestamp").alias("_run"), *carry,
    )
    u = ev.unionByName(runs).unionByName(rd)
    if keep_bucket:
        u = sequence.with_bucket(u, bucket_s=bucket_s)
    u = sequence.fill_forward(u, [M], ["ts", "_k", "_id"], ["_ev", "_run"], ["_st", "_since"], bucket_s=bucket_s)
    return u.where(F.col("_k") == 1).select(
        F.col("_id").alias("metric_id"),
        M,
        "ts",
        F.col("_st.status").alias("status"),
        F.col("_st.event_id").alias("event_id"),
        F.col("_since").alias("status_since"),
        *carry,
        *[sequence.BUCKET] * keep_bucket,
    )


def enrich_specs(sm: DataFrame, dim: DataFrame) -> DataFrame:
    """Readings with catalogue limits, rated speed, cycle time, type and line;
    unknown machines stay, flagged with ``known`` false."""
    d = (
        dim.select(
            M,
            "machine_type",
            "line",
            "max_temperature",
            "max_vibration",
            "optimal_pressure",
            "rated_speed",
            "cycle_time",
            F.lit(True).alias("_known"),
        )
    )
    x = sm.join(d, M, "left")
    return x.select(
        "metric_id",
        M,
        "ts",
        *schemas.READINGS,
        "machine_type",
        "line",
        "max_temperature",
        "max_vibration",
        "optimal_pressure",
        "rated_speed",
        "cycle_time",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
    )


def threshold_alerts(sm: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per reading and sensor at or above its warning threshold:
    warning from 0.85 x max temperature or 0.80 x max vibration, critical
    above the maximum."""
    d = dim.select(M, "max_temperature", "max_vibration")
    x = sm.select("metric_id", M, "ts", "temperature", "vibration").join(d, M, "inner")
    spec = [("temperature", "max_temperature", rules.WARNING_TEMPERATURE), ("vibration", "max_vibration", rules.WARNING_VIBRATION)]
    parts = []
    for sensor, lim, frac in spec:
        v, lm = F.col(sensor), F.col(lim)
        level = F.when(v > lm, "critical").when(v >= F.lit(frac) * lm, "warning")
        parts.append(
            F.struct(
                F.lit(sensor).alias("sensor"),
                v.alias("value"),
                lm.alias("limit"),
                F.try_divide(v, lm).alias("ratio"),
                level.alias("level"),
            )
        )
    e = x.select("metric_id", M, "ts", F.explode(F.array(*parts)).alias("a"))
    return e.where(F.col("a.level").isNotNull()).select(
        "metric_id",
        M,
        "ts",
        "a.sensor",
        "a.value",
        F.col("a.limit").alias("limit"),
        "a.ratio",
        "a.level",
    )


def _trailing(width_s: int, columns: list[str]) -> dict[str, F.Column]:
    """``n``, ``mean`` and ``m2`` (sum of squared deviations) of each column over
    the ``width_s`` seconds up to each reading of ``rolling_features``.

    Time is cut into blocks as long as the window, so a window is the start of
    the reading's own block and the end of the one before. The readings of that
    one also stand ``width_s`` later, where those still in the window come
    after the reading. So both frames only grow, and a reading costs the same
    however many others its window holds."""
    block = Window.partitionBy(M, "_hour", F.floor(F.col("_at") / F.lit(width_s * US_PER_S)))
    own = block.orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    before = block.orderBy(-F.col("_at")).rangeBetween(Window.unboundedPreceding, -1)
    out = {}
    for c in columns:
        for side, w, later_s in (("own", own, 0), ("before", before, width_s)):
            v = F.when(F.col("_later_s") == later_s, F.col(c).cast("double"))
            for name, agg in (("n", F.count), ("mean", F.avg), ("var", F.var_pop)):
                out[f"_{c}_{width_s}_{side}_{name}"] = agg(v).over(w)
    return out


def _mean_and_std(width_s: int, c: str) -> tuple[F.Column, F.Column]:
    """Mean and sample deviation of both parts of a window of ``_trailing`` together."""
    n, mean, var = ([F.coalesce(F.col(f"_{c}_{width_s}_{side}_{x}"), F.lit(0)) for side in ("own", "before")] for x in ("n", "mean", "var"))
    total = n[0] + n[1]
    apart = mean[0] - mean[1]
    # Equal values can have means that differ in their last digits.
    apart = F.when(F.abs(apart) > F.lit(1e-12) * F.abs(mean[0]), apart).otherwise(0.0)
    squares = n[0] * var[0] + n[1] * var[1] + F.try_divide(apart * apart * n[0] * n[1], total)
    return F.try_divide(n[0] * mean[0] + n[1] * mean[1], total), F.sqrt(F.try_divide(squares, total - 1))


def rolling_features(sm: DataFrame, bucket_s: int = HOUR_S) -> DataFrame:
    """Trailing 5-minute and 1-hour means and deviations, and changes from
    the previous reading, from past readings only.

    To bound each task, readings are partitioned by machine and hour. Every
    reading also stands 5 minutes and 1 hour later, as context for the windows
    that reach back over the start of a block (see ``_trailing``)."""
    values = ["temperature", "vibration"]
    rows = sm.select("metric_id", M, "ts", *values, "power_consumption")
    rows = sequence.previous_row(rows, [M], ["ts", "metric_id"], values, prefix="prev_", bucket_s=bucket_s)
    rows = rows.select(
        "metric_id", M, "ts", *values, "power_consumption", *[(F.col(c) - F.col(f"prev_{c}")).alias(f"_{c}_delta") for c in values]
    )
    x = rows.withColumn("_later_s", F.explode(F.array(*[F.lit(k).cast("long") for k in (0, SHORT_S, LONG_S)])))
    # Context needs only its time and values.
    once = [F.when(F.col("_later_s") == 0, F.col(c)).alias(c) for c in ("metric_id", "ts", *[f"_{c}_delta" for c in values])]
    at = F.unix_micros("ts") + F.col("_later_s") * F.lit(US_PER_S)
    x = x.select(M, "_later_s", at.alias("_at"), *once, *values, "power_consumption")
    x = x.withColumn("_hour", F.floor(F.col("_at") / F.lit(LONG_S * US_PER_S)))
    x = x.repartition(M, "_hour").withColumns(_trailing(LONG_S, [*values, "power_consumption"])).withColumns(_trailing(SHORT_S, values))
    temp_5m, vib_5m = _mean_and_std(SHORT_S, "temperature"), _mean_and_std(SHORT_S, "vibration")
    hourly = [_mean_and_std(LONG_S, c)[0] for c in (*values, "power_consumption")]
    return x.where(F.col("_later_s") == 0).select(
        "metric_id",
        M,
        "ts",
        temp_5m[0].alias("temp_mean_5m"),
        temp_5m[1].alias("temp_std_5m"),
        vib_5m[0].alias("vib_mean_5m"),
        vib_5m[1].alias("vib_std_5m"),
        hourly[0].alias("temp_mean_1h"),
        hourly[1].alias("vib_mean_1h"),
        hourly[2].alias("power_mean_1h"),
        F.col("_temperature_delta").alias("temp_delta"),
        F.col("_vibration_delta").alias("vib_delta"),
    )


def long_readings(sm: DataFrame) -> DataFrame:
    """One row per reading and sensor with a non-null value (sensor, value)."""
    x = sm.select(M, "ts", "metric_id", *[F.col(c).cast("double").alias(c) for c in schemas.READINGS])
    u = x.unpivot([M, "ts", "metric_id"], schemas.READINGS, "sensor", "value")
    return u.where(F.col("value").isNotNull())


def sensor_percentiles_approx(sm: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 per machine and sensor (rank error about
    1/accuracy of the group size), with the exact count."""
    u = long_readings(sm)
    g = u.groupBy(M, "sensor").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy).alias("_p"),
    )
    return g.select(M, "sensor", "readings", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99"))


def approx_reporting_machines(sm: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Readings and an HyperLogLog++ estimate of distinct reporting machines per UTC minute."""
    return sm.groupBy(floor_instant("ts", 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct(M, rsd).alias("machines"),
    )


def energy_by_state(readings: DataFrame, max_hold_s: int = 600, bucket_s: int = sequence.DEFAULT_BUCKET_S) -> DataFrame:
    """Energy per machine, clock shift and state, from readings with ``status``:
    each reading's power holds until the next reading, for at most
    ``max_hold_s``; the last holds nothing."""
    x = readings.select("metric_id", M, "ts", "power_consumption", "status")
    x = sequence.next_row(x, [M], ["ts", "metric_id"], ["ts"], prefix="next_", bucket_s=bucket_s)
    hold = F.when(F.col("next_ts").isNotNull(), F.least(seconds_between("next_ts", "ts"), F.lit(float(max_hold_s))))
    kwh = F.coalesce(F.col("power_consumption") * hold / F.lit(3600.0), F.lit(0.0))
    x = x.withColumn("_kwh", kwh)
    return x.groupBy(M, shift_start("ts").alias("shift_start"), "status").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("_kwh").alias("kwh")
    )
