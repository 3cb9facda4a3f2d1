"""Inspections: defect breakdowns, per-inspector rates, hourly lot yield,
the sensor context of each inspection and defect rate by wear."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import rules
from shopfloor.functions.expressions import is_reset_frame, seconds_between, wear
from shopfloor.operators import sequence

M = "machine_id"


def defect_breakdown(qe: DataFrame) -> DataFrame:
    """Defects per type with counts by severity 1-5 and the type's share of
    all inspected parts. One aggregate over all inspections: ok rows fall in
    a NULL type group that supplies the denominator."""
    insp = qe.where(F.col("result").isin(rules.RESULTS))
    key = F.when(F.col("result") == "nok", F.col("defect_type"))
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("result") == "nok").alias("defects")]
    aggs += [F.count_if((F.col("result") == "nok") & (F.col("defect_severity") == s)).alias(f"sev_{s}") for s in range(1, 6)]
    g = insp.groupBy(key.alias("defect_type"), (F.col("result") == "nok").alias("_nok")).agg(*aggs)
    total = F.sum("_rows").over(Window.partitionBy())
    g = g.withColumn("_total", total)
    return g.where(F.col("_nok")).select(
        "defect_type",
        "defects",
        *[f"sev_{s}" for s in range(1, 6)],
        (F.col("defects") / F.col("_total")).alias("share_of_inspected"),
    )


def inspector_defects(qe: DataFrame) -> DataFrame:
    """Inspections, defects, defect rate and mean severity per inspector and
    defect type, plus one total row per inspector (defect_type NULL)."""
    insp = qe.where(F.col("result").isin(rules.RESULTS))
    nok = F.col("result") == "nok"
    per = insp.groupBy("inspector_id", F.when(nok, F.col("defect_type")).alias("defect_type"), nok.alias("_nok")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.when(nok, F.col("defect_severity"))).alias("_sev_sum"),
        F.count_if(nok & F.col("defect_severity").isNotNull()).alias("_sev_n"),
    )
    w = Window.partitionBy("inspector_id")
    per = per.withColumn("inspections", F.sum("_rows").over(w))
    types = per.where(F.col("_nok")).select(
        "inspector_id",
        "defect_type",
        "inspections",
        F.col("_rows").alias("defects"),
        F.col("_sev_sum"),
        F.col("_sev_n"),
    )
    totals = per.groupBy("inspector_id").agg(
        F.first("inspections").alias("inspections"),
        F.sum(F.when(F.col("_nok"), F.col("_rows")).otherwise(0)).alias("defects"),
        F.sum("_sev_sum").alias("_sev_sum"),
        F.sum("_sev_n").alias("_sev_n"),
    ).select("inspector_id", F.lit(None).cast("string").alias("defect_type"), "inspections", "defects", "_sev_sum", "_sev_n")
    out = types.unionByName(totals)
    return out.select(
        "inspector_id",
        "defect_type",
        "inspections",
        F.col("defects").cast("long").alias("defects"),
        (F.col("defects") / F.col("inspections")).alias("rate"),
        F.try_divide(F.col("_sev_sum"), F.col("_sev_n")).cast("double").alias("mean_severity"),
    )


def batch_quality(qe: DataFrame, warn_below: float = rules.WARNING_QUALITY) -> DataFrame:
    """Yield and distinct inspectors per (machine, batch_id) lot."""
    g = qe.groupBy(M, "batch_id").agg(
        F.count(F.lit(1)).alias("inspected"),
        F.count_if(F.col("result") == "ok").alias("ok"),
        F.count_distinct("inspector_id").alias("inspectors"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    y = F.col("ok") / F.col("inspected")
    return g.select(
        M, "batch_id", "inspected", "ok", y.alias("yield"), "inspectors", "first_ts", "last_ts", (y < warn_below).alias("warning")
    )


def inspection_context(qe: DataFrame, sm: DataFrame, tolerance_s: int = 600, bucket_s: int = sequence.DEFAULT_BUCKET_S) -> DataFrame:
    """Each inspection with the machine's last reading at or before it,
    within ``tolerance_s``, skipping all-zero reset frames. An as-of join by
    union and fill-forward; readings sort before inspections at ties."""
    reading = F.struct(
        F.col("ts").alias("reading_ts"),
        F.col("metric_id").alias("metric_id"),
        "temperature",
        "vibration",
        "operating_hours",
    )
    rd = sm.where(~is_reset_frame()).select(
        M, "ts", F.lit(0).alias("_k"), F.col("metric_id").alias("_id"), reading.alias("_r"),
        F.lit(None).cast("string").alias("inspection_id"), F.lit(None).cast("string").alias("result"),
    )
    null_r = F.lit(None).cast(rd.schema["_r"].dataType)
    ins = qe.select(
        M, "ts", F.lit(1).alias("_k"), F.col("inspection_id").alias("_id"), null_r.alias("_r"), "inspection_id", "result"
    )
    u = sequence.fill_forward(rd.unionByName(ins), [M], ["ts", "_k", "_id"], "_r", "_ctx", bucket_s=bucket_s)
    u = u.where(F.col("_k") == 1)
    ok = F.col("_ctx").isNotNull() & (seconds_between("ts", "_ctx.reading_ts") <= tolerance_s)
    c = F.when(ok, F.col("_ctx"))
    return u.select(
        "inspection_id",
        M,
        "ts",
        "result",
        c["reading_ts"].alias("reading_ts"),
        c["metric_id"].alias("metric_id"),
        c["temperature"].alias("temperature"),
        c["vibration"].alias("vibration"),
        c["operating_hours"].alias("operating_hours"),
        wear(c["operating_hours"]).alias("wear"),
    )


def defect_rate_by_wear(context: DataFrame) -> DataFrame:
    """Observed defect rate per wear decile against 0.05 + 0.15 x mean wear."""
    x = context.where(F.col("wear").isNotNull())
    decile = F.least(F.floor(F.col("wear") * 10), F.lit(9)).cast("int")
    g = x.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("inspections"),
        F.count_if(F.col("result") == "nok").alias("nok"),
        F.avg("wear").alias("mean_wear"),
    )
    return g.select(
        "decile",
        "inspections",
        "nok",
        (F.col("nok") / F.col("inspections")).alias("defect_rate"),
        "mean_wear",
        (F.lit(0.05) + F.lit(0.15) * F.col("mean_wear")).alias("expected_rate"),
    )
