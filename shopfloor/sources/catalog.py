"""Machine catalogue: flatten the nested entries into a machine dimension
and expand the shift schedule into one row per planned shift.

The catalogue has one row per machine. Spark broadcasts it in joins while its
measured size is below the session's threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import rules

SPEC_FIELDS = [
    "max_temperature",
    "optimal_temperature",
    "max_vibration",
    "optimal_vibration",
    "max_rpm",
    "optimal_rpm",
    "max_pressure",
    "optimal_pressure",
    "cycle_time",
]
RELIABILITY_FIELDS = ["base_uptime", "mtbf_hours", "mttr_hours", "failure_injection_rate"]
DEGRADATION_FIELDS = ["temperature_increase_rate", "vibration_increase_rate", "quality_degradation_rate"]



def catalog_load(catalog: DataFrame) -> DataFrame:
    """Flatten the catalogue: one row per machine with limits (defaults filled),
    rated speed, cycle time, line, reliability targets and degradation rates."""
    cols = [
        F.col("id").alias("machine_id"),
        F.trim("name").alias("name"),
        F.upper(F.trim("type")).alias("machine_type"),
        F.col("location").alias("line"),
    ]
    for f in SPEC_FIELDS:
        c = F.col(f"specs.{f}")
        if f in rules.DEFAULT_LIMITS:
            c = F.coalesce(c, F.lit(rules.DEFAULT_LIMITS[f]))
        cols.append(c.alias(f))
    cols.append(F.col("specs.optimal_rpm").alias("rated_speed"))
    for f in RELIABILITY_FIELDS:
        c = F.col(f"reliability.{f}")
        if f in rules.DEFAULT_LIMITS:
            c = F.coalesce(c, F.lit(rules.DEFAULT_LIMITS[f]))
        cols.append(c.alias(f))
    for f in DEGRADATION_FIELDS:
        cols.append(F.col(f"degradation.{f}").alias(f))
    cols += [
        F.concat(F.lit("operator_"), F.col("id")).alias("operator_id"),
        F.lit("day").alias("shift"),
        F.coalesce(F.size("shift_schedule"), F.lit(0)).cast("int").alias("shift_count"),
    ]
    out = catalog.select(*cols)
    # size(NULL) is -1 unless legacy settings say otherwise; clamp to 0.
    return out.withColumn("shift_count", F.greatest(F.col("shift_count"), F.lit(0)))


def _minute_of_day(hhmm) -> F.Column:
    parts = F.split(hhmm, ":")
    return (parts.getItem(0).cast("int") * 60 + parts.getItem(1).cast("int")).cast("int")


def catalog_shift_plan(catalog: DataFrame) -> DataFrame:
    """One row per machine and shift_schedule entry, numbered from 1."""
    e = catalog.select(F.col("id").alias("machine_id"), F.posexplode("shift_schedule").alias("pos", "s"))
    return e.select(
        "machine_id",
        (F.col("pos") + 1).cast("int").alias("shift_no"),
        _minute_of_day(F.col("s.start")).alias("start_minute"),
        _minute_of_day(F.col("s.end")).alias("end_minute"),
        F.col("s.efficiency").alias("efficiency"),
    ).withColumn("crosses_midnight", F.col("end_minute") <= F.col("start_minute"))
