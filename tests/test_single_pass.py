"""Steps that read or move no more rows than they need."""

import random
from datetime import datetime, timedelta

import pandas as pd
from pyarrow import parquet
from pyspark.sql import functions as F

from shopfloor.functions import schemas
from shopfloor.operators import faults, ml
from shopfloor.session import materialize
from shopfloor.sources import telemetry


def test_fault_episodes_write_one_row_per_reading(spark, monkeypatch):
    start = datetime(2024, 1, 1)
    n = 40
    readings = spark.range(n).select(
        F.format_string("r%03d", "id").alias("metric_id"),
        F.lit("m").alias("machine_id"),
        (F.lit(start) + F.make_dt_interval(secs=F.col("id") * 10)).alias("ts"),
        *[(F.col("id").isin(3, 4, 9) & F.lit(k == "power_surge")).alias(k) for k in faults.FAULT_SENSOR],
        *[F.col("id").cast("double").alias(c) for c in schemas.READINGS],
    )
    rows, write = [], faults.materialize

    def counted(df, *name):
        out = write(df, *name)
        rows.append(out.count())
        return out

    monkeypatch.setattr(faults, "materialize", counted)
    found = sorted((r.fault_type, r.start_ts, r.readings, r.peak) for r in faults.fault_episodes(readings).collect())
    assert found == [("power_surge", start + timedelta(seconds=30), 2, 4.0), ("power_surge", start + timedelta(seconds=90), 1, 9.0)]
    # Two runs, and the last flag of each of the other four fault types.
    assert sum(rows) == 2 + 4


def test_fault_episodes_go_on_across_time_buckets(spark):
    rng, start = random.Random(5), datetime(2024, 1, 1)
    at = 0
    rows = []
    for i in range(400):
        at += rng.choice([0, 5, 5, 20, 90])
        flags = [rng.choice([True, True, True, False, None]) for _ in faults.FAULT_SENSOR]
        rows.append((f"r{i:03d}", f"m{i % 2}", start + timedelta(seconds=at), *flags, *[float(rng.randrange(9)) for _ in schemas.READINGS]))
    columns = ["metric_id", "machine_id", "ts", *faults.FAULT_SENSOR, *schemas.READINGS]
    types = ["string", "string", "timestamp", *["boolean"] * len(faults.FAULT_SENSOR), *["double"] * len(schemas.READINGS)]
    readings = spark.createDataFrame(rows, ", ".join(map(" ".join, zip(columns, types, strict=True))))
    want = []
    for machine in ("m0", "m1"):
        for kind, (sensor, highest) in faults.FAULT_SENSOR.items():
            run = []
            for r in [dict(zip(columns, row, strict=True)) for row in rows if row[1] == machine] + [{kind: False}]:
                if run and (r[kind] is False or r[kind] and r["ts"] - run[-1]["ts"] > timedelta(seconds=100)):
                    want.append((machine, kind, run[0]["ts"], run[-1]["ts"], len(run), (max if highest else min)(x[sensor] for x in run)))
                    run = []
                run += [r] * (r[kind] is True)
    for bucket_s in (30, 300, 3600):
        assert sorted(map(tuple, faults.fault_episodes(readings, 100, bucket_s).collect())) == sorted(want)


def test_copies_are_sorted_after_the_shuffle_only(spark):
    raw = spark.createDataFrame([], schemas.wire_schema(schemas.SENSOR_METRICS))
    plan = telemetry.conform_sensor_metrics(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan
    assert "WindowGroupLimit" not in plan


def test_behaviour_clusters_make_the_rollup_once(spark):
    n, made = 60, spark.sparkContext.accumulator(0)

    @F.udf("double")
    def value(i):
        made.add(1)
        return float(i % 4)

    averages = [F.col("id").cast("double").alias(f"{c}_avg") for c in schemas.READINGS[1:]]
    rollup = spark.range(n).select(
        F.lit("m").alias("machine_id"), F.timestamp_seconds("id").alias("window_start"), F.lit(1).alias("readings"),
        value("id").alias(f"{schemas.READINGS[0]}_avg"), *averages,
    )
    assert len(ml.behaviour_clusters(rollup, k=2).collect()) == n
    assert made.value == n


def test_stored_steps_are_packed_tightly(spark):
    [path] = materialize(spark.range(9).coalesce(1)).inputFiles()
    assert parquet.ParquetFile(path.removeprefix("file:")).metadata.row_group(0).column(0).compression == "ZSTD"
