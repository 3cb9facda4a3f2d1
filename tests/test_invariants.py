"""Invariants: results do not depend on bucket width, input order or
partitioning; runs tile time; and batch plans stay free of cartesian
products, nested-loop joins and Python evaluation."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same
from shopfloor.functions import schemas
from shopfloor.operators import production, states
from shopfloor.plans import jobs
from shopfloor.sources import tables, telemetry


def test_runs_do_not_depend_on_bucket_width(spark, data_dir):
    me = jobs.machine_events(spark, f"{data_dir}/odd")
    a = states.state_intervals(me, jobs.AS_OF, bucket_s=300).toPandas()
    b = states.state_intervals(me, jobs.AS_OF, bucket_s=86400).toPandas()
    assert_same(a, b, ["machine_id", "start_ts"])


def test_cycle_deltas_do_not_depend_on_bucket_width(spark, data_dir):
    root = f"{data_dir}/odd"
    me, qe = jobs.machine_events(spark, root), jobs.quality_events(spark, root)
    a = production.cycle_deltas(me, qe, bucket_s=120).toPandas()
    b = production.cycle_deltas(me, qe, bucket_s=7 * 86400).toPandas()
    assert_same(a, b, ["machine_id", "ts"])


def test_conform_does_not_depend_on_input_order(spark, data_dir):
    raw = tables.read_stream_table(spark, f"{data_dir}/odd", schemas.MACHINE_EVENTS)
    a = telemetry.conform_machine_events(raw.repartition(7)).toPandas()
    b = telemetry.conform_machine_events(raw.orderBy(F.col("ingested_at").desc()).coalesce(1)).toPandas()
    assert_same(a, b, ["event_id", "machine_id", "ts"])


def test_time_in_state_conserves_time(spark, data_dir):
    iv = jobs.intervals(spark, f"{data_dir}/odd", reuse=False)
    tis = states.time_in_state(iv)
    per_machine = tis.groupBy("machine_id").agg(F.sum("seconds").alias("s")).join(
        iv.groupBy("machine_id").agg(F.sum("duration_s").alias("d")), "machine_id"
    )
    assert per_machine.where(F.abs(F.col("s") - F.col("d")) > 1e-3).count() == 0
    assert tis.groupBy("machine_id", "hour_start").agg(F.sum("seconds").alias("s")).where(F.col("s") > 3600 + 1e-6).count() == 0


@pytest.mark.parametrize(
    "name",
    ["oee_machine_shift", "sensor_state_asof", "rolling_features", "inspection_context", "fault_quality_impact", "assign_shift",
     "machine_stats", "outlier_scores"],
)
def test_batch_plans_have_no_pairs_or_python(spark, data_dir, name):
    df = getattr(jobs, f"run_{name}")(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, (name, bad)
