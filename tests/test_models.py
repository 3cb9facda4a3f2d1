"""Quality floors of the models on held-out data (sf0.01), and the
reproducibility and bounds of fault injection."""

from pyspark.sql import functions as F

from shopfloor.operators import ml
from shopfloor.plans import jobs


def test_fault_classifier_beats_majority(spark, data_dir):
    fc = jobs.run_fault_classifier(spark, f"{data_dir}/sf0.01")
    r = fc.agg(
        F.avg((F.col("predicted") == F.col("anomalous")).cast("double")).alias("acc"),
        F.avg(F.col("anomalous").cast("double")).alias("pos"),
        F.min("score").alias("lo"),
        F.max("score").alias("hi"),
    ).first()
    assert r.acc > max(r.pos, 1 - r.pos)
    assert 0.0 <= r.lo <= r.hi <= 1.0


def test_failure_risk_beats_base_rate(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    fr = jobs.run_failure_risk(spark, root)
    labels = ml.failure_labels(jobs.sensor_metrics(spark, root), jobs.intervals(spark, root), jobs.AS_OF)
    split = F.lit(jobs.FAILURE_RISK_SPLIT).cast("timestamp")
    base = labels.where(F.col("fails_within_1h").isNotNull() & (F.col("ts") < split)).agg(
        F.avg(F.col("fails_within_1h").cast("double"))
    ).first()[0]
    y = F.col("label").cast("double")
    r = fr.agg(F.avg((F.col("probability") - y) ** 2).alias("model"), F.avg((F.lit(base) - y) ** 2).alias("base")).first()
    assert r.model <= r.base


def test_inject_faults_reproducible_and_bounded(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    a = jobs.run_inject_faults(spark, root)
    b = jobs.run_inject_faults(spark, root)
    assert a.exceptAll(b).count() == 0
    dim = jobs.machine_dim(spark, root)
    x = a.join(dim, "machine_id").where(F.col("fault_type").isNotNull())
    temp = x.where(F.col("fault_type") == "temperature_spike")
    assert temp.where(F.col("temperature") < F.round(F.col("max_temperature") * 1.05, 2) - 0.01).count() == 0
    pres = x.where(F.col("fault_type") == "pressure_drop")
    assert pres.where(F.col("pressure") > F.round(F.col("optimal_pressure") * 0.6, 2) + 0.01).count() == 0
    assert jobs.run_inject_faults(spark, root, q=0.0).where(F.col("fault_type").isNotNull()).count() == 0


def test_injected_slot_share_near_q(spark, data_dir):
    """At sf0.1 the hot machine reports every few seconds, so the share of its
    5-minute slots holding a labelled reading is close to the slot rate q."""
    x = jobs.run_inject_faults(spark, f"{data_dir}/sf0.1", q=0.2).where(F.col("machine_id") == "M000001")
    slot = F.floor(F.unix_seconds("ts") / 300)
    share = x.groupBy(slot).agg(F.max(F.col("fault_type").isNotNull().cast("int")).alias("lab")).agg(F.avg("lab")).first()[0]
    assert abs(share - 0.2) <= 0.06
