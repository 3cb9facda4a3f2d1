"""Rerun laws of the date-partitioned layers: a rerun after late rows equals
a full rebuild, a repeated run changes nothing, and the ingest counts add up."""

from pyspark.sql import functions as F

from helpers import assert_same
from shopfloor.functions import schemas
from shopfloor.plans import jobs, layers
from shopfloor.session import new_run_folder


def test_gold_rerun_after_late_rows_equals_full_build(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    raws = jobs.raws(spark, root)
    dim = jobs.machine_dim(spark, root)
    cut = raws[schemas.MACHINE_EVENTS].agg(F.percentile_approx("ingested_at", 0.8)).first()[0]
    early = {k: r.where(F.col("ingested_at") < F.lit(cut)) for k, r in raws.items()}
    out = new_run_folder(spark, "layers-test")
    layers.gold_layers_build(spark, early, dim, out, jobs.AS_OF).count()
    gold = layers.gold_layers_build(spark, raws, dim, out, jobs.AS_OF).toPandas()
    full = jobs.run_oee_machine_shift(spark, root).toPandas()
    assert_same(gold[list(full.columns)], full, ["machine_id", "shift_start"])
    again = layers.gold_layers_build(spark, raws, dim, out, jobs.AS_OF).toPandas()
    assert_same(again[list(full.columns)], full, ["machine_id", "shift_start"])


def test_rerun_touches_only_changed_dates(spark, data_dir):
    """Late events of a night reach the shift that began the evening before;
    what did not change keeps its files."""
    root = f"{data_dir}/sf0.01"
    dim = jobs.machine_dim(spark, root)
    raws = jobs.raws(spark, root)
    late = F.col("timestamp").between("2026-03-03T00:00", "2026-03-03T05:00") & F.col("event_id").endswith("1")
    early = {**raws, schemas.MACHINE_EVENTS: raws[schemas.MACHINE_EVENTS].where(~late)}
    out = new_run_folder(spark, "layers-test")

    def files(table: str) -> set[str]:
        return set(spark.read.parquet(f"{out}/{table}").inputFiles())

    tables = ["bronze/machine_events", "silver/machine_events", "silver/sensor_metrics", "carry", "gold/oee_machine_shift"]
    layers.update_layers(spark, early, dim, out, jobs.AS_OF)
    before = {t: files(t) for t in tables}
    layers.update_layers(spark, early, dim, out, jobs.AS_OF)
    assert {t: files(t) for t in tables} == before

    gold = layers.gold_layers_build(spark, raws, dim, out, jobs.AS_OF).toPandas()
    full = jobs.run_oee_machine_shift(spark, root).toPandas()
    assert_same(gold[list(full.columns)], full, ["machine_id", "shift_start"])
    carry = layers.daily_state_carry(spark, raws, dim, out, jobs.AS_OF).toPandas()
    assert_same(carry, jobs.run_daily_state_carry(spark, root).toPandas(), ["machine_id", "event_date"])
    assert files("silver/sensor_metrics") == before["silver/sensor_metrics"]
    kept = files("silver/machine_events") & before["silver/machine_events"]
    assert kept and all("2026-03-03" not in f for f in kept)
