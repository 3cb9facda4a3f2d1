"""Scores of the detectors, clusters and the maintenance profile against plain computations."""

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfloor.functions import rules, schemas
from shopfloor.operators import maintenance, sensors, states
from shopfloor.plans import jobs


def test_detectors_are_scored_on_the_same_faults(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = jobs.run_detector_comparison(spark, root).toPandas().set_index(["detector", "fault_type"])
    assert len(got) == 18

    parsed = jobs.run_console_log_parse(spark, root).toPandas().sort_values(["run_id", "line_no"])
    turns = parsed[parsed["kind"] == "transition"].groupby(["run_id", "machine_id"])
    turns = {key: list(zip(t["line_no"], t["from_status"], t["to_status"])) for key, t in turns}

    def status(r):
        known = turns.get((r.run_id, r.machine_id), [])
        before = [to for line, _, to in known if line < r.line_no]
        return before[-1] if before else known[0][1] if known else None

    x = jobs.run_log_labelled_readings(spark, root).toPandas()
    x = x[x["machine_id"].str[-1].isin(list("13579"))].copy()
    x["status"] = [status(r) for r in x.itertuples()]
    values = x[["temperature", "vibration", "pressure", "rpm", "power"]].astype(float)
    by = [x["machine_id"], x["status"]]
    away = values - values.groupby(by).transform("median")
    spread = away.abs().groupby(by).transform("median")
    x["alarm"] = (away.abs() / (1.4826 * spread.where(spread != 0))).max(axis=1) > 3.5
    for kind in [*rules.FAULT_TYPES, "any"]:
        of = x[x["label"] == kind] if kind != "any" else x[x["label"] != "normal"]
        assert {got.loc[(d, kind), "labelled"] for d in ("rules", "outliers", "classifier")} == {len(of)}
        assert got.loc[("outliers", kind), "caught"] == of["alarm"].sum()
    assert got.loc[("outliers", "any"), "false_alarms"] == x[x["label"] == "normal"]["alarm"].sum()
    assert got.loc[("classifier", "any"), "precision"] > 2 * (x["label"] != "normal").mean()


def test_detection_scores_count_flags_and_labels(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = jobs.run_detection_scores(spark, root).toPandas().set_index("fault_type")
    dim = jobs.machine_dim(spark, root).toPandas().set_index("machine_id")
    x = jobs.run_inject_faults(spark, root).toPandas()
    # The temperature rule needs no state, so it can be applied by hand.
    flag = x["temperature"] >= 1.05 * x["machine_id"].map(dim["max_temperature"])
    label = x["fault_type"] == "temperature_spike"
    tp, fp, fn = (flag & label).sum(), (flag & ~label).sum(), (~flag & label).sum()
    r = got.loc["temperature_spike"]
    assert (r.tp, r.fp, r.fn) == (tp, fp, fn) and r.precision == tp / (tp + fp) and r.recall == tp / (tp + fn)
    assert (got["tp"] + got["fn"]).to_dict() == {t: int((x["fault_type"] == t).sum()) for t in rules.FAULT_TYPES}


def test_machine_hours_go_to_the_nearest_centre(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    x = jobs.run_behaviour_clusters(spark, root).toPandas()
    assert len(x) == sensors.sensor_rollup(jobs.sensor_metrics(spark, root), 3600).count() and sorted(x["cluster"].unique()) == [0, 1, 2, 3]
    v = x[[f"{c}_avg" for c in schemas.READINGS]]
    v = ((v.fillna(v.mean()) - v.mean()) / v.std()).to_numpy()
    centres = np.stack([v[x["cluster"] == k].mean(axis=0) for k in range(4)])
    apart = np.linalg.norm(v[:, None] - centres, axis=2)
    assert (apart.argmin(axis=1) == x["cluster"]).mean() > 0.98
    assert np.allclose(apart[np.arange(len(x)), x["cluster"]], x["distance"], atol=0.1)


def test_maintenance_profile_by_hand(spark):
    """Twelve hours of running and a one-hour failure at age 6 and again at age 12, then maintenance and two more hours."""
    steps = [(0, "running"), (6, "unplanned_downtime"), (7, "running"), (13, "unplanned_downtime"), (14, "maintenance"), (15, "running"), (17, "idle")]
    start = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = [("M1", start + timedelta(hours=h), f"evt-{h}", s, None) for h, s in steps]
    events = spark.createDataFrame(rows, "machine_id string, ts timestamp, event_id string, status string, reason string")
    iv = states.state_intervals(events, "2026-03-02T20:00:00Z")
    got = maintenance.maintenance_interval_profile(iv, band_h=8.0, service_h=4.0).orderBy("band_start_h").collect()
    assert [(r.exposure_h, r.failures) for r in got] == [(pytest.approx(10), 1), (pytest.approx(4), 1)]
    assert {r.fleet_mttr_h for r in got} == {1.0}
    expected = [0.1 * 8, 0.1 * 8 + 0.25 * 8]
    assert [r.expected_failures for r in got] == pytest.approx(expected)
    assert [r.downtime_per_running_h for r in got] == pytest.approx([(expected[0] + 4) / 8, (expected[1] + 4) / 16])


def test_events_and_inspections_decode_to_what_was_encoded(spark, data_dir):
    from shopfloor.sources import wire

    for kind, rows in jobs.conformed(spark, f"{data_dir}/odd").items():
        again = wire.decode_events(wire.encode_events(rows, kind), kind)
        if "status" in again.columns:  # the wire has an old spelling
            again = again.replace(rules.WIRE_MAINTENANCE, "maintenance", ["status", "previous_status"])
        want = rows.drop("ingested_at")
        got = again.where(F.col("corrupt").isNull()).select(*want.columns)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0 and want.count() > 0
