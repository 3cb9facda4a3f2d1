"""Known answers on small hand-built tables, including the hand-computed OEE trace."""

from datetime import datetime

import pytest
from pyspark.sql import Row

from shopfloor.operators import maintenance, production, states
from shopfloor.sources.catalog import catalog_load

ME_COLS = "event_id string, machine_id string, ts timestamp, event_type string, status string, previous_status string, cycle_count bigint, shift string, operator_id string, reason string, ingested_at timestamp"
QE_COLS = "inspection_id string, machine_id string, ts timestamp, cycle_count bigint, result string, defect_type string, defect_severity int, inspector_id string, batch_id string, ingested_at timestamp"
SM_COLS = "metric_id string, machine_id string, ts timestamp, temperature double, vibration double, speed_rpm int, pressure double, power_consumption double, operating_hours double, ingested_at timestamp"


def t(h, m, s):
    return datetime(2024, 1, 1, h, m, s)


def events(spark, rows, machine="M1"):
    out = []
    for i, (ts, et, prev, st, cc) in enumerate(rows):
        out.append((f"evt-{i:012d}", machine, ts, et, st, prev, cc, "day", None, None, ts))
    return spark.createDataFrame(out, ME_COLS)


def inspections(spark, rows, machine="M1"):
    out = []
    for i, (ts, cc, res) in enumerate(rows):
        nok = res == "nok"
        out.append((f"qlt_{i:012d}", machine, ts, cc, res, "surface" if nok else None, 2 if nok else None, "inspector_1", "batch_1", ts))
    return spark.createDataFrame(out, QE_COLS)


def catalog(spark, ids, cycle_time=10.0):
    spec = Row(max_temperature=None, optimal_temperature=None, max_vibration=None, optimal_vibration=None, max_rpm=3000,
               optimal_rpm=2500, max_pressure=None, optimal_pressure=None, cycle_time=cycle_time)
    rel = Row(base_uptime=0.95, mtbf_hours=100.0, mttr_hours=2.0, failure_injection_rate=None)
    rows = [(i, f"Machine {i} ", "cnc", "Plant 00 - Production Line A", spec, rel, None, None) for i in ids]
    from shopfloor.functions.schemas import CATALOG_SCHEMA

    return catalog_load(spark.createDataFrame(rows, CATALOG_SCHEMA))


@pytest.fixture(scope="module")
def trace(spark):
    me = events(spark, [
        (t(10, 0, 0), "status_change", "idle", "warmup", 0),
        (t(10, 0, 20), "cycle_complete", None, "running", 1),
        (t(10, 2, 0), "status_change", "running", "setup", 9),
        (t(10, 2, 30), "status_change", "setup", "running", 9),
        (t(10, 4, 10), "status_change", "running", "planned_downtime", 17),
        (t(10, 4, 40), "status_change", "planned_downtime", "warmup", 17),
        (t(10, 5, 0), "status_change", "warmup", "running", 17),
        (t(10, 6, 40), "status_change", "running", "unplanned_downtime", 24),
    ])
    qe = inspections(spark, [(t(10, 1, 0), 4, "ok"), (t(10, 3, 0), 11, "ok"), (t(10, 5, 30), 19, "nok"), (t(10, 6, 0), 21, "ok")])
    return me, qe, "2024-01-01T10:07:10Z"


def test_oee_hand_trace(spark, trace):
    me, qe, as_of = trace
    iv = states.state_intervals(me, as_of)
    r = production.oee_machine_shift(iv, production.cycle_deltas(me, qe), qe, catalog(spark, ["M1"])).collect()
    assert len(r) == 1
    r = r[0]
    assert r.shift_no == 1
    assert (r.observed_s, r.planned_s, r.run_s, r.cycles) == (430.0, 400.0, 300.0, 24)
    assert r.availability == pytest.approx(0.75)
    assert r.performance == pytest.approx(0.80)
    assert r.quality == pytest.approx(0.75)
    assert r.oee == pytest.approx(0.45)


def test_reliability_trace(spark, trace):
    me, _, as_of = trace
    r = maintenance.reliability_kpis(states.state_intervals(me, as_of), catalog(spark, ["M1"])).collect()[0]
    assert r.failures == 1
    assert r.mtbf_h == pytest.approx(300 / 3600)
    assert r.mttr_h is None


def test_state_runs_laws(spark, trace):
    me, _, as_of = trace
    runs = states.state_intervals(me, as_of).orderBy("start_ts").collect()
    assert [r.status for r in runs] == ["warmup", "running", "setup", "running", "planned_downtime", "warmup", "running", "unplanned_downtime"]
    for a, b in zip(runs, runs[1:]):
        assert a.end_ts == b.start_ts and a.status != b.status
    assert all(r.duration_s > 0 for r in runs)
    assert [r.is_open for r in runs] == [False] * 7 + [True]


def test_quality_rate_known_answers(spark):
    qe = inspections(spark, [(t(10, 0, i % 60), i, "ok" if i < 90 else "nok") for i in range(100)])
    me = events(spark, [(t(9, 0, 0), "status_change", "idle", "warmup", 0)])
    sm = spark.createDataFrame([], SM_COLS)
    dim = catalog(spark, ["M1", "M2"])
    stats = {r.machine_id: r for r in production.machine_stats(me, sm, qe, dim, production.cycle_deltas(me, qe)).collect()}
    assert stats["M1"].quality_rate == 90.0
    assert stats["M2"].quality_rate == 100.0
    assert stats["M2"].current_state == "idle" and stats["M2"].total_cycles == 0


def test_fleet_summary_known_answer(spark):
    rows = [(f"M{i}", "running", 10, 9, 1, 90.0, 0.0, 0.0) for i in range(5)]
    stats = spark.createDataFrame(rows, "machine_id string, current_state string, total_cycles bigint, good_parts bigint, bad_parts bigint, quality_rate double, operating_hours double, wear_factor double")
    r = production.fleet_summary(stats).collect()[0]
    assert (r.machines, r.total_cycles, r.inspected, r.good_parts, r.bad_parts, r.quality_rate) == (5, 50, 50, 45, 5, 90.0)
    empty = production.fleet_summary(stats.limit(0)).collect()[0]
    assert empty.quality_rate == 0.0


def test_wear_curve_known_answers(spark):
    me = events(spark, [
        (datetime(2024, 1, 1, 0, 0, 0), "status_change", "warmup", "running", 0),
        (datetime(2024, 1, 1, 1, 0, 0), "status_change", "running", "setup", 0),
    ])
    wc = maintenance.wear_curve(states.state_intervals(me, "2024-01-01T02:00:00Z")).orderBy("start_ts").collect()
    assert wc[0].running_h == pytest.approx(1.0) and wc[0].since_maintenance is False
    start = datetime(2024, 1, 1)
    me2 = events(spark, [
        (start, "status_change", "warmup", "running", 0),
        (datetime(2024, 1, 7, 6, 0, 0), "status_change", "running", "maintenance", 0),
        (datetime(2024, 1, 7, 8, 0, 0), "status_change", "maintenance", "warmup", 0),
    ])
    wc2 = maintenance.wear_curve(states.state_intervals(me2, "2024-01-07T09:00:00Z")).orderBy("start_ts").collect()
    assert wc2[0].running_h == pytest.approx(150.0)
    assert wc2[1].status == "maintenance" and wc2[1].running_h == 0 and wc2[1].wear == 0
    assert wc2[2].since_maintenance is True


def test_transition_audit_known_answers(spark):
    me = events(spark, [
        (t(8, 0, 0), "status_change", "cooldown", "idle", 0),
        (t(8, 1, 0), "status_change", "idle", "warmup", 0),
        (t(8, 2, 0), "status_change", "warmup", "running", 0),
        (t(8, 3, 0), "status_change", "running", "cooldown", 0),
        (t(8, 4, 0), "status_change", "cooldown", "idle", 0),
        (t(8, 5, 0), "status_change", "idle", "running", 0),
        (t(8, 6, 0), "status_change", "warmup", "running", 0),
    ])
    rows = states.transition_audit(me).orderBy("ts").collect()
    assert [r.verdict for r in rows] == ["legal", "legal", "legal", "legal", "legal", "illegal", "gap"]
    assert [r.automatic for r in rows][:5] == [True, True, True, False, True]


def test_dwell_progress_known_answers(spark):
    iv = spark.createDataFrame(
        [("M1", "running", t(1, 0, 0), t(1, 0, 25), 25.0, None, False), ("M1", "idle", t(1, 0, 25), t(1, 0, 45), 20.0, None, False),
         ("M1", "setup", t(1, 0, 45), t(1, 0, 45), 0.0, None, False)],
        "machine_id string, status string, start_ts timestamp, end_ts timestamp, duration_s double, reason string, is_open boolean",
    )
    prof = {"running": (10, 100), "idle": (5, 10), "setup": (0, 0)}
    got = {r.status: r.progress for r in states.dwell_audit(iv, prof).collect()}
    assert got == {"running": 0.25, "idle": 1.0, "setup": 0.0}


def test_unknown_hours_give_no_wear(spark):
    from shopfloor.functions.expressions import wear

    rows = spark.createDataFrame([(None,), (84.0,), (500.0,)], "h double").select(wear("h")).collect()
    assert [r[0] for r in rows] == [None, 0.5, 1.0]


def test_last_reading_holds_no_energy(spark):
    from shopfloor.operators.sensors import energy_by_state

    one = lambda k, ts: (f"met_{k}", "M1", ts, None, None, None, None, 10.0, None, ts)
    sm = spark.createDataFrame([one(1, t(8, 0, 0)), one(2, t(8, 3, 0))], SM_COLS)
    got = energy_by_state(sm.selectExpr("*", "'running' AS status")).collect()
    assert [r.kwh for r in got] == [pytest.approx(10.0 * 180 / 3600)]


def test_text_behind_an_object_is_corrupt(spark):
    from shopfloor.sources.wire import decode_events

    good = '{"metric_id": "met_1", "machine_id": "M1"}'
    values = [good, good + " xyz", good + good, good + "," + good, "[]", None]
    records = spark.createDataFrame([("t", str(k), v) for k, v in enumerate(values)], "topic string, key string, value string")
    got = {r.key: (r.metric_id, r.corrupt) for r in decode_events(records, "sensor_metrics").collect()}
    assert got["0"] == ("met_1", None)
    assert all(got[str(k)] == (None, values[k]) for k in range(1, 6))


def test_local_times_become_utc(spark):
    from shopfloor.sources.telemetry import conform

    raw = spark.createDataFrame([("met_1", "M1", "2024-01-01T08:00:00.000Z", t(8, 0, 1))], "metric_id string, machine_id string, timestamp string, ingested_at timestamp")
    for name in ("temperature", "vibration", "speed_rpm", "pressure", "power_consumption", "operating_hours"):
        raw = raw.selectExpr("*", f"CAST(NULL AS double) AS {name}")
    assert conform(raw, "sensor_metrics", "UTC-03:00").first().ts == t(11, 0, 0)


def test_losses_add_up_to_planned_time(spark, trace):
    me, qe, as_of = trace
    oee = production.oee_machine_shift(states.state_intervals(me, as_of), production.cycle_deltas(me, qe), qe, catalog(spark, ["M1"]))
    r = production.oee_loss_seconds(oee).first()
    assert r.availability_loss_s + r.performance_loss_s + r.quality_loss_s + r.effective_s == pytest.approx(r.planned_s)
    assert r.effective_s / r.planned_s == pytest.approx(oee.first().oee)


def test_faults_carry_over_blocks_of_a_long_run(spark, monkeypatch):
    """A made-up console log, cut into blocks of 7 lines, reads as when taken whole."""
    from shopfloor.sources import logs

    lines = []
    for k in range(60):
        lines.append(f"[SENSORS] [10:00:{k:02d}] metrics collected:")
        lines += [f"  M{m} | Temp: {40 + k % 9}.0C | Vib: 1.00mm/s | Press: 6.00bar | RPM: 100 | Power: 5.0kW" for m in (1, 2)]
        lines += [f"[ANOMALY INJECTED] M{k % 2 + 1}: power_surge for 60s"] * (k % 20 == 3) + [f"[ANOMALY ENDED] M{(k - 8) % 2 + 1}: over"] * (k % 20 == 11)
    table = spark.createDataFrame([(1, i, line) for i, line in enumerate(lines, 1)], "run_id long, line_no long, line string")
    seen = []
    for block in (7, 10_000):
        monkeypatch.setattr(logs, "BLOCK_LINES", block)
        parsed = logs.console_log_parse(table)
        seen.append([sorted(map(str, df.collect())) for df in (parsed, logs.log_fault_labels(parsed), logs.log_labelled_readings(parsed))])
    assert seen[0] == seen[1] and len(seen[0][1]) == 3
    assert sum("power_surge" in r for r in seen[0][2]) == 3 * 9
