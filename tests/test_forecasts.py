"""Restated OEE, maintenance plans and reporting silences against their plain definitions."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shopfloor.functions import schemas
from shopfloor.operators import maintenance, production, restatement, states
from shopfloor.plans import jobs
from shopfloor.sources import telemetry
from shopfloor.streaming import silences

RATIOS = restatement.RATIOS


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_restated_oee_equals_a_report_per_shift(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    got = {(r.machine_id, r.shift_start): r for r in jobs.run_oee_restatement(spark, root).collect()}
    dim = jobs.machine_dim(spark, root)
    final = {(r.machine_id, r.shift_start): r for r in jobs.run_oee_machine_shift(spark, root).collect()}
    last = datetime(2026, 3, 3, 16)
    assert set(got) == {k for k in final if k[1] + timedelta(hours=8) <= last} != set()
    streams = {k: jobs.raw(spark, root, k) for k in (schemas.MACHINE_EVENTS, schemas.QUALITY_EVENTS)}
    differ = 0
    for start in sorted({k[1] for k in got}):
        end = start + timedelta(hours=8)
        me, qe = (telemetry.conform(r.where(F.col("ingested_at") <= F.lit(end + timedelta(minutes=10))), k) for k, r in streams.items())
        report = production.oee_machine_shift(states.state_intervals(me, F.lit(end)), production.cycle_deltas(me, qe), qe, dim)
        report = {r.machine_id: r for r in report.where(F.col("shift_start") == F.lit(start)).collect()}
        for machine in (m for m, s in got if s == start):
            row = got[machine, start]
            for c in RATIOS:
                want = report[machine][c] if machine in report else None
                assert row[f"published_{c}"] == (want if want is None else pytest.approx(want)), (machine, start, c)
                assert row[f"final_{c}"] == final[machine, start][c]
                differ += want != final[machine, start][c]
    assert differ  # late messages changed some report
    late = 0
    for k, r in streams.items():
        x = telemetry.conform(r, k).withColumn("shift_start", restatement.shift_start("ts"))
        x = x.where(F.col("ingested_at") > F.col("shift_start") + F.expr("INTERVAL 8 HOURS 10 MINUTES")).select("machine_id", "shift_start")
        late += sum((r.machine_id, r.shift_start) in got for r in x.collect())
    assert late == sum(r.late_rows for r in got.values())


def planned(machines):
    """Starts by the definition: latest starts from the last machine back, then starts from the first on."""
    out, following = {}, float("inf")
    for due, m in sorted(machines, reverse=True):
        following = min(due, following) - 4
        out[m] = [following]
    free = 0.0
    for due, m in sorted(machines):
        start = max(out[m][0], 0.0, free)
        free = start + 4
        out[m] += [start, free > due + 0.001]
    return out


def test_maintenance_plan_equals_its_definition(spark):
    rng = random.Random(5)
    ids = [f"M{i:02}" for i in range(40)]
    lines = {m: rng.choice(["A", "B", None]) for m in ids}
    left = {m: rng.choice([0.0, 1.0, 9.0, 30.0 * rng.random()]) for m in ids[:-1]}
    pace = {m: rng.choice([0, 1, 2, 4]) for m in ids[:-2]}  # running quarters of the observed time
    servicing = set(ids[:3])
    dim = spark.createDataFrame([(m, lines[m]) for m in ids], "machine_id string, line string")
    due = spark.createDataFrame([*left.items(), ("unknown", 3.0)], "machine_id string, hours_left double")
    runs = [(m, s, 900.0 * n) for m, q in pace.items() for s, n in (("running", q), ("idle", 4 - q)) if n]
    iv = spark.createDataFrame(runs, "machine_id string, status string, duration_s double")
    latest = spark.createDataFrame([(m, "maintenance" if m in servicing else "running") for m in pace], "machine_id string, status string")
    got = {r.machine_id: r for r in maintenance.maintenance_plan(due, latest, iv, dim).collect()}
    assert set(got) == set(left)
    due_h = {}
    for m in left:
        hours, share = 159.6 if m in servicing else left[m], pace.get(m, 0) / 4
        due_h[m] = 0.0 if hours == 0 else hours / share if share else None
        assert got[m].left_h == pytest.approx(hours) and got[m].due_h == (None if due_h[m] is None else pytest.approx(due_h[m]))
    for line in ("A", "B", None):
        want = planned([(due_h[m], m) for m in left if lines[m] == line and due_h[m] is not None])
        assert len(want) > 3
        for m, (latest_h, start_h, late) in want.items():
            assert (got[m].latest_h, got[m].start_h) == (pytest.approx(latest_h), pytest.approx(start_h)) and got[m].late == late
    unplanned = [got[m] for m in left if due_h[m] is None]
    assert unplanned and all(r.latest_h is r.start_h is r.late is None for r in unplanned)


def test_silences_do_not_depend_on_the_order_of_rows(spark):
    rng, start = random.Random(7), datetime(2026, 3, 1)
    rows = [(m, start + timedelta(seconds=t)) for m in ("A", "B") for t in {rng.randrange(0, 60_000, 20) for _ in range(150)}]
    rows += [("C", start), ("C", start + timedelta(seconds=600)), ("C", start + timedelta(seconds=1200, microseconds=1))]
    end = start + timedelta(seconds=61_000)
    want = set()
    for m in "ABC":
        seen = sorted(t for k, t in rows if k == m)
        want |= {(m, a, b, ((b or end) - a).total_seconds()) for a, b in zip(seen, [*seen[1:], None]) if (b or end) - a > timedelta(seconds=600)}
    rng.shuffle(rows)
    spans = None
    for part in (rows[:100], rows[100:110], rows[110:]):
        new = spark.createDataFrame([(m, t, t) for m, t in part], "machine_id string, first_at timestamp, last_at timestamp")
        spans = silences.reporting_spans(new if spans is None else new.unionByName(spans))
    assert {tuple(r) for r in silences.silence_alerts(spans, F.lit(end)).collect()} == want
    assert len([w for w in want if w[0] == "C"]) == 2
