"""Bucketed sequence helpers against a brute-force pandas version, on a
hot key spread over many buckets, empty buckets, ties and nulls."""

import random
import re
from datetime import datetime, timedelta

import pandas as pd
from helpers import same_value

from shopfloor.operators import sensors, sequence


def make_rows(n=600, seed=3):
    rnd = random.Random(seed)
    base = datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        key = "HOT" if rnd.random() < 0.6 else rnd.choice(["A", "B", "C"])
        # Clustered times leave some hour buckets empty; repeated seconds make ties.
        ts = base + timedelta(seconds=rnd.choice([rnd.randint(0, 7200), rnd.randint(20000, 30000), 100]))
        v = None if rnd.random() < 0.2 else float(rnd.randint(-5, 5))
        rows.append((key, ts, f"id{i:04d}", v))
    return rows


def brute(rows):
    pdf = pd.DataFrame(rows, columns=["k", "ts", "id", "v"]).sort_values(["k", "ts", "id"]).reset_index(drop=True)
    out = {}
    for k, g in pdf.groupby("k", sort=False):
        vals = list(g["v"])
        ids = list(g["id"])
        last = None
        run = 0.0
        mx = None
        for i, (rid, v) in enumerate(zip(ids, vals)):
            if v is not None and not pd.isna(v):
                last = v
                run += v
                mx = v if mx is None else max(mx, v)
            prev = vals[i - 1] if i > 0 else None
            nxt = vals[i + 1] if i + 1 < len(vals) else None
            later = [x for x in vals[i:] if x is not None and not pd.isna(x)]
            out[rid] = dict(prev=prev, next=nxt, ff=last, bf=later[0] if later else None, sum=run, max=mx)
    return out


def norm(x):
    return None if x is None or pd.isna(x) else float(x)


def test_helpers_match_brute_force(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "k string, ts timestamp, id string, v double")
    keys, order = ["k"], ["ts", "id"]
    x = sequence.previous_row(df, keys, order, ["v"], prefix="p_", bucket_s=600)
    x = sequence.next_row(x, keys, order, ["v"], prefix="n_", bucket_s=600)
    x = sequence.fill_forward(x, keys, order, "v", "ff", bucket_s=600)
    x = sequence.fill_backward(x, keys, order, "v", "bf", bucket_s=600)
    x = sequence.running_sum(x, keys, order, "v", "rs", bucket_s=600)
    x = sequence.running_max(x, keys, order, "v", "rm", bucket_s=600)
    got = {r.id: r for r in x.collect()}
    want = brute(rows)
    assert len(got) == len(rows)
    for rid, w in want.items():
        g = got[rid]
        assert norm(g.p_v) == norm(w["prev"]), rid
        assert norm(g.n_v) == norm(w["next"]), rid
        assert norm(g.ff) == norm(w["ff"]), rid
        assert norm(g.bf) == norm(w["bf"]), rid
        assert norm(g.rs) == norm(w["sum"]), rid
        assert norm(g.rm) == norm(w["max"]), rid


def frames(df) -> list[tuple[str, str]]:
    """Start and end of every window frame in the plan of ``df``."""
    plan = df._jdf.queryExecution().analyzed().toString()
    return re.findall(r"specifiedwindowframe\(\w+, ([^,]+), ([^,]+?)\)(?:\)|,| )", plan)


def test_backward_fill_reads_each_row_of_a_bucket_once(spark):
    df = spark.createDataFrame(make_rows(5), "k string, ts timestamp, id string, v double")
    found = frames(sequence.fill_backward(df, ["k"], ["ts", "id"], "v", "bf"))
    # A frame that only grows starts with its partition.
    assert found and {start for start, _ in found} == {"unboundedpreceding$()"}


def test_trailing_features_match_brute_force(spark):
    rnd = random.Random(11)
    start = datetime(2024, 1, 1)
    # Dense around the edge of an hour, with ties, missing values and a window that ends exactly on a reading.
    at = [start + timedelta(seconds=rnd.choice([rnd.randint(3200, 4000), rnd.randint(0, 9000), 300, 600, 3900, 7200])) for _ in range(250)]
    rows = [("m", t, f"id{i:03d}", *[None if rnd.random() < 0.2 else rnd.choice([0.1, rnd.random()]) for _ in range(3)]) for i, t in enumerate(at)]
    df = spark.createDataFrame(rows, "machine_id string, ts timestamp, metric_id string, temperature double, vibration double, power_consumption double")
    features = sensors.rolling_features(df)
    # Apart from the previous row, no frame slides: its cost would grow with the readings in a window.
    assert all(first == "unboundedpreceding$()" or first == last for first, last in frames(features))
    pdf = pd.DataFrame(rows, columns=df.columns)
    got = {r.metric_id: r for r in features.collect()}
    assert len(got) == len(rows)
    for r in pdf.itertuples():
        for column, sensor, seconds in (("temp", "temperature", 300), ("vib", "vibration", 300), ("temp", "temperature", 3600), ("power", "power_consumption", 3600)):
            window = pdf[(pdf["ts"] <= r.ts) & (pdf["ts"] > r.ts - timedelta(seconds=seconds))][sensor]
            width = "5m" if seconds == 300 else "1h"
            assert same_value(got[r.metric_id][f"{column}_mean_{width}"], window.mean(), 1e-12), r
            if width == "5m":
                assert same_value(got[r.metric_id][f"{column}_std_5m"], window.std(), 1e-9), r


def test_exact_medians_match_pandas(spark):
    from shopfloor.operators.stats import exact_medians

    rnd = random.Random(5)
    rows = [("g1", float(rnd.randint(0, 50)), rnd.random()) for _ in range(3001)] + [("g2", float(v), None) for v in (1, 2, 3, 4)]
    rows += [("g3", 7.0, -v / 3) for v in range(10)] + [("g4", None, None), ("g5", None, 1.0)]
    df = spark.createDataFrame(rows, "g string, v double, w double")
    got = {r.g: (r.v, r.w) for r in exact_medians(df, ["g"], ["v", "w"], accuracy=100).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v", "w"]).groupby("g").median().dropna(how="all")
    assert got == {g: tuple(None if pd.isna(x) else x for x in r) for g, *r in pdf.itertuples()}
