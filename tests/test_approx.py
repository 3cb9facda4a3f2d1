"""Approximate jobs within their stated error bounds, against exact values
computed by brute force in pandas."""

import math

import pandas as pd
from pyspark.sql import functions as F

from shopfloor.functions import schemas
from shopfloor.plans import jobs


def test_percentiles_within_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = jobs.run_sensor_percentiles_approx(spark, root).toPandas()
    sm = jobs.sensor_metrics(spark, root, reuse=False).select("machine_id", *schemas.READINGS).toPandas()
    assert len(got) > 0
    for r in got.itertuples(index=False):
        vals = sorted(sm.loc[sm.machine_id == r.machine_id, r.sensor].dropna().astype(float))
        n = len(vals)
        assert r.readings == n
        assert r.p50 <= r.p95 <= r.p99
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert hi >= lo, "returned value must be an actual value"
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_reporting_machines_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = jobs.run_approx_reporting_machines(spark, root).toPandas()
    sm = jobs.sensor_metrics(spark, root, reuse=False).select("machine_id", F.date_trunc("minute", "ts").alias("m")).toPandas()
    exact = sm.groupby("m").machine_id.agg(["count", "nunique"])
    got = got.set_index(pd.to_datetime(got.minute_start))
    assert len(got) == len(exact)
    for m, row in exact.iterrows():
        g = got.loc[m]
        assert g.readings == row["count"]
        assert math.floor(row["nunique"] * 0.95) <= g.machines <= math.ceil(row["nunique"] * 1.05) and g.machines >= 1
