"""Estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from bedwatch import datasets as ds
from bedwatch.functions.time import floor_hour
from bedwatch.sources.landed import Landed


def test_distinct_hospitals_within_five_percent(spark, sf001):
    est = {(r.stat_hour, r.region): r.est_hospitals for r in ds.approx_distinct_hospitals_hourly(spark, sf001).collect()}
    readings = Landed(spark, sf001).readings().filter(F.col("hpid").isNotNull())
    exact = {
        (r.stat_hour, r.region): r.n
        for r in readings.groupBy(floor_hour("created_at").alias("stat_hour"), "region").agg(F.count_distinct("hpid").alias("n")).collect()
    }
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r.region: r for r in ds.approx_hvec_quantiles_by_region(spark, sf001).collect()}
    values = {}
    for r in Landed(spark, sf001).readings().filter(F.col("hvec").isNotNull()).select("region", "hvec").collect():
        values.setdefault(r.region, []).append(r.hvec)
    assert set(got) == set(values)
    for region, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[region].n == n
        for q, v in ((0.1, got[region].p10), (0.5, got[region].p50), (0.9, got[region].p90)):
            positions = [i + 1 for i, x in enumerate(vs) if x == v]
            target = math.ceil(q * n)
            assert positions, (region, q, v)
            gap = 0 if positions[0] <= target <= positions[-1] else min(abs(positions[0] - target), abs(positions[-1] - target))
            assert gap <= 0.01 * n, (region, q, v, positions[0], positions[-1], target)


def test_heavy_reporters(spark, sf001):
    readings = Landed(spark, sf001).readings().filter(F.col("hpid").isNotNull())
    total = readings.count()
    exact = {r.hpid: r["count"] / total for r in readings.groupBy("hpid").count().collect()}
    got = {r.hpid: r.est_share for r in ds.approx_heavy_reporters(spark, sf001).collect()}
    assert {h for h, s in exact.items() if s >= 0.05} <= set(got)
    assert all(exact[h] >= 0.04 and abs(got[h] - exact[h]) <= 0.005 for h in got)
