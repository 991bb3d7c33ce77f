"""Forecasts of each hospital's mean free ER beds in the coming hour.

The forecast is the hospital's last hourly mean plus a correction, learnt by ridge regression over all hospitals. It
depends on how far its latest reading is from that mean, on how all hospitals moved in the hour before, and on the
hospital's mean a day earlier. Everything is known before the hour begins. Readings are reduced to a row per hospital
and hour first; fitting takes one aggregation of sums, whose few numbers are solved on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedwatch.functions.time import floor_hour
from bedwatch.operators.dimension import bounded_broadcast
from bedwatch.operators.readings import order_code

FEATURES = ("drift", "trend", "day")
RIDGE = 30.0  # keeps corrections small where few hours are known
TEST_SHARE = 5  # the latest fifth of all hours is forecast as a test


def hourly_means(readings: DataFrame) -> DataFrame:
    """Mean and latest known free beds per hospital and hour."""
    known = readings.filter(F.col("hpid").isNotNull() & F.col("hvec").isNotNull())
    return known.groupBy("hpid", floor_hour("created_at").alias("stat_hour")).agg(
        F.avg("hvec").alias("mean"), F.max_by("hvec", order_code(F.col("created_at"), F.col("id"))).alias("latest"))


def with_features(means: DataFrame) -> DataFrame:
    """``means``, and what was known before each hour: last_known and the FEATURES.

    An hour to forecast has a NULL mean. A hospital's first hour has no last_known.
    """
    order = Window.partitionBy("hpid").orderBy("stat_hour")
    rows = means.withColumn("last_known", F.lag("mean").over(order)).withColumn("drift", F.lag("latest").over(order) - F.col("last_known"))
    later = lambda hours: F.col("stat_hour") + F.expr(f"INTERVAL {hours} HOUR")
    moves = rows.groupBy(later(1).alias("stat_hour")).agg(F.avg(F.col("mean") - F.col("last_known")).alias("trend"))
    day_before = means.select("hpid", later(24).alias("stat_hour"), F.col("mean").alias("day_before"))
    joined = rows.join(bounded_broadcast(moves), "stat_hour", "left").join(day_before, ["hpid", "stat_hour"], "left")
    return joined.withColumn("day", F.col("day_before") - F.col("last_known")).fillna(0.0, list(FEATURES)).drop("day_before")


def fit(rows: DataFrame) -> list[float]:
    """Weights of the FEATURES that explain best by how much hours differ from the last known mean."""
    n, known = len(FEATURES), rows.filter(F.col("mean").isNotNull() & F.col("last_known").isNotNull())
    move = F.col("mean") - F.col("last_known")
    sums = known.agg(*[F.sum(F.col(a) * F.col(b)) for a in FEATURES for b in FEATURES], *[F.sum(F.col(a) * move) for a in FEATURES]).first()
    if sums[0] is None:
        return [0.0] * n
    return np.linalg.solve(np.reshape(sums[:n * n], (n, n)) + RIDGE * np.eye(n), np.array(sums[n * n:])).round(6).tolist()


def forecast(weights: list[float]) -> Column:
    value = F.col("last_known")
    for feature, weight in zip(FEATURES, weights):
        value += F.col(feature) * weight
    return value


def forecast_free_beds(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Forecasts of the latest fifth of all hours, learnt from the hours before, beside what came: hpid, stat_hour,
    actual, last_known, forecast. And those of the hour after the latest readings, learnt from all: hpid, stat_hour, forecast.

    Test hours in which a hospital has no earlier mean are left out. The tests see no reading of their own hour or later.
    """
    means = hourly_means(readings).checkpoint()
    hours = means.select("stat_hour").distinct()
    tested = hours.orderBy(F.desc("stat_hour")).limit(-(-hours.count() // TEST_SHARE)).agg(F.min("stat_hour"), F.max("stat_hour")).first()
    first, last = (F.lit(str(t) if t else None).cast("timestamp_ntz") for t in tested)
    ahead = means.select(
        "hpid", (last + F.expr("INTERVAL 1 HOUR")).alias("stat_hour"), F.lit(None).cast("double").alias("mean"), F.lit(None).cast("int").alias("latest")).distinct()
    rows = with_features(means.unionByName(ahead)).filter("last_known is not null").checkpoint()
    learnt = fit(rows.filter(F.col("stat_hour") < first))
    test = rows.filter((F.col("stat_hour") >= first) & F.col("mean").isNotNull()).select("hpid", "stat_hour", F.col("mean").alias("actual"), "last_known", forecast(learnt).alias("forecast"))
    return test, rows.filter("mean is null").select("hpid", "stat_hour", forecast(fit(rows)).alias("forecast"))


# --- reference SQL (DuckDB) over the landed tables, used by the tests -----------------------

TESTED_HOURS_SQL = """
WITH m AS (SELECT hpid, date_trunc('hour', created_at) AS stat_hour, avg(hvec) AS actual FROM er_realtime
           WHERE hpid IS NOT NULL AND hvec IS NOT NULL GROUP BY 1, 2),
h AS (SELECT stat_hour, row_number() OVER (ORDER BY stat_hour DESC) AS n, count(*) OVER () AS hours FROM (SELECT DISTINCT stat_hour FROM m)),
l AS (SELECT *, lag(actual) OVER (PARTITION BY hpid ORDER BY stat_hour) AS last_known FROM m)
SELECT hpid, stat_hour, actual, last_known FROM l JOIN h USING (stat_hour) WHERE n <= ceil(hours / 5.0) AND last_known IS NOT NULL
"""
