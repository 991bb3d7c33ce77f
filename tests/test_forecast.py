"""Forecasts of free beds: better than the last known value, and blind to what comes later."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bedwatch.operators.forecast import TESTED_HOURS_SQL, forecast_free_beds
from bedwatch.sources.landed import Landed
from tests.compare import assert_same


@pytest.mark.parametrize("table", ["sf0001", "sf001", "odd"])
def test_forecasts_beat_the_last_known_mean(spark, request, table):
    folder = request.getfixturevalue(table)
    tested, coming = forecast_free_beds(Landed(spark, folder).readings())
    assert_same(tested.drop("forecast"), folder, TESTED_HOURS_SQL)
    rows = tested.collect()
    error = lambda column: sum(abs(r[column] - r.actual) for r in rows) / len(rows)
    assert error("forecast") <= 0.9 * error("last_known")
    ahead = coming.collect()
    assert {r.stat_hour for r in ahead} == {max(r.stat_hour for r in rows) + dt.timedelta(hours=1)}
    assert all(r.forecast == r.forecast and r.forecast is not None for r in [*rows, *ahead])


def test_later_readings_change_no_forecast(spark, sf001):
    readings = Landed(spark, sf001).readings()
    before = {(r.hpid, r.stat_hour): r.forecast for r in forecast_free_beds(readings)[0].collect()}
    hour = sorted({h for _, h in before})[2]
    later = readings.withColumn("hvec", F.when(F.col("created_at") >= F.lit(str(hour)).cast("timestamp_ntz"), F.col("hvec") * 3 + 7).otherwise(F.col("hvec")))
    after = {(r.hpid, r.stat_hour): r.forecast for r in forecast_free_beds(later)[0].collect()}
    own = {k: v for k, v in before.items() if k[1] <= hour}
    assert own == pytest.approx({k: after[k] for k in own})


def test_without_readings_there_is_no_forecast(spark, sf0001):
    tested, coming = forecast_free_beds(Landed(spark, sf0001).readings().limit(0))
    assert tested.collect() == coming.collect() == []
