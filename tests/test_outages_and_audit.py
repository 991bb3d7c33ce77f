"""Outages and the audit of roll-ups on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from bedwatch.operators.outages import capability_outages
from bedwatch.plans.rollup import rollup_audit
from bedwatch.sources.conform import HOSPITAL_LIMITS, enforce_limits


def at(hour, minute=0):
    return dt.datetime(2026, 4, 6, hour, minute)


def test_outages_begin_and_end_with_the_last_and_first_free_bed(spark):
    hospitals = spark.createDataFrame(
        [("A", "서울", "1", "Y", "Y"), ("B", "서울", "1", "Y", ""), ("C", "서울", "2", "Y", "Y"), ("D", "부산", "1", "Y", "y")],
        "hpid string, region string, duty_eryn string, mk_stroke string, mk_cardiac string").selectExpr("*", "'' AS mk_trauma", "'N' AS mk_pediatric")
    readings = spark.createDataFrame(
        [(1, "A", 0, at(9)), (2, "B", 2, at(10)), (3, "A", 1, at(11)), (4, "B", 0, at(11)), (5, "A", -3, at(13)), (6, "C", 9, at(13)), (7, "A", None, at(14)), (8, "D", 5, at(9)), (9, "B", 0, at(15)), (10, "B", 4, at(15))],
        "id bigint, hpid string, hvec int, created_at timestamp_ntz")
    found = sorted(tuple(r) for r in capability_outages(readings, hospitals).collect())
    assert found == [("서울", "cardiac", at(9), at(11), 1), ("서울", "cardiac", at(13), None, 1), ("서울", "stroke", at(9), at(10), 2), ("서울", "stroke", at(13), at(15), 2)]


def test_audit_finds_hours_without_a_run_and_readings_stored_after_the_last_one(spark):
    readings = spark.createDataFrame([(at(9, 5),), (at(9, 59),), (at(10, 1),), (at(11, 0),)], "created_at timestamp_ntz")
    utc = lambda hour, minute=0: dt.datetime(2026, 4, 6, hour, minute, tzinfo=dt.timezone.utc)
    runs = spark.createDataFrame([(utc(0), utc(1), utc(0, 30)), (utc(2), utc(3), utc(3, 1)), (utc(2, 10), utc(3, 10), utc(3, 2))],
                                 "data_interval_start timestamp, data_interval_end timestamp, queued_at timestamp")
    found = {r.stat_hour.hour: (r.readings, r.runs, r.uncounted) for r in rollup_audit(readings, runs).collect()}
    assert found == {9: (2, 1, 1), 10: (1, 0, 1), 11: (1, 2, 0)}


def test_a_value_that_is_too_long_names_its_row(spark):
    rows = spark.createDataFrame([("A1", "x" * 101)], "hpid string, hpname string")
    with pytest.raises(PySparkException, match="hpname exceeds 100 characters: length 101 in the row with hpid A1"):
        enforce_limits(rows, HOSPITAL_LIMITS, "er_hospitals", "hpid").collect()
