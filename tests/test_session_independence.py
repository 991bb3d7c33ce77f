"""Results do not depend on the session time zone or on ANSI mode."""

from __future__ import annotations

import pytest

from bedwatch import datasets as ds
from bedwatch.operators import readings, sequences, stats
from tests.compare import assert_same, rows_of_spark

CASES = {
    "hourly_region_stats": (ds.hourly_region_stats, stats.HOURLY_REGION_STATS_SQL),
    "daily_region_stats": (ds.daily_region_stats, stats.DAILY_REGION_STATS_SQL),
    "feed_gaps": (ds.feed_gaps, sequences.FEED_GAPS_SQL),
    "replayed_batches": (ds.replayed_batches, readings.REPLAYED_BATCHES_SQL),
    "saturation_episodes": (ds.saturation_episodes, sequences.SATURATION_EPISODES_SQL),
}


@pytest.fixture
def other_session_settings(spark):
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    old_ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield
    spark.conf.set("spark.sql.session.timeZone", old_tz)
    spark.conf.set("spark.sql.ansi.enabled", old_ansi)


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_result_in_another_zone_without_ansi(spark, sf001, other_session_settings, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf001), sf001, sql)


def test_stamps_do_not_move_with_the_session_zone(spark, sf0001, other_session_settings):
    moved = rows_of_spark(ds.stamp_snapshot(spark, sf0001).select("hpid", "created_at"))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert moved == rows_of_spark(ds.stamp_snapshot(spark, sf0001).select("hpid", "created_at"))
