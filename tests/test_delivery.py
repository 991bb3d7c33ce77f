"""Readings lost and doubled between poll, topic and store."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from bedwatch import datasets as ds
from bedwatch.operators import feeds
from bedwatch.plans import delivery, live_feed
from bedwatch.sources.landed import Landed

POLL = dt.datetime(2026, 4, 6, 9, 0)


def record(hpid, seconds):
    """A topic record made up for the tests, polled so many seconds after POLL."""
    return (bytearray(json.dumps({"hpid": hpid, "created_at": (POLL + dt.timedelta(seconds=seconds)).isoformat()}).encode()),)


def test_a_reading_is_lost_without_a_record_within_half_a_poll_interval(spark):
    feed = spark.createDataFrame([(h, POLL) for h in ("A", "B", "C", "D", "E")], "hpid string, created_at timestamp_ntz")
    topic = spark.createDataFrame(
        [record("A", 150), record("A", 150), record("B", 151), record("C", -150), record("D ", 0), record(None, 0), (bytearray(b"{"),), (None,)],
        "value binary")
    assert sorted(r.hpid for r in delivery.lost_readings(feed, topic).collect()) == ["B", "D", "E"]


def test_counts_of_each_stage_by_hour_and_hospital(spark):
    snapshot = spark.createDataFrame([("A", dt.datetime(2026, 4, 6, m // 60, m % 60, tzinfo=dt.timezone.utc)) for m in (0, 5, 60)], "hpid string, fetched_at timestamp")
    topic = spark.createDataFrame([record("A", 0), record("A", 0), record("B", 3599), (None,)], "value binary")
    stored = spark.createDataFrame([("A", POLL), ("A", POLL + dt.timedelta(hours=1)), (None, POLL)], "hpid string, created_at timestamp_ntz")
    found = {(r.stat_hour.hour, r.hpid): (r.landed, r.published, r.stored) for r in delivery.delivery_audit(snapshot, topic, stored).collect()}
    assert found == {(9, "A"): (2, 2, 1), (10, "A"): (1, 0, 1), (9, "B"): (0, 1, 0)}


def test_nothing_is_lost_once_lost_readings_are_published(spark, sf0001):
    t = Landed(spark, sf0001)
    lost = ds.republish_lost(spark, sf0001)
    polled = feeds.stamp_snapshot(feeds.dedupe_snapshot(feeds.normalize_beds(t.responses())))
    assert lost.count() == delivery.lost_readings(polled, t.topic()).count()
    again = lost.withColumn("data_type", F.lit(feeds.DATA_TYPE)).select(live_feed.message_json().cast("binary").alias("value"))
    assert delivery.lost_readings(polled, t.topic().select("value").unionByName(again)).isEmpty()
