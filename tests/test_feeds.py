"""The as-of notice join and the live feed built from landed responses."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from bedwatch import datasets as ds
from bedwatch.operators import feeds

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 4, 5, 15, 0, tzinfo=UTC)


def test_notice_is_never_carried_past_a_refresh_lacking_it(spark):
    # Made-up polls every 5 minutes for two hospitals, refreshes right after the 00:00 and 01:05 polls.
    polls = [T0 + dt.timedelta(minutes=5 * i) for i in range(16)]
    snapshot = spark.createDataFrame(
        [(p, 1, h) for p in polls for h in ("A1", "B2")], "fetched_at timestamp, page_no int, hpid string"
    )
    notices = spark.createDataFrame(
        [
            ("A1", T0 + dt.timedelta(seconds=2), "x"),
            ("B2", T0 + dt.timedelta(seconds=3), "y"),
            ("B2", T0 + dt.timedelta(minutes=65, seconds=2), "z"),
        ],
        "request_hpid string, fetched_at timestamp, notice_msg string",
    )
    got = {
        (r.fetched_at.replace(tzinfo=UTC) if r.fetched_at.tzinfo is None else r.fetched_at, r.hpid): r.notice_msg
        for r in feeds.notices_as_of(snapshot, notices).collect()
    }
    before, after = T0 + dt.timedelta(minutes=60), T0 + dt.timedelta(minutes=65)
    assert got[(T0, "A1")] == "x" and got[(before, "A1")] == "x"
    assert got[(after, "A1")] == "" and got[(after, "B2")] == "z"
    assert got[(before, "B2")] == "y"


def test_live_feed_messages_decode_to_their_columns(spark, sf0001):
    feed = ds.live_feed_publish(spark, sf0001)
    rows = feed.collect()
    assert rows and len({(r.fetched_at, r.page_no, r.hpid) for r in rows}) == len(rows)
    for r in rows[:50]:
        v = json.loads(r.value)
        assert v["hpid"] == r.hpid and v["hvec"] == r.hvec and v["notice_msg"] == r.notice_msg
        assert v["data_type"] == "er_realtime"
        assert dt.datetime.fromisoformat(v["created_at"]) == r.created_at
    snapshot = ds.dedupe_snapshot(spark, sf0001)
    assert feed.count() == snapshot.count()
    assert feed.filter(F.col("notice_msg").isNull()).count() == 0


def test_notices_as_of_matches_a_python_walk_over_the_landed_responses(spark, sf001):
    import bisect

    snap = ds.dedupe_snapshot(spark, sf001).select("fetched_at", "page_no", "hpid").collect()
    notices = ds.extract_notices(spark, sf001).collect()
    polls = sorted({r.fetched_at for r in snap})
    refresh_of_call = {}
    for n in notices:
        i = bisect.bisect_right(polls, n.fetched_at) - 1
        if i >= 0:
            refresh_of_call.setdefault(polls[i], {})
            best = refresh_of_call[polls[i]].get(n.request_hpid)
            if best is None or (n.fetched_at, n.notice_msg) > best:
                refresh_of_call[polls[i]][n.request_hpid] = (n.fetched_at, n.notice_msg)
    refreshes = sorted(refresh_of_call)
    want = {}
    for r in snap:
        i = bisect.bisect_right(refreshes, r.fetched_at) - 1
        text = ""
        if i >= 0:
            hit = refresh_of_call[refreshes[i]].get(r.hpid)
            text = hit[1] if hit else ""
        want[(r.fetched_at, r.page_no, r.hpid)] = text
    got = {(r.fetched_at, r.page_no, r.hpid): r.notice_msg for r in ds.notices_as_of(spark, sf001).collect()}
    assert got == want


def test_latest_notice_is_attached_to_each_reading(spark):
    """Made-up notices: two for A1 of which the later counts, an empty one for B2, none for C3."""
    snapshot = spark.createDataFrame([("A1", 1), ("A1", 2), ("B2", 3), ("C3", 4)], "hpid string, hvec int")
    notices = spark.createDataFrame(
        [("A1", T0, "old"), ("A1", T0 + dt.timedelta(hours=1), "new"), ("B2", T0, ""), ("D4", T0, "elsewhere")],
        "request_hpid string, fetched_at timestamp, notice_msg string",
    )
    got = sorted(tuple(r) for r in feeds.attach_notices(snapshot, notices).select("hpid", "hvec", "notice_msg").collect())
    assert got == [("A1", 1, "new"), ("A1", 2, "new"), ("B2", 3, ""), ("C3", 4, "")]
