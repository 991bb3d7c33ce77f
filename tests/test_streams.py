"""Streams: each equals its batch form, and restarts never lose or repeat a record."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bedwatch import datasets as ds
from bedwatch.functions.arith import saturation_aggs, saturation_columns
from bedwatch.functions.status import bed_status
from bedwatch.functions.time import floor_hour, local_to_instant_micros
from bedwatch.sources import storage
from bedwatch.sources.landed import Landed
from bedwatch.streaming import ingest, stateful
from tests.compare import _norm

KEY = ["partition", "offset"]


def rows(df, cols=None):
    return sorted((tuple(_norm(v) for v in r) for r in (df.select(*cols) if cols else df).collect()), key=repr)


def test_stream_ingest_equals_batch_decode(spark, sf0001):
    streamed = ds.stream_ingest(spark, sf0001)
    batch = ds.replay_topic_batch(spark, sf0001)
    cols = [c for c in ingest.FACT_COLUMNS if c != "created_at"]
    assert rows(streamed, cols) == rows(batch, cols)
    assert streamed.select("created_at").distinct().count() >= 1
    assert streamed.filter(F.col("created_at").isNull()).count() == 0


def split_topic(spark, folder, parts):
    """The topic table split into ``parts`` files of consecutive records, for multi-batch streams."""
    path = storage.new_work_dir(spark, "test_topic_split")
    topic = spark.read.parquet(os.path.join(folder, "er_messages.parquet"))
    ranked = topic.withColumn("_part", F.ntile(parts).over(Window.orderBy("timestamp", "partition", "offset")))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{path}/part{i:02d}")
    files = sorted(glob.glob(path.replace("file:", "") + "/part*/*.parquet"))
    flat = storage.new_work_dir(spark, "test_topic_flat")
    os.makedirs(flat.replace("file:", ""), exist_ok=True)
    for i, f in enumerate(files):
        os.link(f, os.path.join(flat.replace("file:", ""), f"records-{i:03d}.parquet"))
    return flat


def test_resume_after_stops_and_a_lost_commit_keeps_every_record_once(spark, sf0001):
    source = split_topic(spark, sf0001, 4)
    root = storage.new_work_dir(spark, "test_resume")
    fact, ckpt = f"{root}/fact", f"{root}/checkpoint"

    def run():
        stream = ingest.ingest_rows(ingest.file_topic_stream(spark, source, max_files_per_trigger=1))
        q = ingest.start_ingest(stream, fact, ckpt, available_now=True)
        q.awaitTermination()

    run()
    # Simulate a crash after the last batch wrote its output but before it was committed:
    # the batch is replayed on restart and must replace, not add, its rows.
    commits = sorted(glob.glob(ckpt.replace("file:", "") + "/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run()
    run()
    result = ingest.read_fact(spark, fact)
    topic = spark.read.parquet(os.path.join(sf0001, "er_messages.parquet"))
    assert result.count() == topic.count()
    assert result.select(*KEY).distinct().count() == topic.count()


def test_stream_hourly_region_stats_equals_batch(spark, sf0001):
    streamed = ds.stream_hourly_region_stats(spark, sf0001)
    batch = ds.replay_topic_batch(spark, sf0001).filter(F.col("hpid").isNotNull() & F.col("created_at").isNotNull())
    expected = (
        batch.withColumn("stat_hour", floor_hour("created_at"))
        .groupBy("stat_hour", "region").agg(*saturation_aggs("hvec"))
        .select("stat_hour", "region", *saturation_columns())
    )
    assert rows(streamed) == rows(expected)


def test_stream_latest_status_equals_batch(spark, sf0001):
    streamed = ds.stream_latest_status(spark, sf0001)
    topic = spark.read.parquet(os.path.join(sf0001, "er_messages.parquet"))
    timed = stateful.timed_records(topic).filter(F.col("hpid").isNotNull() & F.col("payload_time").isNotNull())
    latest = timed.groupBy("hpid").agg(
        F.max_by(F.struct("payload_time", "hvec"), F.struct("payload_time", "timestamp", "partition", "offset")).alias("s")
    ).select("hpid", F.col("s.payload_time").alias("created_at"), F.col("s.hvec").alias("hvec"), bed_status("s.hvec").alias("status"))
    assert rows(streamed) == rows(latest)


def test_stream_ingest_lag_equals_batch(spark, sf0001):
    streamed = ds.stream_ingest_lag(spark, sf0001)
    topic = spark.read.parquet(os.path.join(sf0001, "er_messages.parquet"))
    timed = stateful.timed_records(topic).filter(F.col("hpid").isNotNull() & F.col("payload_time").isNotNull())
    lag = F.unix_micros("timestamp") - local_to_instant_micros(F.col("payload_time"))
    expected = timed.groupBy(floor_hour("payload_time").alias("stat_hour")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(lag > 60_000_000).alias("late_records"),
        (F.max(lag) / 1e6).alias("max_lag_seconds"),
    )
    assert rows(streamed) == rows(expected)


def test_stream_dedupe_retries_keeps_the_earliest_copy(spark, sf0001):
    streamed = ds.stream_dedupe_retries(spark, sf0001)
    topic = spark.read.parquet(os.path.join(sf0001, "er_messages.parquet")).filter(F.col("value").isNotNull())
    assert streamed.count() == topic.select("value").distinct().count()
    firsts = topic.groupBy("value").agg(F.min(F.struct("timestamp", "partition", "offset")).alias("f"))
    assert rows(streamed, ["partition", "offset"]) == rows(firsts.select("f.partition", "f.offset"))


def test_saturation_alerts_follow_payload_order(spark):
    t = dt.datetime(2026, 4, 6, 1, 0)
    sent = dt.datetime(2026, 4, 5, 16, 0, tzinfo=dt.timezone.utc)
    # Made-up records (hpid, minutes after t, offset, hvec); the one at +10 arrives last but belongs second.
    made_up = [("A1", 0, 1, 5), ("A1", 20, 2, -1), ("A1", 30, 3, -2), ("A1", 10, 4, -3), ("A1", 90, 5, 2), ("A1", 95, 6, -4),
               ("B2", 0, 7, -1)]
    history = spark.createDataFrame(
        [(h, t + dt.timedelta(minutes=m), sent + dt.timedelta(seconds=o), 0, o, v) for h, m, o, v in made_up],
        "hpid string, payload_time timestamp_ntz, timestamp timestamp, partition int, offset long, hvec int",
    )
    got = sorted((r.hpid, r.offset, r.prev_hvec) for r in stateful.saturation_alerts(history).collect())
    assert got == [("A1", 4, 5), ("A1", 6, 2), ("B2", 7, None)]


def test_stream_source_lands_every_record_once(spark, sf0001):
    landed = ds.stream_source(spark, sf0001)
    topic = spark.read.parquet(os.path.join(sf0001, "er_messages.parquet"))
    assert landed.exceptAll(topic).count() == 0 and topic.exceptAll(landed).count() == 0


def test_append_readings_replaced_on_rerun(spark, sf0001):
    batch = ds.replay_topic_batch(spark, sf0001)
    cols = [c for c in ingest.FACT_COLUMNS if c != "created_at"]
    assert rows(ds.append_readings(spark, sf0001), cols) == rows(batch, cols)
    fact = storage.new_work_dir(spark, "append_twice")
    decoded = ingest.ingest_rows(Landed(spark, sf0001).topic())
    for _ in range(2):
        ingest.append_batch(decoded, fact, "same-checkpoint", 0)
    assert rows(ingest.read_fact(spark, fact), cols) == rows(batch, cols)


def test_a_new_checkpoint_replaces_what_the_old_run_logged(spark, tmp_path):
    """Made-up counts: the first run logs three batches, the second, with a new checkpoint, only one."""
    source, log = str(tmp_path / "source"), str(tmp_path / "log")
    for run, batches in (("old", 3), ("new", 1)):
        for n in range(batches):
            spark.createDataFrame([("A1",)], "k string").coalesce(1).write.mode("append").parquet(source)
            counts = spark.readStream.schema("k string").parquet(source).groupBy("k").agg(F.concat(F.lit(f"{run}:"), F.count("*")).alias("v"))
            stateful.start_changelog(counts, log, str(tmp_path / run), available_now=True).awaitTermination()
    assert [tuple(r) for r in stateful.read_changelog(spark, log, ["k"]).collect()] == [("A1", "new:4")]


def test_publish_stream_records_decode_to_the_feed(spark, sf0001):
    from bedwatch.sources.messages import decode

    published = ds.publish_stream(spark, sf0001)
    assert published.filter(F.col("key").isNotNull()).count() == 0
    assert published.select("topic").distinct().collect()[0][0] == "er-realtime"
    decoded = decode(published.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0)))
    feed = ds.live_feed_publish(spark, sf0001)
    assert rows(decoded, ["hpid", "hvec", "notice_msg"]) == rows(feed, ["hpid", "hvec", "notice_msg"])


def test_ingest_logs_rows_per_batch(spark, sf0001):
    source = split_topic(spark, sf0001, 3)
    root = storage.new_work_dir(spark, "test_batch_log")
    fact, ckpt = f"{root}/fact", f"{root}/checkpoint"
    stream = ingest.ingest_rows(ingest.file_topic_stream(spark, source, max_files_per_trigger=1))
    ingest.start_ingest(stream, fact, ckpt, available_now=True).awaitTermination()
    log = ingest.read_batch_log(spark, fact).collect()
    assert len(log) == 3
    assert sum(r.rows for r in log) == ingest.read_fact(spark, fact).count()
