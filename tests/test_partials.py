"""Streams in several batches: alarms are raised while a hospital is silent, late readings reach their hour."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bedwatch import datasets as ds
from bedwatch.sources.landed import Landed
from bedwatch.streaming import ingest, partials


@pytest.fixture(scope="module")
def split_topic(spark, sf0001):
    """The topic in six files by time of sending, but with the second one first."""
    folder = f"{spark.sparkContext.getCheckpointDir()}/split-topic-{os.getpid()}"
    topic = Landed(spark, sf0001).topic()
    parts = topic.withColumn("part", F.ntile(6).over(Window.orderBy("timestamp", "partition", "offset")))
    for part in (2, 1, 3, 4, 5, 6):
        parts.filter(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_silence_alarms_over_batches(spark, sf0001, split_topic):
    out = f"{split_topic}-alarms"
    stream = ingest.file_topic_stream(spark, split_topic, max_files_per_trigger=1)
    partials.start_silence_alarms(stream, out, f"{out}/checkpoint", available_now=True).awaitTermination()
    key = lambda rows: sorted(map(tuple, rows), key=str)
    found = partials.read_silences(spark, out).collect()
    assert key(found) == key(ds.stream_silence_alarms(spark, sf0001).collect())
    alarms = spark.read.parquet(f"{out}/alarms").select("hpid", "silent_since", "raised_at").collect()
    assert len({(a.hpid, a.silent_since) for a in alarms}) == len(alarms)
    assert all((a.raised_at - a.silent_since).total_seconds() > 900 for a in alarms)
    lasting = {(s.hpid, s.silent_since) for s in found if s.resumed_at is None}
    assert lasting and lasting <= {(a.hpid, a.silent_since) for a in alarms}


def test_mart_upkeep_over_batches(spark, sf0001, split_topic):
    out = f"{split_topic}-upkeep"
    stream = ingest.file_topic_stream(spark, split_topic, max_files_per_trigger=1)
    hospitals = Landed(spark, sf0001).hospitals()
    partials.start_mart_upkeep(stream, hospitals, out, f"{out}/checkpoint", available_now=True).awaitTermination()
    key = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert key(partials.read_upkept_mart(spark, out)) == key(ds.stream_mart_upkeep(spark, sf0001))
