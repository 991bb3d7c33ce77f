"""Follow readings from the poll over the topic to the store: count them at each stage, and send lost ones again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwatch.functions.time import LOCAL_TZ, floor_hour, instant_to_local, local_micros
from bedwatch.sources import messages

STAGES = ("landed", "published", "stored")
TOLERANCE_SECONDS = 150  # half the time between two polls


def sent_readings(topic: DataFrame) -> DataFrame:
    """hpid and local poll time of every topic record that has both, retries included."""
    decoded = messages.decode(topic, keep=(), payload_time=True)
    usable = F.filter(
        F.array(F.struct("hpid", F.col("payload_time").alias("created_at"))),
        lambda r: r["hpid"].isNotNull() & r["created_at"].isNotNull(),
    )
    return decoded.select(F.explode(usable).alias("r")).select("r.*")


def delivery_audit(snapshot: DataFrame, topic: DataFrame, stored: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Readings per local hour and hospital that were polled, published and stored.

    ``snapshot`` has one row per hospital of each poll. Published and stored
    readings count as often as they occur, so a count above ``landed`` shows
    retries or replays and one below it a loss. Stored readings carry the time
    at which they were processed; late ones show up in a later hour.
    """
    polled = snapshot.select("hpid", instant_to_local(F.col("fetched_at"), tz).alias("created_at"))
    stages = zip(STAGES, (polled, sent_readings(topic), stored.select("hpid", "created_at")))
    rows = reduce(DataFrame.unionByName, [
        df.select(floor_hour("created_at").alias("stat_hour"), "hpid", *[F.lit(int(s == stage)).alias(s) for s in STAGES])
        for stage, df in stages
    ])
    counts = rows.groupBy("stat_hour", "hpid").agg(*[F.sum(s).cast("bigint").alias(s) for s in STAGES])
    return counts.filter(F.col("hpid").isNotNull())


def lost_readings(feed: DataFrame, topic: DataFrame, tolerance_seconds: int = TOLERANCE_SECONDS) -> DataFrame:
    """Rows of ``feed`` (hpid, created_at and more) without a topic record of the same hospital and nearly the same poll time.

    Records are joined by hospital and time slot, each to its own slot and
    both neighbours, so one busy hospital spreads over its slots.
    """
    width = tolerance_seconds * 1_000_000
    sent = sent_readings(topic).select(F.col("hpid").alias("sent_hpid"), local_micros("created_at").alias("sent_at"))
    slot = F.floor(F.col("sent_at") / width)
    sent = sent.withColumn("sent_slot", F.explode(F.array(slot - 1, slot, slot + 1)))
    polled = feed.withColumn("_at", local_micros("created_at")).withColumn("_slot", F.floor(F.col("_at") / width))
    same = (F.col("hpid") == F.col("sent_hpid")) & (F.col("_slot") == F.col("sent_slot"))
    return polled.join(sent, same & (F.abs(F.col("_at") - F.col("sent_at")) <= width), "left_anti").drop("_at", "_slot")
