"""The live feed: landed bed and notice responses to one topic message per hospital per poll.

Each accepted bed response yields one reading per distinct hospital key (the
item latest in the document wins), stamped with the poll's local time and
the notice text of the latest hourly refresh at or before the poll, encoded
as the topic's JSON and published unkeyed. Rejected responses are kept with
their reason beside the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwatch.functions.time import LOCAL_TZ
from bedwatch.operators import feeds
from bedwatch.sources import responses as rsp
from bedwatch.sources.landed import BEDS_ENDPOINT
from bedwatch.sources.messages import message_json

TOPIC = "er-realtime"

FEED_COLUMNS = (
    "fetched_at", "page_no", "hpid", "hpname", "hvec", "hvoc", "hvgc", "hvctayn", "hvmriayn",
    "hvangioayn", "hvventiayn", "notice_msg", "duty_tel", "data_type", "created_at",
)


def build_feed(responses: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Messages for every accepted bed poll, with the JSON ``value`` to publish."""
    snapshot = feeds.dedupe_snapshot(feeds.normalize_beds(responses))
    with_notice = feeds.notices_as_of(snapshot, feeds.extract_notices(responses))
    stamped = feeds.stamp_snapshot(with_notice, tz).select(*FEED_COLUMNS)
    return stamped.withColumn("value", message_json())


def rejected_polls(responses: DataFrame) -> DataFrame:
    """Bed responses that were not published, with the reason."""
    gated = rsp.gate_responses(responses.filter(F.col("endpoint") == BEDS_ENDPOINT))
    return gated.filter(~F.col("accepted"))


def publish_to_kafka(feed: DataFrame, bootstrap_servers: str, topic: str = TOPIC) -> None:
    """Publish each message unkeyed, waiting for all replicas and retrying up to 3 times."""
    (
        feed.select(F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
        .option("kafka.retries", "3")
        .save()
    )


def publish_to_files(feed: DataFrame, path: str, topic: str = TOPIC) -> None:
    """Publish to a folder laid out like topic records (``topic``, ``key``, ``value``), for tests and replays."""
    (
        feed.select(
            F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"), "fetched_at",
        )
        .write.mode("errorifexists")
        .parquet(path)
    )
