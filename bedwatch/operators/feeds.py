"""Landed API responses to clean readings, notices and directory rows.

Bed responses become typed readings (one per hospital per response, the
item latest in the document winning), notice responses become one text per
requested hospital, and directory responses become typed hospital rows.
Rejected responses (bad XML or a failing result code) never reach parsing;
they stay visible through :func:`bedwatch.sources.responses.gate_responses`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwatch.functions.regions import address_region
from bedwatch.functions.text import parse_count, parse_flag, parse_plain_decimal, strip_ws
from bedwatch.functions.time import LOCAL_TZ, instant_to_local
from bedwatch.sources import responses as rsp
from bedwatch.sources.landed import BEDS_ENDPOINT, DIRECTORY_ENDPOINT, NOTICES_ENDPOINT
from bedwatch.operators.dimension import bounded_broadcast
from bedwatch.operators.sequences import with_last_marker

READING_FIELDS = (
    "hpname", "hvec", "hvoc", "hvgc", "hvctayn", "hvmriayn", "hvangioayn", "hvventiayn", "duty_tel",
)
DATA_TYPE = "er_realtime"


def explode_items(responses: DataFrame) -> DataFrame:
    """One row per item of every accepted bed response, with each tag's raw text."""
    return rsp.accepted_items(responses, BEDS_ENDPOINT, rsp.BED_TAGS)


def normalize_beds(responses: DataFrame) -> DataFrame:
    """Typed readings from bed items; keyless items dropped, keys kept as written."""
    items = explode_items(responses)
    return items.filter(F.col("hpid").isNotNull() & (F.col("hpid") != "")).select(
        "fetched_at", "page_no", "pos", "hpid",
        F.coalesce(F.col("dutyName"), F.lit("")).alias("hpname"),
        parse_count("hvec").alias("hvec"),
        parse_count("hvoc").alias("hvoc"),
        parse_count("hvgc").alias("hvgc"),
        parse_flag("hvctayn").alias("hvctayn"),
        parse_flag("hvmriayn").alias("hvmriayn"),
        parse_flag("hvangioayn").alias("hvangioayn"),
        parse_flag("hvventiayn").alias("hvventiayn"),
        F.coalesce(F.col("dutyTel3"), F.lit("")).alias("duty_tel"),
    )


def dedupe_snapshot(beds: DataFrame) -> DataFrame:
    """One reading per (response, hospital): the item latest in the document wins whole,
    its NULLs included. A response landed twice counts once.
    """
    keys = ["fetched_at", "page_no", "hpid"]
    winner = beds.groupBy(*keys).agg(F.max_by(F.struct("pos", *READING_FIELDS), F.col("pos")).alias("w"))
    return winner.select(*keys, "w.*").select(
        "fetched_at", "page_no", "pos", "hpid", *READING_FIELDS
    )


def stamp_snapshot(snapshot: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Add the message type and the poll's local time, shared by every row of a response."""
    return snapshot.withColumn("data_type", F.lit(DATA_TYPE)).withColumn(
        "created_at", instant_to_local(F.col("fetched_at"), tz)
    )


def normalize_hospitals(responses: DataFrame, keep=()) -> DataFrame:
    """Typed directory rows from accepted directory responses; empty keys are kept.

    ``keep`` names columns of the responses to carry along.
    """
    items = rsp.accepted_items(responses, DIRECTORY_ENDPOINT, rsp.DIRECTORY_TAGS, keep)

    def text(tag: str):
        return F.coalesce(strip_ws(F.col(tag)), F.lit(""))

    return items.select(
        "fetched_at", "page_no", *keep, "pos",
        text("hpid").alias("hpid"),
        text("dutyName").alias("hpname"),
        text("dutyAddr").alias("duty_addr"),
        text("dutyTel3").alias("duty_tel"),
        text("dutyEryn").alias("duty_eryn"),
        parse_plain_decimal("wgs84Lat").alias("wgs84_lat"),
        parse_plain_decimal("wgs84Lon").alias("wgs84_lon"),
        parse_count("hpbdn").alias("hpbdn"),
        text("MKioskTy1").alias("mk_stroke"),
        text("MKioskTy3").alias("mk_cardiac"),
        text("MKioskTy25").alias("mk_trauma"),
        text("MKioskTy10").alias("mk_pediatric"),
    ).withColumn("region", address_region(F.col("duty_addr")))


def extract_notices(responses: DataFrame) -> DataFrame:
    """Notice text per notice response, keyed by the requested hospital: the first
    ``symBlkMsg`` of an accepted response, ``''`` when absent, empty or rejected.
    """
    p = rsp.parse(
        responses.filter(F.col("endpoint") == NOTICES_ENDPOINT).select("request_hpid", "fetched_at", "xml"),
        rsp.NOTICE_TAGS,
    )
    first_msg = F.when(rsp.accepted(), rsp.notice_text())
    return p.select("request_hpid", "fetched_at", F.coalesce(first_msg, F.lit("")).alias("notice_msg"))


def latest_notice_per_hospital(notices: DataFrame) -> DataFrame:
    """The most recently fetched notice of each requested hospital (ties: greatest text)."""
    return notices.groupBy("request_hpid").agg(
        F.max(F.struct("fetched_at", "notice_msg")).alias("n")
    ).select("request_hpid", F.col("n.notice_msg").alias("notice_msg"))


def attach_notices(snapshot: DataFrame, notices: DataFrame) -> DataFrame:
    """Each deduplicated reading with its hospital's latest notice; ``''`` when none."""
    latest = latest_notice_per_hospital(notices)
    joined = snapshot.join(latest, snapshot["hpid"] == latest["request_hpid"], "left")
    return joined.drop("request_hpid").withColumn("notice_msg", F.coalesce(F.col("notice_msg"), F.lit("")))


def notices_as_of(snapshot: DataFrame, notices: DataFrame) -> DataFrame:
    """Each deduplicated reading with the notice of the latest refresh at or before its poll.

    A refresh is the set of notice calls made right after one bed poll (the
    notice cache is refilled for every hospital of that poll). Each notice
    call belongs to the latest poll at or before it; each poll then sees the
    latest refresh at or before it. A hospital missing from that refresh gets
    ``''``: a notice is never carried past a refresh that lacks it.

    Both as-of lookups are ordered scans over poll and call times (see
    :mod:`bedwatch.operators.sequences`), so no pairs of polls and calls are
    formed. The readings, the refreshes and the poll-to-refresh map are
    checkpointed to the shared checkpoint folder, so each is computed once.
    """
    hour = 3_600_000_000
    # The readings serve twice (poll times and the final join): parse the responses once.
    snapshot = snapshot.checkpoint(eager=True)
    polls = snapshot.select(F.col("fetched_at").alias("t")).distinct()
    calls = notices.select(F.col("fetched_at").alias("t"), "request_hpid", "notice_msg")
    no_text = F.lit(None).cast("string")
    timeline = polls.select("t", F.lit(0).alias("kind"), no_text.alias("request_hpid"), no_text.alias("notice_msg")).unionByName(
        calls.select("t", F.lit(1).alias("kind"), "request_hpid", "notice_msg")
    ).withColumn("_local", instant_to_local(F.col("t"), "UTC"))
    tagged = with_last_marker(
        timeline, None, ["_local", "kind"], F.when(F.col("kind") == 0, F.col("t")), "refresh",
        time_col="_local", bucket_micros=hour,
    )
    refreshed = (
        tagged.filter((F.col("kind") == 1) & F.col("refresh").isNotNull())
        .groupBy("refresh", "request_hpid")
        .agg(F.max(F.struct("t", "notice_msg")).alias("n"))
        .select("refresh", "request_hpid", F.col("n.notice_msg").alias("notice_msg"))
        .checkpoint(eager=True)
    )
    poll_line = polls.select("t", F.lit(1).alias("kind")).unionByName(
        refreshed.select(F.col("refresh").alias("t")).distinct().select("t", F.lit(0).alias("kind"))
    ).withColumn("_local", instant_to_local(F.col("t"), "UTC"))
    poll_refresh = (
        with_last_marker(
            poll_line, None, ["_local", "kind"], F.when(F.col("kind") == 0, F.col("t")), "refresh",
            time_col="_local", bucket_micros=hour,
        )
        .filter(F.col("kind") == 1)
        .select(F.col("t").alias("fetched_at"), "refresh")
        .checkpoint(eager=True)
    )
    with_refresh = snapshot.join(bounded_broadcast(poll_refresh), "fetched_at", "left")
    out = with_refresh.join(
        refreshed.withColumnRenamed("refresh", "_r"),
        (F.col("refresh") == F.col("_r")) & (F.col("hpid") == F.col("request_hpid")),
        "left",
    )
    return out.drop("_r", "request_hpid").withColumn("notice_msg", F.coalesce(F.col("notice_msg"), F.lit("")))


def batch_counts(responses: DataFrame) -> DataFrame:
    """Items and readings per landed bed response, flagging empty or rejected polls.

    Counted inside each parsed document (array functions), so no shuffle is needed.
    """
    p = rsp.parse(
        responses.filter(F.col("endpoint") == BEDS_ENDPOINT).select("fetched_at", "page_no", "xml"), ("hpid",)
    )
    keys = F.filter(F.transform(rsp.items(), lambda i: rsp.first(i["hpid"])), lambda k: k.isNotNull() & (k != ""))
    ok = rsp.accepted()
    item_count = F.when(ok, F.size(keys)).otherwise(F.lit(0)).cast("int")
    reading_count = F.when(ok, F.size(F.array_distinct(keys))).otherwise(F.lit(0)).cast("int")
    return p.select(
        "fetched_at", "page_no", ok.alias("accepted"), item_count.alias("item_count"),
        reading_count.alias("reading_count"), (reading_count == 0).alias("is_empty"),
    )
