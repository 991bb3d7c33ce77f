"""Every named dataset as a function of ``(spark, folder)``.

``folder`` holds the landed tables (``er_realtime``, ``er_hospitals``,
``api_responses``, ``er_messages``, ``rollup_runs``) as Parquet. Each function
reads only what it needs and returns a lazy DataFrame; jobs that must write
(the mart, the directory, streams) do so under ``spark.checkpoint.dir`` and
return what they wrote.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedwatch.functions.regions import phone_region
from bedwatch.functions.time import instant_to_local, parse_local_iso
from bedwatch.operators import approx, dashboard, directory, feeds, forecast, outages, sequences, stats
from bedwatch.operators import readings as rd
from bedwatch.plans import directory as directory_plan
from bedwatch.plans import dashboard_refresh as refresh
from bedwatch.plans import directory_history as history_plan
from bedwatch.plans import delivery, live_feed, rollup
from bedwatch.sources import messages, responses, storage
from bedwatch.sources.landed import DIRECTORY_ENDPOINT, READING_TYPES, TOPIC_RECORDS, Landed
from bedwatch.streaming import ingest, partials, stateful


def _utc(micros: int) -> _dt.datetime:
    return _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=micros)


def hourly_region_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return stats.hourly_region_stats(t.readings(), t.hospitals())


def hourly_phone_region_stats(spark: SparkSession, folder: str) -> DataFrame:
    return stats.hourly_phone_region_stats(Landed(spark, folder).readings())


def daily_region_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return stats.daily_region_stats(t.readings(), t.hospitals())


def equipment_availability(spark: SparkSession, folder: str) -> DataFrame:
    return stats.equipment_availability(Landed(spark, folder).readings())


def region_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return stats.region_hour_heatmap(Landed(spark, folder).readings())


def region_saturation(spark: SparkSession, folder: str) -> DataFrame:
    return stats.region_saturation(Landed(spark, folder).readings())


def seoul_district_saturation(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return stats.seoul_district_saturation(t.readings(), t.hospitals())


def poll_completeness(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return stats.poll_completeness(t.readings(), t.hospitals())


def hospital_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return stats.hospital_daily_summary(Landed(spark, folder).readings())


def join_hospitals(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    joined = rd.join_hospitals(t.readings().select("id", "hpid", "hvec", "created_at"), t.hospitals())
    return joined.select("id", "hpid", "hvec", "created_at", "region", "duty_eryn")


def classify_status(spark: SparkSession, folder: str) -> DataFrame:
    return rd.classify_status(Landed(spark, folder).readings())


def latest_status_per_hospital(spark: SparkSession, folder: str) -> DataFrame:
    return rd.latest_status(Landed(spark, folder).readings())


def replayed_batches(spark: SparkSession, folder: str) -> DataFrame:
    return rd.replayed_batches(Landed(spark, folder).readings())


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    return rd.dedupe_readings(Landed(spark, folder).readings_declared())


# --- ordered scans ----------------------------------------------------------

def feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.feed_gaps(Landed(spark, folder).readings())


def hvec_drops(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.hvec_drops(Landed(spark, folder).readings())


def notice_changes(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.notice_changes(Landed(spark, folder).readings())


def saturation_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.saturation_episodes(Landed(spark, folder).readings())


# --- directory ---------------------------------------------------------------

def filter_er_hospitals(spark: SparkSession, folder: str) -> DataFrame:
    return directory.filter_er_hospitals(Landed(spark, folder).hospitals()).select("hpid", "hpname", "duty_addr", "region")


def district_er_counts(spark: SparkSession, folder: str) -> DataFrame:
    return directory.district_er_counts(Landed(spark, folder).hospitals())


def region_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return directory.region_mismatch(t.hospitals(), t.readings())


def hospitals_without_readings(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return directory.hospitals_without_readings(t.hospitals(), t.readings())


def directory_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return directory.directory_quality_report(Landed(spark, folder).hospitals())


def orphan_readings(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return directory.orphan_readings(t.readings(), t.hospitals())


def conform_table(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return directory.conform_table(t.readings(), t.hospitals())


# --- dashboard -----------------------------------------------------------------

def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.hour_of_day_profile(hourly_region_stats(spark, folder))


def most_overloaded(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.most_overloaded(Landed(spark, folder).readings())


def most_overloaded_latest(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.most_overloaded_latest(Landed(spark, folder).readings())


def hospital_map(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return dashboard.hospital_map(t.readings(), t.hospitals())


def peak_rankings(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.peak_rankings(
        hour_of_day_profile(spark, folder), region_saturation(spark, folder), district_er_counts(spark, folder)
    )


def capped_result(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.capped_result(hourly_region_stats(spark, folder), ["stat_hour", "region"])


def current_region_capacity(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return dashboard.current_region_capacity(t.readings(), t.hospitals())


def regional_capacity_trend(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return dashboard.regional_capacity_trend(t.readings(), t.hospitals())


def stale_hospitals(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return dashboard.stale_hospitals(t.readings(), t.hospitals())


def nearest_open_er(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return dashboard.nearest_open_er(t.readings(), t.hospitals())


def capability_outages(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return outages.capability_outages(t.readings(), t.hospitals())


def forecast_free_beds(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of the latest hours beside what came; those of the coming hour are written as ``next_hour``."""
    tested, coming = forecast.forecast_free_beds(Landed(spark, folder).readings())
    coming.write.parquet(f"{storage.new_work_dir(spark, 'forecast')}/next_hour")
    return tested


# --- estimates -------------------------------------------------------------------

def approx_distinct_hospitals_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_hospitals_hourly(Landed(spark, folder).readings())


def approx_hvec_quantiles_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_hvec_quantiles_by_region(Landed(spark, folder).readings())


def approx_heavy_reporters(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_heavy_reporters(Landed(spark, folder).readings())


# --- landed API responses --------------------------------------------------------

def scan_responses(spark: SparkSession, folder: str) -> DataFrame:
    return responses.scan_responses(Landed(spark, folder).responses())


def gate_responses(spark: SparkSession, folder: str) -> DataFrame:
    return responses.gate_responses(Landed(spark, folder).responses())


def explode_items(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.explode_items(Landed(spark, folder).responses())


def normalize_beds(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.normalize_beds(Landed(spark, folder).responses())


def dedupe_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.dedupe_snapshot(feeds.normalize_beds(Landed(spark, folder).responses()))


def stamp_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    snap = feeds.stamp_snapshot(dedupe_snapshot(spark, folder))
    return snap.select("fetched_at", "page_no", "hpid", "data_type", "created_at")


def normalize_hospitals(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.normalize_hospitals(Landed(spark, folder).responses())


def region_from_address(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_hospitals(spark, folder).select("fetched_at", "page_no", "pos", "duty_addr", "region")


def extract_notices(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.extract_notices(Landed(spark, folder).responses())


def attach_notices(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    snap = feeds.dedupe_snapshot(feeds.normalize_beds(t.responses()))
    out = feeds.attach_notices(snap, feeds.extract_notices(t.responses()))
    return out.select("fetched_at", "page_no", "hpid", "notice_msg")


def notices_as_of(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    snap = feeds.dedupe_snapshot(feeds.normalize_beds(t.responses()))
    out = feeds.notices_as_of(snap, feeds.extract_notices(t.responses()))
    return out.select("fetched_at", "page_no", "hpid", F.col("refresh").alias("refreshed_at"), "notice_msg")


def batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.batch_counts(Landed(spark, folder).responses())


# --- topic records ------------------------------------------------------------------

def decode_json(spark: SparkSession, folder: str) -> DataFrame:
    return messages.decode(Landed(spark, folder).topic())


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return messages.rejects(Landed(spark, folder).topic())


def region_from_phone(spark: SparkSession, folder: str) -> DataFrame:
    decoded = messages.decode(Landed(spark, folder).topic(), keep=("partition", "offset"))
    return decoded.select("partition", "offset", "duty_tel", phone_region("duty_tel").alias("region"))


# Processing clock of the ingest-time stamp when none is given: a fixed instant keeps the result reproducible.
DEFAULT_INGEST_CLOCK = _dt.datetime(2026, 3, 22, 15, 30, tzinfo=_dt.timezone.utc)


def stamp_ingest_time(spark: SparkSession, folder: str, clock: _dt.datetime = DEFAULT_INGEST_CLOCK) -> DataFrame:
    topic = Landed(spark, folder).topic().select("partition", "offset")
    return topic.select("partition", "offset", instant_to_local(F.lit(clock).cast("timestamp")).alias("created_at"))


def replay_topic_batch(spark: SparkSession, folder: str) -> DataFrame:
    decoded = messages.decode(Landed(spark, folder).topic())
    return ingest.to_readings(decoded, created_at=parse_local_iso(F.col("created_at")))


def encode_json(spark: SparkSession, folder: str) -> DataFrame:
    return Landed(spark, folder).readings().select("id", messages.message_json().alias("value"))


# --- jobs that write --------------------------------------------------------------------

def _latest_run_interval(t: Landed) -> tuple[_dt.datetime, _dt.datetime]:
    """Interval of the most recently queued roll-up run (one row reaches the driver)."""
    row = t.runs().orderBy(F.col("queued_at").desc(), F.col("run_id").desc()).select(
        F.unix_micros("data_interval_start").alias("s"), F.unix_micros("data_interval_end").alias("e")
    ).first()
    if row is None:
        raise ValueError("no roll-up run is logged")
    return _utc(row["s"]), _utc(row["e"])


def filter_hour_range(spark: SparkSession, folder: str, start: _dt.datetime | None = None, end: _dt.datetime | None = None) -> DataFrame:
    """Readings of one roll-up interval; by default the most recently queued run's."""
    t = Landed(spark, folder)
    if start is None or end is None:
        start, end = _latest_run_interval(t)
    return rd.filter_hour_range(t.readings(), start, end).select(*READING_TYPES)


def hourly_rollup(spark: SparkSession, folder: str, start: _dt.datetime | None = None, end: _dt.datetime | None = None) -> DataFrame:
    """Roll one interval (by default the most recently queued run's) into a fresh mart."""
    t = Landed(spark, folder)
    if start is None or end is None:
        start, end = _latest_run_interval(t)
    return rollup.hourly_rollup(spark, t.readings(), t.hospitals(), start, end, storage.new_work_dir(spark, "hourly_mart"))


def rollup_backfill(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return rollup.rollup_backfill(spark, t.readings(), t.hospitals(), t.runs(), storage.new_work_dir(spark, "hourly_mart"))


def rollup_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return rollup.rollup_audit(t.readings(), t.runs())


def _latest_accepted_directory_response(t: Landed) -> tuple[_dt.datetime, int]:
    gated = responses.gate_responses(t.responses().filter(F.col("endpoint") == DIRECTORY_ENDPOINT))
    row = gated.filter("accepted").orderBy(F.col("fetched_at").desc(), F.col("page_no").desc()).select(
        F.unix_micros("fetched_at").alias("f"), "page_no"
    ).first()
    if row is None:
        raise ValueError("no accepted directory response is landed")
    return _utc(row["f"]), row["page_no"]


def upsert_hospitals(spark: SparkSession, folder: str, fetched_at: _dt.datetime | None = None, page_no: int | None = None) -> DataFrame:
    """Merge one directory response (by default the latest accepted one) and publish the new version."""
    t = Landed(spark, folder)
    if fetched_at is None or page_no is None:
        fetched_at, page_no = _latest_accepted_directory_response(t)
    merged = directory_plan.upsert_response(t.hospitals(), t.responses(), fetched_at, page_no, directory_plan.load_clock())
    return directory_plan.publish(spark, merged, storage.new_work_dir(spark, "directory"))


def directory_load(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every landed directory response in time order and publish the new version.

    Responses whose load fails change nothing; they are written beside the directory with their reason.
    """
    t = Landed(spark, folder)
    root = storage.new_work_dir(spark, "directory")
    directory_plan.failed_loads(t.responses()).write.parquet(f"{root}/failed_loads")
    loaded = directory_plan.directory_load(t.hospitals(), t.responses(), directory_plan.load_clock())
    return directory_plan.publish(spark, loaded, root)


def directory_changes(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return directory_plan.directory_changes(t.hospitals(), t.responses())


def directory_history(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return history_plan.directory_history(t.hospitals(), t.responses())


def directory_load_log(spark: SparkSession, folder: str) -> DataFrame:
    """Log every landed directory load, with its failures and over-long values beside it."""
    t = Landed(spark, folder)
    return history_plan.log_loads(spark, t.hospitals(), t.responses(), storage.new_work_dir(spark, "directory_log"))


def live_feed_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Build the topic messages from landed responses and publish them; return what was published.

    Without a broker at hand the topic is a folder laid out like topic records
    (see :func:`bedwatch.plans.live_feed.publish_to_kafka` for the broker).
    Rejected bed responses are written beside it with their reason.
    """
    responses_df = Landed(spark, folder).responses()
    root = storage.new_work_dir(spark, "live_feed")
    live_feed.build_feed(responses_df).write.parquet(f"{root}/messages")
    published = spark.read.parquet(f"{root}/messages")
    live_feed.publish_to_files(published, f"{root}/topic")
    live_feed.rejected_polls(responses_df).write.parquet(f"{root}/rejected")
    return published


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return delivery.delivery_audit(feeds.dedupe_snapshot(feeds.normalize_beds(t.responses())), t.topic(), t.readings())


def republish_lost(spark: SparkSession, folder: str) -> DataFrame:
    """Publish polled readings that never reached the topic, with their original poll time; return them.

    The topic is a folder laid out like topic records, as in :func:`live_feed_publish`.
    """
    t = Landed(spark, folder)
    root = storage.new_work_dir(spark, "republished")
    delivery.lost_readings(live_feed.build_feed(t.responses()), t.topic()).write.parquet(f"{root}/messages")
    lost = spark.read.parquet(f"{root}/messages")
    live_feed.publish_to_files(lost, f"{root}/topic")
    return lost.select(*[c for c in live_feed.FEED_COLUMNS if c != "data_type"])


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute every dashboard dataset and return one row per dataset written."""
    return refresh.refresh(spark, folder, storage.new_work_dir(spark, "dashboard"))


# --- streams ---------------------------------------------------------------------------------

FILES_PER_BATCH = 1_000  # of the landed topic, so that a long backlog is taken in batches


def _topic_stream(spark: SparkSession, t: Landed) -> DataFrame:
    return ingest.file_topic_stream(
        spark, t.path(TOPIC_RECORDS), max_files_per_trigger=FILES_PER_BATCH, partitions=spark.sparkContext.defaultParallelism
    )


def _stream_dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = storage.new_work_dir(spark, purpose)
    return f"{root}/output", f"{root}/checkpoint"


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest stream over the topic from its earliest record and return the fact it appended."""
    t = Landed(spark, folder)
    fact, ckpt = _stream_dirs(spark, "stream_ingest")
    rows = ingest.ingest_rows(_topic_stream(spark, t))
    ingest.start_ingest(rows, fact, ckpt, available_now=True).awaitTermination()
    return ingest.read_fact(spark, fact)


def stream_resume(spark: SparkSession, folder: str, restarts: int = 2) -> DataFrame:
    """Run the ingest, stop it and restart it from its checkpoint; the fact holds each record once."""
    t = Landed(spark, folder)
    fact, ckpt = _stream_dirs(spark, "stream_resume")
    for _ in range(restarts):
        rows = ingest.ingest_rows(_topic_stream(spark, t))
        ingest.start_ingest(rows, fact, ckpt, available_now=True).awaitTermination()
    return ingest.read_fact(spark, fact)


def _run_changelog(spark: SparkSession, folder: str, purpose: str, build) -> str:
    t = Landed(spark, folder)
    log, ckpt = _stream_dirs(spark, purpose)
    updates = build(_topic_stream(spark, t))
    stateful.start_changelog(updates, log, ckpt, available_now=True).awaitTermination()
    return log


def stream_hourly_region_stats(spark: SparkSession, folder: str) -> DataFrame:
    log = _run_changelog(spark, folder, "stream_hourly_region_stats", stateful.hourly_region_updates)
    return stateful.hourly_region_result(spark, log)


def stream_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    log = _run_changelog(spark, folder, "stream_latest_status", stateful.latest_status_updates)
    return stateful.latest_status_result(spark, log)


def stream_ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    log = _run_changelog(spark, folder, "stream_ingest_lag", stateful.ingest_lag_updates)
    return stateful.ingest_lag_result(spark, log)


def stream_dedupe_retries(spark: SparkSession, folder: str) -> DataFrame:
    log = _run_changelog(spark, folder, "stream_dedupe_retries", stateful.retry_updates)
    return stateful.retry_result(spark, log)


def stream_saturation_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Append alert-relevant records exactly once from the stream, then derive the alerts in order."""
    t = Landed(spark, folder)
    history, ckpt = _stream_dirs(spark, "stream_saturation_alerts")
    rows = stateful.alert_history_rows(_topic_stream(spark, t))
    ingest.start_ingest(rows, history, ckpt, available_now=True, limits=None).awaitTermination()
    return stateful.saturation_alerts(spark.read.parquet(history).select(*stateful.ALERT_HISTORY_COLUMNS))


def stream_silence_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Watch the topic for hospitals that have sent nothing for more than 15 minutes; return all silences found."""
    out, ckpt = _stream_dirs(spark, "stream_silence_alarms")
    partials.start_silence_alarms(_topic_stream(spark, Landed(spark, folder)), out, ckpt, available_now=True).awaitTermination()
    return partials.read_silences(spark, out)


def stream_mart_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a fresh hourly mart up to date from the topic, each reading in the hour in which it was polled."""
    t = Landed(spark, folder)
    out, ckpt = _stream_dirs(spark, "stream_mart_upkeep")
    partials.start_mart_upkeep(_topic_stream(spark, t), t.hospitals(), out, ckpt, available_now=True).awaitTermination()
    return partials.read_upkept_mart(spark, out)


# --- storage building blocks, each run over the landed tables ----------------------------------

def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """The reading fact as stored, with its declared column order and types."""
    return Landed(spark, folder).readings_declared()


def stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records as the stream source delivers them, landed once (exactly once) and read back."""
    t = Landed(spark, folder)
    landed, ckpt = _stream_dirs(spark, "stream_source")
    records = _topic_stream(spark, t).select("topic", "partition", "offset", "timestamp", "timestampType", "key", "value")
    ingest.start_ingest(records, landed, ckpt, available_now=True, limits=None).awaitTermination()
    return spark.read.parquet(landed).select("topic", "partition", "offset", "timestamp", "timestampType", "key", "value")


def publish_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the live feed as unkeyed topic records and return the published records."""
    root = storage.new_work_dir(spark, "publish_stream")
    live_feed.build_feed(Landed(spark, folder).responses()).write.parquet(f"{root}/messages")
    live_feed.publish_to_files(spark.read.parquet(f"{root}/messages"), f"{root}/topic")
    return spark.read.parquet(f"{root}/topic")


def append_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The fact sink on its own: decode the topic in one batch and append it as one micro-batch would be appended."""
    t = Landed(spark, folder)
    fact = storage.new_work_dir(spark, "append_readings")
    rows = ingest.ingest_rows(t.topic())
    ingest.append_batch(rows, fact, "batch-replay", 0)
    return ingest.read_fact(spark, fact)


def write_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Write every hour's regional statistics to a fresh mart, stamped with the write time."""
    t = Landed(spark, folder)
    mart = storage.new_work_dir(spark, "hourly_mart")
    rollup.write_mart(rollup.mart_rows(stats.hourly_region_stats(t.readings(), t.hospitals())), mart)
    return rollup.read_mart(spark, mart)
