"""Stateful streams over the topic, keyed by the producer's poll time.

Aggregations run in update mode; every micro-batch writes the groups it
changed to its own folder of a change log (overwritten on replay, so
exactly once). The current result is the latest version of each group across
the log, a map-side-combined aggregation over a table with one row per group
and batch. State stays bounded by the number of groups (hours x regions,
hospitals, hours), not by the number of records, except for retry removal,
whose state must hold every distinct payload to stay exact at any delay.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bedwatch.functions.arith import saturation_aggs, saturation_columns
from bedwatch.functions.regions import phone_region
from bedwatch.functions.status import bed_status
from bedwatch.functions.time import LOCAL_TZ, floor_hour, local_to_instant_micros
from bedwatch.operators.sequences import with_previous
from bedwatch.sources.messages import REPLAY_TOPIC_BATCH_SQL, decode, value_text
from bedwatch.streaming.ingest import TRIGGER_SECONDS, _batch_path

_SEQ = "_batch"


def timed_records(records: DataFrame) -> DataFrame:
    """Decoded records with their payload time; records without a hospital key or a
    readable payload time are kept here and dropped by the keys below."""
    return decode(records, keep=("partition", "offset", "timestamp"), payload_time=True)


def _usable() -> F.Column:
    return F.col("hpid").isNotNull() & F.col("payload_time").isNotNull()


def start_changelog(
    updates: DataFrame, log_path: str, checkpoint: str, available_now: bool = False,
    trigger_seconds: int = TRIGGER_SECONDS,
) -> StreamingQuery:
    """Run an update-mode aggregation, writing each batch's changed groups to the change log.

    Versions are numbered by start of the stream, then batch: a new checkpoint counts its batches from 0 again.
    """
    started = time.time_ns()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Written even when empty: checking first would run the stateful batch twice.
        batch.withColumn(_SEQ, F.struct(F.lit(started).alias("started"), F.lit(batch_id).cast("long").alias("batch"))).write.mode("overwrite").parquet(
            _batch_path(log_path, checkpoint, batch_id)
        )

    writer = (
        updates.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def read_changelog(spark: SparkSession, log_path: str, keys: list[str]) -> DataFrame:
    """Latest version of every group in the change log."""
    log = spark.read.parquet(log_path).drop("run", "batch")
    values = [c for c in log.columns if c not in keys and c != _SEQ]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(_SEQ)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


# --- hourly statistics per phone region -----------------------------------------------

HOURLY_KEYS = ["stat_hour", "region"]


def hourly_region_updates(records: DataFrame) -> DataFrame:
    """Partial sums per payload hour and phone region. Unusable records fall into the
    NULL hour, which the result drops; no filter sits below the decoding."""
    rows = timed_records(records).select(
        F.when(_usable(), floor_hour("payload_time")).alias("stat_hour"), phone_region("duty_tel").alias("region"), "hvec"
    )
    return rows.groupBy(*HOURLY_KEYS).agg(*saturation_aggs("hvec"))


def hourly_region_result(spark: SparkSession, log_path: str) -> DataFrame:
    latest = read_changelog(spark, log_path, HOURLY_KEYS).filter(F.col("stat_hour").isNotNull())
    return latest.select(*HOURLY_KEYS, *saturation_columns())


# --- latest status per hospital -------------------------------------------------------------

def latest_status_updates(records: DataFrame) -> DataFrame:
    """Latest record per hospital by payload time; records without a readable time
    have no ordering value and are skipped by ``max_by``."""
    rows = timed_records(records)
    order = F.when(F.col("payload_time").isNotNull(), F.struct("payload_time", "timestamp", "partition", "offset"))
    return rows.groupBy("hpid").agg(F.max_by(F.struct("payload_time", "hvec"), order).alias("s"))


def latest_status_result(spark: SparkSession, log_path: str) -> DataFrame:
    latest = read_changelog(spark, log_path, ["hpid"]).filter(F.col("hpid").isNotNull() & F.col("s").isNotNull())
    return latest.select(
        "hpid", F.col("s.payload_time").alias("created_at"), F.col("s.hvec").alias("hvec"),
        bed_status(F.col("s.hvec")).alias("status"),
    )


# --- ingest lag -------------------------------------------------------------------------------

def ingest_lag_updates(records: DataFrame, late_seconds: int = 60, tz: str = LOCAL_TZ) -> DataFrame:
    rows = timed_records(records)
    lag_us = F.unix_micros(F.col("timestamp")) - local_to_instant_micros(F.col("payload_time"), tz)
    rows = rows.select(F.when(_usable(), floor_hour("payload_time")).alias("stat_hour"), lag_us.alias("lag_us"))
    return rows.groupBy("stat_hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lag_us") > late_seconds * 1_000_000).alias("late_records"),
        F.max("lag_us").alias("max_lag_us"),
    )


def ingest_lag_result(spark: SparkSession, log_path: str) -> DataFrame:
    latest = read_changelog(spark, log_path, ["stat_hour"]).filter(F.col("stat_hour").isNotNull())
    return latest.select(
        "stat_hour", "records", "late_records", (F.col("max_lag_us") / F.lit(1_000_000.0)).alias("max_lag_seconds")
    )


# --- producer retries ----------------------------------------------------------------------------

def retry_updates(records: DataFrame) -> DataFrame:
    """The earliest record (by send time, partition, offset) of every distinct payload."""
    rows = records.filter(F.col("value").isNotNull())
    return rows.groupBy("value").agg(F.min(F.struct("timestamp", "partition", "offset")).alias("first"))


def retry_result(spark: SparkSession, log_path: str) -> DataFrame:
    latest = read_changelog(spark, log_path, ["value"])
    return latest.select(
        F.col("first.partition").alias("partition"), F.col("first.offset").alias("offset"),
        F.col("first.timestamp").alias("timestamp"), value_text(F.col("value")).alias("value"),
    )


# --- saturation alerts ---------------------------------------------------------------------------

ALERT_HISTORY_COLUMNS = ("hpid", "payload_time", "timestamp", "partition", "offset", "hvec")


def alert_history_rows(records: DataFrame) -> DataFrame:
    """Records an alert can depend on: keyed, timed and with a known bed count."""
    return timed_records(records).filter(_usable() & F.col("hvec").isNotNull()).select(*ALERT_HISTORY_COLUMNS)


def saturation_alerts(history: DataFrame) -> DataFrame:
    """A row each time a hospital turns saturated: free beds below zero after a
    non-negative reading (or as its first reading), ordered by payload time so a
    late record is placed where it belongs.
    """
    order = ["payload_time", "timestamp", "partition", "offset"]
    p = with_previous(history, "hpid", order, ["hvec"], time_col="payload_time")
    return p.filter((F.col("hvec") < 0) & (F.col("prev").isNull() | (F.col("prev.hvec") >= 0))).select(
        "hpid", F.col("payload_time").alias("created_at"), "partition", "offset", "hvec",
        F.col("prev.hvec").alias("prev_hvec"),
    )


# --- reference SQL (DuckDB) over the landed tables, used by the tests -----------------------

def _timed_sql() -> str:
    return f"""
SELECT d.*, m."timestamp" FROM ({REPLAY_TOPIC_BATCH_SQL}) d
JOIN (SELECT "partition", "offset", "timestamp" FROM er_messages) m USING ("partition", "offset")
WHERE d.hpid IS NOT NULL AND d.created_at IS NOT NULL
"""


STREAM_HOURLY_REGION_STATS_SQL = f"""
WITH g AS (
  SELECT date_trunc('hour', created_at) AS stat_hour, region,
         sum(hvec) AS s, count(hvec) AS n, count(*) FILTER (WHERE hvec <= 0) AS z, count(*) AS t
  FROM ({_timed_sql()}) GROUP BY 1, 2)
SELECT stat_hour, region,
  CAST(CASE WHEN n > 0 THEN CAST(sign(s) * ((abs(s) * 200 + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(5,2)) AS avg_beds,
  CAST(z AS INTEGER) AS zero_count, CAST(t AS INTEGER) AS total_hospitals,
  CAST(CAST((z * 2000 + t) // (2 * t) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,2)) AS saturation_pct
FROM g
"""

STREAM_LATEST_STATUS_SQL = f"""
SELECT hpid, created_at, hvec,
  CASE WHEN hvec >= 10 THEN 'available' WHEN hvec >= 0 THEN 'near' WHEN hvec < 0 THEN 'saturated' END AS status
FROM (SELECT *, row_number() OVER (PARTITION BY hpid ORDER BY created_at DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
      FROM ({_timed_sql()}))
WHERE rn = 1
"""

STREAM_INGEST_LAG_SQL = f"""
WITH l AS (
  SELECT date_trunc('hour', created_at) AS stat_hour,
         epoch_us("timestamp") - epoch_us(timezone('Asia/Seoul', created_at)) AS lag_us
  FROM ({_timed_sql()}))
SELECT stat_hour, count(*) AS records, count(*) FILTER (WHERE lag_us > 60000000) AS late_records,
       max(lag_us) / 1000000.0 AS max_lag_seconds
FROM l GROUP BY 1
"""

STREAM_DEDUPE_RETRIES_SQL = """
SELECT "partition", "offset", "timestamp", decode(value) AS value
FROM (SELECT *, row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn
      FROM er_messages WHERE value IS NOT NULL)
WHERE rn = 1
"""

STREAM_SATURATION_ALERTS_SQL = f"""
SELECT hpid, created_at, "partition", "offset", hvec, prev_hvec
FROM (SELECT *, lag(hvec) OVER (PARTITION BY hpid ORDER BY created_at, "timestamp", "partition", "offset") AS prev_hvec,
             row_number() OVER (PARTITION BY hpid ORDER BY created_at, "timestamp", "partition", "offset") AS rn
      FROM ({_timed_sql()}) WHERE hvec IS NOT NULL)
WHERE hvec < 0 AND (rn = 1 OR prev_hvec >= 0)
"""
