"""Streams whose results are put together from small parts, one for each micro-batch.

Minima, maxima and sums can be merged in any order. So each batch is reduced to a few rows and written to a folder of
its own, and the result is merged from these. Nothing is held in the stream's state, no watermark drops a late record,
and a batch that runs again replaces its part. Earlier records are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from bedwatch.functions.arith import saturation_aggs, saturation_columns
from bedwatch.functions.time import LOCAL_TZ, floor_hour, hour_key, instant_to_local
from bedwatch.operators.dimension import bounded_broadcast
from bedwatch.sources.messages import decode
from bedwatch.sources.storage import overwrite_partitions
from bedwatch.streaming.ingest import TRIGGER_SECONDS, _batch_path, run_id
from bedwatch.streaming.stateful import _timed_sql, timed_records

SILENCE_MICROS = 15 * 60_000_000


def _start(records: DataFrame, write_batch, checkpoint: str, available_now: bool, trigger_seconds: int) -> StreamingQuery:
    writer = records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


# --- silence alarms -----------------------------------------------------------------------------

def activity(records: DataFrame) -> DataFrame:
    """First and last send time per hospital and slot of the length of a silence; no silence fits into one slot.

    Records without a hospital have a NULL ``hpid``; they only show how far time has come.
    """
    hpid = F.trim("hpid")
    sent = decode(records, keep=("timestamp",)).select(
        F.when(hpid != "", hpid).alias("hpid"), "timestamp", F.floor(F.unix_micros("timestamp") / F.lit(SILENCE_MICROS)).alias("slot"))
    return sent.groupBy("hpid", "slot").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))


def _now(activity: DataFrame) -> int:
    """How far time has come, in microseconds: the last record of all, with or without a hospital."""
    return activity.agg(F.unix_micros(F.max("last"))).first()[0] or 0


def silences(parts: DataFrame) -> DataFrame:
    """All silences in merged activity: since when, and until when, NULL if the hospital has not returned."""
    slots = parts.groupBy("hpid", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    resumed = F.lead("first").over(Window.partitionBy("hpid").orderBy("slot"))
    known = slots.filter("hpid is not null").withColumn("resumed_at", resumed)
    until = F.coalesce(F.unix_micros("resumed_at"), F.lit(_now(parts)))
    return known.filter(until - F.unix_micros("last") > SILENCE_MICROS).select("hpid", F.col("last").alias("silent_since"), "resumed_at")


def start_silence_alarms(records: DataFrame, folder: str, checkpoint: str, available_now: bool = False, trigger_seconds: int = TRIGGER_SECONDS) -> StreamingQuery:
    """Keep the activity of all hospitals under ``folder``, and raise an alarm (``alarms``) in the batch in which a
    hospital is found silent.

    The last record of each hospital so far (``seen``) is handed on from batch to batch: a row per hospital.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own = _batch_path(f"{folder}/activity", checkpoint, batch_id)
        activity(batch).write.mode("overwrite").parquet(own)
        last = spark.read.parquet(own).groupBy("hpid").agg(F.max("last").alias("last")).withColumn("alarmed", F.lit(None).cast("timestamp"))
        if batch_id:
            last = last.unionByName(spark.read.parquet(_batch_path(f"{folder}/seen", checkpoint, batch_id - 1)))
        merged = last.groupBy("hpid").agg(F.max("last").alias("last"), F.max("alarmed").alias("alarmed"))
        now = _now(merged)
        silent = F.col("hpid").isNotNull() & (now - F.unix_micros("last") > SILENCE_MICROS)
        seen = merged.select(
            "hpid", "last", F.when(silent, F.col("last")).otherwise(F.col("alarmed")).alias("alarmed"), (silent & ~F.col("alarmed").eqNullSafe(F.col("last"))).alias("new"))
        seen.drop("new").write.mode("overwrite").parquet(_batch_path(f"{folder}/seen", checkpoint, batch_id))
        seen.filter("new").select("hpid", F.col("last").alias("silent_since"), F.timestamp_micros(F.lit(now)).alias("raised_at")).write.mode("overwrite").parquet(
            _batch_path(f"{folder}/alarms", checkpoint, batch_id))

    return _start(records, write_batch, checkpoint, available_now, trigger_seconds)


def read_silences(spark: SparkSession, folder: str) -> DataFrame:
    return silences(spark.read.parquet(f"{folder}/activity"))


# --- the hourly mart, by the hour of the poll ---------------------------------------------------

_HOUR = "hour_key"
UPKEEP_COLUMNS = ("stat_hour", "region", "avg_beds", "zero_count", "total_hospitals", "saturation_pct", "late_count")


def hourly_sums(records: DataFrame, hospitals: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Sums per hour of the poll and directory region, with the number of records sent after that hour had ended."""
    rows = timed_records(records).join(hospitals, "hpid").withColumn("stat_hour", floor_hour("payload_time"))
    late = instant_to_local(F.col("timestamp"), tz) >= F.col("stat_hour") + F.expr("INTERVAL 1 HOUR")
    return rows.groupBy("stat_hour", "region").agg(*saturation_aggs("hvec"), F.count_if(late).alias("late_count")).filter("stat_hour is not null")


def start_mart_upkeep(
    records: DataFrame, hospitals: DataFrame, folder: str, checkpoint: str, available_now: bool = False,
    trigger_seconds: int = TRIGGER_SECONDS, tz: str = LOCAL_TZ,
) -> StreamingQuery:
    """Add each batch to the hours in which its readings were polled, however late, and rewrite these hours of the mart.

    Sums lie under ``folder``/sums by hour and batch, so an hour is put together from its own sums alone.
    """
    directory = bounded_broadcast(hospitals.select("hpid", F.col("region")))
    run = run_id(checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, sums = batch.sparkSession, f"{folder}/sums"
        keyed = hourly_sums(batch, directory, tz).withColumns({_HOUR: hour_key("stat_hour"), "run": F.lit(run), "batch": F.lit(f"b{batch_id}")})
        overwrite_partitions(keyed.repartition(_HOUR), sums, [_HOUR, "run", "batch"])
        schema = keyed.schema
        mine = spark.read.schema(schema).parquet(sums).filter((F.col("run") == run) & (F.col("batch") == f"b{batch_id}"))
        touched = [r[0] for r in mine.select(_HOUR).distinct().collect()]  # hours, not records
        if not touched:
            return
        parts = [c for c in schema.names if c not in ("stat_hour", "region", _HOUR, "run", "batch")]
        merged = spark.read.schema(schema).parquet(sums).filter(F.col(_HOUR).isin(touched)).groupBy("stat_hour", "region", _HOUR).agg(*[F.sum(c).alias(c) for c in parts])
        overwrite_partitions(merged.select("stat_hour", "region", *saturation_columns(), "late_count", _HOUR).repartition(_HOUR), f"{folder}/mart", [_HOUR])

    return _start(records, write_batch, checkpoint, available_now, trigger_seconds)


def read_upkept_mart(spark: SparkSession, folder: str) -> DataFrame:
    types = "stat_hour timestamp_ntz, region string, avg_beds decimal(5,2), zero_count int, total_hospitals int, saturation_pct decimal(5,2), late_count bigint"
    return spark.read.schema(f"{types}, {_HOUR} string").parquet(f"{folder}/mart").select(*UPKEEP_COLUMNS)


# --- reference SQL (DuckDB) over the landed tables, used by the tests -----------------------

STREAM_SILENCE_ALARMS_SQL = """
WITH t AS (SELECT "timestamp" AS sent_at, CASE WHEN value IS NOT NULL THEN decode(value) END AS s FROM er_messages),
j AS (SELECT sent_at, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS v FROM t),
h AS (SELECT sent_at, trim(CASE WHEN json_type(v, '$.hpid') = 'VARCHAR' THEN json_extract_string(v, '$.hpid') END, ' ') AS hpid FROM j),
n AS (SELECT hpid, sent_at, lead(sent_at) OVER (PARTITION BY hpid ORDER BY sent_at) AS later FROM h WHERE hpid <> '')
SELECT hpid, sent_at AS silent_since, later AS resumed_at FROM n
WHERE epoch_us(coalesce(later, (SELECT max("timestamp") FROM er_messages))) - epoch_us(sent_at) > 15 * 60000000
"""

STREAM_MART_UPKEEP_SQL = f"""
WITH g AS (
  SELECT date_trunc('hour', d.created_at) AS stat_hour, h.region,
         sum(hvec) AS s, count(hvec) AS n, count(*) FILTER (WHERE hvec <= 0) AS z, count(*) AS t,
         count(*) FILTER (WHERE timezone('Asia/Seoul', "timestamp") >= date_trunc('hour', d.created_at) + INTERVAL 1 HOUR) AS late_count
  FROM ({_timed_sql()}) d JOIN er_hospitals h ON d.hpid = h.hpid GROUP BY 1, 2)
SELECT stat_hour, region,
  CAST(CASE WHEN n > 0 THEN CAST(sign(s) * ((abs(s) * 200 + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(5,2)) AS avg_beds,
  CAST(z AS INTEGER) AS zero_count, CAST(t AS INTEGER) AS total_hospitals,
  CAST(CAST((z * 2000 + t) // (2 * t) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,2)) AS saturation_pct, late_count
FROM g
"""
