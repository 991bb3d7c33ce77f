"""The hourly roll-up into the mart ``er_hourly_status``.

One run covers one scheduling interval: both bounds are converted to local
time and floored to the hour, the readings of ``[s, e)`` are joined to the
directory and aggregated per hour and directory region. The mart is stored
partitioned by hour and written with dynamic partition overwrite, so a rerun
or a retry replaces the hour instead of adding a second copy of it.

A backfill of many logged runs is one job, not one job per run: the hours the
runs cover are collected (a small set, one row per run and hour), the
readings of those hours are aggregated once and every covered hour is
overwritten in a single write. Because each run recomputes its hours from the
same fact, this equals applying the runs one after another.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedwatch.functions.time import LOCAL_TZ, floor_hour, hour_key, instant_to_local, instant_to_local_hour, local_literal
from bedwatch.operators.dimension import bounded_broadcast
from bedwatch.operators.readings import filter_hour_range
from bedwatch.operators.stats import hourly_region_stats
from bedwatch.sources.conform import MART_LIMITS, enforce_limits
from bedwatch.sources.storage import overwrite_partitions

MART_COLUMNS = (
    "stat_hour", "region", "avg_beds", "zero_count", "total_hospitals", "saturation_pct", "created_at",
)
_PARTITION = "hour_key"


def mart_rows(stats: DataFrame, written_at: F.Column | None = None, tz: str = LOCAL_TZ) -> DataFrame:
    """Hourly statistics stamped with the local write time, in mart column order.

    The measures were produced by ``saturation_columns``, which fails the job
    rather than truncate a value that does not fit ``NUMERIC(5,2)``.
    """
    stamp = instant_to_local(F.current_timestamp(), tz) if written_at is None else written_at
    return stats.withColumn("created_at", stamp).select(*MART_COLUMNS)


def write_mart(rows: DataFrame, mart_path: str, hours: DataFrame | None = None) -> None:
    """Replace all ``hours`` (column stat_hour; default: those of ``rows``) of the mart by ``rows``; other hours stay.

    Each hour also gets a row without a region, which readers skip, so an hour that has no
    readings any more loses the rows of an earlier run.
    """
    checked = enforce_limits(rows, MART_LIMITS, "er_hourly_status")
    covered = (rows if hours is None else hours).select("stat_hour").distinct()
    marks = covered.select(*[F.col(c) if c == "stat_hour" else F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in MART_COLUMNS])
    keyed = checked.unionByName(marks).withColumn(_PARTITION, hour_key(F.col("stat_hour")))
    overwrite_partitions(keyed.repartition(_PARTITION), mart_path, [_PARTITION])


def read_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    return _with_hours(spark, mart_path).select(*MART_COLUMNS)


def _with_hours(spark: SparkSession, mart_path: str) -> DataFrame:
    return spark.read.parquet(mart_path).filter(F.col("region").isNotNull())


def hourly_rollup(
    spark: SparkSession,
    readings: DataFrame,
    hospitals: DataFrame,
    start: _dt.datetime,
    end: _dt.datetime,
    mart_path: str,
    tz: str = LOCAL_TZ,
) -> DataFrame:
    """Roll one interval up into the mart and return the rows written."""
    window = filter_hour_range(readings.select("hpid", "hvec", "created_at"), start, end, tz)
    rows = mart_rows(hourly_region_stats(window, hospitals), tz=tz)
    s, e = instant_to_local_hour(start, tz), instant_to_local_hour(end, tz)
    hours = [(s + _dt.timedelta(hours=i),) for i in range(int((e - s).total_seconds() // 3600))]
    write_mart(rows, mart_path, spark.createDataFrame(hours, "stat_hour timestamp_ntz"))
    # Filtering on the partition column prunes the mart to the interval's hours.
    written = _with_hours(spark, mart_path).filter(
        (F.col(_PARTITION) >= s.strftime("%Y%m%d%H")) & (F.col(_PARTITION) < e.strftime("%Y%m%d%H"))
    )
    return written.select(*MART_COLUMNS)


def run_hours(runs: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """A row per logged run and local hour that it covers (intervals floored to the hour at both ends), with queued_at."""
    s = floor_hour(instant_to_local(F.col("data_interval_start"), tz))
    e = floor_hour(instant_to_local(F.col("data_interval_end"), tz))
    spans = runs.select("queued_at", s.alias("s"), e.alias("e")).filter(F.col("e") > F.col("s"))
    hour = F.expr("INTERVAL 1 HOUR")
    return spans.select("queued_at", F.explode(F.sequence(F.col("s"), F.col("e") - hour, hour)).alias("stat_hour"))


def covered_hours(runs: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Distinct local hours covered by logged runs."""
    return run_hours(runs, tz).select("stat_hour").distinct()


def rollup_audit(readings: DataFrame, runs: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per hour with readings: how many runs covered it, when the last one was queued, and how many readings it missed.

    A run sees what was stored before it was queued, and the last run replaces earlier ones, so readings stamped
    later are missing from the mart. Without any run, all of them are. Hours to run again are those with ``uncounted > 0``.
    """
    last = run_hours(runs, tz).groupBy("stat_hour").agg(F.count("*").alias("runs"), F.max("queued_at").alias("last_queued_at"))
    last = last.withColumn("_seen_until", instant_to_local(F.col("last_queued_at"), tz))
    hours = readings.select("created_at", floor_hour("created_at").alias("stat_hour")).join(bounded_broadcast(last), "stat_hour", "left")
    missed = F.col("_seen_until").isNull() | (F.col("created_at") >= F.col("_seen_until"))
    return hours.groupBy("stat_hour").agg(
        F.count("*").alias("readings"), F.coalesce(F.max("runs"), F.lit(0)).alias("runs"), F.max("last_queued_at").alias("last_queued_at"), F.count_if(missed).alias("uncounted"))


def rollup_backfill(
    spark: SparkSession,
    readings: DataFrame,
    hospitals: DataFrame,
    runs: DataFrame,
    mart_path: str,
    tz: str = LOCAL_TZ,
) -> DataFrame:
    """Apply every logged run (retries and manual runs included) and return the mart."""
    hours = covered_hours(runs, tz)
    span = hours.agg(F.min("stat_hour").alias("first"), F.max("stat_hour").alias("last")).first()
    if span["first"]:  # literal bounds reach the scan, so time outside the log is not read
        end = span["last"] + _dt.timedelta(hours=1)
        readings = readings.filter((F.col("created_at") >= local_literal(span["first"])) & (F.col("created_at") < local_literal(end)))
    in_scope = readings.select("hpid", "hvec", "created_at").withColumn("stat_hour", floor_hour("created_at")).join(
        bounded_broadcast(hours), "stat_hour", "left_semi"
    )
    rows = mart_rows(hourly_region_stats(in_scope.drop("stat_hour"), hospitals), tz=tz)
    write_mart(rows, mart_path, hours)
    return read_mart(spark, mart_path)


# --- reference SQL (DuckDB) over the landed tables, used by the tests -----------------------

ROLLUP_AUDIT_SQL = """
WITH r AS (SELECT queued_at, date_trunc('hour', timezone('Asia/Seoul', data_interval_start)) AS s,
                  date_trunc('hour', timezone('Asia/Seoul', data_interval_end)) AS e FROM rollup_runs),
h AS (SELECT date_trunc('hour', created_at) AS stat_hour, count(*) AS readings FROM er_realtime GROUP BY 1),
c AS (SELECT stat_hour, any_value(readings) AS readings, count(queued_at) AS runs, max(queued_at) AS last_queued_at
      FROM h LEFT JOIN r ON s <= stat_hour AND stat_hour < e GROUP BY 1)
SELECT stat_hour, readings, runs, last_queued_at,
       (SELECT count(*) FROM er_realtime f WHERE date_trunc('hour', f.created_at) = c.stat_hour
        AND (last_queued_at IS NULL OR f.created_at >= timezone('Asia/Seoul', last_queued_at))) AS uncounted
FROM c
"""
