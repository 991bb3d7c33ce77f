"""Per-hospital ordered scans (previous reading, runs of readings) that survive a hot key.

A plain window partitioned by hospital puts all of a hospital's readings in
one task; one hospital can send a large share of all readings. Here the
window is partitioned by hospital *and* time bucket (an hour by default).
The only thing a bucket needs from the past is the last row of the nearest
earlier non-empty bucket (or the last marker seen so far); that comes from a
small per-bucket summary built with map-side aggregation. The summary has
one row per hospital and bucket, so it grows with time span, not volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bedwatch.functions.time import local_micros
from bedwatch.operators.readings import id_of, order_code, time_of

HOUR_MICROS = 3_600_000_000


def _bucket(time_col: str, bucket_micros: int) -> Column:
    return F.floor(local_micros(F.col(time_col)) / F.lit(bucket_micros))


def _order(order_cols: list[str]) -> Column:
    """One value that sorts like ``order_cols``; fixed-width for (created_at, id), which keeps the aggregation hash-based."""
    return order_code(*map(F.col, order_cols)) if order_cols == ["created_at", "id"] else F.struct(*order_cols)


def _carry_join(inside: DataFrame, keys: list[str], carried: DataFrame) -> DataFrame:
    """Attach each bucket's carried value. ``inside`` is already partitioned by
    (keys, bucket) from its window, so only the small per-bucket table moves."""
    return inside.join(carried, [*keys, "_bucket"], "left")


def with_previous(
    df: DataFrame,
    key: str,
    order_cols: list[str],
    carry_cols: list[str],
    time_col: str = "created_at",
    bucket_micros: int = HOUR_MICROS,
) -> DataFrame:
    """Add ``prev``: a struct of ``carry_cols`` from the previous row of the same ``key``
    in ``order_cols`` order (NULL for a key's first row).

    ``order_cols`` must start with ``time_col`` so that buckets follow the order.
    The rows are shuffled once: the window gives each row its predecessor
    inside its bucket. Each bucket's last values come from an aggregation of
    their own (reduced before its shuffle), are shifted to the next non-empty
    bucket and joined back to its first row.
    """
    rec = F.struct(*[F.col(c) for c in carry_cols])
    w = Window.partitionBy(key, "_bucket").orderBy(*order_cols)
    rows = df.withColumn("_bucket", _bucket(time_col, bucket_micros))
    inside = rows.withColumn("prev", F.lag(rec).over(w))
    last = rows.groupBy(key, "_bucket").agg(*[F.max_by(c, _order(order_cols)).alias(f"_last_{c}") for c in carry_cols])
    rec = F.struct(*[F.col(f"_last_{c}").alias(c) for c in carry_cols])
    carried = last.select(
        key, "_bucket", F.lag(rec).over(Window.partitionBy(key).orderBy("_bucket")).alias("_carry")
    )
    return (
        _carry_join(inside, [key], carried)
        .withColumn("prev", F.coalesce(F.col("prev"), F.col("_carry")))
        .drop("_bucket", "_carry")
    )


def with_last_marker(
    df: DataFrame,
    key: str | None,
    order_cols: list[str],
    marker: Column,
    name: str,
    time_col: str = "created_at",
    bucket_micros: int = HOUR_MICROS,
) -> DataFrame:
    """Add ``name``: the last non-NULL ``marker`` at or before each row of the same ``key``
    in ``order_cols`` order. ``key=None`` scans all rows as one sequence (its
    per-bucket table then holds one row per bucket).
    """
    keys = [key] if key else []
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order_cols)
    rows = df.withColumn("_bucket", _bucket(time_col, bucket_micros)).withColumn("_marker", marker)
    inside = rows.withColumn("_in", F.last("_marker", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    last = rows.groupBy(*keys, "_bucket").agg(
        F.max_by("_marker", F.when(F.col("_marker").isNotNull(), _order(order_cols))).alias("_last")
    )
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(
        *keys, "_bucket", F.last("_last", ignorenulls=True).over(before).alias("_carry")
    )
    return (
        _carry_join(inside, keys, carried)
        .withColumn(name, F.coalesce(F.col("_in"), F.col("_carry")))
        .drop("_bucket", "_marker", "_in", "_carry")
    )


def with_running_total(df: DataFrame, key: str, time_col: str, value: str, name: str, bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to each row of the same ``key`` in order of ``time_col``, rows of equal time included."""
    rows = df.withColumn("_bucket", _bucket(time_col, bucket_micros))
    inside = rows.withColumn("_in", F.sum(value).over(Window.partitionBy(key, "_bucket").orderBy(time_col)))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(key, "_bucket").agg(F.sum(value).alias("_sum")).select(key, "_bucket", F.sum("_sum").over(before).alias("_carry"))
    return (
        _carry_join(inside, [key], carried)
        .withColumn(name, F.col("_in") + F.coalesce(F.col("_carry"), F.lit(0)))
        .drop("_bucket", "_in", "_carry")
    )


def feed_gaps(readings: DataFrame, gap_minutes: float = 15.0) -> DataFrame:
    """Consecutive stored readings of a hospital more than ``gap_minutes`` apart."""
    rows = readings.filter(F.col("hpid").isNotNull()).select("hpid", "id", "created_at")
    p = with_previous(rows, "hpid", ["created_at", "id"], ["id", "created_at"])
    diff_us = local_micros(F.col("created_at")) - local_micros(F.col("prev.created_at"))
    return (
        p.filter(F.col("prev").isNotNull())
        .withColumn("_us", diff_us)
        .filter(F.col("_us") > F.lit(int(gap_minutes * 60_000_000)))
        .select(
            "hpid",
            F.col("prev.id").alias("before_id"),
            F.col("id").alias("after_id"),
            F.col("prev.created_at").alias("gap_start"),
            F.col("created_at").alias("gap_end"),
            (F.col("_us") / F.lit(60_000_000.0)).alias("gap_minutes"),
        )
    )


def hvec_drops(readings: DataFrame, drop: int = 10) -> DataFrame:
    """Readings whose free beds are at least ``drop`` below the hospital's previous known count."""
    rows = readings.filter(F.col("hpid").isNotNull() & F.col("hvec").isNotNull()).select("hpid", "id", "created_at", "hvec")
    p = with_previous(rows, "hpid", ["created_at", "id"], ["hvec"])
    return p.filter(F.col("prev.hvec") - F.col("hvec") >= drop).select(
        "hpid", "id", "created_at", F.col("prev.hvec").alias("prev_hvec"), "hvec"
    )


def notice_changes(readings: DataFrame) -> DataFrame:
    """Every change of a hospital's notice text between consecutive readings (NULL differs from '')."""
    rows = readings.filter(F.col("hpid").isNotNull()).select("hpid", "id", "created_at", "notice_msg")
    p = with_previous(rows, "hpid", ["created_at", "id"], ["notice_msg"])
    return p.filter(F.col("prev").isNotNull() & ~F.col("prev.notice_msg").eqNullSafe(F.col("notice_msg"))).select(
        "hpid", "id", "created_at", F.col("prev.notice_msg").alias("old_notice"), F.col("notice_msg").alias("new_notice")
    )


def saturation_episodes(readings: DataFrame) -> DataFrame:
    """Maximal runs of a hospital's consecutive known readings with negative free beds.

    A run is the set of negative readings after the same last non-negative
    reading (or before any), so one ordered scan that carries "the last
    non-negative reading so far" labels every run; an aggregation then
    summarises each run.
    """
    rows = readings.filter(F.col("hpid").isNotNull() & F.col("hvec").isNotNull()).select("hpid", "id", "created_at", "hvec")
    code = order_code(F.col("created_at"), F.col("id"))
    calm = F.when(F.col("hvec") >= 0, code)
    labelled = with_last_marker(rows, "hpid", ["created_at", "id"], calm, "after")
    negative = labelled.filter(F.col("hvec") < 0).withColumn("_code", code)
    agg = negative.groupBy("hpid", "after").agg(
        F.min("_code").alias("_start"),
        F.max("_code").alias("_end"),
        F.count(F.lit(1)).alias("readings"),
        F.min("hvec").alias("min_hvec"),
    )
    return agg.select(
        "hpid",
        id_of(F.col("_start")).alias("start_id"),
        id_of(F.col("_end")).alias("end_id"),
        time_of(F.col("_start")).alias("started_at"),
        time_of(F.col("_end")).alias("ended_at"),
        F.col("readings").cast("int").alias("readings"),
        "min_hvec",
    )


# --- reference SQL (DuckDB) over the landed tables, used by the tests -----------------------

FEED_GAPS_SQL = """
SELECT hpid, prev_id AS before_id, id AS after_id, prev_at AS gap_start, created_at AS gap_end,
       (epoch_us(created_at) - epoch_us(prev_at)) / 60000000.0 AS gap_minutes
FROM (SELECT hpid, id, created_at,
             lag(id) OVER w AS prev_id, lag(created_at) OVER w AS prev_at
      FROM er_realtime WHERE hpid IS NOT NULL
      WINDOW w AS (PARTITION BY hpid ORDER BY created_at, id))
WHERE prev_id IS NOT NULL AND epoch_us(created_at) - epoch_us(prev_at) > 15 * 60000000
"""

HVEC_DROPS_SQL = """
SELECT hpid, id, created_at, prev_hvec, hvec
FROM (SELECT hpid, id, created_at, hvec, lag(hvec) OVER (PARTITION BY hpid ORDER BY created_at, id) AS prev_hvec
      FROM er_realtime WHERE hpid IS NOT NULL AND hvec IS NOT NULL)
WHERE prev_hvec - hvec >= 10
"""

NOTICE_CHANGES_SQL = """
SELECT hpid, id, created_at, old_notice, notice_msg AS new_notice
FROM (SELECT hpid, id, created_at, notice_msg,
             lag(notice_msg) OVER w AS old_notice, row_number() OVER w AS rn
      FROM er_realtime WHERE hpid IS NOT NULL
      WINDOW w AS (PARTITION BY hpid ORDER BY created_at, id))
WHERE rn > 1 AND old_notice IS DISTINCT FROM notice_msg
"""

SATURATION_EPISODES_SQL = """
WITH s AS (
  SELECT hpid, id, created_at, hvec,
         CASE WHEN hvec < 0 AND coalesce(lag(hvec) OVER w >= 0, TRUE) THEN 1 ELSE 0 END AS is_start
  FROM er_realtime WHERE hpid IS NOT NULL AND hvec IS NOT NULL
  WINDOW w AS (PARTITION BY hpid ORDER BY created_at, id)),
e AS (
  SELECT *, sum(is_start) OVER (PARTITION BY hpid ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS ep
  FROM s)
SELECT hpid, arg_min(id, (created_at, id)) AS start_id, arg_max(id, (created_at, id)) AS end_id,
       min(created_at) AS started_at, max(created_at) AS ended_at,
       CAST(count(*) AS INTEGER) AS readings, min(hvec) AS min_hvec
FROM e WHERE hvec < 0 GROUP BY hpid, ep
"""
