"""Transforms over the stored reading fact (``er_realtime``).

Keys are compared as stored: a padded ``hpid`` is a hospital of its own and a
NULL ``hpid`` (a malformed message) matches nothing.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bedwatch.functions.status import bed_status
from bedwatch.functions.time import (
    LOCAL_TZ,
    instant_to_local_hour,
    local_literal,
    local_micros,
    micros_to_ntz,
)
from bedwatch.operators.dimension import bounded_broadcast

# Columns that identify a reading's content: all but the insertion id and the ingest time.
VALUE_COLUMNS = (
    "hpid", "hpname", "hvec", "hvoc", "hvgc", "hvctayn", "hvmriayn", "hvangioayn",
    "hvventiayn", "notice_msg", "data_type", "duty_tel", "region",
)

HOUR_MICROS = 3_600_000_000


def join_hospitals(readings: DataFrame, hospitals: DataFrame, extra=("duty_eryn",)) -> DataFrame:
    """Readings inner-joined to the directory on exactly equal ``hpid``.

    ``region`` becomes the directory (address) region; readings of unknown,
    padded or NULL keys drop out. Every stored row counts, replays included.
    """
    dim = hospitals.select("hpid", "region", *extra)
    facts = readings.drop("region", *[c for c in extra if c in readings.columns])
    return facts.join(bounded_broadcast(dim), "hpid", "inner")


def filter_hour_range(
    readings: DataFrame,
    start: _dt.datetime,
    end: _dt.datetime,
    tz: str = LOCAL_TZ,
    date_column: str = "created_date",
) -> DataFrame:
    """Readings with ``s <= created_at < e``, where ``s`` and ``e`` are the interval's
    bounds converted to local time and floored to the hour (18:20-19:20 keeps 18:00-19:00).

    Both bounds are literals, so they reach the Parquet scan as pushed filters.
    A fact partitioned by local date (``date_column``) is also pruned to the
    interval's dates.
    """
    s = instant_to_local_hour(start, tz)
    e = instant_to_local_hour(end, tz)
    cond = (F.col("created_at") >= local_literal(s)) & (F.col("created_at") < local_literal(e))
    if date_column in readings.columns:
        cond = cond & F.col(date_column).between(F.lit(s.date()), F.lit(e.date()))
    return readings.filter(cond)


def classify_status(readings: DataFrame, high: int = 10, low: int = 0) -> DataFrame:
    return readings.select("id", "hvec", bed_status(F.col("hvec"), high, low).alias("status"))


_ID_SHIFT = Decimal(2**63)
_ID_SPAN = Decimal(10**20)


def order_code(created_at, id_col) -> F.Column:
    """A ``DECIMAL(38,0)`` that sorts exactly like ``(created_at, id)``.

    A single fixed-width ordering value lets ``max`` run as a hash aggregation
    (a struct ordering forces a sort-based one over every input row).
    """
    micros = local_micros(created_at).cast("decimal(38,0)")
    shifted = id_col.cast("decimal(38,0)") + F.lit(_ID_SHIFT).cast("decimal(38,0)")
    return (micros * F.lit(_ID_SPAN).cast("decimal(38,0)") + shifted).cast("decimal(38,0)")


def id_of(code: F.Column) -> F.Column:
    """The ``id`` part of an :func:`order_code`."""
    return (F.pmod(code, F.lit(_ID_SPAN).cast("decimal(38,0)")) - F.lit(_ID_SHIFT).cast("decimal(38,0)")).cast("long")


def time_of(code: F.Column) -> F.Column:
    """The ``created_at`` part of an :func:`order_code`."""
    span = F.lit(_ID_SPAN).cast("decimal(38,0)")
    micros = ((code - F.pmod(code, span)) / span).cast("long")
    return micros_to_ntz(micros)


def latest_per_hospital(readings: DataFrame, require_hvec: bool = False, also: tuple[str, ...] = ()) -> DataFrame:
    """hpid, id, hvec, created_at and the columns ``also`` of each non-NULL ``hpid``'s row with the greatest
    ``created_at``, ties by greatest ``id``.

    One scan and a hash aggregation of fixed-width values, reduced map-side, so a hospital that sends a large
    share of all readings never lands whole in one task. Text columns in ``also`` (few values per hospital) are
    grouped by first, and the latest group is picked from these.
    """
    rows = readings.filter(F.col("hpid").isNotNull())
    if require_hvec:
        rows = rows.filter(F.col("hvec").isNotNull())
    code = order_code(F.col("created_at"), F.col("id"))
    latest = rows.groupBy("hpid", *also).agg(F.max(code).alias("_code"), F.max_by("hvec", code).alias("hvec"))
    if also:
        latest = latest.groupBy("hpid").agg(F.max("_code").alias("_code"), F.max_by(F.struct("hvec", *also), "_code").alias("_v"))
        latest = latest.select("hpid", "_code", "_v.*")
    return latest.select("hpid", id_of(F.col("_code")).alias("id"), "hvec", time_of(F.col("_code")).alias("created_at"), *also)


def latest_status(readings: DataFrame) -> DataFrame:
    latest = latest_per_hospital(readings, also=("region",))
    return latest.select("hpid", "id", "created_at", "hvec", bed_status(F.col("hvec")).alias("status"), "region")


def _with_content_key(readings: DataFrame) -> DataFrame:
    """``readings`` with _key and _key2, 128 bits that stand for the content of a row, NULL being a value of its own.

    Numbers of fixed width are grouped, sorted and joined far faster than 13 columns, most of them text.
    """
    content = [*VALUE_COLUMNS, *[F.col(c).isNull() for c in VALUE_COLUMNS]]
    return readings.withColumns({"_key": F.xxhash64(*content), "_key2": F.xxhash64(F.lit(1), *content)})


def replay_origins(readings: DataFrame, window_micros: int = HOUR_MICROS) -> DataFrame:
    """Contents that were stored again within ``window_micros``: _key and _key2 of the content, created_at (time of the repetition) and
    _origin (the smallest id of an equal row stored before it, but not at the same instant).

    Equal content means equal values in every column but ``id`` and ``created_at``, NULL equal to NULL. Rows of
    one content and time are reduced to their smallest and greatest id before they are shuffled, so content that
    many rows share, as malformed messages do, is one row per instant. The search is a range window over contents
    split by hour: each instant also visits the next hour's partition as a look-back candidate.
    """
    bucket = F.floor(F.col("_t") / F.lit(window_micros))
    instants = (
        _with_content_key(readings.filter(F.col("created_at").isNotNull()))
        .groupBy("_key", "_key2", "created_at")
        .agg(F.min("id").alias("_first"), F.max("id").alias("_last"))
        .withColumn("_t", local_micros(F.col("created_at")))
        .withColumn("_bucket", F.explode(F.array(bucket, bucket + 1)))
    )
    earlier = Window.partitionBy("_key", "_key2", "_bucket").orderBy("_t").rangeBetween(-window_micros, -1)
    return (
        instants.withColumn("_origin", F.min("_first").over(earlier))
        .filter((F.col("_bucket") == bucket) & (F.col("_origin") < F.col("_last")))
        .select("_key", "_key2", "created_at", "_origin")
    )


def _with_origins(readings: DataFrame, how: str) -> DataFrame:
    return _with_content_key(readings).join(replay_origins(readings), ["_key", "_key2", "created_at"], how)


def replayed_batches(readings: DataFrame) -> DataFrame:
    """Replay copies: rows whose content repeats a row of smaller id stored up to an hour before."""
    copies = _with_origins(readings.select("id", "created_at", *VALUE_COLUMNS), "inner").filter(F.col("_origin") < F.col("id"))
    return copies.select("id", F.col("_origin").alias("original_id"), "created_at")


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """The fact without replay copies; the first stored copy of each reading stays."""
    is_copy = F.coalesce(F.col("_origin") < F.col("id"), F.lit(False))
    return _with_origins(readings, "left").filter(~is_copy).select(*readings.columns)


# --- reference SQL (DuckDB) over the landed tables, used by the tests -----------------------

JOIN_HOSPITALS_SQL = """
SELECT r.id, r.hpid, r.hvec, r.created_at, h.region, h.duty_eryn
FROM er_realtime r JOIN er_hospitals h ON r.hpid = h.hpid
"""

CLASSIFY_STATUS_SQL = """
SELECT id, hvec, CASE WHEN hvec >= 10 THEN 'available' WHEN hvec >= 0 THEN 'near' WHEN hvec < 0 THEN 'saturated' END AS status
FROM er_realtime
"""

LATEST_STATUS_SQL = """
SELECT hpid, id, created_at, hvec,
  CASE WHEN hvec >= 10 THEN 'available' WHEN hvec >= 0 THEN 'near' WHEN hvec < 0 THEN 'saturated' END AS status,
  region
FROM (SELECT *, row_number() OVER (PARTITION BY hpid ORDER BY created_at DESC, id DESC) AS rn
      FROM er_realtime WHERE hpid IS NOT NULL)
WHERE rn = 1
"""

_REPLAY_ORIGIN_SQL = """
SELECT *, min(id) OVER (
  PARTITION BY hpid, hpname, hvec, hvoc, hvgc, hvctayn, hvmriayn, hvangioayn, hvventiayn,
               notice_msg, data_type, duty_tel, region
  ORDER BY created_at RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS origin
FROM er_realtime
"""

REPLAYED_BATCHES_SQL = f"""
SELECT id, origin AS original_id, created_at FROM ({_REPLAY_ORIGIN_SQL}) WHERE origin < id AND created_at IS NOT NULL
"""

DEDUPE_READINGS_SQL = f"""
SELECT id, hpid, hpname, hvec, hvoc, hvgc, hvctayn, hvmriayn, hvangioayn, hvventiayn, notice_msg, data_type,
       created_at, duty_tel, region
FROM ({_REPLAY_ORIGIN_SQL}) WHERE origin IS NULL OR origin >= id OR created_at IS NULL
"""

# The registered hour-range dataset uses the most recently queued run's interval.
FILTER_HOUR_RANGE_SQL = """
WITH run AS (SELECT data_interval_start AS s, data_interval_end AS e FROM rollup_runs
             ORDER BY queued_at DESC, run_id DESC LIMIT 1),
b AS (SELECT date_trunc('hour', timezone('Asia/Seoul', s)) AS lo, date_trunc('hour', timezone('Asia/Seoul', e)) AS hi FROM run)
SELECT id, hpid, hpname, hvec, hvoc, hvgc, hvctayn, hvmriayn, hvangioayn, hvventiayn, notice_msg, data_type,
       created_at, duty_tel, region
FROM er_realtime, b WHERE created_at >= lo AND created_at < hi
"""

SCAN_TABLE_SQL = """
SELECT id, hpid, hpname, hvec, hvoc, hvgc, hvctayn, hvmriayn, hvangioayn, hvventiayn, notice_msg, data_type,
       created_at, duty_tel, region
FROM er_realtime
"""
