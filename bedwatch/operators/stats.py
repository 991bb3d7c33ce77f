"""Saturation statistics over readings.

Every roll-up shares the same measures (see ``functions.arith``): partial
sums are aggregated map-side first, so a hot hospital or region is reduced
before the shuffle, and the exact, half-away-from-zero rounding happens once
on the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwatch.functions.arith import rounded_ratio, saturation_aggs, saturation_columns, to_decimal_5_2
from bedwatch.functions.regions import SEOUL, district
from bedwatch.functions.time import floor_hour
from bedwatch.operators.dimension import bounded_broadcast
from bedwatch.operators.readings import join_hospitals

# Output order of the hourly mart's measures.
MEASURES = ("avg_beds", "zero_count", "total_hospitals", "saturation_pct")


def saturation_stats(rows: DataFrame, keys) -> DataFrame:
    """The four saturation measures per group of ``keys``."""
    return rows.groupBy(*keys).agg(*saturation_aggs("hvec")).select(*keys, *saturation_columns())


def hourly_region_stats(readings: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Per hour and directory region: mean free beds and share of saturated readings.

    Readings join the directory on exact ``hpid``; ``''`` is a region of its own.
    """
    joined = join_hospitals(readings.select("hpid", "hvec", "created_at"), hospitals, extra=())
    return saturation_stats(joined.withColumn("stat_hour", floor_hour("created_at")), ["stat_hour", "region"])


def hourly_phone_region_stats(readings: DataFrame) -> DataFrame:
    """The same measures per hour and stored phone region, without the directory."""
    rows = readings.select("hvec", "region", floor_hour("created_at").alias("stat_hour"))
    return saturation_stats(rows, ["stat_hour", "region"])


def daily_region_stats(readings: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Per local date and directory region, with the number of distinct reporting hospitals."""
    joined = join_hospitals(readings.select("hpid", "hvec", "created_at"), hospitals, extra=())
    rows = joined.withColumn("stat_date", F.to_date("created_at"))
    keys = ["stat_date", "region"]
    return (
        rows.groupBy(*keys)
        .agg(*saturation_aggs("hvec"), F.count_distinct("hpid").alias("n_hospitals"))
        .select(*keys, *saturation_columns(), F.col("n_hospitals").cast("int").alias("hospitals"))
    )


def equipment_availability(readings: DataFrame) -> DataFrame:
    """Hourly share of readings reporting CT, MRI, angiography and ventilator available, per phone region."""
    flags = {"ct_pct": "hvctayn", "mri_pct": "hvmriayn", "angio_pct": "hvangioayn", "vent_pct": "hvventiayn"}
    rows = readings.select("region", floor_hour("created_at").alias("stat_hour"), *flags.values())
    agg = rows.groupBy("stat_hour", "region").agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.count_if(F.col(c) == "Y").alias(f"n_{name}") for name, c in flags.items()],
    )
    return agg.select(
        "stat_hour", "region", "readings",
        *[rounded_ratio(F.col(f"n_{name}") * 100, F.col("readings"), 1).cast("decimal(5,2)").alias(name) for name in flags],
    )


def region_hour_heatmap(readings: DataFrame) -> DataFrame:
    """Saturation rate per phone region and hour of day."""
    rows = readings.select("region", F.hour("created_at").alias("hour_of_day"), "hvec")
    agg = rows.groupBy("region", "hour_of_day").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("hvec") <= 0).alias("saturated")
    )
    return agg.select(
        "region", "hour_of_day", "readings",
        rounded_ratio(F.col("saturated") * 100, F.col("readings"), 2).cast("decimal(5,2)").alias("saturation_pct"),
    )


def region_saturation(readings: DataFrame) -> DataFrame:
    """Saturation rate per phone region over all readings, with reading and hospital counts."""
    agg = readings.groupBy("region").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("hvec") <= 0).alias("saturated"),
        F.count_distinct("hpid").alias("hospitals"),
    )
    return agg.select(
        "region", "readings", "saturated",
        rounded_ratio(F.col("saturated") * 100, F.col("readings"), 2).cast("decimal(5,2)").alias("saturation_pct"),
        "hospitals",
    )


def seoul_district_saturation(readings: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Saturation per Seoul district (from the directory address) of the readings' hospitals."""
    seoul = hospitals.filter(F.col("region") == SEOUL).select("hpid", district("duty_addr").alias("district"))
    seoul = seoul.filter(F.col("district").isNotNull())
    joined = readings.select("hpid", "hvec").join(bounded_broadcast(seoul), "hpid")
    agg = joined.groupBy("district").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("hvec") <= 0).alias("saturated"),
        F.count_distinct("hpid").alias("hospitals"),
    )
    return agg.select(
        "district", "readings", "saturated",
        rounded_ratio(F.col("saturated") * 100, F.col("readings"), 2).cast("decimal(5,2)").alias("saturation_pct"),
        "hospitals",
    )


def poll_completeness(readings: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Per hour with readings: ER hospitals that reported, against all ER hospitals."""
    er = hospitals.filter(F.col("duty_eryn") == "1").select("hpid").distinct()
    expected = er.select(F.count(F.lit(1))).scalar()
    flagged = readings.select("hpid", floor_hour("created_at").alias("stat_hour")).join(
        bounded_broadcast(er.withColumn("_er", F.lit(True))), "hpid", "left"
    )
    agg = flagged.groupBy("stat_hour").agg(F.count_distinct(F.when(F.col("_er"), F.col("hpid"))).alias("reporting"))
    return agg.select(
        "stat_hour", "reporting", expected.alias("expected"),
        rounded_ratio(F.col("reporting") * 100, expected, 2).cast("decimal(5,2)").alias("coverage_pct"),
    )


def hospital_daily_summary(readings: DataFrame) -> DataFrame:
    """Per hospital and local date: readings, NULL readings, bed range and mean, saturated readings."""
    rows = readings.filter(F.col("hpid").isNotNull()).select("hpid", "hvec", F.to_date("created_at").alias("stat_date"))
    agg = rows.groupBy("hpid", "stat_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("hvec").isNull()).alias("null_readings"),
        F.min("hvec").alias("min_hvec"),
        F.max("hvec").alias("max_hvec"),
        F.sum(F.col("hvec").cast("long")).alias("sum_hvec"),
        F.count("hvec").alias("n_hvec"),
        F.count_if(F.col("hvec") <= 0).alias("saturated"),
    )
    return agg.select(
        "hpid", "stat_date", "readings", "null_readings", "min_hvec", "max_hvec",
        to_decimal_5_2(rounded_ratio(F.col("sum_hvec"), F.col("n_hvec"), 2), "avg_hvec").alias("avg_hvec"),
        "saturated",
    )


# --- reference SQL (DuckDB) over the landed tables, used by the tests -----------------------
# Rounding is done on integers: sign(a) * ((|a| * 2 * 10^p + n) // (2 * n)), then scaled down.

HOURLY_REGION_STATS_SQL = """
WITH g AS (
  SELECT date_trunc('hour', r.created_at) AS stat_hour, h.region,
         sum(r.hvec) AS s, count(r.hvec) AS n, count(*) FILTER (WHERE r.hvec <= 0) AS z, count(*) AS t
  FROM er_realtime r JOIN er_hospitals h ON r.hpid = h.hpid
  GROUP BY 1, 2)
SELECT stat_hour, region,
  CAST(CASE WHEN n > 0 THEN CAST(sign(s) * ((abs(s) * 200 + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(5,2)) AS avg_beds,
  CAST(z AS INTEGER) AS zero_count, CAST(t AS INTEGER) AS total_hospitals,
  CAST(CAST((z * 2000 + t) // (2 * t) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,2)) AS saturation_pct
FROM g
"""

HOURLY_PHONE_REGION_STATS_SQL = """
WITH g AS (
  SELECT date_trunc('hour', created_at) AS stat_hour, region,
         sum(hvec) AS s, count(hvec) AS n, count(*) FILTER (WHERE hvec <= 0) AS z, count(*) AS t
  FROM er_realtime GROUP BY 1, 2)
SELECT stat_hour, region,
  CAST(CASE WHEN n > 0 THEN CAST(sign(s) * ((abs(s) * 200 + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(5,2)) AS avg_beds,
  CAST(z AS INTEGER) AS zero_count, CAST(t AS INTEGER) AS total_hospitals,
  CAST(CAST((z * 2000 + t) // (2 * t) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,2)) AS saturation_pct
FROM g
"""

DAILY_REGION_STATS_SQL = """
WITH g AS (
  SELECT CAST(r.created_at AS DATE) AS stat_date, h.region,
         sum(r.hvec) AS s, count(r.hvec) AS n, count(*) FILTER (WHERE r.hvec <= 0) AS z, count(*) AS t,
         count(DISTINCT r.hpid) AS hosp
  FROM er_realtime r JOIN er_hospitals h ON r.hpid = h.hpid
  GROUP BY 1, 2)
SELECT stat_date, region,
  CAST(CASE WHEN n > 0 THEN CAST(sign(s) * ((abs(s) * 200 + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(5,2)) AS avg_beds,
  CAST(z AS INTEGER) AS zero_count, CAST(t AS INTEGER) AS total_hospitals,
  CAST(CAST((z * 2000 + t) // (2 * t) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,2)) AS saturation_pct,
  CAST(hosp AS INTEGER) AS hospitals
FROM g
"""

EQUIPMENT_AVAILABILITY_SQL = """
WITH g AS (
  SELECT date_trunc('hour', created_at) AS stat_hour, region, count(*) AS t,
         count(*) FILTER (WHERE hvctayn = 'Y') AS ct, count(*) FILTER (WHERE hvmriayn = 'Y') AS mri,
         count(*) FILTER (WHERE hvangioayn = 'Y') AS angio, count(*) FILTER (WHERE hvventiayn = 'Y') AS vent
  FROM er_realtime GROUP BY 1, 2)
SELECT stat_hour, region, t AS readings,
  CAST(CAST((ct * 2000 + t) // (2 * t) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,2)) AS ct_pct,
  CAST(CAST((mri * 2000 + t) // (2 * t) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,2)) AS mri_pct,
  CAST(CAST((angio * 2000 + t) // (2 * t) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,2)) AS angio_pct,
  CAST(CAST((vent * 2000 + t) // (2 * t) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,2)) AS vent_pct
FROM g
"""

REGION_HOUR_HEATMAP_SQL = """
WITH g AS (
  SELECT region, CAST(hour(created_at) AS INTEGER) AS hour_of_day, count(*) AS t,
         count(*) FILTER (WHERE hvec <= 0) AS z
  FROM er_realtime GROUP BY 1, 2)
SELECT region, hour_of_day, t AS readings,
  CAST(CAST((z * 20000 + t) // (2 * t) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS saturation_pct
FROM g
"""

REGION_SATURATION_SQL = """
WITH g AS (
  SELECT region, count(*) AS t, count(*) FILTER (WHERE hvec <= 0) AS z, count(DISTINCT hpid) AS hosp
  FROM er_realtime GROUP BY 1)
SELECT region, t AS readings, z AS saturated,
  CAST(CAST((z * 20000 + t) // (2 * t) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS saturation_pct,
  hosp AS hospitals
FROM g
"""

SEOUL_DISTRICT_SATURATION_SQL = """
WITH d AS (
  SELECT hpid, list_filter(string_split(duty_addr, ' '), lambda w: w LIKE '%구' AND length(w) >= 2)[1] AS district
  FROM er_hospitals WHERE region = '서울'),
g AS (
  SELECT d.district, count(*) AS t, count(*) FILTER (WHERE r.hvec <= 0) AS z, count(DISTINCT r.hpid) AS hosp
  FROM er_realtime r JOIN d ON r.hpid = d.hpid WHERE d.district IS NOT NULL GROUP BY 1)
SELECT district, t AS readings, z AS saturated,
  CAST(CAST((z * 20000 + t) // (2 * t) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS saturation_pct,
  hosp AS hospitals
FROM g
"""

POLL_COMPLETENESS_SQL = """
WITH er AS (SELECT DISTINCT hpid FROM er_hospitals WHERE duty_eryn = '1'),
e AS (SELECT count(*) AS expected FROM er),
hours AS (SELECT DISTINCT date_trunc('hour', created_at) AS stat_hour FROM er_realtime),
rep AS (
  SELECT date_trunc('hour', r.created_at) AS stat_hour, count(DISTINCT r.hpid) AS reporting
  FROM er_realtime r JOIN er ON r.hpid = er.hpid GROUP BY 1)
SELECT h.stat_hour, coalesce(rep.reporting, 0) AS reporting, e.expected,
  CAST(CASE WHEN e.expected > 0 THEN
    CAST((coalesce(rep.reporting, 0) * 20000 + e.expected) // (2 * e.expected) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(5,2)) AS coverage_pct
FROM hours h CROSS JOIN e LEFT JOIN rep ON h.stat_hour = rep.stat_hour
"""

HOSPITAL_DAILY_SUMMARY_SQL = """
WITH g AS (
  SELECT hpid, CAST(created_at AS DATE) AS stat_date, count(*) AS readings,
         count(*) FILTER (WHERE hvec IS NULL) AS null_readings, min(hvec) AS min_hvec, max(hvec) AS max_hvec,
         sum(hvec) AS s, count(hvec) AS n, count(*) FILTER (WHERE hvec <= 0) AS saturated
  FROM er_realtime WHERE hpid IS NOT NULL GROUP BY 1, 2)
SELECT hpid, stat_date, readings, null_readings, min_hvec, max_hvec,
  CAST(CASE WHEN n > 0 THEN CAST(sign(s) * ((abs(s) * 200 + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(5,2)) AS avg_hvec,
  saturated
FROM g
"""
