"""Transforms over the hospital directory (``er_hospitals``) and its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwatch.functions.regions import (
    GYEONGGI_PREFIX,
    OTHER_REGION,
    SEOUL,
    district,
    phone_region,
    province_region,
)
from bedwatch.operators.dimension import bounded_broadcast
from bedwatch.sources.conform import HOSPITAL_LIMITS, READING_LIMITS, length_violations

# Bounding box of South Korea used to flag misplaced coordinates (inclusive).
KOREA_LAT = (33, 39)
KOREA_LON = (124, 132)


def filter_er_hospitals(hospitals: DataFrame) -> DataFrame:
    """Hospitals that run an ER (``duty_eryn = '1'``), Gyeonggi addresses removed.

    The prefix test is case-insensitive; a NULL address is dropped too.
    """
    return hospitals.filter((F.col("duty_eryn") == "1") & ~F.col("duty_addr").ilike(f"{GYEONGGI_PREFIX}%"))


def district_er_counts(hospitals: DataFrame) -> DataFrame:
    """Number of ER hospitals per Seoul district."""
    seoul = filter_er_hospitals(hospitals).filter(F.col("region") == SEOUL)
    return (
        seoul.select(district("duty_addr").alias("district"))
        .filter(F.col("district").isNotNull())
        .groupBy("district")
        .agg(F.count(F.lit(1)).alias("hospitals"))
    )


def readings_per_hospital(readings: DataFrame) -> DataFrame:
    """Stored readings per exact ``hpid`` (reduced map-side, one row per hospital)."""
    return readings.filter(F.col("hpid").isNotNull()).groupBy("hpid").agg(F.count(F.lit(1)).alias("readings"))


def region_mismatch(hospitals: DataFrame, readings: DataFrame) -> DataFrame:
    """Directory hospitals whose phone-prefix region disagrees with their address province."""
    h = hospitals.filter(F.col("duty_addr") != "").select(
        "hpid",
        province_region("duty_addr").alias("expected"),
        phone_region("duty_tel").alias("phone_region"),
    )
    h = h.filter((F.col("phone_region") != OTHER_REGION) & (F.col("phone_region") != F.col("expected")))
    counts = readings_per_hospital(readings.select("hpid"))
    return h.join(counts, "hpid", "left").select(
        "hpid", "expected", "phone_region", F.coalesce("readings", F.lit(0)).alias("readings")
    )


def hospitals_without_readings(hospitals: DataFrame, readings: DataFrame) -> DataFrame:
    """Directory hospitals with no reading under their exact id."""
    seen = readings.select("hpid").filter(F.col("hpid").isNotNull()).distinct()
    return hospitals.join(seen, "hpid", "left_anti").select("hpid", "hpname", "region", "duty_eryn")


def directory_quality_report(hospitals: DataFrame) -> DataFrame:
    """Directory rows with data-quality problems and the list of problems found."""
    lat, lon = F.col("wgs84_lat"), F.col("wgs84_lon")
    both = lat.isNotNull() & lon.isNotNull()
    outside = both & (
        (lat < KOREA_LAT[0]) | (lat > KOREA_LAT[1]) | (lon < KOREA_LON[0]) | (lon > KOREA_LON[1])
    )
    checks = [
        ("empty_hpid", F.col("hpid") == ""),
        ("empty_address", F.col("duty_addr") == ""),
        ("missing_coordinates", lat.isNull() | lon.isNull()),
        ("outside_korea", outside),
        ("non_er", ~F.coalesce(F.col("duty_eryn") == "1", F.lit(False))),
        ("seoul_phone_outside_seoul", F.col("duty_tel").startswith("02") & ~F.col("duty_addr").startswith(SEOUL)),
    ]
    issues = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]))
    return hospitals.select("hpid", issues.alias("issues")).filter(F.size("issues") > 0)


def orphan_readings(readings: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Reading keys that match no directory hospital, with counts, time range and whether
    trimming spaces would match them. NULL keys form one group.
    """
    ids = hospitals.select("hpid").distinct()
    orphans = readings.select("hpid", "created_at").join(bounded_broadcast(ids), "hpid", "left_anti")
    agg = orphans.groupBy("hpid").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
    trimmed = ids.select(F.col("hpid").alias("_trimmed"), F.lit(True).alias("_hit"))
    return agg.join(trimmed, F.trim(agg["hpid"]) == trimmed["_trimmed"], "left").select(
        "hpid", "readings", "first_seen", "last_seen", F.coalesce("_hit", F.lit(False)).alias("trimmed_match")
    )


def conform_table(readings: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Every length violation in the reading fact and the directory; values are never truncated."""
    return length_violations(readings, "er_realtime", F.col("id"), READING_LIMITS).unionByName(
        length_violations(hospitals, "er_hospitals", F.col("hpid"), HOSPITAL_LIMITS)
    )


# --- reference SQL (DuckDB) over the landed tables, used by the tests -----------------------

_PHONE_REGION_SQL = """CASE
  WHEN starts_with(duty_tel, '02') THEN '서울' WHEN starts_with(duty_tel, '031') THEN '경기'
  WHEN starts_with(duty_tel, '032') THEN '인천' WHEN starts_with(duty_tel, '033') THEN '강원'
  WHEN starts_with(duty_tel, '041') THEN '충남' WHEN starts_with(duty_tel, '042') THEN '대전'
  WHEN starts_with(duty_tel, '043') THEN '충북' WHEN starts_with(duty_tel, '044') THEN '세종'
  WHEN starts_with(duty_tel, '051') THEN '부산' WHEN starts_with(duty_tel, '052') THEN '울산'
  WHEN starts_with(duty_tel, '053') THEN '대구' WHEN starts_with(duty_tel, '054') THEN '경북'
  WHEN starts_with(duty_tel, '055') THEN '경남' WHEN starts_with(duty_tel, '061') THEN '전남'
  WHEN starts_with(duty_tel, '062') THEN '광주' WHEN starts_with(duty_tel, '063') THEN '전북'
  WHEN starts_with(duty_tel, '064') THEN '제주' ELSE '기타' END"""

FILTER_ER_HOSPITALS_SQL = """
SELECT hpid, hpname, duty_addr, region FROM er_hospitals
WHERE duty_eryn = '1' AND NOT (duty_addr ILIKE '경기도%')
"""

DISTRICT_ER_COUNTS_SQL = """
WITH d AS (
  SELECT list_filter(string_split(duty_addr, ' '), lambda w: w LIKE '%구' AND length(w) >= 2)[1] AS district
  FROM er_hospitals WHERE duty_eryn = '1' AND NOT (duty_addr ILIKE '경기도%') AND region = '서울')
SELECT district, count(*) AS hospitals FROM d WHERE district IS NOT NULL GROUP BY 1
"""

REGION_MISMATCH_SQL = f"""
WITH h AS (
  SELECT hpid,
    CASE WHEN starts_with(duty_addr, '충청북도') THEN '충북' WHEN starts_with(duty_addr, '충청남도') THEN '충남'
         WHEN starts_with(duty_addr, '경상북도') THEN '경북' WHEN starts_with(duty_addr, '경상남도') THEN '경남'
         WHEN starts_with(duty_addr, '전라북도') THEN '전북' WHEN starts_with(duty_addr, '전라남도') THEN '전남'
         ELSE substr(duty_addr, 1, 2) END AS expected,
    {_PHONE_REGION_SQL} AS phone_region
  FROM er_hospitals WHERE duty_addr <> ''),
c AS (SELECT hpid, count(*) AS readings FROM er_realtime GROUP BY 1)
SELECT h.hpid, h.expected, h.phone_region, coalesce(c.readings, 0) AS readings
FROM h LEFT JOIN c ON h.hpid = c.hpid
WHERE h.phone_region <> '기타' AND h.phone_region <> h.expected
"""

HOSPITALS_WITHOUT_READINGS_SQL = """
SELECT hpid, hpname, region, duty_eryn FROM er_hospitals h
WHERE NOT EXISTS (SELECT 1 FROM er_realtime r WHERE r.hpid = h.hpid)
"""

DIRECTORY_QUALITY_REPORT_SQL = """
WITH i AS (
  SELECT hpid, list_filter([
    CASE WHEN hpid = '' THEN 'empty_hpid' END,
    CASE WHEN duty_addr = '' THEN 'empty_address' END,
    CASE WHEN wgs84_lat IS NULL OR wgs84_lon IS NULL THEN 'missing_coordinates' END,
    CASE WHEN wgs84_lat IS NOT NULL AND wgs84_lon IS NOT NULL AND (wgs84_lat < 33 OR wgs84_lat > 39
              OR wgs84_lon < 124 OR wgs84_lon > 132) THEN 'outside_korea' END,
    CASE WHEN duty_eryn IS DISTINCT FROM '1' THEN 'non_er' END,
    CASE WHEN starts_with(duty_tel, '02') AND NOT starts_with(duty_addr, '서울') THEN 'seoul_phone_outside_seoul' END
  ], lambda x: x IS NOT NULL) AS issues
  FROM er_hospitals)
SELECT hpid, issues FROM i WHERE len(issues) > 0
"""

ORPHAN_READINGS_SQL = """
WITH o AS (
  SELECT hpid, count(*) AS readings, min(created_at) AS first_seen, max(created_at) AS last_seen
  FROM er_realtime r WHERE NOT EXISTS (SELECT 1 FROM er_hospitals h WHERE h.hpid = r.hpid)
  GROUP BY hpid)
SELECT o.hpid, o.readings, o.first_seen, o.last_seen,
  coalesce(EXISTS (SELECT 1 FROM er_hospitals h WHERE h.hpid = trim(o.hpid, ' ')), FALSE) AND o.hpid IS NOT NULL AS trimmed_match
FROM o
"""

CONFORM_TABLE_SQL = """
WITH r AS (
  SELECT CAST(id AS VARCHAR) AS row_id, c.name AS column_name, c.v AS v, c.lim AS max_length
  FROM er_realtime, (SELECT UNNEST([
     {'name': 'hpid', 'v': hpid, 'lim': 20}, {'name': 'hpname', 'v': hpname, 'lim': 100},
     {'name': 'hvctayn', 'v': hvctayn, 'lim': 10}, {'name': 'hvmriayn', 'v': hvmriayn, 'lim': 10},
     {'name': 'hvangioayn', 'v': hvangioayn, 'lim': 10}, {'name': 'hvventiayn', 'v': hvventiayn, 'lim': 10},
     {'name': 'data_type', 'v': data_type, 'lim': 20}, {'name': 'duty_tel', 'v': duty_tel, 'lim': 20},
     {'name': 'region', 'v': region, 'lim': 20}]) AS c)),
h AS (
  SELECT hpid AS row_id, c.name AS column_name, c.v AS v, c.lim AS max_length
  FROM er_hospitals, (SELECT UNNEST([
     {'name': 'hpid', 'v': hpid, 'lim': 20}, {'name': 'hpname', 'v': hpname, 'lim': 100},
     {'name': 'duty_addr', 'v': duty_addr, 'lim': 200}, {'name': 'duty_tel', 'v': duty_tel, 'lim': 20},
     {'name': 'duty_eryn', 'v': duty_eryn, 'lim': 10}, {'name': 'mk_stroke', 'v': mk_stroke, 'lim': 10},
     {'name': 'mk_cardiac', 'v': mk_cardiac, 'lim': 10}, {'name': 'mk_trauma', 'v': mk_trauma, 'lim': 10},
     {'name': 'mk_pediatric', 'v': mk_pediatric, 'lim': 10}, {'name': 'region', 'v': region, 'lim': 50}]) AS c))
SELECT 'er_realtime' AS table_name, row_id, column_name, CAST(length(v) AS INTEGER) AS length, max_length
FROM r WHERE length(v) > max_length
UNION ALL
SELECT 'er_hospitals', row_id, column_name, CAST(length(v) AS INTEGER), max_length
FROM h WHERE length(v) > max_length
"""
