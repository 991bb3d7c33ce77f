"""Dashboard datasets: rankings, top-k lists, the map and the hour-of-day profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bedwatch.functions.arith import rounded_ratio
from bedwatch.functions.status import bed_status
from bedwatch.functions.time import floor_hour, local_micros
from bedwatch.operators.dimension import bounded_broadcast
from bedwatch.operators.directory import DISTRICT_ER_COUNTS_SQL
from bedwatch.operators.readings import latest_per_hospital, order_code
from bedwatch.operators.stats import REGION_SATURATION_SQL

# Dashboard row limit.
ROW_LIMIT = 5000


def hour_of_day_profile(hourly: DataFrame) -> DataFrame:
    """Saturation rate and mean of hourly ``avg_beds`` per hour of day, from hourly statistics."""
    agg = hourly.groupBy(F.hour("stat_hour").alias("hour_of_day")).agg(
        F.sum("zero_count").alias("zero"),
        F.sum("total_hospitals").alias("total"),
        F.sum((F.col("avg_beds") * 100).cast("long")).alias("beds_x100"),
        F.count("avg_beds").alias("n_beds"),
    )
    return agg.select(
        F.col("hour_of_day").cast("int").alias("hour_of_day"),
        rounded_ratio(F.col("zero") * 100, F.col("total"), 2).cast("decimal(5,2)").alias("saturation_pct"),
        rounded_ratio(F.col("beds_x100"), F.col("n_beds") * 100, 2).cast("decimal(5,2)").alias("mean_avg_beds"),
    )


def _top_k(df: DataFrame, order_cols: list[str], k: int) -> DataFrame:
    """The first ``k`` rows in ``order_cols`` order, numbered ``rnk`` 1 to k.

    The limit runs first (a distributed top-k), so the numbering window sees at most k rows.
    """
    top = df.orderBy(*order_cols).limit(k)
    return top.withColumn("rnk", F.row_number().over(Window.orderBy(*order_cols)).cast("int"))


def most_overloaded(readings: DataFrame, k: int = 10) -> DataFrame:
    """The k hospitals with the lowest single free-bed count over the whole period."""
    worst = (
        readings.filter(F.col("hpid").isNotNull() & F.col("hvec").isNotNull())
        .groupBy("hpid")
        .agg(F.min("hvec").alias("min_hvec"))
    )
    return _top_k(worst, ["min_hvec", "hpid"], k).select("rnk", "hpid", "min_hvec")


def most_overloaded_latest(readings: DataFrame, k: int = 10) -> DataFrame:
    """The k hospitals whose latest known reading shows the fewest free beds."""
    latest = latest_per_hospital(readings.select("id", "hpid", "hvec", "created_at"), require_hvec=True)
    return _top_k(latest, ["hvec", "hpid"], k).select("rnk", "hpid", "hvec", "created_at")


def hospital_map(readings: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Each directory hospital's latest reading and status with its coordinates."""
    latest = latest_per_hospital(readings.select("id", "hpid", "hvec", "created_at"))
    return latest.join(hospitals.select("hpid", "hpname", "wgs84_lat", "wgs84_lon"), "hpid").select(
        "hpid", "hpname", "wgs84_lat", "wgs84_lon", "hvec", bed_status("hvec").alias("status"), "created_at"
    )


def _ranked(df: DataFrame, ranking: str, item, value: str, keep: int) -> DataFrame:
    w = Window.orderBy(F.col(value).desc())
    return (
        df.select(item.alias("item"), F.col(value).cast("double").alias("value"), F.rank().over(w).cast("int").alias("rnk"))
        .filter(F.col("rnk") <= keep)
        .select(F.lit(ranking).alias("ranking"), "rnk", "item", "value")
    )


def peak_rankings(hour_profile: DataFrame, region_rates: DataFrame, district_counts: DataFrame, keep: int = 3) -> DataFrame:
    """Top hours of day, phone regions and Seoul districts, with competition ranks.

    Each input is an aggregate with a bounded number of rows (24 hours, the
    regions, the districts), so the unpartitioned rank windows stay small.
    """
    return (
        _ranked(hour_profile, "hour", F.col("hour_of_day").cast("string"), "saturation_pct", keep)
        .unionByName(_ranked(region_rates, "region", F.col("region"), "saturation_pct", keep))
        .unionByName(_ranked(district_counts, "district", F.col("district"), "hospitals", keep))
    )


def capped_result(df: DataFrame, order_cols: list[str], limit: int = ROW_LIMIT) -> DataFrame:
    """The first ``limit`` rows in a fixed order, as the dashboard's row limit shows them."""
    return df.orderBy(*order_cols).limit(limit)


# --- nearest open ER -------------------------------------------------------

EARTH_RADIUS_KM = 6371.0088
# Finest grid cell, in degrees; each level doubles it.
_BASE_CELL_DEG = 0.05
_LEVELS = 13


def _haversine_km(lat1, lon1, lat2, lon2):
    r1, r2 = F.radians(lat1), F.radians(lat2)
    dlat = r2 - r1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(r1) * F.cos(r2) * F.pow(F.sin(dlon / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def nearest_open_er(readings: DataFrame, hospitals: DataFrame) -> DataFrame:
    """For every hospital whose latest reading is saturated (< 0 free beds), the nearest other
    hospital whose latest reading has a free bed (>= 1), by great-circle distance.

    Exact nearest-neighbour search without pairing every hospital with every
    other: both sides are placed on a lat/lon grid and each saturated
    hospital looks only at open ones in its 3x3 block of cells. A match is
    final when it is closer than anything outside the block can be;
    unresolved hospitals retry on a grid with cells twice as large. The last
    level covers the whole globe, so every hospital is resolved. Ties go to
    the smallest ``hpid``.
    """
    latest = latest_per_hospital(readings.select("id", "hpid", "hvec", "created_at")).select("hpid", "hvec")
    located = (
        hospitals.filter(F.col("wgs84_lat").isNotNull() & F.col("wgs84_lon").isNotNull())
        .select("hpid", F.col("wgs84_lat").cast("double").alias("lat"), F.col("wgs84_lon").cast("double").alias("lon"))
        .join(latest, "hpid")
        # One row per located hospital: materialised once so every grid level reuses it.
        .checkpoint(eager=True)
    )
    saturated = located.filter(F.col("hvec") < 0).select("hpid", "lat", "lon")
    open_ = located.filter(F.col("hvec") >= 1).select(
        F.col("hpid").alias("o_hpid"), F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon"), F.col("hvec").alias("o_hvec")
    )
    pending = saturated
    found = None
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    for level in range(_LEVELS):
        size = _BASE_CELL_DEG * (2**level)
        last = level == _LEVELS - 1
        cells = pending.select(
            "*",
            F.floor(F.col("lat") / size).alias("ci"),
            F.floor(F.col("lon") / size).alias("cj"),
        )
        probes = (
            cells.select("hpid", "lat", "lon", "ci", "cj", F.explode(offsets).alias("di"))
            .select("*", F.explode(offsets).alias("dj"))
            .select("hpid", "lat", "lon", "ci", "cj", (F.col("ci") + F.col("di")).alias("pi"), (F.col("cj") + F.col("dj")).alias("pj"))
        )
        grid = open_.select(
            "*", F.floor(F.col("o_lat") / size).alias("pi"), F.floor(F.col("o_lon") / size).alias("pj")
        )
        cand = probes.join(grid, ["pi", "pj"]).filter(F.col("o_hpid") != F.col("hpid"))
        cand = cand.withColumn("d", _haversine_km(F.col("lat"), F.col("lon"), F.col("o_lat"), F.col("o_lon")))
        best = cand.groupBy("hpid", "lat", "lon", "ci", "cj").agg(
            F.min(F.struct("d", "o_hpid", "o_hvec")).alias("b")
        )
        # Distance that anything outside the 3x3 block must exceed.
        lat_lo = (F.col("ci") - 1) * size
        lat_hi = (F.col("ci") + 2) * size
        lon_lo = (F.col("cj") - 1) * size
        lon_hi = (F.col("cj") + 2) * size
        lat_gap = F.least(F.col("lat") - lat_lo, lat_hi - F.col("lat"))
        lon_gap = F.least(F.col("lon") - lon_lo, lon_hi - F.col("lon"))
        lat_km = F.radians(lat_gap) * EARTH_RADIUS_KM
        lon_km = F.asin(
            F.least(F.lit(1.0), F.cos(F.radians(F.col("lat"))) * F.sin(F.radians(F.least(lon_gap, F.lit(90.0)))))
        ) * EARTH_RADIUS_KM
        safe = F.least(lat_km, lon_km)
        resolved_cond = F.lit(True) if last else (F.col("b.d") < safe)
        resolved = best.filter(resolved_cond).select(
            "hpid", F.col("b.o_hpid").alias("nearest_hpid"), F.col("b.d").alias("distance_km"), F.col("b.o_hvec").alias("nearest_hvec")
        )
        found = resolved if found is None else found.unionByName(resolved)
        if last:
            break
        # Materialise the unresolved set in the shared checkpoint folder so that the
        # plan of the next level does not re-derive every earlier level.
        pending = pending.join(resolved.select("hpid"), "hpid", "left_anti").checkpoint(eager=True)
        if pending.isEmpty():
            break
    return found


# --- reference SQL (DuckDB) over the landed tables, used by the tests -----------------------

_HOURLY_SQL = """
  SELECT date_trunc('hour', r.created_at) AS stat_hour, h.region,
         sum(r.hvec) AS s, count(r.hvec) AS n, count(*) FILTER (WHERE r.hvec <= 0) AS z, count(*) AS t
  FROM er_realtime r JOIN er_hospitals h ON r.hpid = h.hpid GROUP BY 1, 2"""

HOUR_OF_DAY_PROFILE_SQL = f"""
WITH g AS ({_HOURLY_SQL}),
hr AS (
  SELECT stat_hour, z, t,
         CASE WHEN n > 0 THEN sign(s) * ((abs(s) * 200 + n) // (2 * n)) END AS beds_x100 FROM g),
p AS (
  SELECT CAST(hour(stat_hour) AS INTEGER) AS hour_of_day, sum(z) AS z, sum(t) AS t,
         sum(beds_x100) AS b, count(beds_x100) AS nb FROM hr GROUP BY 1)
SELECT hour_of_day,
  CAST(CAST((z * 20000 + t) // (2 * t) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS saturation_pct,
  CAST(CASE WHEN nb > 0 THEN CAST(sign(b) * ((abs(b) * 2 + nb) // (2 * nb)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(5,2)) AS mean_avg_beds
FROM p
"""

MOST_OVERLOADED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY min_hvec, hpid) AS INTEGER) AS rnk, hpid, min_hvec
FROM (SELECT hpid, min(hvec) AS min_hvec FROM er_realtime WHERE hpid IS NOT NULL AND hvec IS NOT NULL GROUP BY 1)
ORDER BY min_hvec, hpid LIMIT 10
"""

MOST_OVERLOADED_LATEST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY hvec, hpid) AS INTEGER) AS rnk, hpid, hvec, created_at
FROM (SELECT hpid, hvec, created_at, row_number() OVER (PARTITION BY hpid ORDER BY created_at DESC, id DESC) AS rn
      FROM er_realtime WHERE hpid IS NOT NULL AND hvec IS NOT NULL)
WHERE rn = 1 ORDER BY hvec, hpid LIMIT 10
"""

HOSPITAL_MAP_SQL = """
SELECT l.hpid, h.hpname, h.wgs84_lat, h.wgs84_lon, l.hvec,
  CASE WHEN l.hvec >= 10 THEN 'available' WHEN l.hvec >= 0 THEN 'near' WHEN l.hvec < 0 THEN 'saturated' END AS status,
  l.created_at
FROM (SELECT hpid, hvec, created_at, row_number() OVER (PARTITION BY hpid ORDER BY created_at DESC, id DESC) AS rn
      FROM er_realtime WHERE hpid IS NOT NULL) l
JOIN er_hospitals h ON l.hpid = h.hpid WHERE l.rn = 1
"""

CAPPED_RESULT_SQL = f"""
WITH g AS ({_HOURLY_SQL})
SELECT stat_hour, region,
  CAST(CASE WHEN n > 0 THEN CAST(sign(s) * ((abs(s) * 200 + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(5,2)) AS avg_beds,
  CAST(z AS INTEGER) AS zero_count, CAST(t AS INTEGER) AS total_hospitals,
  CAST(CAST((z * 2000 + t) // (2 * t) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,2)) AS saturation_pct
FROM g ORDER BY stat_hour, region LIMIT 5000
"""

NEAREST_OPEN_ER_SQL = """
WITH l AS (
  SELECT hpid, hvec FROM (
    SELECT hpid, hvec, row_number() OVER (PARTITION BY hpid ORDER BY created_at DESC, id DESC) AS rn
    FROM er_realtime WHERE hpid IS NOT NULL) WHERE rn = 1),
c AS (
  SELECT h.hpid, CAST(h.wgs84_lat AS DOUBLE) AS lat, CAST(h.wgs84_lon AS DOUBLE) AS lon, l.hvec
  FROM er_hospitals h JOIN l ON h.hpid = l.hpid
  WHERE h.wgs84_lat IS NOT NULL AND h.wgs84_lon IS NOT NULL),
p AS (
  SELECT s.hpid, o.hpid AS nearest_hpid, o.hvec AS nearest_hvec,
    2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(o.lat - s.lat) / 2), 2)
      + cos(radians(s.lat)) * cos(radians(o.lat)) * pow(sin(radians(o.lon - s.lon) / 2), 2)))) AS distance_km
  FROM c s JOIN c o ON s.hvec < 0 AND o.hvec >= 1 AND o.hpid <> s.hpid)
SELECT hpid, nearest_hpid, distance_km, nearest_hvec FROM (
  SELECT *, row_number() OVER (PARTITION BY hpid ORDER BY distance_km, nearest_hpid) AS rn FROM p) WHERE rn = 1
"""


def current_region_capacity(readings: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Free ER beds right now per directory region.

    Each hospital counts with its latest reading that has a known bed count
    (greatest ``created_at``, ties by greatest ``id``), joined to the directory
    on exact ``hpid``. Per region: reporting hospitals, the sum of their free
    beds (negatives included), how many are saturated (< 0) or available
    (>= 10), and the oldest of those latest readings, which shows staleness.
    """
    latest = latest_per_hospital(readings.select("id", "hpid", "hvec", "created_at"), require_hvec=True)
    joined = latest.join(hospitals.select("hpid", "region"), "hpid")
    return joined.groupBy("region").agg(
        F.count(F.lit(1)).alias("hospitals"),
        F.sum(F.col("hvec").cast("long")).alias("free_beds"),
        F.count_if(F.col("hvec") < 0).alias("saturated"),
        F.count_if(F.col("hvec") >= 10).alias("available"),
        F.min("created_at").alias("oldest_reading"),
    )


CURRENT_REGION_CAPACITY_SQL = """
WITH l AS (
  SELECT hpid, hvec, created_at FROM (
    SELECT hpid, hvec, created_at, row_number() OVER (PARTITION BY hpid ORDER BY created_at DESC, id DESC) AS rn
    FROM er_realtime WHERE hpid IS NOT NULL AND hvec IS NOT NULL) WHERE rn = 1)
SELECT h.region, count(*) AS hospitals, sum(l.hvec) AS free_beds,
       count(*) FILTER (WHERE l.hvec < 0) AS saturated, count(*) FILTER (WHERE l.hvec >= 10) AS available,
       min(l.created_at) AS oldest_reading
FROM l JOIN er_hospitals h ON l.hpid = h.hpid GROUP BY h.region
"""


def _peak_rankings_sql() -> str:
    return f"""
WITH hod AS ({HOUR_OF_DAY_PROFILE_SQL}), reg AS ({REGION_SATURATION_SQL}), dis AS ({DISTRICT_ER_COUNTS_SQL}),
r AS (
  SELECT 'hour' AS ranking, CAST(rank() OVER (ORDER BY saturation_pct DESC) AS INTEGER) AS rnk,
         CAST(hour_of_day AS VARCHAR) AS item, CAST(saturation_pct AS DOUBLE) AS value FROM hod
  UNION ALL
  SELECT 'region', CAST(rank() OVER (ORDER BY saturation_pct DESC) AS INTEGER), region, CAST(saturation_pct AS DOUBLE) FROM reg
  UNION ALL
  SELECT 'district', CAST(rank() OVER (ORDER BY hospitals DESC) AS INTEGER), district, CAST(hospitals AS DOUBLE) FROM dis)
SELECT ranking, rnk, item, value FROM r WHERE rnk <= 3
"""


PEAK_RANKINGS_SQL = _peak_rankings_sql()


def regional_capacity_trend(readings: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Free ER beds per hour and directory region, for a capacity-over-time chart.

    Each hospital counts once per hour with its last reading of that hour that
    has a known bed count (greatest ``created_at``, ties by greatest ``id``);
    per hour and region: reporting hospitals and the sum of their free beds.
    The per-hospital pick is a hash aggregation (``max_by`` on a fixed-width
    ordering code), so no hospital's hour is sorted whole in one task.
    """
    rows = readings.filter(F.col("hpid").isNotNull() & F.col("hvec").isNotNull())
    last = rows.groupBy("hpid", floor_hour("created_at").alias("stat_hour")).agg(
        F.max_by("hvec", order_code(F.col("created_at"), F.col("id"))).alias("hvec")
    )
    joined = last.join(bounded_broadcast(hospitals.select("hpid", "region")), "hpid")
    return joined.groupBy("stat_hour", "region").agg(
        F.count(F.lit(1)).alias("hospitals"), F.sum(F.col("hvec").cast("long")).alias("free_beds")
    )


REGIONAL_CAPACITY_TREND_SQL = """
WITH l AS (
  SELECT hpid, date_trunc('hour', created_at) AS stat_hour, hvec,
         row_number() OVER (PARTITION BY hpid, date_trunc('hour', created_at) ORDER BY created_at DESC, id DESC) AS rn
  FROM er_realtime WHERE hpid IS NOT NULL AND hvec IS NOT NULL)
SELECT l.stat_hour, h.region, count(*) AS hospitals, sum(l.hvec) AS free_beds
FROM l JOIN er_hospitals h ON l.hpid = h.hpid WHERE l.rn = 1 GROUP BY 1, 2
"""


def stale_hospitals(readings: DataFrame, hospitals: DataFrame, threshold_minutes: int = 30) -> DataFrame:
    """Directory ER hospitals (``duty_eryn = '1'``) whose latest reading under their exact
    id is more than ``threshold_minutes`` older than the newest reading of the fact,
    or that never reported (``last_reading`` and ``age_minutes`` NULL).
    """
    newest = readings.select(F.max("created_at")).scalar()
    last = readings.filter(F.col("hpid").isNotNull()).groupBy("hpid").agg(F.max("created_at").alias("last_reading"))
    er = hospitals.filter(F.col("duty_eryn") == "1").select("hpid", "hpname", "region")
    age = (local_micros(newest) - local_micros(F.col("last_reading"))) / F.lit(60_000_000.0)
    return (
        er.join(last, "hpid", "left")
        .withColumn("age_minutes", age)
        .filter(F.col("last_reading").isNull() | (F.col("age_minutes") > threshold_minutes))
        .select("hpid", "hpname", "region", "last_reading", "age_minutes")
    )


STALE_HOSPITALS_SQL = """
WITH n AS (SELECT max(created_at) AS newest FROM er_realtime),
l AS (SELECT hpid, max(created_at) AS last_reading FROM er_realtime WHERE hpid IS NOT NULL GROUP BY 1)
SELECT h.hpid, h.hpname, h.region, l.last_reading,
       (epoch_us(n.newest) - epoch_us(l.last_reading)) / 60000000.0 AS age_minutes
FROM er_hospitals h CROSS JOIN n LEFT JOIN l ON h.hpid = l.hpid
WHERE h.duty_eryn = '1' AND (l.last_reading IS NULL OR (epoch_us(n.newest) - epoch_us(l.last_reading)) / 60000000.0 > 30)
"""
