"""Periods in which a region had no free bed for a kind of emergency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwatch.operators.dimension import bounded_broadcast
from bedwatch.operators.sequences import with_previous, with_running_total

# Kinds of emergency and the directory's tag for hospitals that treat them.
EMERGENCIES = {"stroke": "mk_stroke", "cardiac": "mk_cardiac", "trauma": "mk_trauma", "pediatric": "mk_pediatric"}


def serving_hospitals(hospitals: DataFrame) -> DataFrame:
    """A row per ER hospital and kind of emergency that it treats: hpid, region, emergency."""
    kinds = F.array_compact(F.array(*[F.when(F.col(tag) == "Y", F.lit(kind)) for kind, tag in EMERGENCIES.items()]))
    return hospitals.filter(F.col("duty_eryn") == "1").select("hpid", "region", F.explode(kinds).alias("emergency"))


def capability_outages(readings: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Per region and emergency, the longest periods in which hospitals reported but none that treats it had a free bed.

    A reading is its hospital's state until the next one. Only changes of state matter, which are few, whatever the
    number of readings. Their running sum is the number of open hospitals at each moment. It is taken hour by hour
    (see :mod:`bedwatch.operators.sequences`), so a busy region does not land in one task.
    """
    serving = serving_hospitals(hospitals)
    known = readings.filter(F.col("hpid").isNotNull() & F.col("hvec").isNotNull())
    states = known.groupBy("hpid", "created_at").agg((F.max_by("hvec", "id") >= 1).cast("int").alias("is_open"))
    moves = with_previous(states, "hpid", ["created_at"], ["is_open"]).filter(F.col("prev").isNull() | (F.col("prev.is_open") != F.col("is_open")))
    moves = moves.select("hpid", "created_at", (F.col("is_open") - F.coalesce(F.col("prev.is_open"), F.lit(0))).alias("delta"))
    place = F.struct("region", "emergency").alias("place")
    events = moves.join(bounded_broadcast(serving), "hpid").groupBy(place, "created_at").agg(F.sum("delta").alias("delta"))

    counted = with_running_total(events, "place", "created_at", "delta", "n_open")
    begun = events.groupBy(F.col("place").alias("p")).agg(F.min("created_at").alias("begun"))
    closes = (F.col("n_open") == 0) & ((F.col("delta") < 0) | (F.col("created_at") == F.col("begun")))
    opens = (F.col("n_open") > 0) & (F.col("n_open") == F.col("delta"))
    turns = counted.join(bounded_broadcast(begun), F.col("place") == F.col("p")).filter(closes | opens).select("place", "created_at", "n_open")

    over = with_previous(turns, "place", ["created_at"], ["created_at"]).filter((F.col("n_open") > 0) & F.col("prev").isNotNull())
    lasting = turns.groupBy("place").agg(F.max(F.struct("created_at", "n_open")).alias("t")).filter(F.col("t.n_open") == 0)
    outages = over.select("place", F.col("prev.created_at").alias("started_at"), F.col("created_at").alias("ended_at")).unionByName(
        lasting.select("place", F.col("t.created_at").alias("started_at"), F.lit(None).cast("timestamp_ntz").alias("ended_at")))
    sizes = serving.groupBy("region", "emergency").agg(F.count("*").alias("hospitals"))
    return outages.select("place.*", "started_at", "ended_at").join(bounded_broadcast(sizes), ["region", "emergency"])


# --- reference SQL (DuckDB) over the landed tables, used by the tests -----------------------

CAPABILITY_OUTAGES_SQL = """
WITH serving AS (
  SELECT hpid, region, emergency FROM er_hospitals, (VALUES ('stroke'), ('cardiac'), ('trauma'), ('pediatric')) k(emergency)
  WHERE duty_eryn = '1' AND 'Y' = CASE emergency WHEN 'stroke' THEN mk_stroke WHEN 'cardiac' THEN mk_cardiac
                                                 WHEN 'trauma' THEN mk_trauma ELSE mk_pediatric END),
t AS (SELECT DISTINCT s.region, emergency, created_at FROM er_realtime r JOIN serving s ON r.hpid = s.hpid WHERE hvec IS NOT NULL),
n AS (
  SELECT t.region, t.emergency, t.created_at, count(*) FILTER (WHERE state.hvec >= 1) AS n_open
  FROM t JOIN serving s ON s.region = t.region AND s.emergency = t.emergency
  ASOF JOIN (SELECT hpid, created_at, arg_max(hvec, id) AS hvec FROM er_realtime WHERE hvec IS NOT NULL GROUP BY 1, 2) state
    ON state.hpid = s.hpid AND state.created_at <= t.created_at
  GROUP BY 1, 2, 3),
g AS (SELECT *, count(*) FILTER (WHERE n_open > 0) OVER (PARTITION BY region, emergency ORDER BY created_at) AS opened FROM n)
SELECT region, emergency, min(created_at) FILTER (WHERE n_open = 0) AS started_at, any_value(ended_at) AS ended_at,
       (SELECT count(*) FROM serving s WHERE s.region = g.region AND s.emergency = g.emergency) AS hospitals
FROM g LEFT JOIN (SELECT region, emergency, opened - 1 AS opened, created_at AS ended_at FROM g WHERE n_open > 0)
  USING (region, emergency, opened)
GROUP BY region, emergency, opened HAVING count(*) FILTER (WHERE n_open = 0) > 0
"""
