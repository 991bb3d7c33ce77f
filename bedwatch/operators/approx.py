"""Cheap estimates for large fact tables.

Each estimate is one aggregation with map-side partial state of fixed size
(a HyperLogLog++ sketch, a quantile summary or a count per key), so the
shuffle carries sketches, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwatch.functions.time import floor_hour


def approx_distinct_hospitals_hourly(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting hospitals per hour and phone region (HyperLogLog++)."""
    rows = readings.filter(F.col("hpid").isNotNull()).select("hpid", "region", floor_hour("created_at").alias("stat_hour"))
    return rows.groupBy("stat_hour", "region").agg(
        F.approx_count_distinct("hpid", rsd).cast("double").alias("est_hospitals")
    )


def approx_hvec_quantiles_by_region(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of free beds per phone region.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most ``n / accuracy``.
    """
    rows = readings.filter(F.col("hvec").isNotNull()).select("region", "hvec")
    agg = rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("hvec", [0.1, 0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "region", "n",
        F.col("q")[0].cast("int").alias("p10"),
        F.col("q")[1].cast("int").alias("p50"),
        F.col("q")[2].cast("int").alias("p90"),
    )


def approx_heavy_reporters(readings: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Hospitals sending at least ``threshold`` of all readings, with their share.

    Counting per hospital is already cheap: the aggregation is combined
    map-side to one row per hospital and partition, and the total is a
    scalar subquery, so the share is exact at the cost of an estimate.
    """
    rows = readings.filter(F.col("hpid").isNotNull()).select("hpid")
    total = rows.select(F.count(F.lit(1))).scalar()
    per = rows.groupBy("hpid").agg(F.count(F.lit(1)).alias("n"))
    return per.select("hpid", (F.col("n") / total).cast("double").alias("est_share")).filter(
        F.col("est_share") >= threshold
    )
