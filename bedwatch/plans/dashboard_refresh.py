"""Recompute every dashboard dataset after a roll-up.

Each dataset is written as a new version under the dashboard folder and
published last, so the dashboard never reads a half-written dataset. The
hourly statistics are computed once and reused by the datasets built on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bedwatch.operators import dashboard, directory, stats
from bedwatch.sources.landed import Landed
from bedwatch.sources.storage import VersionedTable


def refresh(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Write the dashboard datasets under ``out_path``; one row per dataset: name, rows, path.

    Row counts are observed while each dataset is written, so nothing is read twice.
    """
    t = Landed(spark, folder)
    readings, hospitals = t.readings(), t.hospitals()
    hourly_table = VersionedTable(spark, f"{out_path}/hourly_region_stats")
    hourly_version, hourly_rows = hourly_table.publish_counted(stats.hourly_region_stats(readings, hospitals))
    hourly = spark.read.parquet(hourly_table.version_path(hourly_version))
    region_rates = stats.region_saturation(readings)
    districts = directory.district_er_counts(hospitals)
    profile = dashboard.hour_of_day_profile(hourly)
    datasets = {
        "hour_of_day_profile": profile,
        "region_saturation": region_rates,
        "district_er_counts": districts,
        "region_hour_heatmap": stats.region_hour_heatmap(readings),
        "most_overloaded": dashboard.most_overloaded(readings),
        "most_overloaded_latest": dashboard.most_overloaded_latest(readings),
        "hospital_map": dashboard.hospital_map(readings, hospitals),
        "peak_rankings": dashboard.peak_rankings(profile, region_rates, districts),
        "capped_result": dashboard.capped_result(hourly, ["stat_hour", "region"]),
    }
    written = [("hourly_region_stats", hourly_rows, hourly_table.version_path(hourly_version))]
    for name, df in datasets.items():
        table = VersionedTable(spark, f"{out_path}/{name}")
        version, rows = table.publish_counted(df)
        written.append((name, rows, table.version_path(version)))
    return spark.createDataFrame(written, "dataset string, rows bigint, path string")
