"""Ordered per-hospital scans: results do not depend on the time bucket size.

Small buckets force many bucket boundaries, empty buckets and carries across
them; every bucket size must give what a plain window over the whole hospital
gives.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bedwatch.operators.sequences import with_last_marker, with_previous
from tests.compare import _norm

MINUTE = 60_000_000


def rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def readings(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "er_realtime.parquet")).filter(F.col("hpid").isNotNull()).select(
        "hpid", "id", "created_at", "hvec"
    )


@pytest.mark.parametrize("bucket", [MINUTE, 7 * MINUTE, 60 * MINUTE, 24 * 60 * MINUTE])
def test_with_previous_matches_a_plain_window(readings, bucket):
    got = with_previous(readings, "hpid", ["created_at", "id"], ["id", "hvec"], bucket_micros=bucket)
    plain = readings.withColumn(
        "prev", F.lag(F.struct("id", "hvec")).over(Window.partitionBy("hpid").orderBy("created_at", "id"))
    )
    cols = ["id", F.col("prev.id"), F.col("prev.hvec")]
    assert rows(got.select(*cols)) == rows(plain.select(*cols))


@pytest.mark.parametrize("bucket", [MINUTE, 13 * MINUTE, 24 * 60 * MINUTE])
def test_with_last_marker_matches_a_plain_window(readings, bucket):
    marker = F.when(F.col("hvec") >= 0, F.col("id"))
    got = with_last_marker(readings, "hpid", ["created_at", "id"], marker, "m", bucket_micros=bucket)
    plain = readings.withColumn(
        "m",
        F.last(marker, ignorenulls=True).over(
            Window.partitionBy("hpid").orderBy("created_at", "id").rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    assert rows(got.select("id", "m")) == rows(plain.select("id", "m"))


def test_global_sequence_without_key(readings):
    marker = F.when(F.col("hvec") < -20, F.col("id"))
    got = with_last_marker(readings, None, ["created_at", "id"], marker, "m", bucket_micros=5 * MINUTE)
    plain = readings.withColumn(
        "m", F.last(marker, ignorenulls=True).over(Window.orderBy("created_at", "id").rowsBetween(Window.unboundedPreceding, 0))
    )
    assert rows(got.select("id", "m")) == rows(plain.select("id", "m"))
