"""Column functions on hand-made edge cases; all values below are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bedwatch.functions import (
    address_region,
    bed_status,
    district,
    floor_hour,
    instant_to_local,
    parse_count,
    parse_flag,
    parse_local_iso,
    parse_plain_decimal,
    phone_region,
    province_region,
    rounded_ratio,
    strip_ws,
)
from bedwatch.operators.stats import saturation_stats


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_count(spark):
    values = ["0", "-26", " 12 ", "+3", "-0", "", None, "1.5", "abc", "１２", "2147483648", "007", "\n5\t"]
    got = [r[0] for r in one_column(spark, values).select(parse_count("v")).collect()]
    assert got == [0, -26, 12, 3, 0, None, None, None, None, None, None, 7, 5]


def test_parse_flag(spark):
    values = ["Y", "Y ", "N\n", " Y", "y", "N1", "", None]
    got = [r[0] for r in one_column(spark, values).select(parse_flag("v")).collect()]
    assert got == ["Y", "Y", "N", "Y", "", "", "", ""]


def test_strip_ws_removes_newlines_and_unicode_spaces(spark):
    values = [" a b \n", "　x ", None, ""]
    got = [r[0] for r in one_column(spark, values).select(strip_ws("v")).collect()]
    assert got == ["a b", "x", None, ""]


def test_parse_plain_decimal(spark):
    values = ["37.52651575", " 126.9 ", "1d", "", None, "1e5", "-.5", "12345"]
    got = [r[0] for r in one_column(spark, values).select(parse_plain_decimal("v")).collect()]
    assert got == [Decimal("37.5265158"), Decimal("126.9000000"), None, None, None, None, Decimal("-0.5000000"), None]


def test_phone_region(spark):
    values = ["02-1", "0315550100", "064-1", "070-1", "1588-1", " 02-1", "", None, "055-3", "044"]
    got = [r[0] for r in one_column(spark, values).select(phone_region("v")).collect()]
    assert got == ["서울", "경기", "제주", "기타", "기타", "기타", "기타", "기타", "경남", "세종"]


def test_address_and_province_region(spark):
    values = ["서울특별시 강남구 1", "경상북도 포항시", "경상남도 창원시", "", "전라남도 목포시"]
    df = one_column(spark, values).select(address_region("v"), province_region("v"))
    assert [tuple(r) for r in df.collect()] == [
        ("서울", "서울"), ("경상", "경북"), ("경상", "경남"), ("", ""), ("전라", "전남"),
    ]


def test_district(spark):
    values = ["서울특별시 강남구 테헤란로 1", "서울특별시 구 1", "서울특별시 중구", "서울특별시  종로구 1", "서울특별시 어딘가", None]
    got = [r[0] for r in one_column(spark, values).select(district("v")).collect()]
    assert got == ["강남구", None, "중구", "종로구", None, None]


def test_bed_status_bands(spark):
    df = one_column(spark, [-1, 0, 9, 10, 11, None], "v int")
    assert [r[0] for r in df.select(bed_status("v")).collect()] == [
        "saturated", "near", "near", "available", "available", None,
    ]


@pytest.mark.parametrize(
    "num, den, places, want",
    [
        (7, 3, 2, "2.33"),
        (23 * 100, 80, 1, "28.8"),
        (201, 200, 2, "1.01"),
        (50, 10001, 2, "0.00"),
        (-5, 2, 0, "-3"),
        (-1, 8, 2, "-0.13"),
        (1, 0, 2, None),
    ],
)
def test_rounded_ratio_is_exact_half_away_from_zero(spark, num, den, places, want):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    got = df.select(rounded_ratio(F.col("n"), F.col("d"), places)).first()[0]
    assert (None if got is None else str(got)) == want


def test_saturation_measures_worked_examples(spark):
    rows = [("h", v) for v in (10, 0, -3, None)] + [("n", None), ("n", None)]
    df = spark.createDataFrame(rows, "k string, hvec int")
    got = {r["k"]: r for r in saturation_stats(df, ["k"]).collect()}
    assert (str(got["h"].avg_beds), got["h"].zero_count, got["h"].total_hospitals, str(got["h"].saturation_pct)) == (
        "2.33", 2, 4, "50.00",
    )
    assert (got["n"].avg_beds, got["n"].zero_count, got["n"].total_hospitals, str(got["n"].saturation_pct)) == (
        None, 0, 2, "0.00",
    )


def test_large_mean_does_not_double_round(spark):
    # 50 ones and 9,951 zeros: 50/10001 = 0.0049995..., which must round to 0.00
    df = spark.range(10001).select(F.lit("k").alias("k"), F.when(F.col("id") < 50, 1).otherwise(0).alias("hvec"))
    assert str(saturation_stats(df, ["k"]).first().avg_beds) == "0.00"


def test_local_time_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(dt.datetime(2026, 3, 22, 15, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
        got = df.select(instant_to_local("ts").alias("l")).select("l", floor_hour("l")).first()
        assert got[0] == dt.datetime(2026, 3, 23, 0, 30)
        assert got[1] == dt.datetime(2026, 3, 23, 0, 0)
        gap = spark.createDataFrame([("2026-03-08 02:30:12",)], "s string").select(parse_local_iso(F.lit("2026-03-08T02:30:12")).alias("n"))
        assert gap.select(floor_hour("n")).first()[0] == dt.datetime(2026, 3, 8, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_parse_local_iso(spark):
    values = ["2026-04-06T00:00:00.936920", "2026-04-06T00:00:00", "2026-04-06 01:02:03.5", "yesterday", None, "2026-04-06"]
    got = [r[0] for r in one_column(spark, values).select(parse_local_iso("v")).collect()]
    assert got == [
        dt.datetime(2026, 4, 6, 0, 0, 0, 936920), dt.datetime(2026, 4, 6), dt.datetime(2026, 4, 6, 1, 2, 3, 500000),
        None, None, None,
    ]
