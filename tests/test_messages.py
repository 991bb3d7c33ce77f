"""Topic record decoding, checked against Python's json module record by record."""

from __future__ import annotations

import datetime as dt
import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from bedwatch import datasets as ds
from bedwatch.sources import messages
from tests.compare import _norm

FIELDS = ["hpid", "hpname", "hvec", "hvoc", "hvgc", "hvctayn", "hvventiayn", "hvmriayn", "hvangioayn",
          "notice_msg", "duty_tel", "data_type", "created_at"]
COUNTS = {"hvec", "hvoc", "hvgc"}
PREFIXES = [("02", "서울"), ("031", "경기"), ("032", "인천"), ("033", "강원"), ("041", "충남"), ("042", "대전"),
            ("043", "충북"), ("044", "세종"), ("051", "부산"), ("052", "울산"), ("053", "대구"), ("054", "경북"),
            ("055", "경남"), ("061", "전남"), ("062", "광주"), ("063", "전북"), ("064", "제주")]


def records(folder):
    con = duckdb.connect()
    rows = con.execute(
        f'SELECT "partition", "offset", "timestamp", value FROM read_parquet(\'{os.path.join(folder, "er_messages.parquet")}\')'
    ).fetchall()
    con.close()
    return rows


def obj(value):
    if value is None:
        return None
    try:
        o = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return o if isinstance(o, dict) else None


def field(o, f):
    if o is None or f not in o:
        return None
    v = o[f]
    if f in COUNTS:
        ok = isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
        return v if ok else None
    return v if isinstance(v, str) else None


def region(tel):
    for p, r in PREFIXES:
        if tel is not None and tel.startswith(p):
            return r
    return "기타"


def same(df, rows):
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)
    assert got == want


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_decode_json(spark, folder):
    want = [(p, o, *[field(obj(v), f) for f in FIELDS]) for p, o, _, v in records(folder)]
    same(ds.decode_json(spark, folder), want)


def test_region_from_phone(spark, folder):
    want = []
    for p, o, _, v in records(folder):
        tel = field(obj(v), "duty_tel")
        want.append((p, o, tel, region(tel)))
    same(ds.region_from_phone(spark, folder), want)


def test_message_rejects(spark, folder):
    want = []
    for p, o, ts, v in records(folder):
        rec = obj(v)
        if rec is None:
            reason = "malformed_json"
        else:
            bad = any(f in rec and rec[f] is not None and field(rec, f) is None for f in FIELDS)
            reason = "type_mismatch" if bad else None
        if reason:
            text = None if v is None else bytes(v).decode("utf-8", errors="replace")
            want.append((p, o, ts, reason, text))
    same(ds.message_rejects(spark, folder), want)


def test_replay_topic_batch_keeps_poll_time(spark, folder):
    want = []
    for p, o, _, v in records(folder):
        rec = obj(v)
        f = {k: field(rec, k) for k in FIELDS}
        try:
            ts = dt.datetime.fromisoformat(f["created_at"]) if f["created_at"] else None
        except ValueError:
            ts = None
        want.append((p, o, f["hpid"], f["hpname"], f["hvec"], f["hvoc"], f["hvgc"], f["hvctayn"], f["hvmriayn"],
                     f["hvangioayn"], f["hvventiayn"], f["notice_msg"], f["duty_tel"], f["data_type"], ts, region(f["duty_tel"])))
    same(ds.replay_topic_batch(spark, folder), want)


def test_encode_then_decode_gives_back_the_row(spark, folder):
    readings = spark.read.parquet(os.path.join(folder, "er_realtime.parquet"))
    encoded = readings.select("id", messages.message_json().alias("value"))
    back = messages.decode(encoded.withColumn("value", F.col("value").cast("binary")), keep=("id",))
    expected = readings.select("id", *[
        messages.iso_text(F.col("created_at")).alias("created_at") if f == "created_at" else F.col(f) for f in FIELDS
    ])
    assert back.exceptAll(expected).count() == 0
    assert expected.exceptAll(back).count() == 0


def test_encoded_json_writes_nulls_and_unescaped_korean(spark):
    # A made-up reading for the test.
    df = spark.createDataFrame(
        [("A1", "병원", None, dt.datetime(2026, 4, 6, 0, 0, 0, 5))],
        "hpid string, hpname string, hvec int, created_at timestamp_ntz",
    )
    for f in FIELDS:
        if f not in df.columns:
            df = df.withColumn(f, F.lit(None).cast("int" if f in COUNTS else "string"))
    value = json.loads(df.select(messages.message_json()).first()[0])
    assert set(value) == set(FIELDS)
    assert value["hvec"] is None and value["hpname"] == "병원"
    assert value["created_at"] == "2026-04-06T00:00:00.000005"
    assert "병원" in df.select(messages.message_json()).first()[0]


def test_decode_edge_cases(spark):
    # Made-up payloads for the test: a count sent as text, truncated JSON, a non-object.
    values = ['{"hpid":"A1","hvec":"5"}', "{bad", "[1]", '{"hpid":" A2 ","hvec":-3,"extra":1}', '{"hvec":3000000000}', None]
    df = spark.createDataFrame([(i, v.encode() if v else None) for i, v in enumerate(values)], "offset long, value binary")
    got = [(r.hpid, r.hvec) for r in messages.decode(df, keep=("offset",)).orderBy("offset").collect()]
    assert got == [("A1", None), (None, None), (None, None), (" A2 ", -3), (None, None), (None, None)]


def test_only_whole_objects_are_decoded(spark):
    """Records made up for this test: text around the object, repeated keys, other JSON and near-JSON."""
    texts = [
        '{"hpid": "A1"}', ' \n{"hpid": "A1"}\t', '{"hpid": "A1"} junk', '{"hpid": "A1"}{"hvec": 1}', '{"hpid": "A1"},{"hvec": 1}',
        '{"hpid": "A1"},', '{"hpid": "A1"}]', '{"hpid": "A1"}],[{"hvec": 1}', '{"hpid": "A1", "hpid": "A2"}', '{"hpid": "A1", "hpid": null}',
        '{"other": {"a": 1, "a": 2}, "hvec": 3}', '{"hpid": "]"}', "{'hpid': 'A1'}", '{"hpid": "A1"', '{"hpid": "A1", "hvec": ', "{}", "[]",
        '[{"hpid": "A1"}]', "", "null", '{"hvec": "5", "hpid": "A1"}', '{"hvec": 1.0}', '{"hvec": 3000000000}', '{"hvec": null}',
    ]
    rows = spark.createDataFrame([(0, i, None, bytearray(t.encode())) for i, t in enumerate(texts)], "partition int, offset bigint, timestamp timestamp, value binary")
    same(messages.decode(rows), [(0, i, *[field(obj(t.encode()), f) for f in FIELDS]) for i, t in enumerate(texts)])
    malformed = {r["offset"] for r in messages.rejects(rows).filter("reason = 'malformed_json'").collect()}
    assert malformed == {i for i, t in enumerate(texts) if obj(t.encode()) is None}
