"""Parsing landed API responses, checked against a brute-force ElementTree reading of
the same documents, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt
import os
import re
import xml.etree.ElementTree as ET
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from bedwatch import datasets as ds
from bedwatch.operators import feeds
from bedwatch.sources import responses as rsp
from tests.compare import _norm

BEDS = "getEmrrmRltmUsefulSckbdInfoInqire"
NOTICES = "getEmrrmSrsillDissMsgInqire"
DIRECTORY = "getEgytBassInfoInqire"
BED_TAGS = ["hpid", "dutyName", "dutyTel3", "hvec", "hvoc", "hvgc", "hvctayn", "hvmriayn", "hvangioayn", "hvventiayn"]


def landed(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(
        f"SELECT endpoint, fetched_at, request_hpid, page_no, xml FROM read_parquet('{os.path.join(folder, 'api_responses.parquet')}')"
    ).fetchall()
    con.close()
    return rows


def parse(xml):
    try:
        return ET.fromstring(xml.encode("utf-8"))
    except ET.ParseError:
        return None


def first_text(root, tag):
    e = root.find(f".//{tag}")
    return None if e is None else (e.text or "")


def accepted(root):
    return root is not None and first_text(root, "resultCode") in ("00", "0000")


def child_text(item, tag):
    e = item.find(tag)
    return None if e is None else (e.text or "")


def brute_scan(rows):
    out = []
    for endpoint, fetched_at, request_hpid, page_no, xml in rows:
        root = parse(xml)
        if root is None:
            out.append((endpoint, fetched_at, request_hpid, page_no, False, None, None, None, None))
        else:
            out.append((endpoint, fetched_at, request_hpid, page_no, True, first_text(root, "resultCode"),
                        first_text(root, "resultMsg"), first_text(root, "totalCount"), len(list(root.iter("item")))))
    return out


def brute_items(rows, endpoint, tags):
    out = []
    for ep, fetched_at, _, page_no, xml in rows:
        root = parse(xml)
        if ep != endpoint or not accepted(root):
            continue
        for pos, item in enumerate(root.iter("item")):
            out.append((fetched_at, page_no, pos, *[child_text(item, t) for t in tags]))
    return out


def count(text):
    if text is None:
        return None
    s = text.strip()
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def flag(text):
    s = (text or "").strip()
    return s if s in ("Y", "N") else ""


def brute_beds(rows):
    out = []
    for fetched_at, page_no, pos, hpid, name, tel, hvec, hvoc, hvgc, ct, mri, angio, vent in brute_items(rows, BEDS, BED_TAGS):
        if not hpid:
            continue
        out.append((fetched_at, page_no, pos, hpid, name or "", count(hvec), count(hvoc), count(hvgc),
                    flag(ct), flag(mri), flag(angio), flag(vent), tel or ""))
    return out


def same(df, rows):
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)
    assert got == want


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_scan_responses(spark, folder):
    same(ds.scan_responses(spark, folder), brute_scan(landed(folder)))


def test_gate_responses(spark, folder):
    want = []
    for endpoint, fetched_at, request_hpid, page_no, xml in landed(folder):
        root = parse(xml)
        code = None if root is None else first_text(root, "resultCode")
        reason = "parse_error" if root is None else (None if code in ("00", "0000") else "bad_code")
        want.append((endpoint, fetched_at, request_hpid, page_no, reason is None, reason, code))
    same(ds.gate_responses(spark, folder), want)


def test_explode_items(spark, folder):
    same(ds.explode_items(spark, folder), brute_items(landed(folder), BEDS, BED_TAGS))


def test_normalize_beds(spark, folder):
    same(ds.normalize_beds(spark, folder), brute_beds(landed(folder)))


def test_dedupe_snapshot(spark, folder):
    latest = {}
    for row in brute_beds(landed(folder)):
        key = (row[0], row[1], row[3])
        if key not in latest or row[2] >= latest[key][2]:
            latest[key] = row
    same(ds.dedupe_snapshot(spark, folder), list(latest.values()))


def test_extract_notices(spark, folder):
    want = []
    for endpoint, fetched_at, request_hpid, _, xml in landed(folder):
        if endpoint != NOTICES:
            continue
        root = parse(xml)
        text = (first_text(root, "symBlkMsg") or "") if accepted(root) else ""
        want.append((request_hpid, fetched_at, text))
    same(ds.extract_notices(spark, folder), want)


def test_normalize_hospitals(spark, folder):
    tags = ["hpid", "dutyName", "dutyAddr", "dutyTel3", "dutyEryn", "wgs84Lat", "wgs84Lon", "hpbdn",
            "MKioskTy1", "MKioskTy3", "MKioskTy25", "MKioskTy10"]

    def coord(t):
        s = (t or "").strip()
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
            return None
        v = Decimal(s).quantize(Decimal("0.0000001"), rounding="ROUND_HALF_UP")
        return v if abs(v) < 1000 else None

    want = []
    for fetched_at, page_no, pos, *texts in brute_items(landed(folder), DIRECTORY, tags):
        t = dict(zip(tags, texts))
        s = {k: (v or "").strip() for k, v in t.items()}
        want.append((fetched_at, page_no, pos, s["hpid"], s["dutyName"], s["dutyAddr"], s["dutyTel3"], s["dutyEryn"],
                     coord(t["wgs84Lat"]), coord(t["wgs84Lon"]), count(t["hpbdn"]), s["MKioskTy1"], s["MKioskTy3"],
                     s["MKioskTy25"], s["MKioskTy10"], s["dutyAddr"][:2]))
    same(ds.normalize_hospitals(spark, folder), want)


def test_batch_counts(spark, folder):
    want = []
    for endpoint, fetched_at, _, page_no, xml in landed(folder):
        if endpoint != BEDS:
            continue
        root = parse(xml)
        keys = [child_text(i, "hpid") for i in root.iter("item")] if accepted(root) else []
        keys = [k for k in keys if k]
        want.append((fetched_at, page_no, accepted(root), len(keys), len(set(keys)), len(set(keys)) == 0))
    same(ds.batch_counts(spark, folder), want)


# --- hand-made documents (invented content for the test) -----------------------------------

def docs_frame(spark, docs, endpoint=BEDS):
    t0 = dt.datetime(2026, 4, 6, 3, 0, tzinfo=dt.timezone.utc)
    rows = [(endpoint, t0 + dt.timedelta(minutes=5 * i), None, 1, d) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "endpoint string, fetched_at timestamp, request_hpid string, page_no int, xml string")


def test_duplicate_hospital_in_one_response_last_item_wins_whole(spark):
    doc = ("<response><header><resultCode>00</resultCode></header><body><items>"
           "<item><hpid>A1</hpid><hvec>5</hvec></item><item><hpid>A1</hpid><dutyName>x</dutyName></item>"
           "<item><hpid></hpid><hvec>1</hvec></item><item><hvec>2</hvec></item>"
           "<item><hpid> A1 </hpid><hvec>3</hvec><hvctayn>y</hvctayn></item></items></body></response>")
    snap = feeds.dedupe_snapshot(feeds.normalize_beds(docs_frame(spark, [doc])))
    got = {r.hpid: (r.pos, r.hvec, r.hpname, r.hvctayn) for r in snap.collect()}
    assert got == {"A1": (1, None, "x", ""), " A1 ": (4, 3, "", "")}


def test_rejected_codes_and_truncated_documents(spark):
    ok = "<response><header><resultCode>{}</resultCode></header><body><items><item><hpid>A1</hpid></item></items></body></response>"
    docs = [ok.format("00"), ok.format("0000"), ok.format("0"), ok.format("22"),
            "<response><header></header><body></body></response>", ok.format("00")[:-20]]
    gated = rsp.gate_responses(docs_frame(spark, docs)).orderBy("fetched_at").collect()
    assert [(g.accepted, g.reason, g.result_code) for g in gated] == [
        (True, None, "00"), (True, None, "0000"), (False, "bad_code", "0"), (False, "bad_code", "22"),
        (False, "bad_code", None), (False, "parse_error", None),
    ]
    assert feeds.normalize_beds(docs_frame(spark, docs)).count() == 2


def test_first_notice_of_several(spark):
    doc = ("<response><header><resultCode>00</resultCode></header><body><items>"
           "<item><hpid>A1</hpid><symBlkMsg>first </symBlkMsg></item><item><symBlkMsg>second</symBlkMsg></item>"
           "</items></body></response>")
    none = "<response><header><resultCode>00</resultCode></header><body><items></items></body></response>"
    bad = "<response><header><resultCode>03</resultCode></header><body><items><item><symBlkMsg>x</symBlkMsg></item></items></body></response>"
    df = docs_frame(spark, [doc, none, bad], endpoint=NOTICES)
    assert [r.notice_msg for r in feeds.extract_notices(df).orderBy("fetched_at").collect()] == ["first ", "", ""]


def test_codes_items_and_notices_are_found_wherever_they_stand(spark):
    # Made-up responses, laid out in other ways than usual.
    item = "<item><hpid>A{0}</hpid></item>"
    made = {
        1: f"<response><resultCode>00</resultCode><body>{item.format(1)}{item.format(2)}</body></response>",
        2: f"<response><header><resultCode>00</resultCode></header><body><items>{item.format(1)}</items><items>{item.format(2)}</items></body></response>",
        3: "<response><header><resultCode>00</resultCode></header><body><symBlkMsg>closed</symBlkMsg></body></response>",
        4: "<response><header><resultCode>00</resultCode></header></response> more",
        5: "<response><header><resultCode>00</resultCode></header></response><response/>",
        6: "<response><header><resultCode>00</resultCode></header></response>\n<!-- end -->\n",
        7: f"<?xml version=\"1.0\"?><reply><outer><header><resultCode>00</resultCode></header></outer><body><data><items>{item.format(1)}</items></data></body></reply>",
        8: "<response><resultCode>99</resultCode><header><resultCode>00</resultCode></header></response>",
        9: "<reply><resultCode>00</resultCode></reply> more",
        10: f"<response><!-- </response> <item/> --><resultCode>00</resultCode><item a='1>2'/><item /><items>{item.format(2)}</items></response>",
        11: "<response><resultCode><![CDATA[00]]></resultCode><resultMsg><![CDATA[<item> & <!-- x]]></resultMsg><itemCount>3</itemCount></response>",
        12: "<response><resultCode>00</resultCode></landed-response><landed-response></response>",
        13: f"<response><resultCode>00</resultCode>{item.format(1)}<body><symBlkMsg>first</symBlkMsg><item><symBlkMsg>second</symBlkMsg></item></body></response>",
        14: "",
    }
    t0 = dt.datetime(2026, 4, 6, tzinfo=dt.timezone.utc)
    landed_rows = [("e", t0, "A1", i, x) for i, x in made.items()]
    rows = spark.createDataFrame(landed_rows, "endpoint string, fetched_at timestamp, request_hpid string, page_no int, xml string")
    same(rsp.scan_responses(rows), brute_scan(landed_rows))
    same(feeds.explode_items(rows.withColumn("endpoint", F.lit(BEDS))), brute_items([(BEDS, *r[1:]) for r in landed_rows], BEDS, BED_TAGS))
    notices = {r.fetched_at: r.notice_msg for r in feeds.extract_notices(rows.filter("page_no = 13").withColumn("endpoint", F.lit(NOTICES))).collect()}
    assert list(notices.values()) == ["first"]


def test_an_item_inside_an_item_is_reported_not_lost(spark):
    made = "<response><resultCode>00</resultCode><item><hpid>A1</hpid><item><hpid>A2</hpid></item></item></response>"  # made up
    assert [r.reason for r in rsp.gate_responses(docs_frame(spark, [made])).collect()] == ["parse_error"]
