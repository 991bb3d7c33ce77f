"""Jobs that write: the hourly mart, the directory and the dashboard refresh."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bedwatch import datasets as ds
from bedwatch.operators import stats
from bedwatch.plans import directory as directory_plan
from bedwatch.plans import rollup
from bedwatch.sources import storage
from bedwatch.sources.landed import DIRECTORY_ENDPOINT, Landed
from tests.compare import _norm, assert_same

UTC = dt.timezone.utc


def table_rows(df, cols):
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=repr)


MART_VALUES = ["stat_hour", "region", "avg_beds", "zero_count", "total_hospitals", "saturation_pct"]


def test_hourly_rollup_rerun_adds_nothing(spark, sf001):
    t = Landed(spark, sf001)
    mart = storage.new_work_dir(spark, "test_mart")
    start, end = dt.datetime(2026, 4, 6, 5, 20, tzinfo=UTC), dt.datetime(2026, 4, 6, 6, 20, tzinfo=UTC)
    first = rollup.hourly_rollup(spark, t.readings(), t.hospitals(), start, end, mart)
    n_first = first.count()
    again = rollup.hourly_rollup(spark, t.readings(), t.hospitals(), start, end, mart)
    whole = rollup.read_mart(spark, mart)
    assert n_first > 0
    assert whole.count() == n_first == again.count()
    # 05:20-06:20 UTC is 14:20-15:20 Seoul, floored to 14:00-15:00.
    hours = {r[0] for r in whole.select("stat_hour").distinct().collect()}
    assert hours == {dt.datetime(2026, 4, 6, 14, 0)}
    expected = stats.hourly_region_stats(t.readings(), t.hospitals()).filter(F.col("stat_hour") == dt.datetime(2026, 4, 6, 14))
    assert table_rows(whole, MART_VALUES) == table_rows(expected, MART_VALUES)


def test_rollup_backfill_equals_runs_applied_one_by_one(spark, sf001):
    t = Landed(spark, sf001)
    backfilled = ds.rollup_backfill(spark, sf001)
    mart = storage.new_work_dir(spark, "test_mart_sequential")
    runs = t.runs().orderBy("queued_at").select(
        F.unix_micros("data_interval_start").alias("s"), F.unix_micros("data_interval_end").alias("e")
    ).collect()
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    for r in runs:
        rollup.hourly_rollup(spark, t.readings(), t.hospitals(), epoch + dt.timedelta(microseconds=r.s),
                             epoch + dt.timedelta(microseconds=r.e), mart)
    sequential = rollup.read_mart(spark, mart)
    assert table_rows(backfilled, MART_VALUES) == table_rows(sequential, MART_VALUES)


def test_rollup_backfill_covers_only_logged_hours(spark, sf001):
    sql = """
    WITH hours AS (
      SELECT DISTINCT date_trunc('hour', (data_interval_start AT TIME ZONE 'Asia/Seoul')) + INTERVAL 1 HOUR * g.i AS h
      FROM rollup_runs, LATERAL (SELECT unnest(range(0, CAST(date_diff('hour',
          date_trunc('hour', data_interval_start AT TIME ZONE 'Asia/Seoul'),
          date_trunc('hour', data_interval_end AT TIME ZONE 'Asia/Seoul')) AS BIGINT))) AS i) g)
    SELECT stat_hour, region, avg_beds, zero_count, total_hospitals, saturation_pct
    FROM (""" + stats.HOURLY_REGION_STATS_SQL + """) s WHERE stat_hour IN (SELECT h FROM hours)
    """
    assert_same(ds.rollup_backfill(spark, sf001).select(*MART_VALUES), sf001, sql)


def test_mart_overflow_fails_rather_than_truncates(spark):
    # A made-up reading whose mean does not fit NUMERIC(5,2).
    df = spark.createDataFrame([("x", 1000)], "region string, hvec int").withColumn("stat_hour", F.lit(dt.datetime(2026, 1, 1)))
    with pytest.raises(Exception):
        rollup.mart_rows(stats.saturation_stats(df, ["stat_hour", "region"])).collect()


def directory_rows(df):
    return table_rows(df, directory_plan.ATTRIBUTES + ("hpid",))


def test_upsert_replaces_whole_rows_and_deletes_none(spark):
    cols = "hpid string, hpname string, duty_addr string, duty_tel string, duty_eryn string, wgs84_lat decimal(10,7), " \
           "wgs84_lon decimal(10,7), hpbdn int, mk_stroke string, mk_cardiac string, mk_trauma string, " \
           "mk_pediatric string, region string, updated_at timestamp_ntz"
    old = dt.datetime(2026, 1, 1)
    # Made-up directory rows for the test.
    current = spark.createDataFrame([
        ("A1", "one", "서울 1", "02", "1", None, None, 10, "", "", "", "", "서울", old),
        ("A2", "two", "서울 2", "02", "1", None, None, 20, "", "", "", "", "서울", old),
    ], cols)
    incoming = spark.createDataFrame([
        ("A2", "two b", "부산 2", "051", "1", None, None, None, "Y", "", "", "", "부산"),
        ("A3", "three", "대구 3", "053", "2", None, None, 30, "", "", "", "", "대구"),
    ], ",".join(cols.split(",")[:-1]))
    now = dt.datetime(2026, 4, 6, 5, 0)
    merged = directory_plan.upsert(current, incoming, F.lit(now).cast("timestamp_ntz"))
    got = {r.hpid: r for r in merged.collect()}
    assert set(got) == {"A1", "A2", "A3"}
    assert got["A1"].updated_at == old and got["A1"].hpbdn == 10
    assert got["A2"].hpbdn is None and got["A2"].hpname == "two b" and got["A2"].updated_at == now
    twice = directory_plan.upsert(merged, incoming, F.lit(now).cast("timestamp_ntz"))
    assert directory_rows(twice) == directory_rows(merged)


def test_directory_load_applies_responses_and_publishes_a_version(spark, sf001):
    t = Landed(spark, sf001)
    loaded = ds.directory_load(spark, sf001)
    incoming = directory_plan.incoming_rows(ds.normalize_hospitals(spark, sf001))
    ids_in = {r.hpid for r in incoming.collect()}
    ids_cur = {r.hpid for r in t.hospitals().collect()}
    got = {r.hpid: r for r in loaded.collect()}
    assert set(got) == ids_in | ids_cur
    kept = [h for h in ids_cur - ids_in]
    cur = {r.hpid: r for r in t.hospitals().collect()}
    for h in kept:
        assert got[h].updated_at == cur[h].updated_at
    assert loaded.count() == len(got)


def test_versioned_table_reads_latest_published(spark):
    path = storage.new_work_dir(spark, "test_versions")
    table = storage.VersionedTable(spark, path)
    table.publish(spark.createDataFrame([(1,)], "v int"))
    table.publish(spark.createDataFrame([(2,)], "v int"))
    assert [r.v for r in table.read().collect()] == [2]


def test_directory_changes(spark, sf001):
    changes = {r.hpid: (r.change_type, list(r.changed_columns)) for r in ds.directory_changes(spark, sf001).collect()}
    kinds = {c[0] for c in changes.values()}
    assert kinds <= {"added", "absent", "changed", "unchanged"}
    assert all((t == "changed") == bool(cols) for t, cols in changes.values())


def test_load_fails_on_a_rejected_directory_response(spark):
    # Made-up directory response with a failing result code.
    bad = "<response><header><resultCode>22</resultCode></header><body><items></items></body></response>"
    when = dt.datetime(2026, 4, 6, 5, 0, tzinfo=UTC)
    responses = spark.createDataFrame(
        [("getEgytBassInfoInqire", when, None, 1, bad)],
        "endpoint string, fetched_at timestamp, request_hpid string, page_no int, xml string",
    )
    current = spark.createDataFrame([], "hpid string")
    with pytest.raises(directory_plan.DirectoryLoadError):
        directory_plan.upsert_response(current, responses, when, 1, F.current_timestamp())


def test_dashboard_refresh_writes_every_dataset(spark, sf0001):
    out = {r.dataset: r.rows for r in ds.dashboard_refresh(spark, sf0001).collect()}
    assert {"hourly_region_stats", "hour_of_day_profile", "region_saturation", "hospital_map", "peak_rankings"} <= set(out)
    assert out["hourly_region_stats"] == ds.hourly_region_stats(spark, sf0001).count()


def test_filter_hour_range_example(spark):
    from bedwatch.operators.readings import filter_hour_range

    rows = [(1, dt.datetime(2026, 4, 6, 18, 0)), (2, dt.datetime(2026, 4, 6, 19, 0)), (3, dt.datetime(2026, 4, 6, 17, 59, 59))]
    df = spark.createDataFrame(rows, "id long, created_at timestamp_ntz")
    # 18:20 to 19:20 Seoul is 09:20 to 10:20 UTC.
    got = filter_hour_range(df, dt.datetime(2026, 4, 6, 9, 20, tzinfo=UTC), dt.datetime(2026, 4, 6, 10, 20, tzinfo=UTC))
    assert [r.id for r in got.collect()] == [1]


def test_write_hourly_stores_every_hour(spark, sf001):
    mart = ds.write_hourly(spark, sf001)
    assert table_rows(mart, MART_VALUES) == table_rows(ds.hourly_region_stats(spark, sf001), MART_VALUES)


def test_scan_table_keeps_declared_types(spark, sf0001):
    df = ds.scan_table(spark, sf0001)
    types = dict(df.dtypes)
    assert types["id"] == "bigint" and types["created_at"] == "timestamp_ntz" and types["hvec"] == "int"


def _directory_doc(items, code="00"):
    body = "".join(
        "<item>" + "".join(f"<{k}>{v}</{k}>" for k, v in item.items()) + "</item>" for item in items
    )
    return f"<response><header><resultCode>{code}</resultCode></header><body><items>{body}</items></body></response>"


def test_directory_load_equals_upserts_applied_in_time_order(spark):
    # Made-up directory responses: a later one changes A1, a rejected one would delete data if applied,
    # and the empty key and a repeated key within one response are handled like any other key.
    t0 = dt.datetime(2026, 4, 1, 20, 0, tzinfo=UTC)
    docs = [
        (t0, _directory_doc([{"hpid": "A1", "dutyName": "one", "dutyAddr": " 서울특별시 중구 1\n", "hpbdn": "10"},
                             {"hpid": "A2", "dutyName": "two", "wgs84Lat": "37.5", "wgs84Lon": "1d"}])),
        (t0 + dt.timedelta(days=1), _directory_doc([{"hpid": "A1", "dutyName": "one b"}, {"hpid": "", "dutyName": "blank"},
                                                    {"hpid": "A3", "dutyName": "x"}, {"hpid": "A3", "dutyName": "three"}])),
        (t0 + dt.timedelta(days=2), _directory_doc([{"hpid": "A2", "dutyName": "gone"}], code="22")),
    ]
    responses = spark.createDataFrame(
        [("getEgytBassInfoInqire", when, None, 1, xml) for when, xml in docs],
        "endpoint string, fetched_at timestamp, request_hpid string, page_no int, xml string",
    )
    current = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in [
        ("hpid", "string"), ("hpname", "string"), ("duty_addr", "string"), ("duty_tel", "string"), ("duty_eryn", "string"),
        ("wgs84_lat", "decimal(10,7)"), ("wgs84_lon", "decimal(10,7)"), ("hpbdn", "int"), ("mk_stroke", "string"),
        ("mk_cardiac", "string"), ("mk_trauma", "string"), ("mk_pediatric", "string"), ("region", "string"),
        ("updated_at", "timestamp_ntz")]))
    now = F.lit(dt.datetime(2026, 4, 6)).cast("timestamp_ntz")
    loaded = directory_plan.directory_load(current, responses, now)
    sequential = current
    for when, _ in docs[:2]:
        sequential = directory_plan.upsert_response(sequential, responses, when, 1, now)
    with pytest.raises(directory_plan.DirectoryLoadError):
        directory_plan.upsert_response(sequential, responses, docs[2][0], 1, now)
    assert directory_rows(loaded) == directory_rows(sequential)
    got = {r.hpid: r for r in loaded.collect()}
    assert set(got) == {"A1", "A2", "A3", ""}
    assert got["A1"].hpname == "one b" and got["A1"].hpbdn is None and got["A1"].duty_addr == ""
    assert got["A2"].hpname == "two" and got["A2"].wgs84_lon is None and str(got["A2"].wgs84_lat) == "37.5000000"
    assert got["A3"].hpname == "three"


def test_directory_changes_against_python(spark, sf001):
    t = Landed(spark, sf001)
    incoming = directory_plan.incoming_rows(directory_plan.latest_incoming(t.responses()))
    inc = {r.hpid: r for r in incoming.collect()}
    cur = {r.hpid: r for r in t.hospitals().collect()}
    want = {}
    for h in set(inc) | set(cur):
        if h not in cur:
            want[h] = ("added", [])
        elif h not in inc:
            want[h] = ("absent", [])
        else:
            diff = [c for c in directory_plan.ATTRIBUTES if inc[h][c] != cur[h][c]]
            want[h] = ("changed", diff) if diff else ("unchanged", [])
    got = {r.hpid: (r.change_type, list(r.changed_columns)) for r in ds.directory_changes(spark, sf001).collect()}
    assert got == want


def test_latest_directory_response_without_items_leaves_hospitals_absent(spark, sf001):
    t = Landed(spark, sf001)
    head = "<response><header><resultCode>{}</resultCode></header><body><items>{}</items></body></response>"
    item = "<item><hpid>{}</hpid><dutyName>x</dutyName></item>"
    made = [(1, 1, head.format("00", item.format("A1"))), (2, 1, head.format("00", "")), (3, 1, head.format("99", "")), (1, 2, head.format("00", item.format("A2")))]
    rows = [(DIRECTORY_ENDPOINT, dt.datetime(2026, 4, day, tzinfo=UTC), None, page, xml) for day, page, xml in made]
    responses = spark.createDataFrame(rows, "endpoint string, fetched_at timestamp, request_hpid string, page_no int, xml string")
    assert [r.hpid for r in directory_plan.latest_incoming(responses).collect()] == ["A2"]
    stored = t.hospitals().limit(1).withColumn("hpid", F.lit("A1"))
    changes = {r.hpid: r.change_type for r in directory_plan.directory_changes(stored, responses).collect()}
    assert changes == {"A1": "absent", "A2": "added"}


def test_hour_range_prunes_a_date_partitioned_fact(spark):
    from bedwatch.operators.readings import filter_hour_range

    path = storage.new_work_dir(spark, "test_partitioned_fact")
    rows = [(i, dt.datetime(2026, 4, d, 18, 30)) for i, d in enumerate((5, 6, 7))]
    df = spark.createDataFrame(rows, "id long, created_at timestamp_ntz").withColumn("created_date", F.to_date("created_at"))
    df.write.partitionBy("created_date").parquet(path)
    fact = spark.read.parquet(path)
    got = filter_hour_range(fact, dt.datetime(2026, 4, 6, 9, 20, tzinfo=UTC), dt.datetime(2026, 4, 6, 10, 20, tzinfo=UTC))
    assert [r.id for r in got.collect()] == [1]
    assert "PartitionFilters: [isnotnull(created_date" in got._jdf.queryExecution().executedPlan().toString()


def test_shuffle_partitions_sizing():
    from bedwatch.session import shuffle_partitions_for

    assert shuffle_partitions_for(10) == 8
    assert shuffle_partitions_for(100 * 2**40) == 100 * 2**40 // (128 * 2**20)


def test_an_hour_without_readings_loses_its_old_rows(spark, sf001):
    t, mart = Landed(spark, sf001), storage.new_work_dir(spark, "test_mart_emptied")
    start = dt.datetime(2026, 4, 6, 0, 0, tzinfo=UTC)
    args = (t.hospitals(), start, start + dt.timedelta(hours=1), mart)
    assert rollup.hourly_rollup(spark, t.readings(), *args).count() > 0
    assert rollup.hourly_rollup(spark, t.readings().limit(0), *args).count() == 0
    assert rollup.read_mart(spark, mart).count() == 0
