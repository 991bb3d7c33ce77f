"""Physical plans: pruning and pushdown reach the scans, no Python runs per row,
the directory join is a broadcast after its size check."""

from __future__ import annotations

import pytest

from bedwatch import datasets as ds


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_three_columns_and_broadcasts_the_directory(spark, sf001):
    p = plan(ds.hourly_region_stats(spark, sf001))
    assert "ReadSchema: struct<hpid:string,hvec:int,created_at:timestamp_ntz>" in p
    assert "PushedFilters: [IsNotNull(hpid)]" in p
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert p.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "name",
    ["hourly_region_stats", "decode_json", "normalize_beds", "feed_gaps", "saturation_episodes", "replayed_batches",
     "nearest_open_er", "notices_as_of", "message_rejects", "hospital_map"],
)
def test_no_python_evaluation(spark, sf0001, name):
    p = plan(getattr(ds, name)(spark, sf0001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_hour_range_filter_reaches_the_scan(spark, sf001):
    p = plan(ds.filter_hour_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in p


def test_broadcast_only_after_the_size_check(spark):
    from bedwatch.operators.dimension import bounded_broadcast

    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in plan(facts.join(bounded_broadcast(small), "k"))
        assert "BroadcastHashJoin" not in plan(facts.join(bounded_broadcast(small, max_bytes=100), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_each_payload_is_parsed_once(spark, sf0001):
    decode = plan(ds.decode_json(spark, sf0001))
    assert decode.count("from_json") == 1
    rejects = plan(ds.message_rejects(spark, sf0001))
    assert rejects.count("from_json") == 1
    beds = plan(ds.normalize_beds(spark, sf0001))
    assert beds.count("from_xml") + beds.count("XmlToStructs") == 2  # the shape of the document, then its parts


@pytest.mark.parametrize("name", ["hourly_region_stats", "saturation_episodes", "replayed_batches", "feed_gaps"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    from tests.compare import rows_of_spark

    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of_spark(getattr(ds, name)(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of_spark(getattr(ds, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == many


@pytest.mark.parametrize("name", ["hospital_map", "most_overloaded_latest", "current_region_capacity", "latest_status_per_hospital"])
def test_latest_readings_take_one_scan_of_the_fact(spark, sf001, name):
    assert plan(getattr(ds, name)(spark, sf001)).count("er_realtime.parquet") == 1


@pytest.mark.parametrize("name", ["feed_gaps", "hvec_drops", "saturation_episodes"])
def test_ordered_scans_carry_values_by_hash_aggregation(spark, sf001, name):
    """Each bucket's last values come from a hash aggregation, which moves one row per bucket and task."""
    p = plan(getattr(ds, name)(spark, sf001))
    assert "SortAggregate" not in p and "ObjectHashAggregate" not in p
