"""Each dataset equals its DuckDB reference SQL on the landed test tables."""

from __future__ import annotations

import pytest

from bedwatch import datasets as ds
from bedwatch.operators import dashboard, directory, outages, readings, sequences, stats
from bedwatch.plans import rollup
from bedwatch.sources import messages
from bedwatch.streaming import partials, stateful
from tests.compare import assert_same

CASES = {
    "hourly_region_stats": (ds.hourly_region_stats, stats.HOURLY_REGION_STATS_SQL),
    "hourly_phone_region_stats": (ds.hourly_phone_region_stats, stats.HOURLY_PHONE_REGION_STATS_SQL),
    "daily_region_stats": (ds.daily_region_stats, stats.DAILY_REGION_STATS_SQL),
    "equipment_availability": (ds.equipment_availability, stats.EQUIPMENT_AVAILABILITY_SQL),
    "region_hour_heatmap": (ds.region_hour_heatmap, stats.REGION_HOUR_HEATMAP_SQL),
    "region_saturation": (ds.region_saturation, stats.REGION_SATURATION_SQL),
    "seoul_district_saturation": (ds.seoul_district_saturation, stats.SEOUL_DISTRICT_SATURATION_SQL),
    "poll_completeness": (ds.poll_completeness, stats.POLL_COMPLETENESS_SQL),
    "hospital_daily_summary": (ds.hospital_daily_summary, stats.HOSPITAL_DAILY_SUMMARY_SQL),
    "join_hospitals": (ds.join_hospitals, readings.JOIN_HOSPITALS_SQL),
    "filter_hour_range": (ds.filter_hour_range, readings.FILTER_HOUR_RANGE_SQL),
    "scan_table": (ds.scan_table, readings.SCAN_TABLE_SQL),
    "classify_status": (ds.classify_status, readings.CLASSIFY_STATUS_SQL),
    "latest_status_per_hospital": (ds.latest_status_per_hospital, readings.LATEST_STATUS_SQL),
    "replayed_batches": (ds.replayed_batches, readings.REPLAYED_BATCHES_SQL),
    "dedupe_readings": (ds.dedupe_readings, readings.DEDUPE_READINGS_SQL),
    "feed_gaps": (ds.feed_gaps, sequences.FEED_GAPS_SQL),
    "hvec_drops": (ds.hvec_drops, sequences.HVEC_DROPS_SQL),
    "notice_changes": (ds.notice_changes, sequences.NOTICE_CHANGES_SQL),
    "saturation_episodes": (ds.saturation_episodes, sequences.SATURATION_EPISODES_SQL),
    "filter_er_hospitals": (ds.filter_er_hospitals, directory.FILTER_ER_HOSPITALS_SQL),
    "district_er_counts": (ds.district_er_counts, directory.DISTRICT_ER_COUNTS_SQL),
    "region_mismatch": (ds.region_mismatch, directory.REGION_MISMATCH_SQL),
    "hospitals_without_readings": (ds.hospitals_without_readings, directory.HOSPITALS_WITHOUT_READINGS_SQL),
    "directory_quality_report": (ds.directory_quality_report, directory.DIRECTORY_QUALITY_REPORT_SQL),
    "orphan_readings": (ds.orphan_readings, directory.ORPHAN_READINGS_SQL),
    "conform_table": (ds.conform_table, directory.CONFORM_TABLE_SQL),
    "hour_of_day_profile": (ds.hour_of_day_profile, dashboard.HOUR_OF_DAY_PROFILE_SQL),
    "most_overloaded": (ds.most_overloaded, dashboard.MOST_OVERLOADED_SQL),
    "most_overloaded_latest": (ds.most_overloaded_latest, dashboard.MOST_OVERLOADED_LATEST_SQL),
    "hospital_map": (ds.hospital_map, dashboard.HOSPITAL_MAP_SQL),
    "capped_result": (ds.capped_result, dashboard.CAPPED_RESULT_SQL),
    "nearest_open_er": (ds.nearest_open_er, dashboard.NEAREST_OPEN_ER_SQL),
    "current_region_capacity": (ds.current_region_capacity, dashboard.CURRENT_REGION_CAPACITY_SQL),
    "peak_rankings": (ds.peak_rankings, dashboard.PEAK_RANKINGS_SQL),
    "regional_capacity_trend": (ds.regional_capacity_trend, dashboard.REGIONAL_CAPACITY_TREND_SQL),
    "stale_hospitals": (ds.stale_hospitals, dashboard.STALE_HOSPITALS_SQL),
    "capability_outages": (ds.capability_outages, outages.CAPABILITY_OUTAGES_SQL),
    "rollup_audit": (ds.rollup_audit, rollup.ROLLUP_AUDIT_SQL),
    "decode_json": (ds.decode_json, messages.DECODE_JSON_SQL),
    "region_from_phone": (ds.region_from_phone, messages.REGION_FROM_PHONE_SQL),
    "replay_topic_batch": (ds.replay_topic_batch, messages.REPLAY_TOPIC_BATCH_SQL),
    "stamp_ingest_time": (ds.stamp_ingest_time, messages.STAMP_INGEST_TIME_SQL),
    "message_rejects": (ds.message_rejects, messages.MESSAGE_REJECTS_SQL),
    "stream_hourly_region_stats": (ds.stream_hourly_region_stats, stateful.STREAM_HOURLY_REGION_STATS_SQL),
    "stream_latest_status": (ds.stream_latest_status, stateful.STREAM_LATEST_STATUS_SQL),
    "stream_ingest_lag": (ds.stream_ingest_lag, stateful.STREAM_INGEST_LAG_SQL),
    "stream_dedupe_retries": (ds.stream_dedupe_retries, stateful.STREAM_DEDUPE_RETRIES_SQL),
    "stream_silence_alarms": (ds.stream_silence_alarms, partials.STREAM_SILENCE_ALARMS_SQL),
    "stream_mart_upkeep": (ds.stream_mart_upkeep, partials.STREAM_MART_UPKEEP_SQL),
    "stream_saturation_alerts": (ds.stream_saturation_alerts, stateful.STREAM_SATURATION_ALERTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, odd), odd, sql)
