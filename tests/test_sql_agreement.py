"""Every query against an independent SQL statement of its result, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from compare import diff
from tidemark import jobs
from tidemark.operators import audit, codec, envelope, history, reconcile, source_table, temporal
from tidemark.sources import feed as feed_source

PAIRS = {
    "cdc_feed_scan": envelope.FEED_SCAN_SQL,
    "cdc_table_filter": envelope.TABLE_FILTER_SQL,
    "cdc_envelope_parse": envelope.ENVELOPE_SUMMARY_SQL,
    "cdc_row_image": envelope.ROW_IMAGES_SQL,
    "cdc_change_event": envelope.FEED_CHANGE_EVENTS_SQL,
    "cdc_malformed_split": envelope.FEED_REJECTS_SQL,
    "cdc_table_snapshot": feed_source.SNAPSHOT_CHANGES_SQL,
    "change_encode": codec.ENCODED_EVENTS_SQL,
    "change_decode": codec.DECODED_EVENTS_SQL,
    "change_event_time": codec.EVENT_TIMES_SQL,
    "change_op_route": codec.OP_ROUTES_SQL,
    "change_topic_write": codec.TOPIC_WRITE_SQL,
    "change_topic_read": codec.TOPIC_READ_SQL,
    "ownership_transfers": envelope.OWNERSHIP_TRANSFERS_SQL,
    "assets_open_under_many_owners": audit.OPEN_UNDER_MANY_OWNERS_SQL,
    "owners_closed_out": audit.OWNERS_CLOSED_OUT_SQL,
    "history_reconcile_snapshot": reconcile.RECONCILE_SNAPSHOT_SQL,
    "snapshot_untracked_assets": reconcile.UNTRACKED_ASSETS_SQL,
    "asset_lifetimes": audit.ASSET_LIFETIMES_SQL,
    "top_changed_owners": audit.TOP_OWNERS_SQL,
    "late_events": audit.LATE_EVENTS_SQL,
    "redelivered_records": codec.REDELIVERED_VALUES_SQL,
    "feed_rejects_by_reason": audit.REJECTS_BY_DAY_SQL,
    "feed_lag_by_hour": audit.LAG_BY_HOUR_SQL,
    "feed_schema_drift": envelope.SCHEMA_DRIFT_SQL,
    "scd2_history": history.HISTORY_SQL,
    "scd2_close_current": history.CLOSE_CURRENT_SQL,
    "scd2_open_version": history.OPEN_VERSIONS_SQL,
    "scd2_apply_upsert": history.APPLY_UPSERTS_SQL,
    "scd2_apply_delete": history.APPLY_DELETES_SQL,
    "scd2_key_upsert": history.KEY_UPSERT_SQL,
    "scd2_insert_only_create": history.HISTORY_INSERT_ONLY_CREATE_SQL,
    "scd2_history_by_asset": history.HISTORY_BY_ASSET_SQL,
    "scd2_history_event_time": history.HISTORY_BY_EVENT_TIME_SQL,
    "scd2_history_with_snapshot": history.HISTORY_WITH_SNAPSHOT_SQL,
    "scd2_history_deduped": history.HISTORY_DEDUPED_SQL,
    "scd2_history_shipped_names": history.HISTORY_SHIPPED_NAMES_SQL,
    "owner_history_rebuild": history.HOT_OWNER_HISTORY_SQL,
    "snapshot_seed_history": history.SNAPSHOT_SEED_SQL,
    "point_in_time": temporal.POINT_IN_TIME_SQL,
    "current_versions": temporal.CURRENT_VERSIONS_SQL,
    "history_as_of": temporal.AS_OF_SQL,
    "owner_timeline": temporal.OWNER_TIMELINE_SQL,
    "history_changes_between": temporal.HOLDINGS_CHANGES_SQL,
    "daily_active_versions": temporal.DAILY_ACTIVE_SQL,
    "history_integrity_audit": audit.INTEGRITY_PROBLEMS_SQL,
    "owner_version_stats": audit.OWNER_VERSION_STATS_SQL,
    "version_duration_stats": audit.VERSION_DURATION_STATS_SQL,
    "redundant_versions": audit.REDUNDANT_VERSIONS_SQL,
    "change_counts_by_day": audit.CHANGE_COUNTS_BY_DAY_SQL,
    "owner_partition_spread": audit.PARTITION_SPREAD_SQL,
    "point_in_time_batch": temporal.PROBE_ANSWERS_SQL,
    "topic_dedupe": codec.COPIES_DROPPED_SQL,
    "stream_dedupe": codec.COPIES_DROPPED_SQL,
    "history_table_write": history.WRITTEN_HISTORY_SQL,
    "history_incremental_apply": history.INCREMENTAL_APPLY_SQL,
    "history_in_seq_ranges": history.INCREMENTAL_APPLY_SQL,
    "history_jdbc_sink": history.INCREMENTAL_APPLY_SQL,
    "feed_to_topic": codec.TOPIC_RECORDS_SQL,
    "topic_to_history": history.WRITTEN_HISTORY_SQL,
    "feed_to_history": history.FEED_HISTORY_SQL,
    "feed_point_in_time": history.FEED_POINT_IN_TIME_SQL,
    "stream_normalize": codec.TOPIC_RECORDS_SQL,
    "stream_scd2": history.INCREMENTAL_APPLY_SQL,
    "stream_replay": history.INCREMENTAL_APPLY_SQL,
    "stream_change_counts_hourly": codec.HOURLY_COUNTS_SQL,
    "stream_feed_lag_by_hour": audit.LAG_BY_HOUR_SQL,
    "change_decode_rejects": codec.DECODE_REJECTS_SQL,
    "feed_table_mix": envelope.TABLE_MIX_SQL,
    "history_compaction": audit.COMPACT_RUNS_SQL,
    "feed_history_with_transfers": history.FEED_HISTORY_WITH_TRANSFERS_SQL,
    "history_by_asset_apply": history.APPLY_BY_ASSET_SQL,
    "history_insert_only_apply": history.APPLY_INSERT_ONLY_SQL,
    "history_rebuild_diff": reconcile.HISTORY_DIFF_SQL,
    "history_resync_snapshot": reconcile.RESYNC_SQL,
    "source_table_replica": source_table.CURRENT_ROWS_SQL,
    "feed_missed_changes": source_table.MISSED_CHANGES_SQL,
    "source_table_restore_plan": source_table.RESTORE_PLAN_SQL,
    "stream_history_to_warehouse": history.INCREMENTAL_APPLY_SQL,
    "stream_feed_to_history": history.FEED_APPLY_SQL,
    "stream_late_events": audit.LATE_EVENTS_SQL,
    "stream_history_event_time": history.LOG_AND_TOPIC_BY_EVENT_TIME_SQL,
}

# The odd tables (nulls, repeated rows and keys) for every query that only reads.
FAST = [n for n in PAIRS if not n.startswith(("stream_", "feed_to", "history_in_seq", "history_jdbc",
                                                "topic_to", "history_table", "change_topic_write",
                                                "feed_point", "history_incremental"))]


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_sf001(spark, data_dir, name):
    tables = f"{data_dir}/sf0.01"
    assert diff(getattr(jobs, name)(spark, tables), tables, PAIRS[name]) is None


@pytest.mark.parametrize("name", sorted(FAST))
def test_odd(spark, data_dir, name):
    tables = f"{data_dir}/odd"
    assert diff(getattr(jobs, name)(spark, tables), tables, PAIRS[name]) is None


def test_approximate_queries_within_their_bounds(spark, data_dir):
    """Distinct owners within 5%, quantiles within 0.01 of rank."""
    import duckdb
    tables = f"{data_dir}/sf0.01"
    est = {r.day: r.owners_estimate for r in jobs.approx_distinct_owners_by_day(spark, tables).collect()}
    exact = dict(duckdb.sql(codec.DECODED_EVENTS_SQL.replace("change_topic", f"'{tables}/change_topic.parquet'")
                            .replace("SELECT seq, op, id, owner_id, asset_info, ts_ms FROM decoded",
                                     "SELECT CAST(make_timestamp(ts_ms*1000) AS DATE) d, count(DISTINCT owner_id) "
                                     "FROM decoded WHERE op IN ('c','u','d') GROUP BY 1")).fetchall())
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    q = jobs.approx_version_duration_quantiles(spark, tables).collect()
    h = spark.read.parquet(f"{tables}/asset_history.parquet")
    for r in q:
        durs = sorted((x.e - x.s) / 1e6 for x in h.where(f"op_type = '{r.op_type}' AND effective_end_ts > "
                                                        "effective_start_ts").selectExpr(
            "unix_micros(effective_start_ts) s", "unix_micros(effective_end_ts) e").collect())
        assert r.versions == len(durs)
        for qq, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            share = sum(1 for d in durs if d <= v) / len(durs)
            assert abs(share - qq) <= 0.01 + 1 / len(durs)
