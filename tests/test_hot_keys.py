"""Jobs with every key cut into seq ranges give the same results as the SQL statements.

The tables are small, so the jobs normally run one window per key; lowering
the rows-per-task threshold makes them cut each owner's log into many ranges
(the hot owner into dozens), which is what happens at scale.
"""

from __future__ import annotations

import pytest

from compare import diff
from tidemark import jobs
from tidemark.operators import audit, history

SPLIT = {
    "scd2_history": history.HISTORY_SQL,
    "scd2_history_by_asset": history.HISTORY_BY_ASSET_SQL,
    "scd2_history_event_time": history.HISTORY_BY_EVENT_TIME_SQL,
    "scd2_insert_only_create": history.HISTORY_INSERT_ONLY_CREATE_SQL,
    "scd2_history_with_snapshot": history.HISTORY_WITH_SNAPSHOT_SQL,
    "owner_history_rebuild": history.HOT_OWNER_HISTORY_SQL,
    "history_incremental_apply_rows": history.INCREMENTAL_APPLY_SQL,
    "late_events": audit.LATE_EVENTS_SQL,
    "redundant_versions": audit.REDUNDANT_VERSIONS_SQL,
    "history_integrity_audit": audit.INTEGRITY_PROBLEMS_SQL,
    "history_compaction": audit.COMPACT_RUNS_SQL,
}


@pytest.mark.parametrize("name", sorted(SPLIT))
def test_split_keys_agree(spark, data_dir, name, monkeypatch):
    monkeypatch.setattr(jobs, "ROWS_PER_TASK", 97)
    tables = f"{data_dir}/sf0.01"
    assert diff(getattr(jobs, name)(spark, tables), tables, SPLIT[name]) is None


def test_hot_owner_is_spread_over_tasks(spark, data_dir, monkeypatch):
    """With the log cut into ranges, the hot owner's window rows live in many partitions."""
    from pyspark.sql import functions as F

    monkeypatch.setattr(jobs, "ROWS_PER_TASK", 200)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        tables = f"{data_dir}/sf0.01"
        events = jobs._events(spark, tables, dedupe=False)
        versions = history.chained_versions(events, edges=jobs._topic_edges(spark, tables), drop_copies=True)
        hot = versions.where(F.col("owner_id") == 100).select(F.spark_partition_id().alias("p"))
        assert hot.distinct().count() >= 4
        plain = history.chained_versions(events, drop_copies=True).where(F.col("owner_id") == 100)
        assert plain.select(F.spark_partition_id()).distinct().count() == 1
    finally:
        spark.conf.set(key, before)
