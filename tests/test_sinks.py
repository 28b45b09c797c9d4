"""Sinks and sources: JDBC delivery, the bucketed history table, stream and batch scans."""

from __future__ import annotations

import datetime as dt
import uuid

from helpers import as_ms_rows, history_df
from tidemark.sources import history_table
from tidemark.sources.tables import read_table, stream_table

T0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def rows(spark, n=5, payload="p"):
    return history_df(spark, [(i, i % 2, T0 + dt.timedelta(seconds=i), f"{payload}{i}", None, True, "c")
                              for i in range(n)])


def test_history_table_is_bucketed_by_owner_and_enforces_limits(spark, scratch):
    good = rows(spark, 4)
    bad = history_df(spark, [(9, 1, T0, "x" * 256, None, True, "c"), (10, 1, T0, "y", None, True, "cu")])
    name, rejects = history_table.write_history_table(good.unionByName(bad), f"{scratch}/h", buckets=4)
    desc = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    assert desc.get("Num Buckets") == "4" and "owner_id" in desc.get("Bucket Columns", "")
    assert as_ms_rows(spark.table(name)) == as_ms_rows(good)
    assert sorted(r.reason for r in spark.read.parquet(rejects).collect()) == ["asset_info_too_long",
                                                                                "op_type_too_long"]
    # An owner lookup reads one bucket (once the scan is planned as bucketed).
    key = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        plan = spark.table(name).where("owner_id = 1")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert "SelectedBucketsCount: 1 out of 4" in plan


def test_feed_read_as_stream_equals_batch(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    q = (stream_table(spark, tables, "asset_feed").writeStream.format("parquet")
         .option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = spark.read.parquet(f"{scratch}/out")
    batch = read_table(spark, tables, "asset_feed")
    assert streamed.schema == batch.schema
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_source_table_read_over_jdbc_in_ranges(spark):
    from tidemark.functions.time import utc
    from tidemark.sources import feed

    url = f"jdbc:derby:memory:s{uuid.uuid4().hex[:8]};create=true"
    src = spark.createDataFrame([(i, i % 3, f"a{i}") for i in range(1, 50)], "id long, owner_id int, asset_info string")
    src.write.jdbc(url, "ITEM_ASSET", mode="overwrite")
    df = feed.read_source_table_jdbc(spark, url, "ITEM_ASSET", key="id", partitions=4)
    assert df.rdd.getNumPartitions() == 4
    changes = feed.snapshot_changes(df.toDF("id", "owner_id", "asset_info"), utc(2025, 6, 1))
    assert changes.count() == 49 and changes.where("op = 'r' AND NOT before_present").count() == 49


def test_stream_reads_a_table_stored_as_a_folder(spark, data_dir, scratch):
    tables = f"{scratch}/tables"
    read_table(spark, f"{data_dir}/sf0.001", "asset_feed").repartition(3).write.parquet(f"{tables}/asset_feed.parquet")
    q = (stream_table(spark, tables, "asset_feed").writeStream.format("parquet")
         .option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == read_table(spark, tables, "asset_feed").count()
