"""The captured change feed and the source table read at capture start."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import epoch_ms


def scan_feed(feed: DataFrame) -> DataFrame:
    """Feed records as stored: offset, partition, arrival time and raw text, nothing parsed."""
    return feed.select("feed_offset", "feed_partition", "arrived_at", "value")


def snapshot_changes(snapshot: DataFrame, capture_start: datetime) -> DataFrame:
    """Every existing source row as a snapshot read (op ``r``) at capture start.

    This is what a capture connector emits before it follows the log: one
    change per row, with no before image.  Reading the source table in
    parallel (parquet splits, or a JDBC read partitioned on the key) keeps
    this a narrow, shuffle-free scan.
    """
    return snapshot.select(
        F.lit("r").alias("op"),
        F.lit(epoch_ms(capture_start)).cast("bigint").alias("ts_ms"),
        "id", "owner_id", "asset_info",
        F.lit(False).alias("before_present"))


def snapshot_envelopes(snapshot: DataFrame, capture_start: datetime) -> DataFrame:
    """The same rows as change envelopes (JSON text), as a connector would publish them."""
    after = F.struct(F.col("id").alias("id"), F.col("owner_id").alias("owner_id"),
                     F.col("asset_info").alias("asset_info"))
    env = F.struct(F.lit(None).cast("string").alias("before"), after.alias("after"),
                   F.lit("r").alias("op"), F.lit(epoch_ms(capture_start)).alias("ts_ms"))
    return snapshot.select("id", F.to_json(env, {"ignoreNullFields": "false"}).alias("value"))


SNAPSHOT_CHANGES_SQL = """
SELECT 'r' AS op, CAST(1748736000000 AS BIGINT) AS ts_ms, id, owner_id, asset_info, false AS before_present
FROM asset_snapshot
"""


def read_source_table_jdbc(spark, url: str, table: str, key: str = "id", partitions: int = 8,
                           properties: dict[str, str] | None = None, quote: str = '"'):
    """The source table read over JDBC in ``partitions`` parallel key ranges.

    The key's bounds come from one small aggregate query; Spark then issues
    one range query per partition, so no single connection reads the table.
    ``quote`` is the database's identifier quote (a backtick for MySQL).
    """
    props = properties or {}
    k = f"{quote}{key}{quote}"
    bounds = spark.read.jdbc(url, f"(SELECT MIN({k}) AS lo, MAX({k}) AS hi FROM {table}) b",
                             properties=props).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1,
                           numPartitions=partitions, properties=props)
