"""Reading the capture's tables with fixed schemas, as batches or streams.

Every table is read with an explicit schema: nothing is inferred, so a batch
backfill and a stream over the same folder see the same columns and types.
Stream reads list files in modification-time order; the feed and the topic
are written in offset order, so records arrive in offset order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.spec import FEED_SCHEMA, HISTORY_SCHEMA, TOPIC_SCHEMA

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("owner_id", T.IntegerType()),
    T.StructField("asset_info", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
])

LOG_SCHEMA = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("record_key", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

PROBE_SCHEMA = T.StructType([
    T.StructField("probe_id", T.LongType()),
    T.StructField("owner_id", T.IntegerType()),
    T.StructField("as_of", T.TimestampType()),
])

SCHEMAS = {
    "asset_feed": FEED_SCHEMA,
    "change_topic": TOPIC_SCHEMA,
    "asset_snapshot": SNAPSHOT_SCHEMA,
    "asset_history": HISTORY_SCHEMA,
    "asof_probes": PROBE_SCHEMA,
    "history_log": LOG_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table (``<name>.parquet``) in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = False) -> DataFrame:
    """One table of a tables folder, with its fixed schema when it is one of ours.

    ``spread`` is for tables whose rows cost much CPU each (JSON text): see
    :func:`spread_scan`.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(tables_dir, name))
    return spread_scan(df) if spread else df


def spread_scan(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a frame with fewer partitions than the cluster has cores over all of them.

    A small table stored as one file and one row group is one scan task, so
    per-row work such as JSON parsing would run on one core.  A large table
    already has at least as many splits as cores and is returned unchanged:
    no shuffle is added where the scan is parallel by itself.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as a stream (file source, fixed schema).

    ``tables_dir`` may hold ``<name>.parquet`` as a file or as a folder of
    parts; either way only that table's files are picked up.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it names (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())
