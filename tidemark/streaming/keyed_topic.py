"""The change feed published to a topic of several partitions, keyed by owner.

All records of an owner lie in one partition, in feed order, and offsets count
from 0 in each partition.  Offsets follow from what earlier micro-batches
published, so a micro-batch that is published again after a stop gives its
records the same positions, and readers can tell them as copies.

The topic is a folder of files.  A micro-batch writes all its records of a
partition to one file, so a reader that takes up only some of its files still
sees each owner's records in order.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import codec
from tidemark.operators.chain import bucket_column, order_splits
from tidemark.sources import versioned
from tidemark.sources.tables import spread_scan
from tidemark.streaming.normalize import attempt_folder, classified_batch

RECORDS = "topic_partition int, topic_offset long, key string, value string"
_ENDS = "topic_partition int, end long"


def with_offsets(records: DataFrame, ends: DataFrame, order: str, edges: list[float] | None = None) -> DataFrame:
    """Number the records of each ``topic_partition`` by ``order``, from the ``end`` that ``ends`` has for it.

    With ``edges`` (ranges of ``order``) a partition's records are numbered range
    by range, so that no task holds a whole partition.
    """
    parts = ["topic_partition", "_range"]
    ranged = bucket_column(records, order, edges, "_range") if edges else records.withColumn("_range", F.lit(0))
    in_range = ranged.groupBy(*parts).agg(F.count("*").alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy("topic_partition").orderBy("_range")) - F.col("_n")
    first = in_range.select(*parts, earlier.alias("_earlier")).join(ends, "topic_partition", "left").select(
        *parts, (F.col("_earlier") + F.coalesce("end", F.lit(0))).alias("_first"))
    place = F.row_number().over(Window.partitionBy(*parts).orderBy(order)) - 1
    return ranged.withColumn("_place", place).join(first, parts).withColumn(
        "topic_offset", F.col("_first") + F.col("_place")).drop("_range", "_place", "_first")


def publish_batch(batch: DataFrame, batch_id: int, topic_dir: str, rejects_dir: str, partitions: int,
                  rows_per_task: int = 2_000_000) -> None:
    """Publish the valid events of one micro-batch of the feed, and set its malformed records aside."""
    spark, ends_root = batch.sparkSession, f"{topic_dir}_ends"
    last = versioned.latest_version(spark, ends_root, before=batch_id)
    ends = spark.createDataFrame([], _ENDS) if last is None else versioned.read_version(spark, ends_root, last, _ENDS)
    kinds = classified_batch(spread_scan(batch)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        events = kinds.where(F.col("kind") == F.lit("event")).select(
            F.pmod(F.xxhash64("owner_id"), F.lit(partitions)).cast("int").alias("topic_partition"), "key",
            codec.encode_value().alias("value"), "feed_offset")
        numbered = with_offsets(events, ends, "feed_offset",
                                order_splits(batch.select("feed_offset"), "feed_offset", rows_per_task))
        counts = events.groupBy("topic_partition").agg(F.count("*").alias("end"))
        kinds.where(F.col("kind") == F.lit("reject")).select("feed_offset", "value", "reason") \
            .write.mode("errorifexists").parquet(attempt_folder(rejects_dir, batch_id))
        versioned.write_version(ends.unionByName(counts).groupBy("topic_partition").agg(F.sum("end").alias("end")),
                                ends_root, batch_id)
        (numbered.repartition(partitions, "topic_partition").sortWithinPartitions("topic_partition", "topic_offset")
         .select("topic_partition", "topic_offset", "key", "value")
         .write.mode("errorifexists").parquet(attempt_folder(topic_dir, batch_id)))
    finally:
        kinds.unpersist()


def start(feed_stream: DataFrame, topic_dir: str, rejects_dir: str, checkpoint: str, partitions: int = 6,
          available_now: bool = True, rows_per_task: int = 2_000_000):
    """Start publishing the feed; returns the ``StreamingQuery``."""
    create_topic(feed_stream.sparkSession, topic_dir)
    w = feed_stream.writeStream.foreachBatch(
        lambda df, batch_id: publish_batch(df, batch_id, topic_dir, rejects_dir, partitions, rows_per_task)
    ).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def create_topic(spark: SparkSession, topic_dir: str) -> None:
    """Make an empty topic, so that readers can start before the first record is published."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(topic_dir)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def read_stream(spark: SparkSession, topic_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic read as a stream from its earliest offsets."""
    reader = spark.readStream.schema(RECORDS).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(topic_dir)
