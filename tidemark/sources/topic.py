"""The change topic as an append-only folder of records.

Without a message broker at hand the topic is a parquet folder written by
Structured Streaming's file sink: the sink's commit log makes each
micro-batch appear once and atomically, and the query's checkpoint lets a
restarted writer resume where it stopped.  Records are ``(key, value, seq)``
with the owner as key.  With a broker, the same streaming query writes with
``format("kafka")`` and the key column becomes the record key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("seq", T.LongType()),
])


def append_stream(records: DataFrame, folder: str, checkpoint: str, query_name: str | None = None,
                  available_now: bool = True):
    """Start appending a streaming frame of records to a folder (file sink, checkpointed)."""
    w = (records.writeStream.format("parquet")
         .option("path", folder)
         .option("checkpointLocation", checkpoint)
         .outputMode("append"))
    if query_name:
        w = w.queryName(query_name)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def append_batch(records: DataFrame, folder: str) -> None:
    """Append a batch of records; the job commits all its files or none."""
    records.write.mode("append").parquet(folder)


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """All committed records of a topic folder (``key, value, seq``), each record once.

    Delivery is at least once, so a retried batch may have stored a record
    twice (in a second attempt folder); copies are identical rows and a
    key-only aggregate keeps one.
    """
    return (spark.read.schema(TOPIC_RECORD_SCHEMA).option("recursiveFileLookup", "true")
            .parquet(folder).distinct())


def stream_topic(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic folder read as a stream from its earliest record."""
    r = spark.readStream.schema(TOPIC_RECORD_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


# --- the same topic on a Kafka broker -------------------------------------------------
# These need the spark-sql-kafka connector on the classpath.

def stream_kafka(spark: SparkSession, servers: str, topic: str, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A Kafka topic read as a stream from its earliest offset, in the landed topic's schema."""
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("subscribe", topic).option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return r.load().selectExpr("offset AS topic_offset", "partition AS topic_partition",
                               "timestamp AS published_at", "CAST(value AS STRING) AS value")


def write_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Send ``(key, value)`` records to a Kafka topic, keyed by owner (at least once)."""
    (records.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
     .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())
