"""The capture chain end to end: feed -> topic -> history table.

``feed_to_topic`` normalizes the raw feed into topic records and rejects
(streaming query, run to completion for a backfill).  ``topic_to_history``
decodes a topic, builds the history and writes the history table, sending
undecodable records and versions whose payload does not fit the table to
rejects.  ``feed_to_history`` chains the two.  Every step writes below one
work folder; nothing passes through the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import codec, history
from tidemark.operators.chain import order_splits
from tidemark.sources import history_table
from tidemark.sources.topic import TOPIC_RECORD_SCHEMA
from tidemark.spec import EVENT_SCHEMA, HISTORY_COLUMNS
from tidemark.streaming import normalize


@dataclass
class CaptureOutputs:
    """Folders and table name written by a capture chain run."""
    topic_dir: str
    feed_rejects_dir: str
    table: str | None = None
    table_dir: str | None = None
    history_rejects_dir: str | None = None


def feed_to_topic(feed_stream: DataFrame, work_dir: str) -> CaptureOutputs:
    """Normalize a feed stream into ``<work>/topic`` and ``<work>/feed_rejects``; returns the folders."""
    out = CaptureOutputs(f"{work_dir}/topic", f"{work_dir}/feed_rejects")
    normalize.run(feed_stream, out.topic_dir, out.feed_rejects_dir, f"{work_dir}/checkpoints/normalize")
    return out


def topic_to_history(records: DataFrame, work_dir: str, offset: str = "topic_offset",
                     buckets: int = 16, rows_per_task: int = 2_000_000,
                     offsets: DataFrame | None = None) -> tuple[str, str, str]:
    """Decode topic records, build the history and write the history table.

    Returns ``(table name, table folder, history rejects folder)``.  One pass
    parses every record and writes decoded events and undecodable records
    (``<work>/decoded/kind=event`` and ``kind=reject``, the latter with raw
    value and reason); the history is built from the written events, which
    also cuts the lineage before the shuffle.  Rows repeated with one offset
    count once.  Versions whose payload is too long are not written but still
    ended their owner's previous version.
    """
    spark = records.sparkSession
    decoded = f"{work_dir}/decoded"
    codec.split_records(records, offset, timed=True).write.mode("errorifexists").partitionBy("kind").parquet(decoded)
    events = spark.read.schema(EVENT_SCHEMA).parquet(f"{decoded}/kind=event")
    offsets = records.select(offset) if offsets is None else offsets
    edges = order_splits(offsets, offset, rows_per_task)
    hist = history.build_history(events, edges=edges, drop_copies=True)
    folder = f"{work_dir}/history"
    name, rejects = history_table.write_history_table(hist, folder, buckets=buckets)
    return name, folder, rejects


def read_topic_rejects(spark: SparkSession, work_dir: str) -> DataFrame:
    """Undecodable topic records of a ``topic_to_history`` run: offset, raw value, reason."""
    return (spark.read.schema("seq bigint, value string, reason string").parquet(f"{work_dir}/decoded/kind=reject")
            .distinct())


def feed_to_history(feed_stream: DataFrame, work_dir: str, buckets: int = 16,
                    rows_per_task: int = 2_000_000) -> CaptureOutputs:
    """Raw envelopes -> topic records -> history table."""
    spark = feed_stream.sparkSession
    out = feed_to_topic(feed_stream, work_dir)
    # The stored records as they are: copies from a retried batch are dropped
    # after decoding, so the raw text is not shuffled to find them.
    records = (spark.read.schema(TOPIC_RECORD_SCHEMA).option("recursiveFileLookup", "true")
               .parquet(out.topic_dir))
    out.table, out.table_dir, out.history_rejects_dir = topic_to_history(records, work_dir, offset="seq",
                                                                         buckets=buckets, rows_per_task=rows_per_task)
    return out


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A history table written by the chain, in the history column order."""
    return spark.table(name).select(*HISTORY_COLUMNS)

