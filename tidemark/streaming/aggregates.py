"""Running counts over the topic and the feed read as streams.

No time limit bounds them, so an event counts in its own hour however late it
arrives.  What they keep is one row per hour, and for the topic, whose records
may land again, the ranges of positions that were counted: both grow with
the time span, not with the data volume.  Each micro-batch writes the complete
counts as a new version of the result table (:mod:`tidemark.sources.versioned`),
so readers always see a finished set of counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import audit, envelope
from tidemark.sources import versioned
from tidemark.streaming.scd2 import fresh_records


def hourly_change_counts(topic_stream: DataFrame, out_root: str, checkpoint: str, available_now: bool = True,
                         offset: str = "topic_offset"):
    """Start counting events per hour of event time and op, each topic record once; returns the query."""
    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with fresh_records(batch, batch_id + 1, f"{out_root}_offsets", f"{out_root}_rejects", offset, timed=False) as events:
            counts = audit.change_counts_by_hour(events)
            last = versioned.latest_version(spark, out_root, before=batch_id)
            if last is not None:
                counts = counts.unionByName(versioned.read_version(spark, out_root, last, counts.schema)) \
                    .groupBy("hour", "op").agg(F.sum("events").alias("events"))
            versioned.write_version(counts, out_root, batch_id)

    w = topic_stream.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def hourly_feed_lag(feed_stream: DataFrame, out_root: str, checkpoint: str, available_now: bool = True):
    """Start tracking capture lag per hour of arrival over the valid feed events."""
    events = envelope.change_events(feed_stream, extra=["arrived_at"])
    w = (audit.lag_by_hour(events).writeStream.outputMode("complete")
         .foreachBatch(lambda df, batch_id: versioned.write_version(df, out_root, batch_id))
         .option("checkpointLocation", checkpoint))
    return (w.trigger(availableNow=True) if available_now else w).start()


def run(q) -> None:
    """Wait for a catch-up query to finish and raise its error, if any."""
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
