"""Flagging late change events on the topic read as a stream.

An event is late if an event of the same owner that was delivered before it
has a later time.  What a stream must remember for that is one time per owner:
the highest so far.  Each micro-batch writes these times as a new version of a
small table, so the state grows with owners and never forgets one, however
long it was silent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.audit import late_events
from tidemark.operators.chain import order_splits
from tidemark.sources import versioned
from tidemark.streaming.scd2 import fresh_records

STATE = "owner_id int, ts_ms long"
LATE = "seq long, owner_id int, ts_ms long, prior_max long, lag_ms long"
_KEPT = ("c", "u", "d")
# Stands before every offset of a topic.
_EARLIER = -1


def flag_batch(batch: DataFrame, batch_id: int, root: str, offset: str = "topic_offset",
               rows_per_task: int = 2_000_000) -> None:
    """Write the late events of one micro-batch, then the owners' highest times including it."""
    spark, version = batch.sparkSession, batch_id + 1
    with fresh_records(batch, version, f"{root}/offsets", f"{root}/rejects", offset, timed=False) as events:
        last = versioned.latest_version(spark, f"{root}/state", before=version)
        state = (spark.createDataFrame([], STATE) if last is None
                 else versioned.read_version(spark, f"{root}/state", last, STATE))
        kept = events.where(F.col("op").isin(*_KEPT)).select("seq", "op", "owner_id", "ts_ms")
        # An owner's highest time so far takes part as one event before the batch.
        known = state.join(kept.select("owner_id").distinct(), "owner_id", "left_semi").select(
            F.lit(_EARLIER).cast("long").alias("seq"), F.lit("u").alias("op"), "owner_id", "ts_ms")
        edges = order_splits(batch.select(offset), offset, rows_per_task)
        versioned.write_version(late_events(known.unionByName(kept), edges), f"{root}/late", version)
        highest = state.unionByName(kept.select("owner_id", "ts_ms")).groupBy("owner_id").agg(F.max("ts_ms").alias("ts_ms"))
        versioned.write_version(highest, f"{root}/state", version)


def start(topic_stream: DataFrame, root: str, checkpoint: str, **kw):
    """Start flagging everything available; returns the ``StreamingQuery``."""
    return (topic_stream.writeStream.foreachBatch(lambda df, batch_id: flag_batch(df, batch_id, root, **kw))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def flagged(spark: SparkSession, root: str) -> DataFrame:
    """The late events of all complete micro-batches: seq, owner_id, ts_ms, prior_max, lag_ms."""
    last = versioned.latest_version(spark, f"{root}/state")
    folders = [versioned.version_folder(spark, f"{root}/late", v)
               for v in versioned.complete_versions(spark, f"{root}/late") if last is not None and v <= last]
    return spark.read.schema(LATE).parquet(*folders) if folders else spark.createDataFrame([], LATE)
