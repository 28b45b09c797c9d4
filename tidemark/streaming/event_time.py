"""Keeping a history in event-time order while late changes keep coming.

In this order a late change slots in between versions that were written long
ago: it ends the version before it and is ended by the change after it.  Nothing
else of its owner's history moves.  Each micro-batch therefore looks up, per
owner, the retained change just before its first new one and those that follow,
and writes only versions that are new or end at a new change.

For owners whose new changes all come after what they had, which is the rule,
that is their last change alone, kept in a small table.  Only for owners with
a late change the retained log is read.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import codec, history
from tidemark.operators.chain import bucket_column, next_in_order, order_splits
from tidemark.functions.time import ms_to_ts
from tidemark.sources import history_store, versioned
from tidemark.streaming.normalize import attempt_folder
from tidemark.streaming.scd2 import COMPACT_EVERY, fresh_records
from tidemark.spec import DEFAULT_SPEC, HISTORY_COLUMNS, MAX_PAYLOAD_CHARS

# An event with its place among events of one time: all of the first load before those of the stream.
EVENTS = ("seq struct<phase: int, seq: bigint, part: int>, op string, id int, owner_id int, asset_info string, "
          "ts_ms bigint")


def _place() -> Column:
    return F.struct("ts_ms", "seq")


def _stored(spark: SparkSession, root: str, versions: list[int]) -> DataFrame:
    folders = [versioned.version_folder(spark, root, v) for v in versions]
    return spark.read.schema(EVENTS).parquet(*folders) if folders else spark.createDataFrame([], EVENTS)


def affected_events(new: DataFrame, last: DataFrame, log: DataFrame) -> DataFrame:
    """Earlier events that ``new`` ones end or are ended by: per owner, from the one before its first new event on.

    ``last`` holds the last event of each owner, ``log`` all of them.
    """
    firsts = new.groupBy("owner_id").agg(F.min(_place()).alias("_first"))
    before = last.join(firsts, "owner_id")
    is_late = F.col("_first") < _place()
    late = before.where(is_late).select("owner_id", "_first")
    theirs = log.join(late, "owner_id")
    start = theirs.groupBy("owner_id").agg(F.max(F.when(_place() < F.col("_first"), _place())).alias("_start"))
    from_there = theirs.join(start, "owner_id").where(F.col("_start").isNull() | (_place() >= F.col("_start")))
    return before.where(~is_late).select(log.columns).unionByName(from_there.select(log.columns))


def changed_versions(new: DataFrame, earlier: DataFrame, rows_per_task: int = 2_000_000) -> DataFrame:
    """Versions that open at a new event or end at one, with ``seq``, the place of the opening event."""
    events = earlier.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    edges, bucket = order_splits(events.select("ts_ms"), "ts_ms", rows_per_task), None
    if edges:
        events, bucket = bucket_column(events, "ts_ms", edges, "_range"), "_range"
    following = F.struct(ms_to_ts(F.col("ts_ms")).alias("time"), F.col("_new").alias("new"))
    chained = next_in_order(events, ["owner_id"], ["ts_ms", "seq"], following, "_next", bucket=bucket)
    return history.latest_per_key(
        chained.where(F.col("op").isin(*DEFAULT_SPEC.open_ops) & (F.col("_new") | F.col("_next.new"))).select(
            F.col("id").alias("source_id"), "owner_id", ms_to_ts(F.col("ts_ms")).alias("effective_start_ts"),
            "asset_info", F.col("_next.time").alias("effective_end_ts"), F.col("_next").isNull().alias("is_current"),
            F.col("op").alias("op_type"), "seq"))


def apply_events(events: DataFrame, root: str, version: int, rows_per_task: int = 2_000_000,
                 max_chars: int = MAX_PAYLOAD_CHARS) -> None:
    """Work events, early or late, into the history at ``root`` and write it as ``version``."""
    spark = events.sparkSession
    new = history.kept_events(events).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        base = versioned.latest_version(spark, f"{root}_last", before=version)
        last = _stored(spark, f"{root}_last", [] if base is None else [base])
        log = _stored(spark, f"{root}_log", [v for v in versioned.complete_versions(spark, f"{root}_log") if v < version])
        rows = changed_versions(new, affected_events(new, last, log), rows_per_task)
        versioned.write_version(new, f"{root}_log", version)
        rest = [c for c in new.columns if c != "owner_id"]
        versioned.write_version(
            last.unionByName(new).groupBy("owner_id").agg(F.max_by(F.struct(*rest), _place()).alias("_last"))
            .select("_last.*", "owner_id").select(new.columns), f"{root}_last", version)
        # A row stays where it is written; a later one with its key takes its place for readers.
        state = F.when(history.payload_fits(max_chars), history_store.CLOSED).otherwise(history_store.REJECTED)
        history_store.write_segment(rows.select(*HISTORY_COLUMNS, F.col("seq").alias("opened"),
                                                F.lit(version).cast("long").alias("changed"), state.alias("state")),
                                    root, version)
    finally:
        new.unpersist()


def load_log(log: DataFrame, root: str, rejects_root: str, rows_per_task: int = 2_000_000) -> None:
    """Start the history with a retained log (log_offset, log_partition, value), unless that was done before."""
    if versioned.latest_version(log.sparkSession, root) is not None:
        return
    split = codec.split_records(log, "log_offset", timed=True, extra=["log_partition"]).distinct().persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        split.where("kind = 'reject'").select("log_partition", F.col("seq").alias("log_offset"), "value", "reason") \
            .write.mode("errorifexists").parquet(attempt_folder(f"{rejects_root}/log", history_store.LOADED))
        place = history_store.opening_order(0, F.col("seq"), F.col("log_partition"))
        apply_events(split.where("kind = 'event'").select(place.alias("seq"), "op", "id", "owner_id", "asset_info", "ts_ms"),
                     root, history_store.LOADED, rows_per_task)
    finally:
        split.unpersist()


def start(topic_stream: DataFrame, root: str, checkpoint: str, rejects_root: str, offset: str = "topic_offset",
          rows_per_task: int = 2_000_000, compact_every: int = COMPACT_EVERY):
    """Start working everything available into the history; returns the ``StreamingQuery``."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        with fresh_records(batch, version, f"{root}_offsets", rejects_root, offset) as events:
            place = history_store.opening_order(1, F.col("seq"))
            apply_events(events.select(place.alias("seq"), "op", "id", "owner_id", "asset_info", "ts_ms"), root, version,
                         rows_per_task)
        if version % compact_every == 0:
            history_store.compact(batch.sparkSession, root)

    return (topic_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
