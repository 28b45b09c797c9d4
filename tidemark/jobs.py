"""Ready-to-run jobs over a folder of capture tables.

Each job takes a SparkSession and the folder holding ``asset_feed``,
``change_topic``, ``asset_snapshot``, ``asset_history`` and ``asof_probes``
(one parquet table each) and returns a DataFrame.  Jobs that write (topic,
history table, rejects, stream checkpoints) do so in a fresh folder below
``spark.checkpoint.dir`` and return what they wrote, read back.

The parameters a job answers for (owners, instants, the capture start) are
module constants below; the operators they call take them as arguments.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import ms_to_ts, utc
from tidemark.operators import audit, codec, envelope, history, reconcile, source_table, temporal
from tidemark.operators.chain import order_splits
from tidemark.session import new_work_dir, use_utc
from tidemark.sources import feed as feed_src
from tidemark.plans import apply, capture
from tidemark.sources import history_store, history_table, jdbc, versioned
from tidemark.sources.tables import read_table, stream_table, table_path
from tidemark.streaming import aggregates, event_time, keyed_topic, late, normalize, warehouse
from tidemark.streaming import dedupe as dedupe_stream
from tidemark.streaming import scd2 as scd2_stream
from tidemark.spec import DEFAULT_SPEC, EVENT_COLUMNS, EVENT_SCHEMA, TOPIC_SCHEMA, HistorySpec

HOT_OWNER = 100
CAPTURE_START = utc(2025, 6, 1)
LOOKUP_TIME = utc(2025, 5, 1)
FEED_LOOKUP_TIME = utc(2025, 6, 15, 12)
RESTORE_TIME = utc(2025, 6, 15, 12)
# Times of the years 1 to 9999, which every database can store.
FIRST_AND_LAST_MS = (-62_135_596_800_000, 253_402_300_799_999)
TIMELINE = (utc(2025, 4, 1), utc(2025, 4, 8))
CHANGE_SPAN = (utc(2025, 4, 1), utc(2025, 5, 1))
HISTORY_DAYS = (date(2025, 3, 1), date(2025, 6, 1))

# Rows of one key's change log handled by one window task at most; keys with
# more are split into contiguous seq ranges (see tidemark.operators.chain).
# A session can set its own with the Spark setting spark.tidemark.rowsPerTask.
ROWS_PER_TASK = 2_000_000
ROWS_PER_TASK_CONF = "spark.tidemark.rowsPerTask"


def _rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_CONF, None) or ROWS_PER_TASK)


# Tables holding JSON text: parsing dominates their cost, so small scans are spread.
_JSON_TABLES = ("asset_feed", "change_topic", "history_log")


def _tables(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name, spread=name in _JSON_TABLES)


def _events(spark, tables_dir, dedupe=True) -> DataFrame:
    return codec.decode_records(_tables(spark, tables_dir, "change_topic"), dedupe=dedupe)


def _topic_edges(spark, tables_dir):
    topic = read_table(spark, tables_dir, "change_topic")
    return order_splits(topic.select("topic_offset"), "topic_offset", _rows_per_task(spark))


def _history_edges(hist: DataFrame):
    starts = hist.select((-F.unix_micros("effective_start_ts")).alias("s"))
    edges = order_splits(starts, "s", _rows_per_task(hist.sparkSession))
    return None if edges is None else sorted(-e for e in edges)


def _topic_history(spark, tables_dir, spec=DEFAULT_SPEC) -> DataFrame:
    events = _events(spark, tables_dir, dedupe=False)
    edges = _topic_edges(spark, tables_dir) if spec.order == "arrival" else None
    return history.build_history(events, spec, edges=edges, drop_copies=True)


# --- change envelopes -----------------------------------------------------------------

def cdc_feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records exactly as stored: offset, partition, arrival time and raw text."""
    return feed_src.scan_feed(_tables(spark, tables_dir, "asset_feed"))


def cdc_table_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records whose envelope names the captured database and table (exact match)."""
    return envelope.table_filter(_tables(spark, tables_dir, "asset_feed"))


def cdc_envelope_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed record: whether it is one JSON object, and its top-level op, capture time, source and images."""
    return envelope.envelope_summary(_tables(spark, tables_dir, "asset_feed"))


def cdc_row_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The row image of each envelope (before for deletes, after otherwise) with its typed fields."""
    return envelope.row_images(_tables(spark, tables_dir, "asset_feed"))


def cdc_change_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid envelopes of the captured table as flat change events (seq = feed offset)."""
    return envelope.change_events(_tables(spark, tables_dir, "asset_feed"))


def cdc_malformed_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejects written to their own table (raw text and reason), read back."""
    folder = f"{new_work_dir(spark, 'cdc_malformed_split')}/feed_rejects"
    envelope.feed_rejects(_tables(spark, tables_dir, "asset_feed")).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def cdc_table_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source-table row as a snapshot read (op r) at capture start."""
    return feed_src.snapshot_changes(_tables(spark, tables_dir, "asset_snapshot"), CAPTURE_START)


def change_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid change event as the JSON text the change topic carries."""
    return codec.encode_events(envelope.change_events(_tables(spark, tables_dir, "asset_feed")))


def change_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events; records that do not decode are written apart with offset, raw value and reason.

    One pass parses the topic and writes events and rejects side by side
    (split by kind); the events are read back, each offset once.
    """
    folder = f"{new_work_dir(spark, 'change_decode')}/decoded"
    codec.split_records(_tables(spark, tables_dir, "change_topic")).write.mode("errorifexists") \
        .partitionBy("kind").parquet(folder)
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{folder}/kind=event").distinct()


def change_decode_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records that fail strict decoding, with offset, raw text and reason."""
    return codec.decode_rejects(_tables(spark, tables_dir, "change_topic"))


def change_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decoded event's epoch milliseconds as a UTC timestamp (the version boundary)."""
    return _events(spark, tables_dir).select("seq", "ts_ms", ms_to_ts(F.col("ts_ms")).alias("event_time"))


def change_op_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded c/u events routed to upsert and d events to delete; other ops dropped."""
    e = _events(spark, tables_dir).where(F.col("op").isin("c", "u", "d"))
    return e.select("seq", "op", F.when(F.col("op") == "d", F.lit("delete"))
                    .otherwise(F.lit("upsert")).alias("route"))


def ownership_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid updates whose before and after images name different owners."""
    return envelope.ownership_transfers(_tables(spark, tables_dir, "asset_feed"))


def feed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-image layouts (key sets) seen in the feed, with counts and first and last arrival."""
    return envelope.schema_drift(_tables(spark, tables_dir, "asset_feed"))


def feed_table_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records per named source database, table and op, with how many are valid events."""
    return envelope.table_mix(_tables(spark, tables_dir, "asset_feed"))


def feed_rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed records per UTC day of arrival and reason."""
    rejects = envelope.feed_rejects(_tables(spark, tables_dir, "asset_feed"), extra=["arrived_at"])
    return audit.rejects_by_day(rejects)


def feed_lag_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture lag of valid events per UTC hour of arrival: count, mean, max, over one minute."""
    events = envelope.change_events(_tables(spark, tables_dir, "asset_feed"), extra=["arrived_at"])
    return audit.lag_by_hour(events)


# --- topic summaries ------------------------------------------------------------------

def change_topic_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed topic read as a stream from its earliest record, each offset once."""
    work = new_work_dir(spark, "change_topic_read")
    q = (_topic_stream(spark, tables_dir).writeStream.format("parquet")
         .option("path", f"{work}/records").option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(TOPIC_SCHEMA).parquet(f"{work}/records").dropDuplicates(["topic_offset"])


def topic_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events with redeliveries (equal content at new offsets) dropped, first delivery kept."""
    return codec.dedupe_copies(_events(spark, tables_dir))


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic texts stored at more than one offset, with copy count and offset range."""
    return codec.redelivered_values(_tables(spark, tables_dir, "change_topic"))


def change_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events per UTC day of event time and op."""
    return audit.change_counts_by_day(_events(spark, tables_dir))


def approx_distinct_owners_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct owners with a c/u/d event per UTC day (HyperLogLog)."""
    return audit.approx_owners_by_day(_events(spark, tables_dir))


def top_changed_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten owners with most c/u/d events, ties to the smaller owner id."""
    return audit.top_owners(_events(spark, tables_dir), 10)


def asset_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset: creates, updates, deletes, owners, first and last event time, last op."""
    return audit.asset_lifetimes(_events(spark, tables_dir))


def owner_partition_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owners whose decoded records lie in two or more topic partitions."""
    return audit.partition_spread(codec.decode_records(
        _tables(spark, tables_dir, "change_topic"), extra=["topic_partition"]))


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events dated before an earlier-arrived event of the same owner, with how late they are."""
    return audit.late_events(_events(spark, tables_dir), _topic_edges(spark, tables_dir))


# --- history from the change log ------------------------------------------------------

def scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole per-owner validity-interval history built from the change topic in arrival order."""
    return _topic_history(spark, tables_dir)


def scd2_history_by_asset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history chained per asset instead of per owner."""
    return _topic_history(spark, tables_dir, DEFAULT_SPEC.with_(key="id"))


def scd2_history_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-owner history ordered by event time (arrival order breaks ties)."""
    events = _events(spark, tables_dir, dedupe=False)
    kept = history.kept_events(events)
    # The raw table's row count (from file footers) bounds the events; the
    # times are only read when the log is large enough to be cut.
    raw_rows = read_table(spark, tables_dir, "change_topic").count()
    edges = order_splits(kept.select("ts_ms"), "ts_ms", _rows_per_task(spark), count=raw_rows)
    return history.build_history(events, DEFAULT_SPEC.with_(order="event_time"), edges=edges,
                                 drop_copies=True)


def scd2_history_with_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history with snapshot reads treated as upserts (op_type r)."""
    return _topic_history(spark, tables_dir, DEFAULT_SPEC.with_(open_ops=("c", "u", "r")))


def scd2_insert_only_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history variant in which a create ends nothing; updates and deletes end versions."""
    return _topic_history(spark, tables_dir, DEFAULT_SPEC.with_(close_ops=("u", "d")))


def scd2_history_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history after dropping redelivered events, so old events cannot reopen versions."""
    events = codec.dedupe_copies(_events(spark, tables_dir))
    return history.build_history(events, edges=_topic_edges(spark, tables_dir))


def scd2_history_shipped_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history under the shipped column names user_id and account."""
    return _topic_history(spark, tables_dir, DEFAULT_SPEC.with_(owner_name="user_id", payload_name="account"))


def feed_history_with_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-owner history from the feed where moving an asset away also ends the old owner's version."""
    events = envelope.change_events_with_before_owner(_tables(spark, tables_dir, "asset_feed"))
    feed = read_table(spark, tables_dir, "asset_feed")
    edges = order_splits(feed.select("feed_offset"), "feed_offset", _rows_per_task(spark))
    return history.build_history(history.with_transfer_closures(events), history.TRANSFER_SPEC, edges=edges)


def owner_history_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of the hot owner alone; the owner filter moves below the window."""
    events = _events(spark, tables_dir, dedupe=False).where(F.col("owner_id") == F.lit(HOT_OWNER))
    return history.build_history(events, edges=_topic_edges(spark, tables_dir), drop_copies=True)


def scd2_open_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One new open version per create or update event."""
    return history.open_versions(_events(spark, tables_dir))


def scd2_close_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history with each touched owner's open rows ended at its first change in the batch."""
    return history.close_current(_tables(spark, tables_dir, "asset_history"), _events(spark, tables_dir))


def scd2_apply_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history with only the batch's deletes applied (end open rows, add nothing)."""
    return history.apply_deletes(_tables(spark, tables_dir, "asset_history"), _events(spark, tables_dir))


def scd2_apply_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history with only the batch's creates and updates applied."""
    return history.apply_upserts(_tables(spark, tables_dir, "asset_history"), _events(spark, tables_dir),
                                 _topic_edges(spark, tables_dir))


def scd2_key_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history with new open versions inserted, replacing rows of equal primary key."""
    new_rows = history.open_versions(_events(spark, tables_dir))
    return history.key_upsert(_tables(spark, tables_dir, "asset_history"), new_rows)


def history_incremental_apply_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incremental rule's table, not written anywhere."""
    table, _ = history.apply_batch(_tables(spark, tables_dir, "asset_history"),
                                   _events(spark, tables_dir), edges=_topic_edges(spark, tables_dir))
    return table


def snapshot_seed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History seeded from the source table at capture start (one open version per owner)."""
    return history.seed_from_snapshot(_tables(spark, tables_dir, "asset_snapshot"), CAPTURE_START)


# --- questions about stored history ---------------------------------------------------

def point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the hot owner held at the lookup instant (start inclusive, end exclusive)."""
    return temporal.point_in_time(_tables(spark, tables_dir, "asset_history"), HOT_OWNER, LOOKUP_TIME)


def current_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows flagged current."""
    return temporal.current_versions(_tables(spark, tables_dir, "asset_history"))


def history_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every history row valid at the lookup instant."""
    return temporal.as_of(_tables(spark, tables_dir, "asset_history"), LOOKUP_TIME)


def owner_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hot owner's non-empty versions overlapping the timeline week."""
    return temporal.overlapping(_tables(spark, tables_dir, "asset_history"), HOT_OWNER, *TIMELINE)


def history_changes_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owners whose holdings (asset, payload) differ between the two instants."""
    return temporal.holdings_changes(_tables(spark, tables_dir, "asset_history"), *CHANGE_SPAN)


def daily_active_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid versions and owners at each UTC midnight of the stored history's span."""
    return temporal.daily_active(_tables(spark, tables_dir, "asset_history"), *HISTORY_DAYS)


def point_in_time_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each probe with every version of its owner valid at its time (null row if none)."""
    return temporal.answer_probes(_tables(spark, tables_dir, "asof_probes"),
                                  _tables(spark, tables_dir, "asset_history"))


def history_integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows that break a rule: inverted, empty, flag mismatch, too long, many open, overlap."""
    hist = _tables(spark, tables_dir, "asset_history")
    edges = order_splits(hist.select(F.unix_micros("effective_start_ts").alias("s")), "s", _rows_per_task(spark))
    return audit.integrity_problems(hist, edges)


def owner_version_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner: versions, assets, open versions, first and last start, last end."""
    return audit.owner_version_stats(_tables(spark, tables_dir, "asset_history"))


def owners_closed_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owners with no row flagged current, with version count and last end."""
    return audit.owners_closed_out(_tables(spark, tables_dir, "asset_history"))


def assets_open_under_many_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assets flagged current under two or more owners."""
    return audit.assets_open_under_many_owners(_tables(spark, tables_dir, "asset_history"))


def version_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per opening op: closed, inverted and empty versions, min/avg/max validity in seconds."""
    return audit.version_duration_stats(_tables(spark, tables_dir, "asset_history"))


def approx_version_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per opening op: approximate p50/p90/p99 validity of closed versions."""
    return audit.approx_duration_quantiles(_tables(spark, tables_dir, "asset_history"))


def redundant_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that repeat the owner's previous row (same asset, same payload)."""
    hist = _tables(spark, tables_dir, "asset_history")
    return audit.redundant_versions(hist, _history_edges(hist))


def history_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History with each owner's runs of repeated, touching versions merged into one."""
    hist = _tables(spark, tables_dir, "asset_history")
    return audit.compact_runs(hist, _history_edges(hist))


def history_reconcile_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every asset classified by comparing open history rows with the source snapshot."""
    return reconcile.reconcile_snapshot(_tables(spark, tables_dir, "asset_history"),
                                        _tables(spark, tables_dir, "asset_snapshot"))


def history_rebuild_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions at which the stored history differs from the one rebuilt from its retained log."""
    folder = f"{new_work_dir(spark, 'history_rebuild_diff')}/events"
    log = _tables(spark, tables_dir, "history_log")
    # An offset counts within its partition only; both together put all records in order.
    place = F.shiftleft("log_offset", 16) + F.col("log_partition")
    codec.decode_records(log.withColumn("place", place), "place").where(
        F.col("ts_ms").between(*FIRST_AND_LAST_MS)).write.mode("errorifexists").parquet(folder)
    events = spark.read.schema(EVENT_SCHEMA).parquet(folder)
    rebuilt = history.build_history(events, edges=order_splits(events.select("seq"), "seq", _rows_per_task(spark)))
    return reconcile.history_diff(_tables(spark, tables_dir, "asset_history"), rebuilt.where(history.payload_fits()))


def history_resync_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history, kept per asset, in line with the source table again, written to a new folder and read back."""
    work = new_work_dir(spark, "history_resync_snapshot")
    table, too_long = reconcile.resync_with_snapshot(_tables(spark, tables_dir, "asset_history"),
                                                     _tables(spark, tables_dir, "asset_snapshot"), CAPTURE_START)
    too_long.write.mode("errorifexists").parquet(f"{work}/rejects")
    table.write.mode("errorifexists").parquet(f"{work}/history")
    return spark.read.schema(table.schema).parquet(f"{work}/history")


def source_table_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source table's current rows: the copy read at capture start, brought up to date from the feed."""
    return source_table.current_rows(_tables(spark, tables_dir, "asset_snapshot"),
                                     source_table.row_changes(_tables(spark, tables_dir, "asset_feed")))


def feed_missed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes that don't follow from the same asset's previous change, because the feed missed one in between."""
    folder = f"{new_work_dir(spark, 'feed_missed_changes')}/changes"
    changes = source_table.row_changes(_tables(spark, tables_dir, "asset_feed"))
    changes.write.mode("errorifexists").parquet(folder)
    stored = spark.read.schema(changes.schema).parquet(folder)
    return source_table.missed_changes(stored, order_splits(stored.select("ts_ms"), "ts_ms", _rows_per_task(spark)))


def source_table_restore_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows to insert, update or delete so that the source table is as it was at the restore instant."""
    return source_table.restore_plan(source_table.row_changes(_tables(spark, tables_dir, "asset_feed")), RESTORE_TIME)


def snapshot_untracked_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows with no history row at all."""
    return reconcile.untracked_assets(_tables(spark, tables_dir, "asset_snapshot"),
                                      _tables(spark, tables_dir, "asset_history"))


# --- jobs that write: topic folder, history table, warehouse, streams -------------------

def _feed_stream(spark, tables_dir):
    use_utc(spark)
    return stream_table(spark, tables_dir, "asset_feed")


def _topic_stream(spark, tables_dir):
    use_utc(spark)
    return stream_table(spark, tables_dir, "change_topic")


def change_topic_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded events appended to a topic folder by a checkpointed stream, read back."""
    work = new_work_dir(spark, "change_topic_write")
    out = capture.feed_to_topic(_feed_stream(spark, tables_dir), work)
    return normalize.read_topic_records(spark, out.topic_dir).select("seq", "key", "value")


def feed_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed normalized into keyed topic records (rejects to their own folder), read back."""
    work = new_work_dir(spark, "feed_to_topic")
    out = capture.feed_to_topic(_feed_stream(spark, tables_dir), work)
    return normalize.read_topic_records(spark, out.topic_dir)


def stream_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalizing stream run to completion; its topic sink read back (rejects on a second sink)."""
    work = new_work_dir(spark, "stream_normalize")
    topic_dir, rejects_dir = f"{work}/topic", f"{work}/rejects"
    normalize.run(_feed_stream(spark, tables_dir), topic_dir, rejects_dir, f"{work}/checkpoint")
    return normalize.read_topic_records(spark, topic_dir)


def topic_to_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed topic decoded (rejects apart) into the history table, written bucketed by owner, read back."""
    work = new_work_dir(spark, "topic_to_history")
    name, _, _ = capture.topic_to_history(_tables(spark, tables_dir, "change_topic"), work,
                                          rows_per_task=_rows_per_task(spark))
    return capture.read_table(spark, name)


def history_table_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history written as the owner-bucketed table with its limits enforced, read back."""
    work = new_work_dir(spark, "history_table_write")
    name, _ = history_table.write_history_table(_topic_history(spark, tables_dir), f"{work}/history")
    return capture.read_table(spark, name)


def feed_to_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole chain: feed -> topic records -> history table (with all rejects), read back."""
    work = new_work_dir(spark, "feed_to_history")
    out = capture.feed_to_history(_feed_stream(spark, tables_dir), work, rows_per_task=_rows_per_task(spark))
    return capture.read_table(spark, out.table)


def feed_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the hot owner held at the feed lookup instant, from that owner's history built from the feed."""
    events = envelope.change_events(_tables(spark, tables_dir, "asset_feed")).where(F.col("owner_id") == F.lit(HOT_OWNER))
    feed = read_table(spark, tables_dir, "asset_feed")
    edges = order_splits(feed.select("feed_offset"), "feed_offset", _rows_per_task(spark))
    held = history.build_history(events.select(*EVENT_COLUMNS), edges=edges, drop_copies=True)
    return temporal.point_in_time(held.where(history.payload_fits()), HOT_OWNER, FEED_LOOKUP_TIME)


def _applied_topic(spark: SparkSession, tables_dir: str, name: str, spec: HistorySpec) -> DataFrame:
    work = new_work_dir(spark, name)
    return apply.apply_and_write(_tables(spark, tables_dir, "asset_history"), _events(spark, tables_dir),
                                 f"{work}/history", f"{work}/rejects", edges=_topic_edges(spark, tables_dir),
                                 events_dir=f"{work}/events", spec=spec)


def history_incremental_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table plus the whole topic as one batch, written to a new folder."""
    return _applied_topic(spark, tables_dir, "history_incremental_apply", DEFAULT_SPEC)


def history_by_asset_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table, kept per asset, plus the whole topic as one batch: changes close versions of their own asset only."""
    return _applied_topic(spark, tables_dir, "history_by_asset_apply", DEFAULT_SPEC.with_(key="id"))


def history_insert_only_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table plus the whole topic as one batch under the rule that creates close nothing."""
    return _applied_topic(spark, tables_dir, "history_insert_only_apply", DEFAULT_SPEC.with_(close_ops=("u", "d")))


def history_in_seq_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history caught up with the topic in ten consecutive seq ranges, one after another."""
    work = new_work_dir(spark, "history_in_seq_ranges")
    return apply.apply_in_ranges(_tables(spark, tables_dir, "asset_history"),
                                 _tables(spark, tables_dir, "change_topic"), work, ranges=10,
                                 rows_per_task=_rows_per_task(spark))


def history_jdbc_sink(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """The stored history in a warehouse table, brought up to date by the rows that the topic changes, read back.

    Without ``url`` the target is an in-memory Derby database inside this
    process, which only a single-process (local) session can share with its
    tasks; on a cluster pass the warehouse's JDBC URL.
    """
    stored, url = _tables(spark, tables_dir, "asset_history"), url or _database_in_memory()
    changed, _ = history.batch_changes(stored, _events(spark, tables_dir), edges=_topic_edges(spark, tables_dir))
    jdbc.deliver(stored, url, "ASSET_HISTORY", delivery=0)
    jdbc.deliver(changed, url, "ASSET_HISTORY", delivery=1)
    return jdbc.read_table(spark, url, "ASSET_HISTORY")


def _database_in_memory() -> str:
    """A new database inside this process, which only the tasks of a single-process session can reach."""
    return f"jdbc:derby:memory:tidemark_{uuid.uuid4().hex[:8]};create=true"


def stream_history_to_warehouse(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """A warehouse table loaded with the stored history once, then kept up to date from the topic stream, read back.

    ``url`` is as for :func:`history_jdbc_sink`.
    """
    work, url = new_work_dir(spark, "stream_history_to_warehouse"), url or _database_in_memory()
    warehouse.run(_topic_stream(spark, tables_dir), f"{work}/history", f"{work}/checkpoint", f"{work}/rejects", url,
                  "ASSET_HISTORY", table_path(tables_dir, "asset_history"), rows_per_task=_rows_per_task(spark))
    return jdbc.read_table(spark, url, "ASSET_HISTORY")


def stream_feed_to_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture and history upkeep as two streams that run at once, joined by a topic keyed by owner.

    The history stream takes up what is published while it runs; once the feed
    is published to its end, it catches up with the rest.
    """
    work, rows = new_work_dir(spark, "stream_feed_to_history"), _rows_per_task(spark)
    publishing = keyed_topic.start(_feed_stream(spark, tables_dir), f"{work}/topic", f"{work}/feed_rejects",
                                   f"{work}/checkpoints/topic", rows_per_task=rows)
    folders = f"{work}/history", f"{work}/checkpoints/history", f"{work}/rejects"
    options = {"start_table": table_path(tables_dir, "asset_history"), "partition": "topic_partition", "rows_per_task": rows}
    scd2_stream.run(keyed_topic.read_stream(spark, f"{work}/topic"), *folders, **options)
    aggregates.run(publishing)
    scd2_stream.run(keyed_topic.read_stream(spark, f"{work}/topic"), *folders, **options)
    return scd2_stream.current_table(spark, f"{work}/history")


def stream_history_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of the retained log and the topic in event-time order, kept up while the topic streams in."""
    work, rows = new_work_dir(spark, "stream_history_event_time"), _rows_per_task(spark)
    event_time.load_log(_tables(spark, tables_dir, "history_log"), f"{work}/history", f"{work}/rejects", rows)
    aggregates.run(event_time.start(_topic_stream(spark, tables_dir), f"{work}/history", f"{work}/checkpoint",
                                    f"{work}/rejects", rows_per_task=rows))
    return history_store.read(spark, f"{work}/history")


def stream_late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late events flagged on the topic read as a stream, with one remembered time per owner."""
    work = new_work_dir(spark, "stream_late_events")
    aggregates.run(late.start(_topic_stream(spark, tables_dir), f"{work}/late", f"{work}/checkpoint",
                              rows_per_task=_rows_per_task(spark)))
    return late.flagged(spark, f"{work}/late")


def stream_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History kept up to date from the topic stream, starting from the stored table."""
    work = new_work_dir(spark, "stream_scd2")
    start = table_path(tables_dir, "asset_history")
    scd2_stream.run(_topic_stream(spark, tables_dir), f"{work}/history", f"{work}/checkpoint",
                    f"{work}/rejects", start_table=start, rows_per_task=_rows_per_task(spark))
    return scd2_stream.current_table(spark, f"{work}/history")


def stream_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history stream stopped as soon as its first micro-batch is written, then resumed from its checkpoint."""
    work = new_work_dir(spark, "stream_replay")
    start = table_path(tables_dir, "asset_history")
    folders = f"{work}/history", f"{work}/checkpoint", f"{work}/rejects"
    options = {"start_table": start, "rows_per_task": _rows_per_task(spark)}
    scd2_stream.run_until_written(_topic_stream(spark, tables_dir), *folders, **options)
    scd2_stream.run(_topic_stream(spark, tables_dir), *folders, **options)
    return scd2_stream.current_table(spark, f"{work}/history")


def stream_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded topic stream without redelivered events: the first of each content, however late."""
    work = new_work_dir(spark, "stream_dedupe")
    events = codec.decode_records(_topic_stream(spark, tables_dir), dedupe=False)
    aggregates.run(dedupe_stream.start(events, f"{work}/events", f"{work}/checkpoint"))
    return dedupe_stream.kept_events(spark, f"{work}/events")


def stream_change_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per hour of event time and op, kept as streaming state over the topic."""
    work = new_work_dir(spark, "stream_change_counts_hourly")
    aggregates.run(aggregates.hourly_change_counts(_topic_stream(spark, tables_dir), f"{work}/counts",
                                                   f"{work}/checkpoint"))
    return versioned.read_latest(spark, f"{work}/counts")


def stream_feed_lag_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture lag per hour of arrival, kept as streaming state over the feed."""
    work = new_work_dir(spark, "stream_feed_lag_by_hour")
    aggregates.run(aggregates.hourly_feed_lag(_feed_stream(spark, tables_dir), f"{work}/lag",
                                              f"{work}/checkpoint"))
    return versioned.read_latest(spark, f"{work}/lag")


