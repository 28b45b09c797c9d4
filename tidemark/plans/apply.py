"""Applying change batches to a stored history table.

The stored table is read from one folder and the new state written to
another, so a job never overwrites what it reads and a failed run leaves the
old table intact.  ``apply_in_ranges`` catches up in consecutive seq ranges,
each applied to what the previous one wrote; cutting the lineage at
every step keeps plans small and lets a lost executor recompute one step,
not the whole chain.  A step writes open versions and what it changed, not the
whole table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import codec, history
from tidemark.operators.chain import order_splits
from tidemark.sources import history_store
from tidemark.spec import (DEFAULT_SPEC, EVENT_COLUMNS, EVENT_SCHEMA, HISTORY_COLUMNS, HISTORY_SCHEMA, MAX_PAYLOAD_CHARS,
                           HistorySpec)


def apply_and_write(stored: DataFrame, events: DataFrame, out_dir: str, rejects_dir: str,
                    edges: list[float] | None = None, max_chars: int | None = MAX_PAYLOAD_CHARS,
                    events_dir: str | None = None, spec: HistorySpec = DEFAULT_SPEC) -> DataFrame:
    """Apply one batch, write the new table to ``out_dir`` and the too-long versions to ``rejects_dir``.

    With ``events_dir`` the batch's events are written there first and both
    outputs read them back, so costly event sources (parsed JSON) are
    computed once and the lineage is cut before the joins.
    """
    spark = stored.sparkSession
    if events_dir is not None:
        events.select(*EVENT_COLUMNS).write.mode("errorifexists").parquet(events_dir)
        events = spark.read.schema(EVENT_SCHEMA).parquet(events_dir)
    new = history.batch_versions(events, spec, edges).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        table, too_long = history.apply_batch(stored.select(*HISTORY_COLUMNS), events, spec, max_chars=max_chars, new=new)
        table.write.mode("errorifexists").parquet(out_dir)
        too_long.write.mode("errorifexists").parquet(rejects_dir)
    finally:
        new.unpersist()
    return spark.read.schema(HISTORY_SCHEMA).parquet(out_dir)


def range_bounds(offsets: DataFrame, column: str, ranges: int) -> list[float]:
    """Inner bounds cutting ``column`` into ``ranges`` consecutive ranges of nearly equal counts."""
    probs = [i / ranges for i in range(1, ranges)]
    return sorted(set(offsets.approxQuantile(column, probs, 0.001)))


def apply_in_ranges(stored: DataFrame, records: DataFrame, work_dir: str, ranges: int = 10,
                    offset: str = "topic_offset", max_chars: int | None = MAX_PAYLOAD_CHARS,
                    rows_per_task: int = 2_000_000) -> DataFrame:
    """Apply the decoded records to ``stored`` in ``ranges`` consecutive offset ranges, one after another.

    The records are decoded once (events and undecodable records written side
    by side); each range then reads its events from that table with a seq
    filter that reaches the parquet scan.  The table is a history store in
    ``work_dir``: a range reads the open versions that the previous one left, and
    closed versions are written once.  Versions too long for the table are
    kept there too (:func:`tidemark.sources.history_store.rejected`).
    """
    spark = stored.sparkSession
    decoded, table = f"{work_dir}/decoded", f"{work_dir}/history"
    codec.split_records(records, offset, timed=True).write.mode("errorifexists").partitionBy("kind").parquet(decoded)
    events = spark.read.schema(EVENT_SCHEMA).parquet(f"{decoded}/kind=event")
    bounds = range_bounds(records.select(F.col(offset).cast("double").alias(offset)), offset, ranges)
    edges = [None, *bounds, None]
    history_store.load(stored, table)
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("seq") <= F.lit(hi))
        part = events.where(cond)
        splits = order_splits(part.select("seq"), "seq", rows_per_task)
        history_store.apply_batch(part.distinct(), table, history_store.LOADED + 1 + i, edges=splits, max_chars=max_chars)
    return history_store.read(spark, table)
