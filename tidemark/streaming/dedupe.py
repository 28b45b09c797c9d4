"""Dropping redelivered change events on a stream.

A redelivered event has a new offset but the same content.  However late an
event comes, it is dropped exactly when an earlier one has its content: each
micro-batch is held against the events of all batches before it, so no time
limit decides and no event that isn't a copy is lost.

The events kept so far are the only state, and they lie where copies would look
for them.  Copies have the same time, so kept events are filed by the day of their
time, and a micro-batch reads the days that its own events fall on: the last few
as a rule, and an old one where a late event or an old copy comes.  Within a day
a hash of the content finds the candidates, which are then compared in full.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import versioned
from tidemark.spec import EVENT_COLUMNS, EVENT_SCHEMA

CONTENT = ["op", "id", "owner_id", "asset_info", "ts_ms"]
# Days are numbered round and round, so that odd times can't make endlessly many folders.
DAYS = 1024
_DAY_MS = 86_400_000
_FILED = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMA) + ", content bigint, day int"


def _filed(events: DataFrame) -> DataFrame:
    day: Column = F.pmod(F.floor(F.col("ts_ms") / _DAY_MS), F.lit(DAYS)).cast("int")
    return events.withColumn("content", F.xxhash64(*CONTENT)).withColumn("day", F.coalesce(day, F.lit(0)))


def filed_events(spark: SparkSession, root: str, before: int | None = None, days: list[int] | None = None) -> DataFrame:
    """The events kept so far, or by the micro-batches below ``before``, of all days or only of ``days``."""
    batches = [n for n in versioned.complete_versions(spark, root) if before is None or n < before]
    parts = [spark.read.schema(_FILED).option("basePath", folder).parquet(folder)
             for folder in (versioned.version_folder(spark, root, n) for n in batches)]
    found = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], _FILED)
    return found if days is None else found.where(F.col("day").isin(days))


def kept_events(spark: SparkSession, root: str) -> DataFrame:
    """The events of the stream without copies."""
    return filed_events(spark, root).select(*EVENT_COLUMNS)


def first_of_each(events: DataFrame, earlier: DataFrame) -> DataFrame:
    """Of events with equal content the one with the lowest seq, unless ``earlier`` has that content already."""
    firsts = events.groupBy(*CONTENT, "content", "day").agg(F.min("seq").alias("seq"))
    same = reduce(lambda a, b: a & b, [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in CONTENT],
                  F.col("new.content") == F.col("old.content"))
    return firsts.alias("new").join(earlier.alias("old"), same, "left_anti").select(*EVENT_COLUMNS, "content", "day")


def start(events: DataFrame, root: str, checkpoint: str):
    """Start writing the events of a stream without copies to ``root``; returns the query."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        filed = _filed(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            days = [r["day"] for r in filed.select("day").distinct().collect()]  # at most DAYS
            earlier = filed_events(batch.sparkSession, root, before=batch_id, days=days)
            versioned.write_version(first_of_each(filed, earlier).hint("rebalance", "day"), root, batch_id,
                                    partition_by="day")
        finally:
            filed.unpersist()

    return (events.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
