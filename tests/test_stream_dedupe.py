"""Streams over several micro-batches lose no late event and let no copy through."""

from __future__ import annotations

import json

from helpers import ev, events_df
from tidemark.functions.time import utc
from tidemark.spec import EVENT_SCHEMA
from tidemark.streaming import aggregates, dedupe

HOUR = 3_600_000


def file_stream(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_copies_go_and_late_events_stay(spark, scratch):
    batches = [[ev(1, "c", 1, 7, "A", 50 * HOUR), ev(2, "d", None, 7, None, 51 * HOUR)],
               [ev(3, "c", 1, 7, "A", 50 * HOUR), ev(5, "u", 2, 8, "C", 90 * HOUR), ev(4, "u", 2, 8, "C", 90 * HOUR)],
               [ev(6, "u", 3, 9, "D", HOUR), ev(7, "d", None, 7, None, 51 * HOUR)]]  # four days late, and a copy
    for i, rows in enumerate(batches):
        events_df(spark, rows).coalesce(1).write.parquet(f"{scratch}/in/f{i}")
        # A query per file: the next one goes on from the checkpoint.
        aggregates.run(dedupe.start(file_stream(spark, f"{scratch}/in", EVENT_SCHEMA), f"{scratch}/out", f"{scratch}/ck"))
    assert sorted(r.seq for r in dedupe.kept_events(spark, f"{scratch}/out").collect()) == [1, 2, 4, 6]
