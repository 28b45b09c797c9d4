"""Streams from feed to warehouse: batch boundaries, partitions and stops change nothing."""

from __future__ import annotations

import json
import random
import uuid

import pytest

from helpers import as_ms_rows, events_df, history_df
from tidemark.functions.time import utc
from tidemark.operators import audit, history
from tidemark.spec import FEED_SCHEMA, HISTORY_SCHEMA
from tidemark.streaming import keyed_topic
from tidemark.streaming.aggregates import run as finish


def stored_table(spark, folder):
    history_df(spark, [(1, 1, utc(1970, 1, 1), "old", None, True, "c"), (2, 9, utc(1970, 1, 2), "o", None, True, "c")]) \
        .write.parquet(folder)
    return folder


def expected_rows(spark, table, log):
    stored = spark.read.schema(HISTORY_SCHEMA).parquet(table)
    return as_ms_rows(history.apply_batch(stored, events_df(spark, log))[0])


def feed_files(spark, folder, log, per_file):
    """Envelopes of a made-up log, with a malformed record in every file."""
    for i in range(0, len(log), per_file):
        rows = [(seq, 0, None, json.dumps({"op": op, "ts_ms": ts, "before": {"id": id_, "owner_id": owner, "asset_info": "x"},
                                           "after": {"id": id_, "owner_id": owner, "asset_info": info}}))
                for seq, op, id_, owner, info, ts in log[i:i + per_file]]
        spark.createDataFrame([*rows, (10_000 + i, 0, None, "{")], FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/f{i:04d}")


def test_offsets_go_on_over_ranges(spark):
    records = spark.createDataFrame([(i % 2, i) for i in range(100)], "topic_partition int, feed_offset long")
    ends = spark.createDataFrame([(1, 10)], "topic_partition int, end long")
    for edges in (None, [20.0, 55.0, 56.0]):
        got = keyed_topic.with_offsets(records, ends, "feed_offset", edges).orderBy("feed_offset").collect()
        assert [r.topic_offset for r in got] == [i // 2 + 10 * (i % 2) for i in range(100)]
