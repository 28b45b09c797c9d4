"""The history rule on hand-made change logs: life cycles, ties, late and repeated events."""

from __future__ import annotations

import pytest

from helpers import as_ms_rows, ev, events_df
from tidemark.operators import history
from tidemark.spec import DEFAULT_SPEC

H0 = 1672531200000          # 2023-01-01 00:00 UTC
HOUR = 3_600_000


def build(spark, rows, edges=None, **spec):
    return as_ms_rows(history.build_history(events_df(spark, rows), DEFAULT_SPEC.with_(**spec), edges=edges))


def test_full_life_cycle(spark):
    rows = [ev(1, "c", 101, 123, "some_asset_info", H0),
            ev(2, "u", 101, 123, "new_asset_info", H0 + HOUR),
            ev(3, "d", 101, 123, None, H0 + 2 * HOUR)]
    assert build(spark, rows) == [
        (101, 123, H0, "some_asset_info", H0 + HOUR, False, "c"),
        (101, 123, H0 + HOUR, "new_asset_info", H0 + 2 * HOUR, False, "u")]


CASES = {
    "two assets, one owner": ([ev(1, "c", 1, 7, "A", 10), ev(2, "c", 2, 7, "B", 20)],
                              [(1, 7, 10, "A", 20, False, "c"), (2, 7, 20, "B", None, True, "c")]),
    "delete closes the other asset": ([ev(1, "c", 1, 7, "A", 10), ev(2, "c", 2, 7, "B", 20), ev(3, "d", 1, 7, None, 30)],
                                      [(1, 7, 10, "A", 20, False, "c"), (2, 7, 20, "B", 30, False, "c")]),
    "owner changes": ([ev(1, "c", 1, 7, "A", 10), ev(2, "u", 1, 8, "A", 20)],
                      [(1, 7, 10, "A", None, True, "c"), (1, 8, 20, "A", None, True, "u")]),
    "snapshot reads ignored": ([ev(1, "r", 1, 7, "A", 10), ev(2, "u", 1, 7, "B", 20), ev(3, "r", 1, 7, "C", 30)],
                               [(1, 7, 20, "B", None, True, "u")]),
    "double delete then create": ([ev(1, "c", 1, 7, "A", 10), ev(2, "d", 1, 7, None, 20), ev(3, "d", 1, 7, None, 25),
                                   ev(4, "c", 1, 7, "B", 30)],
                                  [(1, 7, 10, "A", 20, False, "c"), (1, 7, 30, "B", None, True, "c")]),
    "same time, same id": ([ev(1, "c", 1, 7, "A", 10), ev(2, "u", 1, 7, "B", 10)],
                           [(1, 7, 10, "B", None, True, "u")]),
    "same time, different id": ([ev(1, "c", 1, 7, "A", 10), ev(2, "c", 2, 7, "B", 10)],
                                [(1, 7, 10, "A", 10, False, "c"), (2, 7, 10, "B", None, True, "c")]),
    "late event": ([ev(1, "c", 1, 7, "A", 20), ev(2, "u", 1, 7, "B", 10)],
                   [(1, 7, 10, "B", None, True, "u"), (1, 7, 20, "A", 10, False, "c")]),
    "one old event redelivered": ([ev(1, "c", 1, 7, "A", 10), ev(2, "u", 1, 7, "B", 20), ev(3, "c", 1, 7, "A", 10)],
                                  [(1, 7, 10, "A", None, True, "c"), (1, 7, 20, "B", 10, False, "u")]),
    "whole log replayed": ([ev(1, "c", 1, 7, "A", 10), ev(2, "u", 1, 7, "B", 20),
                            ev(3, "c", 1, 7, "A", 10), ev(4, "u", 1, 7, "B", 20)],
                           [(1, 7, 10, "A", 20, False, "c"), (1, 7, 20, "B", None, True, "u")]),
    "delete with no history": ([ev(1, "d", 1, 7, None, 10)], []),
    "delete without id": ([ev(1, "c", 100, 3, "x", 10), ev(2, "d", None, 3, None, 20)],
                          [(100, 3, 10, "x", 20, False, "c")]),
    "other ops never close": ([ev(1, "c", 1, 7, "A", 10), ev(2, "U", 1, 7, "B", 20), ev(3, "t", 1, 7, None, 25)],
                              [(1, 7, 10, "A", None, True, "c")]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_scenarios(spark, name):
    rows, expected = CASES[name]
    assert build(spark, rows) == sorted(expected)


@pytest.mark.parametrize("name", sorted(CASES))
def test_scenarios_with_split_keys(spark, name):
    """The bucketed chain (each key cut into seq ranges) gives the same table."""
    rows, expected = CASES[name]
    assert build(spark, rows, edges=[1.5, 2.5, 3.5]) == sorted(expected)


def test_deduplicated_replay_matches_single_delivery(spark):
    from tidemark.operators import codec
    rows = [ev(1, "c", 1, 7, "A", 10), ev(2, "u", 1, 7, "B", 20), ev(3, "c", 1, 7, "A", 10)]
    once = codec.dedupe_copies(events_df(spark, rows))
    assert as_ms_rows(history.build_history(once)) == [
        (1, 7, 10, "A", 20, False, "c"), (1, 7, 20, "B", None, True, "u")]


def test_history_per_asset(spark):
    rows = [ev(1, "c", 1, 7, "A", 10), ev(2, "c", 2, 7, "B", 20), ev(3, "u", 1, 8, "A2", 30),
            ev(4, "d", None, 8, None, 40)]
    assert build(spark, rows, key="id") == [
        (1, 7, 10, "A", 30, False, "c"), (1, 8, 30, "A2", None, True, "u"), (2, 7, 20, "B", None, True, "c")]


def test_insert_only_create(spark):
    rows = [ev(1, "c", 1, 7, "A", 10), ev(2, "c", 2, 7, "B", 20), ev(3, "u", 2, 7, "C", 30)]
    assert build(spark, rows, close_ops=("u", "d")) == [
        (1, 7, 10, "A", 30, False, "c"), (2, 7, 20, "B", 30, False, "c"), (2, 7, 30, "C", None, True, "u")]


def test_event_time_order_slots_late_events(spark):
    rows = [ev(1, "c", 1, 7, "A", 20), ev(2, "u", 1, 7, "B", 10)]
    assert build(spark, rows, order="event_time") == [
        (1, 7, 10, "B", 20, False, "u"), (1, 7, 20, "A", None, True, "c")]


def test_snapshot_reads_as_upserts(spark):
    rows = [ev(1, "r", 1, 7, "A", 10), ev(2, "u", 1, 7, "B", 20)]
    assert build(spark, rows, open_ops=("c", "u", "r")) == [
        (1, 7, 10, "A", 20, False, "r"), (1, 7, 20, "B", None, True, "u")]


def test_shipped_names(spark):
    h = history.build_history(events_df(spark, [ev(1, "c", 1, 7, "A", 10)]),
                              DEFAULT_SPEC.with_(owner_name="user_id", payload_name="account"))
    assert h.columns == ["source_id", "user_id", "effective_start_ts", "account", "effective_end_ts",
                         "is_current", "op_type"]


def test_transfer_closes_the_old_owners_version(spark):
    from tidemark.spec import EVENT_SCHEMA
    from pyspark.sql import types as T

    schema = T.StructType(EVENT_SCHEMA.fields + [T.StructField("before_owner_id", T.IntegerType())])
    rows = [(1, "c", 1, 7, "A", 10, None), (2, "u", 1, 8, "A", 20, 7), (3, "u", 1, 8, "B", 30, 8)]
    events = spark.createDataFrame(rows, schema)
    got = as_ms_rows(history.build_history(history.with_transfer_closures(events), history.TRANSFER_SPEC))
    assert got == [(1, 7, 10, "A", 20, False, "c"), (1, 8, 20, "A", 30, False, "u"), (1, 8, 30, "B", None, True, "u")]
    # Without the closing events the old owner's version stays open.
    plain = as_ms_rows(history.build_history(events.drop("before_owner_id")))
    assert (1, 7, 10, "A", None, True, "c") in plain
