"""Applying batches to stored history, and the set rules against a row-at-a-time model."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import as_ms_rows, ev, events_df, history_df
from model import apply_events, rows as model_rows
from tidemark.functions.time import utc
from tidemark.operators import history
from tidemark.spec import DEFAULT_SPEC


def ts(ms):
    import datetime as dt
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)


def stored(spark):
    return history_df(spark, [
        (100, 1, ts(5), "old", None, True, "c"),
        (200, 2, ts(5), "old2", None, True, "u"),
        (300, 3, ts(5), "old3", None, True, "c"),
        (400, 4, ts(1), "closed", ts(5), False, "c"),
    ])


def test_sink_cases(spark):
    """Create and update close the owner's open row and open a new one; delete only closes."""
    batch = events_df(spark, [ev(1, "c", 100, 1, "some_asset_info", 50), ev(2, "u", 101, 2, "new_asset_info", 60),
                              ev(3, "d", None, 3, None, 70)])
    table, rejected = history.apply_batch(stored(spark), batch)
    assert rejected.count() == 0
    assert as_ms_rows(table) == [
        (100, 1, 5, "old", 50, False, "c"), (100, 1, 50, "some_asset_info", None, True, "c"),
        (101, 2, 60, "new_asset_info", None, True, "u"), (200, 2, 5, "old2", 60, False, "u"),
        (300, 3, 5, "old3", 70, False, "c"), (400, 4, 1, "closed", 5, False, "c")]


def test_close_current_uses_lowest_seq_not_earliest_time(spark):
    batch = events_df(spark, [ev(1, "u", 100, 1, "x", 90), ev(2, "u", 100, 1, "y", 40)])
    closed = as_ms_rows(history.close_current(stored(spark), batch))
    assert (100, 1, 5, "old", 90, False, "c") in closed


def test_deletes_and_upserts_apart(spark):
    batch = events_df(spark, [ev(1, "d", None, 1, None, 50), ev(2, "c", 7, 2, "n", 60)])
    assert as_ms_rows(history.apply_deletes(stored(spark), batch))[0] == (100, 1, 5, "old", 50, False, "c")
    up = as_ms_rows(history.apply_upserts(stored(spark), batch))
    assert (100, 1, 5, "old", None, True, "c") in up and (7, 2, 60, "n", None, True, "c") in up


def test_key_upsert_replaces_rows_with_equal_key(spark):
    new = history.open_versions(events_df(spark, [ev(1, "c", 100, 1, "a", 5), ev(2, "u", 100, 1, "b", 5)]))
    got = as_ms_rows(history.key_upsert(stored(spark), new))
    assert (100, 1, 5, "b", None, True, "u") in got and len(got) == 4


def test_too_long_payload_not_written_but_still_closes(spark):
    batch = events_df(spark, [ev(1, "u", 100, 1, "x" * 256, 50)])
    table, rejected = history.apply_batch(stored(spark), batch)
    assert rejected.count() == 1
    assert (100, 1, 5, "old", 50, False, "c") in as_ms_rows(table)
    assert all(r[3] != "x" * 256 for r in as_ms_rows(table))


def test_snapshot_seed(spark):
    snap = spark.createDataFrame([(1, 7, "a", None), (5, 7, "b", None), (3, 8, "c", None)],
                                 "id bigint, owner_id int, asset_info string, registered_at timestamp")
    got = sorted(tuple(r) for r in history.seed_from_snapshot(snap, utc(2025, 6, 1)).select(
        "source_id", "owner_id", "is_current").collect())
    assert got == [(1, 7, False), (3, 8, True), (5, 7, True)]


event = st.tuples(st.sampled_from(["c", "u", "d", "r", "x"]), st.integers(1, 3), st.integers(1, 3),
                  st.sampled_from(["A", "B", "C" * 256]), st.integers(0, 6))


def as_events(raw):
    out = []
    for seq, (op, i, o, info, t) in enumerate(raw):
        out.append({"seq": seq, "op": op, "id": i, "owner_id": o, "asset_info": None if op == "d" else info,
                    "ts_ms": t})
    return out


def tuples(evs):
    return [(e["seq"], e["op"], e["id"], e["owner_id"], e["asset_info"], e["ts_ms"]) for e in evs]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=14), st.sampled_from([None, [2.5, 6.5]]))
def test_batch_rule_equals_row_model(spark, raw, edges):
    evs = as_events(raw)
    got = as_ms_rows(history.build_history(events_df(spark, tuples(evs)), edges=edges))
    assert got == model_rows(apply_events(evs))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=2, max_size=14), st.integers(1, 13))
def test_any_split_into_ordered_batches_equals_whole(spark, raw, cut):
    evs = as_events(raw)
    cut = min(cut, len(evs) - 1)
    first = history.build_history(events_df(spark, tuples(evs[:cut]))).where(history.payload_fits())
    table, _ = history.apply_batch(first, events_df(spark, tuples(evs[cut:])))
    whole = history.build_history(events_df(spark, tuples(evs))).where(history.payload_fits())
    assert as_ms_rows(table) == as_ms_rows(whole)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=12))
def test_variants_equal_row_model(spark, raw):
    evs = as_events(raw)
    df = events_df(spark, tuples(evs))
    ins = as_ms_rows(history.build_history(df, DEFAULT_SPEC.with_(close_ops=("u", "d"))))
    assert ins == model_rows(apply_events(evs, close_ops=("u", "d")))
    by_time = as_ms_rows(history.build_history(df, DEFAULT_SPEC.with_(order="event_time"), edges=[3.5]))
    assert by_time == model_rows(apply_events(evs, by_time=True))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=2, max_size=14), st.integers(1, 13),
       st.sampled_from([DEFAULT_SPEC.with_(key="id"), DEFAULT_SPEC.with_(close_ops=("u", "d"))]))
def test_variants_in_ordered_batches_equal_whole(spark, raw, cut, spec):
    evs = as_events(raw)
    cut = min(cut, len(evs) - 1)
    first = history.build_history(events_df(spark, tuples(evs[:cut])), spec)
    batch = events_df(spark, tuples(evs[cut:]))
    whole = as_ms_rows(history.build_history(events_df(spark, tuples(evs)), spec))
    assert as_ms_rows(history.apply_batch(first, batch, spec, max_chars=None)[0]) == whole
    assert as_ms_rows(upsert_by_key(first, history.batch_changes(first, batch, spec, max_chars=None)[0])) == whole


def test_event_time_order_is_refused_in_batches(spark):
    with pytest.raises(ValueError, match="event time"):
        history.apply_batch(stored(spark), events_df(spark, []), DEFAULT_SPEC.with_(order="event_time"))


def test_times_beyond_timestamps_are_set_aside(spark, scratch):
    from tidemark.operators import codec
    from tidemark.plans import capture
    good = [ev(1, "c", 1, 7, "A", 10), ev(3, "u", 1, 7, "B", 30)]
    bad = [ev(2, "u", 1, 7, "X", 2 ** 63 - 1)]  # a made-up time that no timestamp holds
    expected = as_ms_rows(history.build_history(events_df(spark, good)))
    assert as_ms_rows(history.build_history(events_df(spark, good + bad))) == expected
    records = codec.encode_events(events_df(spark, good + bad)).withColumnRenamed("seq", "topic_offset")
    name, _, _ = capture.topic_to_history(records, f"{scratch}/work")
    assert as_ms_rows(capture.read_table(spark, name)) == expected
    assert [(r.seq, r.reason) for r in capture.read_topic_rejects(spark, f"{scratch}/work").collect()] == [
        (2, "time_out_of_range")]


def test_ranges_write_closed_versions_once(spark, scratch):
    from tidemark.operators import codec
    from tidemark.plans import apply
    closed = history_df(spark, [(i, 4, ts(i), "closed", ts(i + 1), False, "c") for i in range(1000, 1400)])
    table = stored(spark).unionByName(closed)
    log = events_df(spark, [ev(i, "cud"[i % 3], 100 + i % 4, 1 + i % 5, "x" * (256 if i == 7 else i), 50 + i) for i in range(40)])
    records = codec.encode_events(log).withColumnRenamed("seq", "topic_offset")
    got = apply.apply_in_ranges(table, records, f"{scratch}/work", ranges=10)
    assert as_ms_rows(got) == as_ms_rows(history.apply_batch(table, log)[0])
    written = spark.read.schema("source_id int").option("recursiveFileLookup", "true").parquet(f"{scratch}/work").count()
    assert written < 2 * 400


def upsert_by_key(stored, changes):
    """What MERGE INTO ... ON the primary key does: matched rows replaced or removed, others inserted."""
    from tidemark.spec import HISTORY_KEY
    return stored.join(changes.select(*HISTORY_KEY), HISTORY_KEY, "left_anti").unionByName(
        changes.where("not removed").drop("removed"))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=2, max_size=14), st.integers(1, 13))
def test_merge_changes_equal_the_incremental_rule(spark, raw, cut):
    evs = as_events(raw)
    cut = min(cut, len(evs) - 1)
    first = history.build_history(events_df(spark, tuples(evs[:cut]))).where(history.payload_fits())
    batch = events_df(spark, tuples(evs[cut:]))
    changes, _ = history.batch_changes(first, batch)
    table, _ = history.apply_batch(first, batch)
    assert as_ms_rows(upsert_by_key(first, changes)) == as_ms_rows(table)
