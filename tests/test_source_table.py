"""Row states from change envelopes, and histories held against others."""

from __future__ import annotations

import json

from helpers import history_df
from tidemark.functions.time import utc
from tidemark.operators.reconcile import history_diff, resync_with_snapshot
from tidemark.operators.source_table import current_rows, missed_changes, restore_plan, row_changes
from tidemark.spec import FEED_SCHEMA


def changes(spark, *rows):
    """(op, ts_ms, before, after) of made-up changes; an image is (id, owner_id, asset_info)."""
    def image(x):
        return x and dict(zip(("id", "owner_id", "asset_info"), x))

    return row_changes(spark.createDataFrame(
        [(i, 0, None, json.dumps({"op": op, "ts_ms": ts, "before": image(before), "after": image(after)}))
         for i, (op, ts, before, after) in enumerate(rows)], FEED_SCHEMA))


def test_rows_follow_their_last_change(spark):
    table = spark.createDataFrame([(1, 7, "a"), (2, 7, "b"), (3, 7, "c")], "id long, owner_id int, asset_info string")
    log = changes(spark, ("u", 30, (1, 7, "a"), (1, 8, "new")), ("u", 20, (1, 7, "a"), (1, 7, "late")),
                  ("d", 10, (2, 7, "b"), None), ("c", 5, None, (4, 9, "")), ("d", 5, (5, 9, "x"), None))
    once = current_rows(table, log)
    assert sorted(map(tuple, once.collect())) == [(1, 8, "new"), (3, 7, "c"), (4, 9, "")]
    assert sorted(map(tuple, current_rows(once, log).collect())) == sorted(map(tuple, once.collect()))


def test_gaps_between_changes_of_a_row(spark):
    log = changes(spark, ("c", 1, None, (1, 7, "a")), ("u", 2, (1, 7, "a"), (1, 7, "b")),
                  ("u", 2, (1, 7, "a"), (1, 7, "b")),           # delivered twice: no gap
                  ("u", 3, (1, 7, "z"), (1, 7, "d")),           # an update is missing
                  ("c", 4, None, (1, 7, "e")),                  # a delete is missing
                  ("d", 5, (1, 7, "e"), None), ("u", 6, (1, 7, "f"), (1, 7, "g")),  # a create is missing
                  ("d", 7, (1, 7, None), None), ("r", 8, None, (1, 7, "g")))        # can't tell
    expected = [(3, 1, "u", 2, "update"), (4, 1, "c", 3, "delete"), (6, 1, "u", 5, "create")]
    for edges in (None, [2.5, 4.0]):
        assert sorted(map(tuple, missed_changes(log, edges).collect())) == expected


def test_a_plan_undoes_what_came_after_an_instant(spark):
    t = int(utc(2025, 6, 1).timestamp() * 1000)
    log = changes(spark, ("u", t, (1, 7, "a"), (1, 7, "b")), ("u", t + 1, (1, 7, "b"), (1, 7, "c")),
                  ("c", t + 1, None, (2, 7, "n")), ("d", t + 1, (3, 7, "gone"), None),
                  ("u", t + 1, (4, 7, "x"), (4, 7, "y")), ("u", t + 2, (4, 7, "y"), (4, 7, "x")),
                  ("u", t + 1, None, (5, 7, "y")), ("r", t + 1, None, (6, 7, "read")))
    assert sorted(map(tuple, restore_plan(log, utc(2025, 6, 1)).collect())) == [
        (1, "update", 7, "b"), (2, "delete", None, None), (3, "insert", 7, "gone"), (5, "unknown", None, None)]


def test_histories_differ_where_versions_were_changed(spark):
    t = utc(2025, 5, 1)
    rows = [(i, 1, t, "p", None, True, "c") for i in range(6)]
    kept = rows[:4]
    kept[1] = (1, 1, t, "q", t, False, "c")
    got = history_diff(history_df(spark, [*kept, (9, 1, t, "p", None, True, "c")]), history_df(spark, rows)).collect()
    assert sorted((r.source_id, r.status, r.differing) for r in got) == [
        (1, "differs", ["asset_info", "effective_end_ts", "is_current"]), (4, "missing", []), (5, "missing", []),
        (9, "unexpected", [])]
    assert history_diff(history_df(spark, rows), history_df(spark, rows)).isEmpty()


def test_resync_opens_exactly_the_source_rows(spark):
    a, b, t = utc(2025, 4, 1), utc(2025, 5, 1), utc(2025, 6, 1)
    stored = history_df(spark, [(1, 7, a, "p", None, True, "c"), (1, 7, b, "p", None, True, "u"), (2, 7, a, "old", None, True, "c"),
                                (3, 7, a, "gone", None, True, "c"), (4, 7, a, "was", b, False, "c")])
    source = spark.createDataFrame([(1, 7, "p"), (2, 7, "new"), (5, 8, "x" * 256)], "id long, owner_id int, asset_info string")
    table, rejects = resync_with_snapshot(stored, source, t)
    now = sorted((r.source_id, r.asset_info, r.op_type) for r in table.where("is_current").collect())
    assert now == [(1, "p", "u"), (2, "new", "r")] and table.count() == 6 and rejects.count() == 1
    again, _ = resync_with_snapshot(table, source, t)
    assert sorted(map(str, again.collect())) == sorted(map(str, table.collect()))
