"""The captured source table itself, followed through its changes.

A change envelope carries the row before and after the change.  Its states are
compared here: which rows the table holds now, which changes the feed missed, and
which rows would bring back the table as it was.  A state is the struct (owner_id,
asset_info), or null where the row doesn't exist.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.time import instant
from tidemark.operators.chain import bucket_column, next_in_order
from tidemark.operators.envelope import FEED_CLASSIFIED_SQL, classify_feed
from tidemark.spec import SOURCE_DB, SOURCE_TABLE


def _place() -> Column:
    return F.struct("ts_ms", "seq")


def row_changes(feed: DataFrame, db: str = SOURCE_DB, table: str = SOURCE_TABLE) -> DataFrame:
    """Valid changes with the row's state on both sides: seq, op, id, ts_ms, before, after, before_known.

    ``before_known`` is false where an update or delete doesn't say in full
    what it changed; ``before`` is null then.
    """
    c = classify_feed(feed, db, table).where((F.col("status") == "valid") & F.col("op").isin("c", "u", "d", "r"))
    has_before = F.col("op").isin("u", "d")
    complete = F.col("before_owner_id").isNotNull() & F.col("before_asset_info").isNotNull() & J.is_object(F.col("before_kind"))
    before = F.struct(F.col("before_owner_id").alias("owner_id"), F.col("before_asset_info").alias("asset_info"))
    return c.select(F.col("feed_offset").alias("seq"), "op", "id", "ts_ms",
                    F.when(has_before & complete, before).alias("before"),
                    F.when(F.col("op") != "d", F.struct("owner_id", "asset_info")).alias("after"),
                    (~has_before | complete).alias("before_known"))


def current_rows(table: DataFrame, changes: DataFrame) -> DataFrame:
    """``table`` (id, owner_id, asset_info) brought up to date: each row as its last change by (ts_ms, seq) left it.

    A deleted row goes, a row without changes stays.  Applying the same changes
    to the result again changes nothing.
    """
    last = changes.groupBy(F.col("id").cast("long").alias("id")).agg(
        F.max_by(F.struct("after"), _place()).alias("_last"))
    state = F.when(F.col("_last").isNotNull(), F.col("_last.after")).otherwise(F.col("_state"))
    return (table.select(F.col("id").cast("long"), F.struct("owner_id", "asset_info").alias("_state"))
            .join(last, "id", "full").select("id", state.alias("_now")).where("_now is not null")
            .select("id", "_now.owner_id", "_now.asset_info"))


def missed_changes(changes: DataFrame, edges: list[float] | None = None) -> DataFrame:
    """Changes whose before state isn't what the same row's preceding change left, so that one in between is missing.

    Returns seq, id, op, prev_seq and ``missed``, the kind of change that is
    missing at least.  A change delivered twice is no gap.  ``edges`` are ranges
    of ``ts_ms`` for rows with very many changes.
    """
    bucket = None
    if edges:
        changes, bucket = bucket_column(changes, "ts_ms", edges, "_range"), "_range"
    following = F.struct("seq", "op", "before", "after", "before_known")
    pairs = next_in_order(changes, ["id"], ["ts_ms", "seq"], following, "next", bucket=bucket)

    def same(a: str, b: str) -> Column:
        return F.col(a).eqNullSafe(F.col(b))

    again = same("op", "next.op") & same("before", "next.before") & same("after", "next.after") & F.col("before_known")
    gap = (F.col("next.op").isin("c", "u", "d") & F.col("next.before_known") & ~same("after", "next.before") & ~again)
    missed = F.when(F.col("next.before").isNull(), "delete").when(F.col("after").isNull(), "create").otherwise("update")
    return pairs.where(gap).select("next.seq", "id", "next.op", F.col("seq").alias("prev_seq"), missed.alias("missed"))


def restore_plan(changes: DataFrame, instant_kept: datetime) -> DataFrame:
    """What to do to each row (id, action, owner_id, asset_info) so that the table is as it was at an instant.

    Actions are insert, update and delete; ``unknown`` marks rows whose earlier
    state no change tells.  Snapshot reads change nothing and don't count.
    """
    later = changes.where((F.col("op") != "r") & (F.col("ts_ms") > F.unix_millis(instant(instant_kept))))
    ends = later.groupBy("id").agg(F.min_by(F.struct("before", "before_known"), _place()).alias("first"),
                                   F.max_by(F.struct("after"), _place()).alias("last"))
    target, now, known = F.col("first.before"), F.col("last.after"), F.col("first.before_known")
    action = (F.when(~known, "unknown").when(target.isNull(), "delete").when(now.isNull(), "insert").otherwise("update"))
    return ends.where(~known | ~target.eqNullSafe(now)).select(
        "id", action.alias("action"), target["owner_id"].alias("owner_id"), target["asset_info"].alias("asset_info"))


# --- SQL statements of the same results, for DuckDB over the feed -------------------------

_CHANGES_SQL = FEED_CLASSIFIED_SQL + """,
images AS (
  SELECT feed_offset AS seq, op, id, ts_ms, owner_id, asset_info,
    CASE WHEN json_type(j, '$.before.owner_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.before.owner_id') AS INTEGER) END AS b_owner,
    CASE WHEN json_type(j, '$.before.asset_info') = 'VARCHAR'
         THEN json_extract_string(j, '$.before.asset_info') END AS b_info
  FROM feed_classified WHERE NOT dropped AND reason IS NULL AND op IN ('c', 'u', 'd', 'r')),
changes AS (
  SELECT seq, op, id, ts_ms,
    CASE WHEN op IN ('u', 'd') AND b_owner IS NOT NULL AND b_info IS NOT NULL
         THEN {'owner_id': b_owner, 'asset_info': b_info} END AS before,
    CASE WHEN op <> 'd' THEN {'owner_id': owner_id, 'asset_info': asset_info} END AS after,
    op IN ('c', 'r') OR (b_owner IS NOT NULL AND b_info IS NOT NULL) AS known
  FROM images)
"""

CURRENT_ROWS_SQL = _CHANGES_SQL + """,
last AS (SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, seq DESC) = 1)
SELECT CAST(id AS BIGINT) AS id, after.owner_id AS owner_id, after.asset_info AS asset_info FROM last WHERE op <> 'd'
UNION ALL
SELECT id, owner_id, asset_info FROM asset_snapshot WHERE id NOT IN (SELECT id FROM last)
"""

MISSED_CHANGES_SQL = _CHANGES_SQL + """,
pairs AS (
  SELECT *, lag(seq) OVER w AS prev_seq, lag(op) OVER w AS p_op, lag(before) OVER w AS p_before,
         lag(after) OVER w AS p_after, lag(known) OVER w AS p_known
  FROM changes WINDOW w AS (PARTITION BY id ORDER BY ts_ms, seq))
SELECT seq, id, op, prev_seq,
       CASE WHEN before IS NULL THEN 'delete' WHEN p_after IS NULL THEN 'create' ELSE 'update' END AS missed
FROM pairs
WHERE prev_seq IS NOT NULL AND op IN ('c', 'u', 'd') AND known AND before IS DISTINCT FROM p_after
  AND NOT (p_known AND op = p_op AND before IS NOT DISTINCT FROM p_before AND after IS NOT DISTINCT FROM p_after)
"""

RESTORE_PLAN_SQL = _CHANGES_SQL + """,
later AS (SELECT * FROM changes WHERE op <> 'r' AND ts_ms > epoch_ms(TIMESTAMPTZ '2025-06-15 12:00:00+00')),
ends AS (
  SELECT DISTINCT id, first_value(before) OVER w AS target, first_value(known) OVER w AS known,
         last_value(after) OVER w AS now
  FROM later WINDOW w AS (PARTITION BY id ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT id, CASE WHEN NOT known THEN 'unknown' WHEN target IS NULL THEN 'delete' WHEN now IS NULL THEN 'insert'
                ELSE 'update' END AS action, target.owner_id AS owner_id, target.asset_info AS asset_info
FROM ends WHERE NOT known OR target IS DISTINCT FROM now
"""
