"""Validity-interval (type 2) history from change events.

Batch rule (whole log at once):

1. keep the ops that open or close versions (c, u, d by default);
2. a version opened by c/u starts at its event time and ends at the time of
   the same key's next kept event (by ``seq``, or by event time as an option);
3. deletes only end versions;
4. of versions sharing (source_id, owner_id, effective_start_ts) keep the one
   opened by the highest ``seq`` -- the table's primary key replaces rows;
5. ``is_current`` is ``effective_end_ts IS NULL``.

Incremental rule (a batch following everything already applied): build the
batch's own versions with the batch rule, close each touched key's open
stored rows at the time of its lowest-seq event, then replace stored rows
that share a primary key with a new row and add the rest.  Applying a log in
any split into consecutive seq ranges gives the table of the batch rule.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import has_timestamp, instant, ms_to_ts
from tidemark.operators.chain import bucket_column, next_in_order
from tidemark.spec import (DEFAULT_SPEC, HISTORY_COLUMNS, HISTORY_KEY, MAX_PAYLOAD_CHARS,
                           HistorySpec)

_BUCKET = "_seq_bucket"


def _order(spec: HistorySpec) -> list[str]:
    return ["seq"] if spec.order == "arrival" else ["ts_ms", "seq"]


def _rename(df: DataFrame, spec: HistorySpec) -> DataFrame:
    if spec.owner_name == "owner_id" and spec.payload_name == "asset_info":
        return df
    return df.withColumnRenamed("owner_id", spec.owner_name) \
        .withColumnRenamed("asset_info", spec.payload_name)


def kept_events(events: DataFrame, spec: HistorySpec = DEFAULT_SPEC) -> DataFrame:
    """Events whose op opens or closes versions; any other op must not end a version.

    Events whose time does not fit a timestamp are left out: they could
    neither start a version nor end one without making it look open.
    """
    return events.where(F.col("op").isin(*spec.kept_ops) & F.col(spec.key).isNotNull()
                        & has_timestamp(F.col("ts_ms")))


def _prepare(events: DataFrame, spec: HistorySpec, edges: list[float] | None,
             drop_copies: bool) -> tuple[DataFrame, str | None]:
    kept = kept_events(events, spec)
    bucket = None
    if edges:
        kept = bucket_column(kept, _order(spec)[0], edges, _BUCKET)
        bucket = _BUCKET
    if drop_copies:
        # Rows repeated with one seq are copies of one record.  They share the
        # key and the bucket, so dropping them after the shuffle for the window
        # costs no extra exchange.
        parts = [spec.key] + ([bucket] if bucket else [])
        kept = kept.repartition(*parts).distinct()
    return kept, bucket


def chained_versions(events: DataFrame, spec: HistorySpec = DEFAULT_SPEC,
                     edges: list[float] | None = None, drop_copies: bool = False) -> DataFrame:
    """Every opened version with its end time and opening ``seq``, before key replacement."""
    kept, bucket = _prepare(events, spec, edges, drop_copies)
    closes = None if spec.close_ops is None else F.col("op").isin(*spec.close_ops)
    x = next_in_order(kept, [spec.key], _order(spec), ms_to_ts(F.col("ts_ms")),
                      "effective_end_ts", closes=closes, bucket=bucket)
    return x.where(F.col("op").isin(*spec.open_ops)).select(
        F.col("id").alias("source_id"),
        "owner_id",
        ms_to_ts(F.col("ts_ms")).alias("effective_start_ts"),
        "asset_info",
        "effective_end_ts",
        F.col("op").alias("op_type"),
        "seq",
    )


def latest_per_key(versions: DataFrame, order: str = "seq") -> DataFrame:
    """One row per primary key: the one with the highest ``order`` (key replacement).

    An aggregate, not a window: partial aggregation runs before the shuffle
    and groups are single keys, so no group is large.
    """
    rest = [c for c in versions.columns if c not in HISTORY_KEY]
    top = F.max_by(F.struct(*rest), F.col(order)).alias("_top")
    return versions.groupBy(*HISTORY_KEY).agg(top).select(*HISTORY_KEY, "_top.*")


def _finish(latest: DataFrame, keep_seq: bool = False) -> DataFrame:
    cols = [F.col(c) for c in HISTORY_COLUMNS if c != "is_current"]
    out = latest.select(*cols, F.col("effective_end_ts").isNull().alias("is_current"),
                        *(["seq"] if keep_seq else []))
    return out.select(*HISTORY_COLUMNS, *(["seq"] if keep_seq else []))


def build_history(events: DataFrame, spec: HistorySpec = DEFAULT_SPEC,
                  edges: list[float] | None = None, drop_copies: bool = False,
                  keep_seq: bool = False) -> DataFrame:
    """The whole history of a change log (batch rule).

    ``events`` has ``seq, op, id, owner_id, asset_info, ts_ms``.  ``edges``
    (from :func:`tidemark.operators.chain.order_splits`) spreads each key's
    events over contiguous ranges so that a hot key uses many tasks.
    ``drop_copies`` removes rows repeated with the same ``seq``.
    """
    versions = chained_versions(events, spec, edges, drop_copies)
    return _rename(_finish(latest_per_key(versions), keep_seq), spec)


TRANSFER_OUT = "m"  # marker op: the asset moved to another owner (closes, opens nothing)


def with_transfer_closures(events: DataFrame, before_owner: str = "before_owner_id") -> DataFrame:
    """Add, for each update that moves an asset to another owner, a closing event for the old owner.

    The added event has the update's seq and time, the old owner as
    ``owner_id`` and op ``"m"``; with ``HistorySpec(delete_ops=("d", "m"))``
    it ends the old owner's open version, which the per-owner rule would
    otherwise leave open.
    """
    moves = events.where((F.col("op") == F.lit("u")) & F.col(before_owner).isNotNull()
                         & (F.col(before_owner) != F.col("owner_id")))
    closing = moves.select("seq", F.lit(TRANSFER_OUT).alias("op"), "id",
                           F.col(before_owner).alias("owner_id"),
                           F.lit(None).cast("string").alias("asset_info"), "ts_ms")
    return events.select("seq", "op", "id", "owner_id", "asset_info", "ts_ms").unionByName(closing)


TRANSFER_SPEC = DEFAULT_SPEC.with_(delete_ops=("d", TRANSFER_OUT))


def open_versions(events: DataFrame) -> DataFrame:
    """One new open version per create or update event, with its ``seq``."""
    return events.where(F.col("op").isin("c", "u") & has_timestamp(F.col("ts_ms"))).select(
        "seq",
        F.col("id").alias("source_id"),
        "owner_id",
        ms_to_ts(F.col("ts_ms")).alias("effective_start_ts"),
        "asset_info",
        F.lit(None).cast("timestamp").alias("effective_end_ts"),
        F.lit(True).alias("is_current"),
        F.col("op").alias("op_type"),
    )


def first_change(events: DataFrame, key: str = "owner_id",
                 ops: tuple[str, ...] = ("c", "u", "d")) -> DataFrame:
    """Per key, the time of its lowest-seq event among ``ops`` (``first_ts``).

    ``min_by(ts, seq)``, not ``min(ts)``: a late event with an early time must
    not move the close time.
    """
    return (events.where(F.col("op").isin(*ops) & F.col(key).isNotNull() & has_timestamp(F.col("ts_ms")))
            .groupBy(key)
            .agg(ms_to_ts(F.min_by("ts_ms", "seq")).alias("first_ts")))


def close_current(history: DataFrame, events: DataFrame, key: str = "owner_id",
                  ops: tuple[str, ...] = ("c", "u", "d")) -> DataFrame:
    """End the open stored rows of every key with an event, at its first change time.

    Only rows flagged current take part in the join; closed rows pass
    through untouched, so the join's size follows the open rows, not the
    whole history.
    """
    firsts = first_change(events, key, ops)
    current = history.where(F.col("is_current"))
    rest = history.where(~F.col("is_current") | F.col("is_current").isNull())
    closed = (current.join(firsts, key, "left")
              .withColumn("effective_end_ts",
                          F.when(F.col("first_ts").isNotNull(), F.col("first_ts"))
                          .otherwise(F.col("effective_end_ts")))
              .withColumn("is_current", F.col("first_ts").isNull())
              .select(*history.columns))
    return closed.unionByName(rest)


def key_upsert(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Insert rows so that a row with an existing primary key replaces the stored one.

    Among new rows sharing a key the highest ``seq`` wins; stored rows with a
    key among the new rows are removed (anti join on the key).
    """
    fresh = latest_per_key(new_rows.select(*HISTORY_COLUMNS, "seq")).select(*HISTORY_COLUMNS)
    kept = history.join(fresh.select(*HISTORY_KEY), HISTORY_KEY, "left_anti")
    return kept.select(*HISTORY_COLUMNS).unionByName(fresh)


def payload_fits(max_chars: int = MAX_PAYLOAD_CHARS) -> Column:
    """The payload fits the history table (length counts code points)."""
    return F.coalesce(F.length("asset_info") <= F.lit(max_chars), F.lit(False))


def batch_versions(events: DataFrame, spec: HistorySpec = DEFAULT_SPEC,
                   edges: list[float] | None = None, keep_seq: bool = False) -> DataFrame:
    """The versions that one batch of events opens, by the batch rule, in the stored table's columns.

    Raises ``ValueError`` for histories that cannot grow batch by batch: in
    order of event time a later batch may hold events between stored ones.
    """
    if spec.order != "arrival":
        raise ValueError("a history ordered by event time can only be built from the whole log")
    return _finish(latest_per_key(chained_versions(events, spec, edges)), keep_seq)


def key_changes(events: DataFrame, spec: HistorySpec) -> DataFrame:
    """Per key with kept events, under its stored name: the time of its first closing event, or null."""
    closing = F.lit(True) if spec.close_ops is None else F.col("op").isin(*spec.close_ops)
    stored_name = "source_id" if spec.key == "id" else spec.key
    return (kept_events(events, spec).groupBy(F.col(spec.key).alias(stored_name))
            .agg(ms_to_ts(F.min_by("ts_ms", F.when(closing, F.col("seq")))).alias("first_ts"),
                 F.lit(True).alias("_touched")))


def apply_batch(history: DataFrame, events: DataFrame, spec: HistorySpec = DEFAULT_SPEC,
                edges: list[float] | None = None, drop_copies: bool = False,
                max_chars: int | None = MAX_PAYLOAD_CHARS,
                new: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply one batch of events to stored history (incremental rule).

    Returns ``(table, rejected_versions)``.  New versions whose payload does
    not fit the table are not written but still end earlier versions.

    Only stored rows of keys with events in the batch can be closed or
    replaced (the primary key holds the owner).  They are marked by a join
    with the batch's keys -- one row per key, which adaptive execution
    broadcasts when it measures it small -- and only they go through the
    close and key-replacement joins; every other stored row passes through
    without a shuffle.

    Callers that write both results pass ``new``, the kept result of
    :func:`batch_versions`, so that it is built once.
    """
    if drop_copies:
        events = events.distinct()
    new = batch_versions(events, spec, edges) if new is None else new
    # A version that is too long isn't written, but still takes the place of a stored row with its key.
    replaced = new.select(*HISTORY_KEY)
    if max_chars is not None:
        fits = payload_fits(max_chars)
        rejected = new.where(~fits)
        new = new.where(fits)
    else:
        rejected = new.limit(0)
    stored = history.select(*HISTORY_COLUMNS)
    changes = key_changes(events, spec)
    marked = stored.join(changes, [c for c in changes.columns if c in HISTORY_COLUMNS], "left")
    untouched = marked.where(F.col("_touched").isNull()).select(*HISTORY_COLUMNS)
    touched = marked.where(F.col("_touched").isNotNull())
    ends = F.col("is_current") & F.col("first_ts").isNotNull()
    closed = touched.select(
        *[c for c in HISTORY_COLUMNS if c not in ("effective_end_ts", "is_current")],
        F.when(ends, F.col("first_ts")).otherwise(F.col("effective_end_ts")).alias("effective_end_ts"),
        F.when(ends, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    ).select(*HISTORY_COLUMNS)
    kept = closed.join(replaced, HISTORY_KEY, "left_anti")
    return untouched.unionByName(kept).unionByName(new), rejected


def batch_changes(history: DataFrame, events: DataFrame, spec: HistorySpec = DEFAULT_SPEC,
                  edges: list[float] | None = None,
                  max_chars: int | None = MAX_PAYLOAD_CHARS) -> tuple[DataFrame, DataFrame]:
    """The rows to upsert or remove by primary key so that ``history`` becomes :func:`apply_batch`'s table.

    Returns ``(changes, rejected_versions)``: the open stored rows of keys
    with events, closed at their first change time, and the batch's new
    versions (which win over a closed row with the same key), and, with
    ``removed`` set, the keys of versions too long to be written, whose stored
    rows go.  Applying ``changes`` to the stored table by (source_id, owner_id,
    effective_start_ts) -- one ``MERGE INTO`` on a table format with
    row-level updates -- leaves every other row untouched, so the cost of a
    batch follows the batch, not the table.
    """
    new = batch_versions(events, spec, edges)
    replaced = new.select(*HISTORY_KEY)
    if max_chars is not None:
        fits = payload_fits(max_chars)
        rejected = new.where(~fits)
        new = new.where(fits)
    else:
        rejected = new.limit(0)
    changes = key_changes(events, spec).where(F.col("first_ts").isNotNull())
    closing = (history.select(*HISTORY_COLUMNS).where(F.col("is_current"))
               .join(changes, [c for c in changes.columns if c in HISTORY_COLUMNS])
               .withColumn("effective_end_ts", F.col("first_ts"))
               .withColumn("is_current", F.lit(False))
               .select(*HISTORY_COLUMNS))
    upserts = closing.join(replaced, HISTORY_KEY, "left_anti").unionByName(new)
    removed = rejected.select(*HISTORY_COLUMNS).withColumn("removed", F.lit(True))
    return upserts.withColumn("removed", F.lit(False)).unionByName(removed), rejected


def apply_upserts(history: DataFrame, events: DataFrame, edges: list[float] | None = None) -> DataFrame:
    """Apply only the creates and updates of a batch (deletes and others removed first)."""
    table, _ = apply_batch(history, events.where(F.col("op").isin("c", "u")), edges=edges, max_chars=None)
    return table


def apply_deletes(history: DataFrame, events: DataFrame, key: str = "owner_id") -> DataFrame:
    """Apply only the deletes of a batch: end open rows at the first delete, add nothing."""
    return close_current(history, events.where(F.col("op") == F.lit("d")), key, ("d",))


def seed_from_snapshot(snapshot: DataFrame, capture_start: datetime) -> DataFrame:
    """History seeded from the source table read at capture start.

    Each row acts as a snapshot read at ``capture_start``; per owner, reads in
    id order end each other at that instant, so only the owner's highest id
    stays open and the others get empty intervals.
    """
    t0 = instant(capture_start)
    last_id = snapshot.groupBy("owner_id").agg(F.max("id").alias("_last_id"))
    return (snapshot.join(last_id, "owner_id")
            .select(F.col("id").alias("source_id"), "owner_id",
                    t0.alias("effective_start_ts"), "asset_info",
                    F.when(F.col("id") != F.col("_last_id"), t0).alias("effective_end_ts"),
                    (F.col("id") == F.col("_last_id")).alias("is_current"),
                    F.lit("r").alias("op_type")))


# --- SQL statements of the same results, for DuckDB over the topic table ----------------

def history_sql(events_sql: str, key: str = "owner_id", by_time: bool = False,
                open_ops: tuple[str, ...] = ("c", "u"), kept_ops: tuple[str, ...] = ("c", "u", "d"),
                close_ops: tuple[str, ...] | None = None, owner_name: str = "owner_id",
                payload_name: str = "asset_info", where: str = "TRUE") -> str:
    """The batch rule as one DuckDB statement over the events of ``events_sql``.

    ``events_sql`` must end with a CTE named ``decoded`` holding the events.
    """
    def ops(xs):
        return ", ".join(f"'{x}'" for x in xs)

    order = "ts_ms, seq" if by_time else "seq"
    if close_ops is None:
        nxt = f"lead(ts_ms) OVER (PARTITION BY {key} ORDER BY {order})"
    else:
        nxt = (f"first_value(CASE WHEN op IN ({ops(close_ops)}) THEN ts_ms END IGNORE NULLS) OVER ("
               f"PARTITION BY {key} ORDER BY {order} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)")
    return events_sql + f""",
kept AS (SELECT * FROM decoded WHERE op IN ({ops(kept_ops)}) AND {key} IS NOT NULL AND {where}),
chained AS (SELECT *, {nxt} AS next_ms FROM kept),
opened AS (
  SELECT id AS source_id, owner_id, timezone('UTC', make_timestamp(ts_ms * 1000)) AS effective_start_ts,
         asset_info, timezone('UTC', make_timestamp(next_ms * 1000)) AS effective_end_ts,
         op AS op_type, seq
  FROM chained WHERE op IN ({ops(open_ops)})),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY source_id, owner_id, effective_start_ts ORDER BY seq DESC) AS rn
  FROM opened)
SELECT source_id, owner_id AS {owner_name}, effective_start_ts, asset_info AS {payload_name},
       effective_end_ts, effective_end_ts IS NULL AS is_current, op_type
FROM latest WHERE rn = 1
"""


def _history_from_topic(**kw) -> str:
    from tidemark.operators.codec import TOPIC_DECODED_SQL
    return history_sql(TOPIC_DECODED_SQL, **kw)


HISTORY_SQL = _history_from_topic()
HISTORY_BY_ASSET_SQL = _history_from_topic(key="id")
HISTORY_BY_EVENT_TIME_SQL = _history_from_topic(by_time=True)
HISTORY_WITH_SNAPSHOT_SQL = _history_from_topic(open_ops=("c", "u", "r"), kept_ops=("c", "u", "d", "r"))
HISTORY_INSERT_ONLY_CREATE_SQL = _history_from_topic(close_ops=("u", "d"))
HISTORY_SHIPPED_NAMES_SQL = _history_from_topic(owner_name="user_id", payload_name="account")
HOT_OWNER_HISTORY_SQL = _history_from_topic(where="owner_id = 100")


def _deduped_topic_sql() -> str:
    from tidemark.operators.codec import TOPIC_DECODED_SQL
    return TOPIC_DECODED_SQL.replace("\ndecoded AS (", "\nall_decoded AS (", 1) + """,
decoded AS (
  SELECT min(seq) AS seq, op, id, owner_id, asset_info, ts_ms FROM all_decoded
  GROUP BY op, id, owner_id, asset_info, ts_ms)"""


HISTORY_DEDUPED_SQL = history_sql(_deduped_topic_sql())


def _topic_events_cte() -> str:
    from tidemark.operators.codec import TOPIC_DECODED_SQL
    return TOPIC_DECODED_SQL


OPEN_VERSIONS_SQL = _topic_events_cte() + """
SELECT seq, id AS source_id, owner_id, timezone('UTC', make_timestamp(ts_ms * 1000)) AS effective_start_ts,
       asset_info, CAST(NULL AS TIMESTAMPTZ) AS effective_end_ts, true AS is_current, op AS op_type
FROM decoded WHERE op IN ('c', 'u')
"""

CLOSE_CURRENT_SQL = _topic_events_cte() + """,
firsts AS (
  SELECT owner_id, timezone('UTC', make_timestamp(arg_min(ts_ms, seq) * 1000)) AS first_ts
  FROM decoded WHERE op IN ('c', 'u', 'd') GROUP BY owner_id)
SELECT h.source_id, h.owner_id, h.effective_start_ts, h.asset_info,
       CASE WHEN h.is_current AND f.first_ts IS NOT NULL THEN f.first_ts ELSE h.effective_end_ts END AS effective_end_ts,
       CASE WHEN h.is_current AND f.first_ts IS NOT NULL THEN false ELSE h.is_current END AS is_current,
       h.op_type
FROM asset_history h LEFT JOIN firsts f ON h.owner_id = f.owner_id
"""

APPLY_DELETES_SQL = CLOSE_CURRENT_SQL.replace("WHERE op IN ('c', 'u', 'd') GROUP BY", "WHERE op = 'd' GROUP BY")

KEY_UPSERT_SQL = _topic_events_cte() + """,
fresh AS (
  SELECT * FROM (
    SELECT id AS source_id, owner_id, timezone('UTC', make_timestamp(ts_ms * 1000)) AS effective_start_ts,
           asset_info, CAST(NULL AS TIMESTAMPTZ) AS effective_end_ts, true AS is_current, op AS op_type,
           row_number() OVER (PARTITION BY id, owner_id, ts_ms ORDER BY seq DESC) AS rn
    FROM decoded WHERE op IN ('c', 'u')) WHERE rn = 1)
SELECT h.* FROM asset_history h
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.source_id = h.source_id AND f.owner_id = h.owner_id
                  AND f.effective_start_ts = h.effective_start_ts)
UNION ALL
SELECT source_id, owner_id, effective_start_ts, asset_info, effective_end_ts, is_current, op_type FROM fresh
"""


def apply_batch_sql(ops_kept: tuple[str, ...] = ("c", "u", "d"), max_chars: int | None = MAX_PAYLOAD_CHARS,
                    events_sql: str | None = None, key: str = "owner_id", close_ops: tuple[str, ...] | None = None) -> str:
    """The incremental rule as one DuckDB statement: stored history plus all events (by default the topic's) as one batch."""
    ops = ", ".join(f"'{o}'" for o in ops_kept)
    closing = ", ".join(f"'{o}'" for o in close_ops or ops_kept)
    stored_key = "source_id" if key == "id" else key
    fits = "TRUE" if max_chars is None else f"length(asset_info) <= {max_chars}"
    new = history_sql(events_sql or _topic_events_cte(), key=key, close_ops=close_ops, where=f"op IN ({ops})")
    body = new[new.index(",\nkept AS"):]
    head = new[:new.index(",\nkept AS")]
    new_select = body[body.rindex("SELECT source_id"):]
    ctes = body[:body.rindex("SELECT source_id")]
    return head + ctes.rstrip() + f""",
new_rows AS ({new_select}),
written AS (SELECT * FROM new_rows WHERE {fits}),
firsts AS (
  SELECT {key} AS first_key, timezone('UTC', make_timestamp(arg_min(ts_ms, seq) * 1000)) AS first_ts
  FROM decoded WHERE op IN ({closing}) GROUP BY {key}),
closed AS (
  SELECT h.source_id, h.owner_id, h.effective_start_ts, h.asset_info,
         CASE WHEN h.is_current AND f.first_ts IS NOT NULL THEN f.first_ts ELSE h.effective_end_ts END AS effective_end_ts,
         CASE WHEN h.is_current AND f.first_ts IS NOT NULL THEN false ELSE h.is_current END AS is_current,
         h.op_type
  FROM asset_history h LEFT JOIN firsts f ON h.{stored_key} = f.first_key)
SELECT c.* FROM closed c
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.source_id = c.source_id AND n.owner_id = c.owner_id
                  AND n.effective_start_ts = c.effective_start_ts)
UNION ALL
SELECT source_id, owner_id, effective_start_ts, asset_info, effective_end_ts, is_current, op_type FROM written
"""


INCREMENTAL_APPLY_SQL = apply_batch_sql()
APPLY_UPSERTS_SQL = apply_batch_sql(("c", "u"), max_chars=None)
APPLY_BY_ASSET_SQL = apply_batch_sql(key="id")
APPLY_INSERT_ONLY_SQL = apply_batch_sql(close_ops=("u", "d"))

SNAPSHOT_SEED_SQL = """
SELECT id AS source_id, owner_id, TIMESTAMPTZ '2025-06-01 00:00:00+00' AS effective_start_ts, asset_info,
       CASE WHEN id <> max(id) OVER (PARTITION BY owner_id) THEN TIMESTAMPTZ '2025-06-01 00:00:00+00' END
         AS effective_end_ts,
       id = max(id) OVER (PARTITION BY owner_id) AS is_current, 'r' AS op_type
FROM asset_snapshot
"""


def _fits(sql: str, max_chars: int = MAX_PAYLOAD_CHARS) -> str:
    return f"SELECT * FROM ({sql}) WHERE length(asset_info) <= {max_chars}"


WRITTEN_HISTORY_SQL = _fits(HISTORY_SQL)


def _feed_events_cte() -> str:
    from tidemark.operators.envelope import FEED_CLASSIFIED_SQL
    return FEED_CLASSIFIED_SQL + """,
decoded AS (
  SELECT feed_offset AS seq, op, id, owner_id, CASE WHEN op <> 'd' THEN asset_info END AS asset_info, ts_ms
  FROM feed_classified WHERE NOT dropped AND reason IS NULL)"""


FEED_HISTORY_SQL = _fits(history_sql(_feed_events_cte()))
FEED_APPLY_SQL = apply_batch_sql(events_sql=_feed_events_cte())


def _log_and_topic_events_cte(tables: str) -> str:
    """Decoded events of several logs, numbered in the order in which they count."""
    from tidemark.operators.codec import TOPIC_DECODED_SQL
    once = "SELECT DISTINCT topic_offset, topic_partition, published_at, value FROM change_topic"
    assert once in TOPIC_DECODED_SQL
    return TOPIC_DECODED_SQL.replace(once, f"""
  SELECT row_number() OVER (ORDER BY phase, seq, part) AS topic_offset, part AS topic_partition,
         NULL AS published_at, value
  FROM (SELECT DISTINCT * FROM ({tables}))""")


_LOG_RECORDS = "SELECT 0 AS phase, log_offset AS seq, log_partition AS part, value FROM history_log"
_TOPIC_RECORDS = "SELECT 1 AS phase, topic_offset AS seq, 0 AS part, value FROM change_topic"
LOG_HISTORY_SQL = _fits(history_sql(_log_and_topic_events_cte(_LOG_RECORDS)))
LOG_AND_TOPIC_BY_EVENT_TIME_SQL = _fits(history_sql(
    _log_and_topic_events_cte(f"{_LOG_RECORDS} UNION ALL {_TOPIC_RECORDS}"), by_time=True))

FEED_POINT_IN_TIME_SQL = f"""
SELECT source_id, asset_info, effective_start_ts FROM ({FEED_HISTORY_SQL})
WHERE owner_id = 100 AND effective_start_ts <= TIMESTAMPTZ '2025-06-15 12:00:00+00'
  AND (effective_end_ts IS NULL OR TIMESTAMPTZ '2025-06-15 12:00:00+00' < effective_end_ts)
"""


def _feed_events_with_before_owner_cte() -> str:
    from tidemark.operators.envelope import FEED_CLASSIFIED_SQL
    return FEED_CLASSIFIED_SQL + """,
valid AS (
  SELECT feed_offset AS seq, op, id, owner_id, CASE WHEN op <> 'd' THEN asset_info END AS asset_info, ts_ms,
         CASE WHEN json_type(j, '$.before.owner_id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.before.owner_id') AS INTEGER) END AS before_owner_id
  FROM feed_classified WHERE NOT dropped AND reason IS NULL),
decoded AS (
  SELECT seq, op, id, owner_id, asset_info, ts_ms FROM valid
  UNION ALL
  SELECT seq, 'm', id, before_owner_id, NULL, ts_ms FROM valid
  WHERE op = 'u' AND before_owner_id IS NOT NULL AND before_owner_id <> owner_id)"""


FEED_HISTORY_WITH_TRANSFERS_SQL = history_sql(_feed_events_with_before_owner_cte(), kept_ops=("c", "u", "d", "m"))
