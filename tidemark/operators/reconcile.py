"""Comparing history with the source table read at capture start, and with a history rebuilt from its log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import instant
from tidemark.operators.history import LOG_HISTORY_SQL, payload_fits
from tidemark.spec import HISTORY_COLUMNS, HISTORY_KEY


def reconcile_snapshot(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Classify every asset found in the open history rows or in the snapshot.

    Status, the first that applies: missing_in_history, missing_in_source,
    match (an open row has the snapshot's owner and exactly its payload),
    owner_differs (no open row has the snapshot's owner), info_differs.
    """
    snap = snapshot.select("id", F.col("owner_id").alias("s_owner"), F.col("asset_info").alias("s_info"))
    open_rows = history.where(F.col("is_current")).select(
        F.col("source_id").cast("bigint").alias("id"), "owner_id", "asset_info")
    per_asset = (open_rows.join(snap, "id", "left")
                 .groupBy("id")
                 .agg(F.max(F.col("s_owner").isNotNull()).alias("in_source"),
                      F.max(F.coalesce((F.col("owner_id") == F.col("s_owner"))
                                       & (F.col("asset_info") == F.col("s_info")), F.lit(False))).alias("match"),
                      F.max(F.coalesce(F.col("owner_id") == F.col("s_owner"), F.lit(False))).alias("same_owner")))
    both = snap.select("id", F.lit(True).alias("in_snapshot")).join(per_asset, "id", "full")
    status = (F.when(F.col("in_history_row").isNull(), F.lit("missing_in_history"))
              .when(F.col("in_snapshot").isNull(), F.lit("missing_in_source"))
              .when(F.col("match"), F.lit("match"))
              .when(~F.col("same_owner"), F.lit("owner_differs"))
              .otherwise(F.lit("info_differs")))
    return both.withColumn("in_history_row", F.col("match")).select("id", status.alias("status"))


def untracked_assets(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    """Source rows whose id is no history row's source id."""
    ids = history.select(F.col("source_id").cast("bigint").alias("id"))
    return snapshot.join(ids, "id", "left_anti").select("id", "owner_id", "registered_at")


def history_diff(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Versions at which two histories differ: their key, ``status`` and the names of the ``differing`` columns.

    Status is missing (only rebuilt), unexpected (only stored) or differs.
    Nulls equal nulls.  Equal histories give no rows.
    """
    values = [c for c in HISTORY_COLUMNS if c not in HISTORY_KEY]
    ours, theirs = (h.select(*HISTORY_KEY, F.struct(*values).alias(name)) for h, name in ((stored, "_s"), (rebuilt, "_r")))
    both = ours.join(theirs, HISTORY_KEY, "full")
    names = F.array_compact(F.array(*[F.when(~F.col(f"_s.{c}").eqNullSafe(F.col(f"_r.{c}")), F.lit(c)) for c in values]))
    status = F.when(F.col("_s").isNull(), "missing").when(F.col("_r").isNull(), "unexpected").otherwise("differs")
    return both.where(~F.col("_s").eqNullSafe(F.col("_r"))).select(
        *HISTORY_KEY, status.alias("status"),
        F.when(status == "differs", names).otherwise(F.array().cast("array<string>")).alias("differing"))


def resync_with_snapshot(history: DataFrame, snapshot: DataFrame, read_at: datetime) -> tuple[DataFrame, DataFrame]:
    """A history kept per asset, brought back in line with the source table as read at ``read_at``.

    Open versions that the source still has stay.  The others end at that
    instant, and source rows without one open a version there (op ``r``).
    Returns (table, rejected versions); those with too long a payload are
    rejected.  A second run changes nothing.
    """
    t0, content = instant(read_at), ["source_id", "owner_id", "asset_info"]
    stored = history.select(*HISTORY_COLUMNS).withColumn("source_id", F.col("source_id").cast("long"))
    source = snapshot.select(F.col("id").cast("long").alias("source_id"), "owner_id", "asset_info")
    # Of several open versions with the source row's content the one that opened last goes on.
    going_on = stored.where("is_current").groupBy(*content).agg(F.max("effective_start_ts").alias("effective_start_ts")) \
        .join(source, content, "left_semi")
    marked = stored.join(going_on.select(*HISTORY_KEY, F.lit(True).alias("_stays")), HISTORY_KEY, "left")
    ends = F.coalesce("is_current", F.lit(False)) & F.col("_stays").isNull()
    closed = (marked.withColumn("effective_end_ts", F.when(ends, t0).otherwise(F.col("effective_end_ts")))
              .withColumn("is_current", F.when(ends, False).otherwise(F.col("is_current"))).select(*HISTORY_COLUMNS))
    new = source.join(going_on, content, "left_anti").select(
        "source_id", "owner_id", t0.alias("effective_start_ts"), "asset_info",
        F.lit(None).cast("timestamp").alias("effective_end_ts"), F.lit(True).alias("is_current"), F.lit("r").alias("op_type"))
    written = new.where(payload_fits())
    return closed.join(written.select(*HISTORY_KEY), HISTORY_KEY, "left_anti").unionByName(written), new.where(~payload_fits())


# --- SQL statements of the same results, for DuckDB -------------------------------------

HISTORY_DIFF_SQL = f"""
WITH rebuilt AS ({LOG_HISTORY_SQL}),
pairs AS (
  SELECT s.source_id AS s_id, r.source_id AS r_id, COALESCE(s.source_id, r.source_id) AS source_id,
         COALESCE(s.owner_id, r.owner_id) AS owner_id,
         COALESCE(s.effective_start_ts, r.effective_start_ts) AS effective_start_ts,
         list_filter([
           CASE WHEN s.asset_info IS DISTINCT FROM r.asset_info THEN 'asset_info' END,
           CASE WHEN s.effective_end_ts IS DISTINCT FROM r.effective_end_ts THEN 'effective_end_ts' END,
           CASE WHEN s.is_current IS DISTINCT FROM r.is_current THEN 'is_current' END,
           CASE WHEN s.op_type IS DISTINCT FROM r.op_type THEN 'op_type' END], lambda x: x IS NOT NULL) AS names
  FROM asset_history s FULL JOIN rebuilt r ON s.source_id = r.source_id AND s.owner_id = r.owner_id
                                          AND s.effective_start_ts = r.effective_start_ts)
SELECT source_id, owner_id, effective_start_ts,
       CASE WHEN s_id IS NULL THEN 'missing' WHEN r_id IS NULL THEN 'unexpected' ELSE 'differs' END AS status,
       CASE WHEN s_id IS NULL OR r_id IS NULL THEN [] ELSE names END AS differing
FROM pairs WHERE len(names) > 0
"""

RESYNC_SQL = """
WITH t AS (SELECT TIMESTAMPTZ '2025-06-01 00:00:00+00' AS t0),
marked AS (
  SELECT h.*, h.is_current AND s.id IS NOT NULL AND row_number() OVER (
           PARTITION BY h.source_id, h.owner_id, h.asset_info, h.is_current ORDER BY h.effective_start_ts DESC) = 1 AS stays
  FROM asset_history h LEFT JOIN asset_snapshot s
    ON s.id = h.source_id AND s.owner_id = h.owner_id AND s.asset_info = h.asset_info),
opened AS (
  SELECT s.id AS source_id, s.owner_id, t0 AS effective_start_ts, s.asset_info, CAST(NULL AS TIMESTAMPTZ) AS effective_end_ts,
         true AS is_current, 'r' AS op_type
  FROM asset_snapshot s, t WHERE length(s.asset_info) <= 255 AND NOT EXISTS (
    SELECT 1 FROM marked m WHERE m.stays AND m.source_id = s.id AND m.owner_id = s.owner_id AND m.asset_info = s.asset_info))
SELECT CAST(source_id AS BIGINT) AS source_id, owner_id, effective_start_ts, asset_info,
       CASE WHEN is_current AND NOT stays THEN t0 ELSE effective_end_ts END AS effective_end_ts,
       is_current AND stays AS is_current, op_type
FROM marked m, t WHERE NOT EXISTS (SELECT 1 FROM opened o WHERE o.source_id = m.source_id AND o.owner_id = m.owner_id
                                     AND o.effective_start_ts = m.effective_start_ts)
UNION ALL SELECT * FROM opened
"""

RECONCILE_SNAPSHOT_SQL = """
WITH o AS (SELECT CAST(source_id AS BIGINT) AS id, owner_id, asset_info FROM asset_history WHERE is_current),
ids AS (SELECT id FROM asset_snapshot UNION SELECT id FROM o)
SELECT ids.id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM o WHERE o.id = ids.id) THEN 'missing_in_history'
       WHEN NOT EXISTS (SELECT 1 FROM asset_snapshot s WHERE s.id = ids.id) THEN 'missing_in_source'
       WHEN EXISTS (SELECT 1 FROM o JOIN asset_snapshot s ON s.id = o.id
                    WHERE o.id = ids.id AND o.owner_id = s.owner_id AND o.asset_info = s.asset_info) THEN 'match'
       WHEN NOT EXISTS (SELECT 1 FROM o JOIN asset_snapshot s ON s.id = o.id
                        WHERE o.id = ids.id AND o.owner_id = s.owner_id) THEN 'owner_differs'
       ELSE 'info_differs' END AS status
FROM ids
"""

UNTRACKED_ASSETS_SQL = """
SELECT id, owner_id, registered_at FROM asset_snapshot s
WHERE NOT EXISTS (SELECT 1 FROM asset_history h WHERE h.source_id = s.id)
"""
