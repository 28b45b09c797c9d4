"""Questions about the history at points and ranges of time.

A version answers time ``t`` when ``effective_start_ts <= t`` and
(``effective_end_ts`` is null or ``t < effective_end_ts``): start inclusive,
end exclusive.  Versions whose end is at or before their start answer
nothing.  Single-owner, single-time lookups are plain filters that reach the
parquet scan; many questions at once use an exact interval join.
"""

from __future__ import annotations

import math
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import day_number, instant


def valid_at(t: Column, start: str = "effective_start_ts", end: str = "effective_end_ts") -> Column:
    """The version is valid at ``t``: start inclusive, end exclusive, null end open."""
    return (F.col(start) <= t) & (F.col(end).isNull() | (t < F.col(end)))


def point_in_time(history: DataFrame, owner: int, t: datetime, owner_col: str = "owner_id") -> DataFrame:
    """What one owner held at one instant (the flag ``is_current`` is not consulted)."""
    return history.where((F.col(owner_col) == F.lit(owner)) & valid_at(instant(t))) \
        .select("source_id", "asset_info", "effective_start_ts")


def current_versions(history: DataFrame) -> DataFrame:
    """Open versions, selected by the current flag."""
    return history.where(F.col("is_current"))


def as_of(history: DataFrame, t: datetime) -> DataFrame:
    """Every version valid at one instant, all columns unchanged."""
    return history.where(valid_at(instant(t)))


def overlapping(history: DataFrame, owner: int, window_start: datetime, window_end: datetime,
                owner_col: str = "owner_id") -> DataFrame:
    """Versions of one owner whose non-empty validity shares an instant with ``[start, end)``."""
    ws, we = instant(window_start), instant(window_end)
    s, e = F.col("effective_start_ts"), F.col("effective_end_ts")
    return history.where((F.col(owner_col) == F.lit(owner)) & (s < we)
                         & (e.isNull() | ((e > ws) & (e > s))))


def holdings_changes(history: DataFrame, t1: datetime, t2: datetime) -> DataFrame:
    """Owners whose set of (source_id, asset_info) held at ``t1`` and ``t2`` differ.

    ``change`` is ``added`` (nothing held at t1), ``removed`` (nothing at t2)
    or ``changed``.  The sets are compared by a full outer join on the whole
    element, so one owner's holdings never meet in one task.
    """
    def held(t: datetime, tag: str) -> DataFrame:
        return (history.where(valid_at(instant(t)))
                .select("owner_id", "source_id", "asset_info").distinct()
                .withColumn(tag, F.lit(True)))

    both = held(t1, "_at1").join(held(t2, "_at2"), ["owner_id", "source_id", "asset_info"], "full")
    per_owner = both.groupBy("owner_id").agg(
        F.max(F.col("_at1").isNotNull()).alias("has1"),
        F.max(F.col("_at2").isNotNull()).alias("has2"),
        F.max(F.col("_at1").isNull() | F.col("_at2").isNull()).alias("differs"))
    return per_owner.where("differs").select(
        "owner_id",
        F.when(~F.col("has1"), F.lit("added"))
         .when(~F.col("has2"), F.lit("removed"))
         .otherwise(F.lit("changed")).alias("change"))


def daily_active(history: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Versions and owners valid at each UTC midnight from ``first_day`` to ``last_day``.

    Each version is expanded over the midnights it covers inside the given
    span (a bounded parameter), then counted per day; days with nothing are
    kept with zeros.
    """
    d0, d1 = day_number(first_day), day_number(last_day)
    day_us = 86_400_000_000
    s = F.unix_micros("effective_start_ts")
    e = F.unix_micros("effective_end_ts")
    # first midnight at or after start; last midnight strictly before end
    lo = F.greatest(F.ceil(s / F.lit(day_us)), F.lit(d0)).cast("int")
    hi = F.least(F.coalesce(F.ceil(e / F.lit(day_us)) - 1, F.lit(d1)), F.lit(d1)).cast("int")
    covered = (history.select("owner_id", lo.alias("lo"), hi.alias("hi"))
               .where(F.col("lo") <= F.col("hi"))
               .select("owner_id", F.explode(F.sequence("lo", "hi")).alias("d")))
    counts = covered.groupBy("d").agg(F.count(F.lit(1)).alias("versions"),
                                      F.count_distinct("owner_id").alias("owners"))
    spark = history.sparkSession
    days = spark.range(d0, d1 + 1).select(F.col("id").cast("int").alias("d"))
    return (days.join(counts, "d", "left")
            .select(F.date_from_unix_date("d").alias("day"),
                    F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"),
                    F.coalesce("owners", F.lit(0)).cast("bigint").alias("owners")))


# --- many point-in-time questions at once -------------------------------------------

_UNIT_US = 1_000_000  # block unit: one second


def _unit(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(_UNIT_US)).cast("bigint")


def _levels(n: int) -> int:
    return max(1, math.ceil(math.log2(max(2, n))))


def probe_answers(probes: DataFrame, history: DataFrame, key: str = "owner_id",
                  at: str = "as_of", levels: int | None = None) -> DataFrame:
    """Versions valid at each probe's time, for the probe's key (exact interval join).

    Time is cut into aligned blocks of 2^l seconds.  Each version's interval
    is split into its canonical blocks (at most two per level, interior blocks
    fully inside the interval) and each probe lists the one block per level
    that holds it.  An equi-join on (key, level, block) then pairs every probe
    with every version covering it exactly once, and the exact predicate only
    has to reject probes in the same second as a version's edge.  A hot key is
    spread over its blocks, and work follows the size of the answer rather
    than the product of one key's probes and versions.

    Returns ``(probe_id, source_id, asset_info, effective_start_ts)`` for each
    answering pair; probes without an answer are not listed.
    """
    s, e = F.col("effective_start_ts"), F.col("effective_end_ts")
    # Versions of keys that nobody asks about are left out before they are split.
    nonempty = history.where(e.isNull() | (e > s)).join(probes.select(key).distinct(), key, "left_semi")
    # One small job: the last probe second (horizon for open versions) and the
    # first version second bound the longest interval and so the block levels.
    stats = (probes.agg(F.max(_unit(F.col(at))).alias("v")).select(F.lit("horizon").alias("k"), "v")
             .unionByName(nonempty.agg(F.min(_unit(s)).alias("v")).select(F.lit("first").alias("k"), "v")))
    found = {r.k: r.v for r in stats.collect()}
    if found.get("horizon") is None or found.get("first") is None:
        return probes.sparkSession.createDataFrame(
            [], "probe_id bigint, source_id int, asset_info string, effective_start_ts timestamp")
    horizon = int(found["horizon"]) + 1
    lo = _unit(s)
    hi = F.coalesce(F.floor((F.unix_micros(e) - F.lit(1)) / F.lit(_UNIT_US)).cast("bigint") + F.lit(1),
                    F.lit(horizon))
    spans = nonempty.select(
        key, "source_id", "asset_info", "effective_start_ts", "effective_end_ts",
        lo.alias("_lo"), F.least(hi, F.lit(horizon)).alias("_hi")).where(F.col("_lo") < F.col("_hi"))
    if levels is None:
        levels = _levels(max(1, horizon - int(found["first"])) + 1)

    blocks = F.expr(f"""
      filter(flatten(transform(sequence(0, {levels}), l -> array(
        named_struct('lvl', l, 'blk', shiftright(_lo + shiftleft(1L, l) - 1, l),
          'ok', shiftright(_lo + shiftleft(1L, l) - 1, l) <= shiftright(_hi, l) - 1
            AND NOT (shiftright(shiftright(_lo + shiftleft(1L, l) - 1, l), 1)
                       BETWEEN shiftright(_lo + shiftleft(1L, l + 1) - 1, l + 1)
                           AND shiftright(_hi, l + 1) - 1)),
        named_struct('lvl', l, 'blk', shiftright(_hi, l) - 1,
          'ok', shiftright(_hi, l) - 1 > shiftright(_lo + shiftleft(1L, l) - 1, l)
            AND NOT (shiftright(shiftright(_hi, l) - 1, 1)
                       BETWEEN shiftright(_lo + shiftleft(1L, l + 1) - 1, l + 1)
                           AND shiftright(_hi, l + 1) - 1))))),
        b -> b.ok)""")
    version_blocks = spans.select(
        key, "source_id", "asset_info", "effective_start_ts", "effective_end_ts",
        F.inline(blocks)).drop("ok")

    point_blocks = (probes.where(F.col(at).isNotNull())
                    .select("probe_id", key, F.col(at).alias("_t"), _unit(F.col(at)).alias("_u"))
                    .select("probe_id", key, "_t", F.inline(F.expr(
                        f"transform(sequence(0, {levels}), l -> named_struct('lvl', l, 'blk', shiftright(_u, l)))"))))
    # A short table of probes has many blocks, too many to be sent whole to every executor.
    pairs = point_blocks.hint("merge").join(version_blocks, [key, "lvl", "blk"])
    return pairs.where((F.col("effective_start_ts") <= F.col("_t"))
                       & (F.col("effective_end_ts").isNull() | (F.col("_t") < F.col("effective_end_ts")))) \
        .select("probe_id", "source_id", "asset_info", "effective_start_ts")


def answer_probes(probes: DataFrame, history: DataFrame) -> DataFrame:
    """Each probe with every version valid at its time; one null row when none is."""
    hits = probe_answers(probes, history)
    return probes.join(hits, "probe_id", "left").select(
        "probe_id", "owner_id", "as_of", "source_id", "asset_info", "effective_start_ts")



# --- SQL statements of the same results, for DuckDB over the history table ---------------

POINT_IN_TIME_SQL = """
SELECT source_id, asset_info, effective_start_ts FROM asset_history
WHERE owner_id = 100 AND effective_start_ts <= TIMESTAMPTZ '2025-05-01 00:00:00+00'
  AND (effective_end_ts IS NULL OR TIMESTAMPTZ '2025-05-01 00:00:00+00' < effective_end_ts)
"""

CURRENT_VERSIONS_SQL = "SELECT * FROM asset_history WHERE is_current"

AS_OF_SQL = """
SELECT * FROM asset_history
WHERE effective_start_ts <= TIMESTAMPTZ '2025-05-01 00:00:00+00'
  AND (effective_end_ts IS NULL OR TIMESTAMPTZ '2025-05-01 00:00:00+00' < effective_end_ts)
"""

OWNER_TIMELINE_SQL = """
SELECT * FROM asset_history
WHERE owner_id = 100 AND effective_start_ts < TIMESTAMPTZ '2025-04-08 00:00:00+00'
  AND (effective_end_ts IS NULL OR (effective_end_ts > TIMESTAMPTZ '2025-04-01 00:00:00+00'
                                    AND effective_end_ts > effective_start_ts))
"""

HOLDINGS_CHANGES_SQL = """
WITH h1 AS (SELECT DISTINCT owner_id, source_id, asset_info FROM asset_history
            WHERE effective_start_ts <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
              AND (effective_end_ts IS NULL OR TIMESTAMPTZ '2025-04-01 00:00:00+00' < effective_end_ts)),
     h2 AS (SELECT DISTINCT owner_id, source_id, asset_info FROM asset_history
            WHERE effective_start_ts <= TIMESTAMPTZ '2025-05-01 00:00:00+00'
              AND (effective_end_ts IS NULL OR TIMESTAMPTZ '2025-05-01 00:00:00+00' < effective_end_ts)),
     owners AS (SELECT owner_id FROM h1 UNION SELECT owner_id FROM h2),
     diff AS (SELECT owner_id FROM (SELECT * FROM h1 EXCEPT SELECT * FROM h2)
              UNION SELECT owner_id FROM (SELECT * FROM h2 EXCEPT SELECT * FROM h1))
SELECT o.owner_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM h1 WHERE h1.owner_id = o.owner_id) THEN 'added'
            WHEN NOT EXISTS (SELECT 1 FROM h2 WHERE h2.owner_id = o.owner_id) THEN 'removed'
            ELSE 'changed' END AS change
FROM owners o WHERE o.owner_id IN (SELECT owner_id FROM diff)
"""

DAILY_ACTIVE_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day, timezone('UTC', CAST(d AS TIMESTAMP)) AS t
              FROM generate_series(TIMESTAMP '2025-03-01', TIMESTAMP '2025-06-01', INTERVAL 1 DAY) g(d))
SELECT day, count(h.owner_id) AS versions, count(DISTINCT h.owner_id) AS owners
FROM days LEFT JOIN asset_history h
  ON h.effective_start_ts <= days.t AND (h.effective_end_ts IS NULL OR days.t < h.effective_end_ts)
GROUP BY day
"""

PROBE_ANSWERS_SQL = """
SELECT p.probe_id, p.owner_id, p.as_of, h.source_id, h.asset_info, h.effective_start_ts
FROM asof_probes p LEFT JOIN asset_history h
  ON h.owner_id = p.owner_id AND h.effective_start_ts <= p.as_of
 AND (h.effective_end_ts IS NULL OR p.as_of < h.effective_end_ts)
"""
