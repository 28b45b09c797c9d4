"""Summaries and checks of change logs and history tables.

All of these are aggregations that Spark runs with partial (map-side)
aggregation before the shuffle, so a hot owner contributes one partial row
per task rather than all its rows to one task.  Where rows must be compared
with their neighbours (overlaps, repeats, late arrivals) the neighbour is
found with the bucketed chain of :mod:`tidemark.operators.chain`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import ms_to_ts, utc_day, utc_day_of_ms, utc_hour, utc_hour_of_ms
from tidemark.operators.chain import bucket_column, next_in_order
from tidemark.spec import MAX_PAYLOAD_CHARS

_KEPT = ("c", "u", "d")


# --- change-log summaries ------------------------------------------------------------

def change_counts_by_day(events: DataFrame) -> DataFrame:
    """Events per UTC day of their time and op, every op included as sent."""
    return events.groupBy(utc_day_of_ms(F.col("ts_ms")).alias("day"), "op") \
        .agg(F.count(F.lit(1)).alias("events"))


def change_counts_by_hour(events: DataFrame) -> DataFrame:
    """Events per UTC hour of their time and op."""
    return events.groupBy(utc_hour_of_ms(F.col("ts_ms")).alias("hour"), "op") \
        .agg(F.count(F.lit(1)).alias("events"))


def approx_owners_by_day(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct owners with a c/u/d event per UTC day (HyperLogLog++)."""
    return (events.where(F.col("op").isin(*_KEPT))
            .groupBy(utc_day_of_ms(F.col("ts_ms")).alias("day"))
            .agg(F.approx_count_distinct("owner_id", rsd).cast("double").alias("owners_estimate")))


def top_owners(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` owners with most c/u/d events, ties to the smaller owner id."""
    counts = (events.where(F.col("op").isin(*_KEPT))
              .groupBy("owner_id").agg(F.count(F.lit(1)).alias("events")))
    top = counts.orderBy(F.desc("events"), F.asc("owner_id")).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.desc("events"), F.asc("owner_id")))
                      .cast("int").alias("rank"), "owner_id", "events")


def asset_lifetimes(events: DataFrame) -> DataFrame:
    """Per asset: creates, updates, deletes, distinct owners, time span and last op."""
    e = events.where(F.col("op").isin(*_KEPT) & F.col("id").isNotNull())
    return e.groupBy("id").agg(
        F.count(F.when(F.col("op") == "c", 1)).alias("creates"),
        F.count(F.when(F.col("op") == "u", 1)).alias("updates"),
        F.count(F.when(F.col("op") == "d", 1)).alias("deletes"),
        F.count_distinct("owner_id").alias("owners"),
        ms_to_ts(F.min("ts_ms")).alias("first_ts"),
        ms_to_ts(F.max("ts_ms")).alias("last_ts"),
        F.max_by("op", "seq").alias("last_op"))


def partition_spread(records: DataFrame, partition: str = "topic_partition") -> DataFrame:
    """Owners whose records lie in two or more topic partitions."""
    return (records.groupBy("owner_id")
            .agg(F.count_distinct(partition).alias("partitions"), F.count(F.lit(1)).alias("events"))
            .where(F.col("partitions") >= 2))


def running_max_before(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                       bucket: str | None = None) -> DataFrame:
    """Add ``out``: the maximum ``value`` of the same keys' rows earlier in ``order``.

    With ``bucket`` (contiguous ranges of ``order``), the running maximum is
    taken inside each (keys, bucket) window and the maxima of earlier buckets
    come from a per-bucket table, so no task holds a whole key.
    """
    before = Window.unboundedPreceding, -1
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(order).rowsBetween(*before)
        return df.withColumn(out, F.max(value).over(w))
    parts = [*keys, bucket]
    local = df.withColumn("_rm_local", F.max(value).over(
        Window.partitionBy(*parts).orderBy(order).rowsBetween(*before)))
    per_bucket = local.groupBy(*parts).agg(F.max(value).alias("_rm_bucket"))
    earlier = per_bucket.select(*parts, F.max("_rm_bucket").over(
        Window.partitionBy(*keys).orderBy(bucket).rowsBetween(*before)).alias("_rm_earlier"))
    return (local.join(earlier, parts, "left")
            .withColumn(out, F.greatest("_rm_local", "_rm_earlier"))
            .drop("_rm_local", "_rm_earlier"))


def late_events(events: DataFrame, edges: list[float] | None = None) -> DataFrame:
    """Events dated before an event of the same owner that arrived earlier (lower seq)."""
    e = events.where(F.col("op").isin(*_KEPT))
    bucket = None
    if edges:
        e = bucket_column(e, "seq", edges, "_late_bucket")
        bucket = "_late_bucket"
    x = running_max_before(e, ["owner_id"], "seq", "ts_ms", "prior_max", bucket)
    return x.where(F.col("ts_ms") < F.col("prior_max")).select(
        "seq", "owner_id", "ts_ms", "prior_max", (F.col("prior_max") - F.col("ts_ms")).alias("lag_ms"))


# --- feed summaries ------------------------------------------------------------------

def rejects_by_day(rejects: DataFrame) -> DataFrame:
    """Rejected records per UTC day of arrival and reason."""
    return rejects.groupBy(utc_day(F.col("arrived_at")).alias("day"), "reason") \
        .agg(F.count(F.lit(1)).alias("rejects"))


def lag_ms(arrived: Column, ts_ms: Column) -> Column:
    """Arrival minus capture time in milliseconds (arrival truncated to the millisecond)."""
    return F.unix_millis(arrived) - ts_ms


def lag_by_hour(events: DataFrame, late_after_ms: int = 60_000) -> DataFrame:
    """Per UTC hour of arrival: events, mean and max capture lag, and events lagging over a minute."""
    x = events.select(utc_hour(F.col("arrived_at")).alias("hour"),
                      lag_ms(F.col("arrived_at"), F.col("ts_ms")).alias("lag_ms"))
    return x.groupBy("hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("lag_ms").alias("mean_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.count(F.when(F.col("lag_ms") > F.lit(late_after_ms), 1)).alias("late"))


# --- history checks ------------------------------------------------------------------

def owner_version_stats(history: DataFrame) -> DataFrame:
    """Per owner: versions, assets, open versions, first and last start, last end."""
    return history.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("source_id").alias("assets"),
        F.count(F.when(F.col("is_current"), 1)).alias("open_versions"),
        F.min("effective_start_ts").alias("first_start"),
        F.max("effective_start_ts").alias("last_start"),
        F.max("effective_end_ts").alias("last_end"))


def owners_closed_out(history: DataFrame) -> DataFrame:
    """Owners none of whose rows is flagged current."""
    return (history.groupBy("owner_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.max("effective_end_ts").alias("last_end"),
                 F.max(F.col("is_current").cast("int")).alias("_open"))
            .where(F.col("_open") == 0).drop("_open"))


def assets_open_under_many_owners(history: DataFrame) -> DataFrame:
    """Assets flagged current under two or more owners, with those owners ascending."""
    per_pair = (history.where(F.col("is_current"))
                .groupBy("source_id", "owner_id").agg(F.count(F.lit(1)).alias("n")))
    return (per_pair.groupBy("source_id")
            .agg(F.sort_array(F.collect_list("owner_id")).alias("owners"),
                 F.sum("n").alias("open_rows"))
            .where(F.size("owners") >= 2)
            .select("source_id", "owners", F.col("open_rows").cast("bigint").alias("open_rows")))


def _duration_s() -> Column:
    return (F.unix_micros("effective_end_ts") - F.unix_micros("effective_start_ts")) / F.lit(1e6)


def version_duration_stats(history: DataFrame) -> DataFrame:
    """Per opening op: closed, inverted and empty versions, and min/avg/max validity in seconds."""
    s, e = F.col("effective_start_ts"), F.col("effective_end_ts")
    closed = history.where(e.isNotNull())
    pos = e > s
    return closed.groupBy("op_type").agg(
        F.count(F.lit(1)).alias("closed"),
        F.count(F.when(e < s, 1)).alias("inverted"),
        F.count(F.when(e == s, 1)).alias("empty"),
        F.min(F.when(pos, _duration_s())).alias("min_s"),
        F.avg(F.when(pos, _duration_s())).alias("avg_s"),
        F.max(F.when(pos, _duration_s())).alias("max_s"))


def approx_duration_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per opening op: closed positive-length versions and approximate p50/p90/p99 validity."""
    s, e = F.col("effective_start_ts"), F.col("effective_end_ts")
    d = history.where(e.isNotNull() & (e > s)).select("op_type", _duration_s().alias("d"))
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("op_type").agg(F.count(F.lit(1)).alias("versions"), q.alias("q")).select(
        "op_type", "versions", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"),
        F.col("q")[2].alias("p99_s"))


def _previous(history: DataFrame, edges: list[float] | None, value: Column, out: str,
              closes: Column | None = None) -> DataFrame:
    """Each owner's previous row by (start, source_id), as ``out``.

    Order is reversed by negating, so "next in descending order" is the
    previous row; buckets are ranges of the negated start.  With ``closes``,
    the nearest earlier row for which it holds.
    """
    df = history.withColumn("_neg_start", -F.unix_micros("effective_start_ts")) \
        .withColumn("_neg_src", -F.col("source_id").cast("bigint"))
    bucket = None
    if edges:
        df = bucket_column(df, "_neg_start", [-x for x in reversed(edges)], "_prev_bucket")
        bucket = "_prev_bucket"
    return next_in_order(df, ["owner_id"], ["_neg_start", "_neg_src"], value, out, closes=closes,
                         bucket=bucket).drop("_neg_start", "_neg_src", *([bucket] if bucket else []))


def redundant_versions(history: DataFrame, edges: list[float] | None = None) -> DataFrame:
    """Rows repeating the owner's previous row (same asset, exactly the same payload)."""
    prev = F.struct(F.col("source_id").alias("src"), F.col("asset_info").alias("info"),
                    F.col("effective_start_ts").alias("start"))
    x = _previous(history, edges, prev, "_prev")
    return x.where((F.col("_prev.src") == F.col("source_id"))
                   & (F.col("_prev.info") == F.col("asset_info"))).select(
        "source_id", "owner_id", "effective_start_ts", F.col("_prev.start").alias("prev_start"))


def compact_runs(history: DataFrame, edges: list[float] | None = None) -> DataFrame:
    """Merge runs of an owner's versions that only repeat the previous one.

    In each owner's (start, source_id) order, a row continues the run of the
    row before it when that row has the same source_id, exactly the same
    asset_info and ends exactly where this one starts.  Each run becomes one
    version: the first start and op_type, the last end (null when the run is
    still open) and ``is_current`` from that end.  Other rows are unchanged.
    The run of each row is found with the split-key chain (no task holds a
    whole owner); merging is an aggregation per (owner, first row of the run).
    """
    prev = F.struct(F.col("source_id").alias("src"), F.col("asset_info").alias("info"),
                    F.col("effective_end_ts").alias("end"))
    x = _previous(history, edges, prev, "_prev")
    continues = F.coalesce((F.col("_prev.src") == F.col("source_id"))
                           & (F.col("_prev.info") == F.col("asset_info"))
                           & (F.col("_prev.end") == F.col("effective_start_ts")), F.lit(False))
    x = x.withColumn("_starts", ~continues).drop("_prev")
    # The start of each row's run: its own start when it starts a run, else the
    # latest run start before it (the next run start in reversed order).
    first_row = F.struct(F.col("effective_start_ts").alias("start"), F.col("source_id").alias("src"))
    runs = _previous(x, edges, first_row, "_run_before", closes=F.col("_starts"))
    runs = runs.withColumn("_run", F.when(F.col("_starts"), first_row).otherwise(F.col("_run_before")))
    merged = runs.groupBy("owner_id", "_run").agg(
        F.first("asset_info").alias("asset_info"),
        F.max_by("effective_end_ts", "effective_start_ts").alias("effective_end_ts"),
        F.min_by("op_type", "effective_start_ts").alias("op_type"))
    return merged.select(F.col("_run.src").alias("source_id"), "owner_id",
                         F.col("_run.start").alias("effective_start_ts"), "asset_info", "effective_end_ts",
                         F.col("effective_end_ts").isNull().alias("is_current"), "op_type")


def integrity_problems(history: DataFrame, edges: list[float] | None = None,
                       max_chars: int = MAX_PAYLOAD_CHARS) -> DataFrame:
    """One row per (history row, broken rule).

    Rules: end_before_start, empty, flag_mismatch, too_long, many_open (an
    owner with several current rows; each is listed) and overlap (a non-empty
    interval sharing an instant with another non-empty interval of the owner).
    Overlaps are found in start order: an interval overlaps an earlier one
    when it starts before the latest end seen so far, and overlaps a later one
    when the next start comes before its own end.
    """
    s, e = F.col("effective_start_ts"), F.col("effective_end_ts")
    key = ["source_id", "owner_id", "effective_start_ts"]
    row_rules = history.select(*key, F.explode(F.array(
        F.when(e < s, F.lit("end_before_start")),
        F.when(e == s, F.lit("empty")),
        F.when(F.col("is_current") != e.isNull(), F.lit("flag_mismatch")),
        F.when(F.length("asset_info") > F.lit(max_chars), F.lit("too_long")))).alias("problem")) \
        .where(F.col("problem").isNotNull())

    open_counts = (history.where(F.col("is_current")).groupBy("owner_id")
                   .agg(F.count(F.lit(1)).alias("_open")).where(F.col("_open") > 1))
    many_open = history.where(F.col("is_current")).join(open_counts.select("owner_id"), "owner_id") \
        .select(*key, F.lit("many_open").alias("problem"))

    # Non-empty intervals; an open end is unbounded.
    far = F.lit(2 ** 62)
    iv = history.where(e.isNull() | (e > s)).select(
        *key, F.unix_micros("effective_start_ts").alias("_s"),
        F.coalesce(F.unix_micros("effective_end_ts"), far).alias("_e"))
    bucket = None
    if edges:
        iv = bucket_column(iv, "_s", edges, "_ov_bucket")
        bucket = "_ov_bucket"
    # Latest end among earlier-starting intervals (ties on start ordered by source id).
    iv = iv.withColumn("_ord", F.struct("_s", "source_id"))
    with_prev = running_max_before(iv, ["owner_id"], "_ord", "_e", "_prev_end", bucket)
    nxt = next_in_order(with_prev, ["owner_id"], ["_ord"], F.col("_s"), "_next_start", bucket=bucket)
    overlaps = nxt.where((F.col("_prev_end") > F.col("_s")) | (F.col("_next_start") < F.col("_e"))) \
        .select(*key, F.lit("overlap").alias("problem"))
    return row_rules.unionByName(many_open).unionByName(overlaps)


# --- SQL statements of the same results, for DuckDB -------------------------------------

def _decoded(select: str) -> str:
    from tidemark.operators.codec import TOPIC_DECODED_SQL
    return TOPIC_DECODED_SQL + select


CHANGE_COUNTS_BY_DAY_SQL = _decoded("""
SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, op, count(*) AS events FROM decoded GROUP BY 1, 2
""")

TOP_OWNERS_SQL = _decoded("""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, owner_id) AS INTEGER) AS rank, owner_id, count(*) AS events
FROM decoded WHERE op IN ('c', 'u', 'd') GROUP BY owner_id ORDER BY events DESC, owner_id LIMIT 10
""")

ASSET_LIFETIMES_SQL = _decoded("""
SELECT id, count(*) FILTER (WHERE op = 'c') AS creates, count(*) FILTER (WHERE op = 'u') AS updates,
       count(*) FILTER (WHERE op = 'd') AS deletes, count(DISTINCT owner_id) AS owners,
       timezone('UTC', make_timestamp(min(ts_ms) * 1000)) AS first_ts,
       timezone('UTC', make_timestamp(max(ts_ms) * 1000)) AS last_ts, arg_max(op, seq) AS last_op
FROM decoded WHERE op IN ('c', 'u', 'd') AND id IS NOT NULL GROUP BY id
""")

PARTITION_SPREAD_SQL = _decoded("""
SELECT owner_id, count(DISTINCT topic_partition) AS partitions, count(*) AS events
FROM decoded GROUP BY owner_id HAVING count(DISTINCT topic_partition) >= 2
""")

LATE_EVENTS_SQL = _decoded("""
SELECT seq, owner_id, ts_ms, prior_max, prior_max - ts_ms AS lag_ms FROM (
  SELECT seq, owner_id, ts_ms, max(ts_ms) OVER (PARTITION BY owner_id ORDER BY seq
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM decoded WHERE op IN ('c', 'u', 'd')) WHERE ts_ms < prior_max
""")

OWNER_VERSION_STATS_SQL = """
SELECT owner_id, count(*) AS versions, count(DISTINCT source_id) AS assets,
       count(*) FILTER (WHERE is_current) AS open_versions, min(effective_start_ts) AS first_start,
       max(effective_start_ts) AS last_start, max(effective_end_ts) AS last_end
FROM asset_history GROUP BY owner_id
"""

OWNERS_CLOSED_OUT_SQL = """
SELECT owner_id, count(*) AS versions, max(effective_end_ts) AS last_end
FROM asset_history GROUP BY owner_id HAVING NOT bool_or(is_current)
"""

OPEN_UNDER_MANY_OWNERS_SQL = """
SELECT source_id, list_sort(list(DISTINCT owner_id)) AS owners, count(*) AS open_rows
FROM asset_history WHERE is_current GROUP BY source_id HAVING count(DISTINCT owner_id) >= 2
"""

VERSION_DURATION_STATS_SQL = """
SELECT op_type, count(*) AS closed,
       count(*) FILTER (WHERE effective_end_ts < effective_start_ts) AS inverted,
       count(*) FILTER (WHERE effective_end_ts = effective_start_ts) AS empty,
       min(d) FILTER (WHERE d > 0) AS min_s, avg(d) FILTER (WHERE d > 0) AS avg_s,
       max(d) FILTER (WHERE d > 0) AS max_s
FROM (SELECT *, (epoch_us(effective_end_ts) - epoch_us(effective_start_ts)) / 1e6 AS d
      FROM asset_history WHERE effective_end_ts IS NOT NULL) GROUP BY op_type
"""

REDUNDANT_VERSIONS_SQL = """
SELECT source_id, owner_id, effective_start_ts, prev_start FROM (
  SELECT *, lag(source_id) OVER w AS prev_src, lag(asset_info) OVER w AS prev_info,
         lag(effective_start_ts) OVER w AS prev_start
  FROM asset_history WINDOW w AS (PARTITION BY owner_id ORDER BY effective_start_ts, source_id))
WHERE prev_src = source_id AND prev_info = asset_info
"""

INTEGRITY_PROBLEMS_SQL = """
WITH rows AS (SELECT * FROM asset_history),
ne AS (SELECT * FROM rows WHERE effective_end_ts IS NULL OR effective_end_ts > effective_start_ts),
open_owners AS (SELECT owner_id FROM rows WHERE is_current GROUP BY owner_id HAVING count(*) > 1)
SELECT source_id, owner_id, effective_start_ts, 'end_before_start' AS problem FROM rows WHERE effective_end_ts < effective_start_ts
UNION ALL SELECT source_id, owner_id, effective_start_ts, 'empty' FROM rows WHERE effective_end_ts = effective_start_ts
UNION ALL SELECT source_id, owner_id, effective_start_ts, 'flag_mismatch' FROM rows WHERE is_current <> (effective_end_ts IS NULL)
UNION ALL SELECT source_id, owner_id, effective_start_ts, 'too_long' FROM rows WHERE length(asset_info) > 255
UNION ALL SELECT source_id, owner_id, effective_start_ts, 'many_open' FROM rows
          WHERE is_current AND owner_id IN (SELECT owner_id FROM open_owners)
UNION ALL SELECT a.source_id, a.owner_id, a.effective_start_ts, 'overlap' FROM ne a
          WHERE EXISTS (SELECT 1 FROM ne b WHERE b.owner_id = a.owner_id
                        AND NOT (b.source_id = a.source_id AND b.effective_start_ts = a.effective_start_ts)
                        AND a.effective_start_ts < COALESCE(b.effective_end_ts, TIMESTAMPTZ '9999-12-31 00:00:00+00')
                        AND b.effective_start_ts < COALESCE(a.effective_end_ts, TIMESTAMPTZ '9999-12-31 00:00:00+00'))
"""

def _feed(select: str) -> str:
    from tidemark.operators.envelope import FEED_CLASSIFIED_SQL
    return FEED_CLASSIFIED_SQL + select


REJECTS_BY_DAY_SQL = _feed("""
SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS day, reason, count(*) AS rejects
FROM feed_classified WHERE NOT dropped AND reason IS NOT NULL GROUP BY 1, 2
""")

LAG_BY_HOUR_SQL = _feed("""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', arrived_at))) AS hour, count(*) AS events,
       avg(epoch_us(arrived_at) // 1000 - ts_ms) AS mean_lag_ms, max(epoch_us(arrived_at) // 1000 - ts_ms) AS max_lag_ms,
       count(*) FILTER (WHERE epoch_us(arrived_at) // 1000 - ts_ms > 60000) AS late
FROM feed_classified WHERE NOT dropped AND reason IS NULL GROUP BY 1
""")

COMPACT_RUNS_SQL = """
WITH ordered AS (
  SELECT *, lag(source_id) OVER w AS prev_src, lag(asset_info) OVER w AS prev_info,
         lag(effective_end_ts) OVER w AS prev_end
  FROM asset_history WINDOW w AS (PARTITION BY owner_id ORDER BY effective_start_ts, source_id)),
flagged AS (
  SELECT *, NOT COALESCE(prev_src = source_id AND prev_info = asset_info AND prev_end = effective_start_ts, false)
            AS starts
  FROM ordered),
numbered AS (
  SELECT *, sum(CASE WHEN starts THEN 1 ELSE 0 END)
              OVER (PARTITION BY owner_id ORDER BY effective_start_ts, source_id) AS run_no
  FROM flagged)
SELECT arg_min(source_id, effective_start_ts) AS source_id, owner_id, min(effective_start_ts) AS effective_start_ts,
       arg_min(asset_info, effective_start_ts) AS asset_info,
       arg_max_null(effective_end_ts, effective_start_ts) AS effective_end_ts,
       arg_max_null(effective_end_ts, effective_start_ts) IS NULL AS is_current,
       arg_min(op_type, effective_start_ts) AS op_type
FROM numbered GROUP BY owner_id, run_no
"""
