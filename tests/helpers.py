"""Building small change logs and reading history back as plain tuples."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.spec import EVENT_SCHEMA, HISTORY_SCHEMA


def events_df(spark, rows):
    """``rows``: (seq, op, id, owner_id, asset_info, ts_ms) tuples."""
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def history_df(spark, rows):
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def as_ms_rows(df):
    """History rows as (id, owner, start_ms, payload, end_ms, current, op), sorted."""
    out = df.select("source_id", df.columns[1], F.unix_millis("effective_start_ts"), df.columns[3],
                    F.unix_millis("effective_end_ts"), "is_current", "op_type").collect()
    return sorted(tuple(r) for r in out)


def ev(seq, op, id_, owner, info, ts):
    return (seq, op, id_, owner, info, ts)
