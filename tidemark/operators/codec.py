"""The change topic's wire format: encode events, decode records, drop copies.

On the topic an event is the JSON object ``{"op", "id", "ownerId",
"assetInfo", "ts_ms"}`` with nulls written out.  Decoding is strict: a record
must hold exactly those keys with the right JSON types, so that nothing the
producer coerced or truncated slips into history unnoticed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.time import has_timestamp
from tidemark.spec import EVENT_COLUMNS, WIRE_KEYS

_V = "_record"


def encode_value(op="op", id="id", owner_id="owner_id", asset_info="asset_info",
                 ts_ms="ts_ms") -> Column:
    """JSON text of one change event, keys in wire order, nulls kept."""
    body = F.struct(F.col(op).alias("op"), F.col(id).alias("id"), F.col(owner_id).alias("ownerId"),
                    F.col(asset_info).alias("assetInfo"), F.col(ts_ms).alias("ts_ms"))
    return F.to_json(body, {"ignoreNullFields": "false"})


def encode_events(events: DataFrame) -> DataFrame:
    """``(seq, value)`` for each change event."""
    return events.select("seq", encode_value().alias("value"))


def topic_records(events: DataFrame) -> DataFrame:
    """Topic records keyed by owner: ``(key, value, seq)``.

    The key is the owner id as decimal text, so a keyed topic keeps each
    owner's events in one partition and in order.
    """
    return events.select(F.col("owner_id").cast("string").alias("key"),
                         encode_value().alias("value"), "seq")


def _decoded(records: DataFrame, value: str) -> DataFrame:
    df = J.with_parsed(records, F.col(value), _V)
    v = F.col(_V)
    df = J.materialize(df, {**{f"_k_{k}": J.kind(v, f"$[0].{k}") for k in WIRE_KEYS},
                            "_nkeys": F.size(J.object_keys(v, "$[0]"))})
    k = {key: F.col(f"_k_{key}") for key in WIRE_KEYS}
    return J.materialize(df, {
        "_op": J.string(v, "$[0].op", k["op"]),
        "_id": J.int32(v, "$[0].id", k["id"]),
        "_owner": J.int32(v, "$[0].ownerId", k["ownerId"]),
        "_info": J.string(v, "$[0].assetInfo", k["assetInfo"]),
        "_ts": J.int64(v, "$[0].ts_ms", k["ts_ms"]),
    })


def _decode_flags(d: DataFrame) -> DataFrame:
    v = F.col(_V)
    is_del = F.coalesce(F.col("_op") == F.lit("d"), F.lit(False))
    all_keys = F.lit(True)
    for key in WIRE_KEYS:
        all_keys = all_keys & F.col(f"_k_{key}").isNotNull()
    null_ok = {"id": is_del, "assetInfo": is_del}
    missing = F.lit(False)
    for key in WIRE_KEYS:
        is_null = F.col(f"_k_{key}") == F.lit("VOID")
        missing = missing | (is_null & ~null_ok.get(key, F.lit(False)))
    bad = (F.col("_op").isNull() | F.col("_owner").isNull() | F.col("_ts").isNull()
           | (F.col("_id").isNull() & ~(is_del & (F.col("_k_id") == F.lit("VOID"))))
           | (F.col("_info").isNull() & ~(is_del & (F.col("_k_assetInfo") == F.lit("VOID")))))
    return d.select(
        "*",
        J.blank(F.col("value")).alias("_blank"),
        F.when(v.isNull() & ~J.blank(F.col("value")),
               J.parse_one(F.col("value")).isNotNull()).alias("_other_json"),
        (~all_keys | (F.col("_nkeys") != F.lit(len(WIRE_KEYS)))).alias("_keys_wrong"),
        missing.alias("_missing"),
        bad.alias("_bad"))


def decode_reason() -> Column:
    """Why a topic record does not decode, or null when it does (reads ``_decode_flags``)."""
    return (F.when(F.col("_blank"), F.lit("null_value"))
            .when(F.col(_V).isNull() & ~F.col("_other_json"), F.lit("not_json"))
            .when(F.col(_V).isNull(), F.lit("not_object"))
            .when(F.col("_keys_wrong"), F.lit("unexpected_keys"))
            .when(F.col("_missing"), F.lit("missing_field"))
            .when(F.col("_bad"), F.lit("bad_type")))


def classify_topic(topic: DataFrame, value: str = "value") -> DataFrame:
    """Topic records with the decoded event columns and ``reason`` (null when decoded)."""
    d = _decode_flags(_decoded(topic, value))
    return d.select("*", decode_reason().alias("reason"))


def _event_projection(offset: str) -> list[Column]:
    return [F.col(offset).alias("seq"), F.col("_op").alias("op"), F.col("_id").alias("id"),
            F.col("_owner").alias("owner_id"), F.col("_info").alias("asset_info"),
            F.col("_ts").alias("ts_ms")]


def decode_records(topic: DataFrame, offset: str = "topic_offset", extra: list[str] | None = None,
                   dedupe: bool = True) -> DataFrame:
    """Typed change events of the records that decode; ``seq`` is the record offset.

    Rows repeated with the same offset are copies of one record; ``dedupe``
    keeps one.  Records are parsed where they are read and copies dropped
    afterwards, so the expensive parse runs in the scan's tasks and the
    shuffle moves compact events rather than raw text.  History builders pass
    ``False`` and drop the copies after their own shuffle on the owner, where
    the copies already meet, to save an exchange.
    """
    c = classify_topic(topic)
    events = c.where(F.col("reason").isNull()).select(*_event_projection(offset), *(extra or []))
    # Copies of one offset decode to identical rows: a key-only hash aggregate
    # drops them.  Every use of the result shares that one exchange (reused
    # by the planner), so the topic is parsed once per query.
    return events.distinct() if dedupe else events


def split_records(topic: DataFrame, offset: str = "topic_offset", timed: bool = False,
                  extra: list[str] | None = None) -> DataFrame:
    """Every record classified once: ``kind`` (event / reject), event columns, and raw value with reason for rejects.

    Written with ``partitionBy("kind")`` this stores decoded events and
    rejects from a single parse; raw text is kept only for rejects.  With
    ``timed``, as histories need it, events whose time does not fit a timestamp
    are rejects too (``time_out_of_range``).
    """
    c = classify_topic(topic)
    if timed:
        c = c.withColumn("reason", F.when(F.col("reason").isNull() & ~has_timestamp(F.col("_ts")),
                                          F.lit("time_out_of_range")).otherwise(F.col("reason")))
    is_event = F.col("reason").isNull()
    return c.select(*_event_projection(offset),
                    F.when(~is_event, F.col("value")).alias("value"),
                    "reason",
                    F.when(is_event, F.lit("event")).otherwise(F.lit("reject")).alias("kind"), *(extra or []))


def decode_rejects(topic: DataFrame, offset: str = "topic_offset") -> DataFrame:
    """Records that do not decode, with their offset, raw value and reason."""
    c = classify_topic(topic)
    return (c.where(F.col("reason").isNotNull())
            .select(offset, "value", "reason")
            .dropDuplicates([offset]))


def dedupe_copies(events: DataFrame) -> DataFrame:
    """One event per group of copies (equal op, id, owner, payload and time), the lowest seq.

    Offsets never identify copies: a redelivered event has a new offset.  The
    grouping is on the event's content, so partial aggregation combines copies
    before the shuffle and a hot owner is spread over its many distinct events.
    """
    rest = [c for c in EVENT_COLUMNS if c != "seq"]
    return events.groupBy(*rest).agg(F.min("seq").alias("seq")).select(*EVENT_COLUMNS)


def redelivered_values(topic: DataFrame, offset: str = "topic_offset") -> DataFrame:
    """Record texts stored at more than one offset, with copy count and offset range.

    Comparing whole texts would shuffle every record's full value.  Instead a
    64-bit hash of the text is grouped first (a few bytes per record); only
    records whose hash occurs at two or more offsets take part in the exact
    grouping by text, so hash collisions cannot produce wrong answers.
    """
    hashed = topic.select(offset, "value", F.xxhash64("value").alias("_h"))
    candidates = (hashed.groupBy("_h").agg(F.count_distinct(offset).alias("_n"))
                  .where(F.col("_n") >= 2).select("_h"))
    return (hashed.join(candidates, "_h", "left_semi")
            .groupBy("value")
            .agg(F.count_distinct(offset).alias("copies"),
                 F.min(offset).alias("first_offset"),
                 F.max(offset).alias("last_offset"))
            .where(F.col("copies") >= 2))


# --- SQL statements of the same results, for DuckDB over the topic table ----------------

TOPIC_DECODED_SQL = """
WITH topic_once AS (
  SELECT DISTINCT topic_offset, topic_partition, published_at, value FROM change_topic),
topic_parsed AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT'
                 THEN TRY_CAST(value AS JSON) END AS j
  FROM topic_once),
topic_typed AS (
  SELECT *,
    json_type(j, '$.op') AS op_k, json_type(j, '$.id') AS id_k, json_type(j, '$.assetInfo') AS in_k,
    CASE WHEN json_type(j, '$.op') = 'VARCHAR' THEN json_extract_string(j, '$.op') END AS op,
    CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.id') AS INTEGER) END AS id,
    CASE WHEN json_type(j, '$.ownerId') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.ownerId') AS INTEGER) END AS owner_id,
    CASE WHEN json_type(j, '$.assetInfo') = 'VARCHAR' THEN json_extract_string(j, '$.assetInfo') END AS asset_info,
    CASE WHEN json_type(j, '$.ts_ms') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.ts_ms') AS BIGINT) END AS ts_ms
  FROM topic_parsed),
decoded AS (
  SELECT topic_offset AS seq, topic_partition, op, id, owner_id, asset_info, ts_ms
  FROM topic_typed
  WHERE j IS NOT NULL
    AND list_sort(json_keys(j)) = ['assetInfo', 'id', 'op', 'ownerId', 'ts_ms']
    AND op IS NOT NULL AND owner_id IS NOT NULL AND ts_ms IS NOT NULL
    AND (id IS NOT NULL OR (op = 'd' AND id_k = 'NULL'))
    AND (asset_info IS NOT NULL OR (op = 'd' AND in_k = 'NULL')))
"""

DECODED_EVENTS_SQL = TOPIC_DECODED_SQL + "SELECT seq, op, id, owner_id, asset_info, ts_ms FROM decoded"

COPIES_DROPPED_SQL = TOPIC_DECODED_SQL + """
SELECT min(seq) AS seq, op, id, owner_id, asset_info, ts_ms FROM decoded
GROUP BY op, id, owner_id, asset_info, ts_ms
"""

REDELIVERED_VALUES_SQL = """
SELECT value, count(DISTINCT topic_offset) AS copies, min(topic_offset) AS first_offset,
       max(topic_offset) AS last_offset
FROM change_topic GROUP BY value HAVING count(DISTINCT topic_offset) >= 2
"""

TOPIC_READ_SQL = "SELECT DISTINCT topic_offset, topic_partition, published_at, value FROM change_topic"


def _feed_events_sql() -> str:
    from tidemark.operators.envelope import FEED_CHANGE_EVENTS_SQL
    return FEED_CHANGE_EVENTS_SQL


ENCODED_EVENTS_SQL = f"""
SELECT seq, CAST(json_object('op', op, 'id', id, 'ownerId', owner_id, 'assetInfo', asset_info, 'ts_ms', ts_ms)
                 AS VARCHAR) AS value
FROM ({_feed_events_sql()})
"""

TOPIC_RECORDS_SQL = f"""
SELECT CAST(owner_id AS VARCHAR) AS key,
       CAST(json_object('op', op, 'id', id, 'ownerId', owner_id, 'assetInfo', asset_info, 'ts_ms', ts_ms)
            AS VARCHAR) AS value, seq
FROM ({_feed_events_sql()})
"""

TOPIC_WRITE_SQL = f"SELECT seq, key, value FROM ({TOPIC_RECORDS_SQL})"

EVENT_TIMES_SQL = TOPIC_DECODED_SQL + """
SELECT seq, ts_ms, timezone('UTC', make_timestamp(ts_ms * 1000)) AS event_time FROM decoded
"""

OP_ROUTES_SQL = TOPIC_DECODED_SQL + """
SELECT seq, op, CASE WHEN op = 'd' THEN 'delete' ELSE 'upsert' END AS route FROM decoded
WHERE op IN ('c', 'u', 'd')
"""

HOURLY_COUNTS_SQL = TOPIC_DECODED_SQL + """
SELECT timezone('UTC', make_timestamp((ts_ms - (ts_ms % 3600000 + 3600000) % 3600000) * 1000)) AS hour,
       op, count(*) AS events
FROM decoded GROUP BY 1, 2
"""

DECODE_REJECTS_SQL = f"""
WITH topic_once AS (SELECT DISTINCT topic_offset, value FROM change_topic),
checked AS (
  SELECT *, COALESCE(json_valid(value), false) AS is_json,
         CASE WHEN json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT'
              THEN TRY_CAST(value AS JSON) END AS j
  FROM topic_once),
typed AS (
  SELECT *,
    CASE WHEN json_type(j, '$.op') = 'VARCHAR' THEN json_extract_string(j, '$.op') END AS op,
    json_type(j, '$.id') AS id_k, json_type(j, '$.ownerId') AS ow_k, json_type(j, '$.assetInfo') AS in_k,
    json_type(j, '$.ts_ms') AS ts_k, json_type(j, '$.op') AS op_k,
    CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.id') AS INTEGER) END AS id,
    CASE WHEN json_type(j, '$.ownerId') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.ownerId') AS INTEGER) END AS owner_id,
    CASE WHEN json_type(j, '$.ts_ms') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.ts_ms') AS BIGINT) END AS ts_ms
  FROM checked),
reasons AS (
  SELECT topic_offset, value,
    CASE
      WHEN value IS NULL OR trim(value, chr(32) || chr(9) || chr(10) || chr(13)) = '' THEN 'null_value'
      WHEN NOT is_json THEN 'not_json'
      WHEN j IS NULL THEN 'not_object'
      WHEN list_sort(json_keys(j)) <> ['assetInfo', 'id', 'op', 'ownerId', 'ts_ms'] THEN 'unexpected_keys'
      WHEN op_k = 'NULL' OR ow_k = 'NULL' OR ts_k = 'NULL'
           OR (id_k = 'NULL' AND COALESCE(op, '') <> 'd') OR (in_k = 'NULL' AND COALESCE(op, '') <> 'd')
        THEN 'missing_field'
      WHEN op IS NULL OR owner_id IS NULL OR ts_ms IS NULL
           OR (id IS NULL AND NOT (op = 'd' AND id_k = 'NULL'))
           OR (in_k <> 'VARCHAR' AND NOT (op = 'd' AND in_k = 'NULL')) THEN 'bad_type'
    END AS reason
  FROM typed)
SELECT topic_offset, value, reason FROM reasons WHERE reason IS NOT NULL
"""
