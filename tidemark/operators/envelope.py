"""Change envelopes: table filter, parse, row image, change events and rejects.

A change envelope is one JSON object ``{"before", "after", "source", "op",
"ts_ms", ...}`` whose row images are ``{"id", "owner_id", "asset_info"}``.
All operators here are narrow (no shuffle): they parse each record once and
derive every column from the same parsed value, inside the scan's stage,
over the feed read as a batch or as a stream alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.spec import SOURCE_DB, SOURCE_TABLE

_V = "_envelope"


_PATHS = {
    "op": "$[0].op", "ts": "$[0].ts_ms", "db": "$[0].source.db", "table": "$[0].source.table",
    "source": "$[0].source", "before": "$[0].before", "after": "$[0].after",
    "b_id": "$[0].before.id", "a_id": "$[0].after.id",
    "b_owner": "$[0].before.owner_id", "a_owner": "$[0].after.owner_id",
    "b_info": "$[0].before.asset_info", "a_info": "$[0].after.asset_info",
}


def parse_envelopes(feed: DataFrame, value: str = "value") -> DataFrame:
    """Add the parsed envelope and the typed top-level fields.

    Added columns: ``is_object``; ``op`` / ``ts_ms`` (typed or null) with their
    JSON kinds ``op_kind`` / ``ts_kind``; ``source_db`` / ``source_table``;
    ``before_kind`` / ``after_kind``; and the row image chosen by op (before
    for ``"d"``, after otherwise) as ``img_kind``, ``id``, ``owner_id``,
    ``asset_info`` with their kinds.  ``_envelope`` holds the parsed value.
    Each record is parsed once and each field read once.
    """
    df = J.with_parsed(feed, F.col(value), _V)
    w = F.col(_V)
    df = J.materialize(df, {f"_k_{n}": J.kind(w, p) for n, p in _PATHS.items()})
    k = {n: F.col(f"_k_{n}") for n in _PATHS}

    def typed(n, reader):
        return reader(w, _PATHS[n], k[n])

    df = J.materialize(df, {
        "_op": typed("op", J.string), "_ts": typed("ts", J.int64),
        "_db": typed("db", J.string), "_table": typed("table", J.string),
        "_b_id": typed("b_id", J.int32), "_a_id": typed("a_id", J.int32),
        "_b_owner": typed("b_owner", J.int32), "_a_owner": typed("a_owner", J.int32),
        "_b_info": typed("b_info", J.string), "_a_info": typed("a_info", J.string),
    })
    is_delete = F.coalesce(F.col("_op") == F.lit("d"), F.lit(False))

    def pick(before: str, after: str) -> Column:
        return F.when(is_delete, F.col(before)).otherwise(F.col(after))

    return df.select(
        *[F.col(c) for c in feed.columns], w,
        w.isNotNull().alias("is_object"),
        k["op"].alias("op_kind"), F.col("_op").alias("op"),
        k["ts"].alias("ts_kind"), F.col("_ts").alias("ts_ms"),
        F.col("_db").alias("source_db"), F.col("_table").alias("source_table"),
        k["source"].alias("source_kind"),
        k["before"].alias("before_kind"), k["after"].alias("after_kind"),
        pick("_k_before", "_k_after").alias("img_kind"),
        pick("_k_b_id", "_k_a_id").alias("id_kind"), pick("_b_id", "_a_id").alias("id"),
        pick("_k_b_owner", "_k_a_owner").alias("owner_kind"), pick("_b_owner", "_a_owner").alias("owner_id"),
        pick("_k_b_info", "_k_a_info").alias("info_kind"), pick("_b_info", "_a_info").alias("asset_info"),
        F.col("_b_owner").alias("before_owner_id"), F.col("_b_info").alias("before_asset_info"),
    )


def other_table(db: str = SOURCE_DB, table: str = SOURCE_TABLE) -> Column:
    """Parsed envelope that names another database or table (case-sensitive)."""
    return F.col("is_object") & (
        F.coalesce(F.col("source_db") != F.lit(db), F.lit(False))
        | F.coalesce(F.col("source_table") != F.lit(table), F.lit(False)))


def table_filter(feed: DataFrame, db: str = SOURCE_DB, table: str = SOURCE_TABLE,
                 keep: list[str] | None = None) -> DataFrame:
    """Records whose envelope names exactly ``db``.``table`` in its source block."""
    keep = keep or ["feed_offset", "value"]
    p = parse_envelopes(feed)
    return p.where(F.col("is_object")
                   & (F.col("source_db") == F.lit(db))
                   & (F.col("source_table") == F.lit(table))).select(*keep)


def envelope_summary(feed: DataFrame) -> DataFrame:
    """Top-level op, capture time and source of each record (nulls for non-objects)."""
    p = parse_envelopes(feed)
    obj = F.col("is_object")
    return p.select(
        "feed_offset",
        "is_object",
        F.when(obj, F.col("op")).alias("op"),
        F.when(obj, F.col("ts_ms")).alias("ts_ms"),
        F.when(obj, F.col("source_db")).alias("source_db"),
        F.when(obj, F.col("source_table")).alias("source_table"),
        F.when(obj, J.is_object(F.col("before_kind"))).alias("has_before"),
        F.when(obj, J.is_object(F.col("after_kind"))).alias("has_after"),
    )


def row_images(feed: DataFrame) -> DataFrame:
    """The row image each envelope carries: before for deletes, after for every other op."""
    p = parse_envelopes(feed)
    return p.where(F.col("is_object") & F.col("op").isNotNull() & J.is_object(F.col("img_kind"))) \
        .select("feed_offset", "op", "id", "owner_id", "asset_info")


def _validity_flags(p: DataFrame, needs_payload: Column | None = None) -> DataFrame:
    """Add the boolean columns the reject reason is chosen from.

    Kept as separate, simple columns so that the reason is a short CASE over
    booleans: generated code stays small and every parsed field is read once.
    """
    if needs_payload is None:
        needs_payload = F.coalesce(F.col("op") != F.lit("d"), F.lit(True))
    img_obj = J.is_object(F.col("img_kind"))
    missing = (J.is_absent(F.col("op_kind")) | J.is_absent(F.col("ts_kind"))
               | J.is_absent(F.col("img_kind"))
               | (img_obj & (J.is_absent(F.col("id_kind")) | J.is_absent(F.col("owner_kind"))
                             | (needs_payload & J.is_absent(F.col("info_kind"))))))
    bad = (F.col("op").isNull() | F.col("ts_ms").isNull() | ~img_obj
           | F.col("id").isNull() | F.col("owner_id").isNull()
           | (needs_payload & F.col("asset_info").isNull()))
    return p.select(
        "*",
        J.blank(F.col("value")).alias("_blank"),
        F.when(~F.col("is_object") & ~J.blank(F.col("value")),
               J.parse_one(F.col("value")).isNotNull()).alias("_other_json"),
        missing.alias("_missing"),
        bad.alias("_bad")).drop(_V)


def reject_reason() -> Column:
    """Why a parsed envelope is not a valid change event, or null when it is valid.

    The first reason that applies wins: null_value, not_json, not_object,
    missing_field (op, ts_ms, row image, id, owner_id or a needed asset_info
    absent or JSON null) and bad_type (present with the wrong type or out of
    range).  ``asset_info`` is needed unless the op is ``"d"``.  Reads the
    columns added by ``_validity_flags``.
    """
    return (F.when(F.col("_blank"), F.lit("null_value"))
            .when(~F.col("is_object") & ~F.col("_other_json"), F.lit("not_json"))
            .when(~F.col("is_object"), F.lit("not_object"))
            .when(F.col("_missing"), F.lit("missing_field"))
            .when(F.col("_bad"), F.lit("bad_type")))


def classify_feed(feed: DataFrame, db: str = SOURCE_DB, table: str = SOURCE_TABLE) -> DataFrame:
    """Parsed feed with ``status`` (``valid`` / ``reject`` / ``dropped``) and ``reason``."""
    p = _validity_flags(parse_envelopes(feed))
    p = p.select("*", other_table(db, table).alias("_dropped"), reject_reason().alias("_reason"))
    return p.select(
        "*",
        F.when(F.col("_dropped"), F.lit("dropped"))
         .when(F.col("_reason").isNull(), F.lit("valid"))
         .otherwise(F.lit("reject")).alias("status"),
        F.when(~F.col("_dropped"), F.col("_reason")).alias("reason"),
    )


def change_events(feed: DataFrame, db: str = SOURCE_DB, table: str = SOURCE_TABLE,
                  extra: list[str] | None = None) -> DataFrame:
    """Valid envelopes of the captured table as flat five-field change events.

    ``seq`` is the feed position; ``asset_info`` is null for deletes.  Ops
    other than c, u and d pass through; redeliveries stay separate rows.
    """
    c = classify_feed(feed, db, table)
    cols = [F.col("feed_offset").alias("seq"), "op", "id", "owner_id",
            F.when(F.col("op") != F.lit("d"), F.col("asset_info")).alias("asset_info"), "ts_ms"]
    return c.where(F.col("status") == F.lit("valid")).select(*cols, *(extra or []))


def change_events_with_before_owner(feed: DataFrame, db: str = SOURCE_DB,
                                    table: str = SOURCE_TABLE) -> DataFrame:
    """Valid change events plus ``before_owner_id``: the owner in the before image (32-bit integer), else null."""
    c = classify_feed(feed, db, table)
    cols = [F.col("feed_offset").alias("seq"), "op", "id", "owner_id",
            F.when(F.col("op") != F.lit("d"), F.col("asset_info")).alias("asset_info"), "ts_ms",
            "before_owner_id"]
    return c.where(F.col("status") == F.lit("valid")).select(*cols)


def feed_rejects(feed: DataFrame, db: str = SOURCE_DB, table: str = SOURCE_TABLE,
                 extra: list[str] | None = None) -> DataFrame:
    """Invalid records of the captured table with their raw text and the reason."""
    c = classify_feed(feed, db, table)
    return c.where(F.col("status") == F.lit("reject")).select(
        "feed_offset", "value", "reason", *(extra or []))


def table_mix(feed: DataFrame) -> DataFrame:
    """Records per named source database, table and op, with how many are valid change events.

    Shows what the table filter keeps and drops and how clean each stream is;
    records that are not one JSON object are counted under null names.
    """
    p = _validity_flags(parse_envelopes(feed)).select("*", reject_reason().alias("_reason"))
    return p.groupBy("source_db", "source_table", "op").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_reason").isNull(), 1)).alias("valid"))


def ownership_transfers(feed: DataFrame, db: str = SOURCE_DB, table: str = SOURCE_TABLE) -> DataFrame:
    """Valid updates whose before and after images name different owners."""
    c = classify_feed(feed, db, table)
    from_owner = F.col("before_owner_id")
    return (c.where((F.col("status") == F.lit("valid")) & (F.col("op") == F.lit("u")))
            .select(F.col("feed_offset").alias("seq"), "id", from_owner.alias("from_owner"),
                    F.col("owner_id").alias("to_owner"), "ts_ms")
            .where(F.col("from_owner").isNotNull() & (F.col("from_owner") != F.col("to_owner"))))


def image_layouts(feed: DataFrame, db: str = SOURCE_DB, table: str = SOURCE_TABLE) -> DataFrame:
    """Every object row image of the captured table (or of envelopes without a source) with its keys."""
    p = parse_envelopes(feed)
    w = F.col(_V)
    ours = F.col("is_object") & (
        J.is_absent(F.col("source_kind"))
        | (F.coalesce(F.col("source_db") == F.lit(db), F.lit(False))
           & F.coalesce(F.col("source_table") == F.lit(table), F.lit(False))))
    images = F.array(
        F.when(J.is_object(F.col("before_kind")), F.array_sort(J.object_keys(w, "$[0].before"))),
        F.when(J.is_object(F.col("after_kind")), F.array_sort(J.object_keys(w, "$[0].after"))))
    return (p.where(ours)
            .select("arrived_at", F.explode(images).alias("fields"))
            .where(F.col("fields").isNotNull()))


def schema_drift(feed: DataFrame, db: str = SOURCE_DB, table: str = SOURCE_TABLE) -> DataFrame:
    """Row-image layouts seen in the feed, how often and when they first and last arrived."""
    return (image_layouts(feed, db, table)
            .groupBy("fields")
            .agg(F.count(F.lit(1)).alias("images"),
                 F.min("arrived_at").alias("first_arrival"),
                 F.max("arrived_at").alias("last_arrival")))


# --- SQL statements of the same results, for DuckDB over the feed table -----------------
# Used by the tests as an independent statement of what each operator returns.

_WS = "chr(32) || chr(9) || chr(10) || chr(13)"

FEED_CLASSIFIED_SQL = f"""
WITH feed_parsed AS (
  SELECT feed_offset, feed_partition, arrived_at, value,
         COALESCE(json_valid(value), false) AS is_json,
         CASE WHEN json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT'
              THEN TRY_CAST(value AS JSON) END AS j
  FROM asset_feed),
feed_fields AS (
  SELECT *,
    json_type(j, '$.op') AS op_k, json_type(j, '$.ts_ms') AS ts_k,
    CASE WHEN json_type(j, '$.op') = 'VARCHAR' THEN json_extract_string(j, '$.op') END AS op,
    CASE WHEN json_type(j, '$.ts_ms') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.ts_ms') AS BIGINT) END AS ts_ms,
    CASE WHEN json_type(j, '$.source.db') = 'VARCHAR' THEN json_extract_string(j, '$.source.db') END AS source_db,
    CASE WHEN json_type(j, '$.source.table') = 'VARCHAR' THEN json_extract_string(j, '$.source.table') END AS source_table,
    json_type(j, '$.before') AS before_k, json_type(j, '$.after') AS after_k
  FROM feed_parsed),
feed_images AS (
  SELECT *, CASE WHEN op = 'd' THEN json_extract(j, '$.before') ELSE json_extract(j, '$.after') END AS img
  FROM feed_fields),
feed_typed AS (
  SELECT *,
    json_type(img) AS img_k, json_type(img, '$.id') AS id_k, json_type(img, '$.owner_id') AS ow_k,
    json_type(img, '$.asset_info') AS in_k,
    CASE WHEN json_type(img, '$.id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(img, '$.id') AS INTEGER) END AS id,
    CASE WHEN json_type(img, '$.owner_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(img, '$.owner_id') AS INTEGER) END AS owner_id,
    CASE WHEN json_type(img, '$.asset_info') = 'VARCHAR' THEN json_extract_string(img, '$.asset_info') END AS asset_info
  FROM feed_images),
feed_classified AS (
  SELECT *,
    (j IS NOT NULL AND ((source_db IS NOT NULL AND source_db <> 'gamedb')
                        OR (source_table IS NOT NULL AND source_table <> 'item_asset'))) AS dropped,
    CASE
      WHEN value IS NULL OR trim(value, {_WS}) = '' THEN 'null_value'
      WHEN NOT is_json THEN 'not_json'
      WHEN j IS NULL THEN 'not_object'
      WHEN op_k IS NULL OR op_k = 'NULL' OR ts_k IS NULL OR ts_k = 'NULL' OR img_k IS NULL OR img_k = 'NULL'
           OR (img_k = 'OBJECT' AND (id_k IS NULL OR id_k = 'NULL' OR ow_k IS NULL OR ow_k = 'NULL'
                OR (COALESCE(op, '') <> 'd' AND (in_k IS NULL OR in_k = 'NULL')))) THEN 'missing_field'
      WHEN op IS NULL OR ts_ms IS NULL OR img_k <> 'OBJECT' OR id IS NULL OR owner_id IS NULL
           OR (COALESCE(op, '') <> 'd' AND asset_info IS NULL) THEN 'bad_type'
    END AS reason
  FROM feed_typed)
"""

FEED_CHANGE_EVENTS_SQL = FEED_CLASSIFIED_SQL + """
SELECT feed_offset AS seq, op, id, owner_id, CASE WHEN op <> 'd' THEN asset_info END AS asset_info, ts_ms
FROM feed_classified WHERE NOT dropped AND reason IS NULL
"""

FEED_REJECTS_SQL = FEED_CLASSIFIED_SQL + """
SELECT feed_offset, value, reason FROM feed_classified WHERE NOT dropped AND reason IS NOT NULL
"""

ENVELOPE_SUMMARY_SQL = FEED_CLASSIFIED_SQL + """
SELECT feed_offset, j IS NOT NULL AS is_object, op, ts_ms, source_db, source_table,
       CASE WHEN j IS NOT NULL THEN COALESCE(before_k = 'OBJECT', false) END AS has_before,
       CASE WHEN j IS NOT NULL THEN COALESCE(after_k = 'OBJECT', false) END AS has_after
FROM feed_classified
"""

ROW_IMAGES_SQL = FEED_CLASSIFIED_SQL + """
SELECT feed_offset, op, id, owner_id, asset_info FROM feed_classified
WHERE j IS NOT NULL AND op IS NOT NULL AND img_k = 'OBJECT'
"""

TABLE_FILTER_SQL = FEED_CLASSIFIED_SQL + """
SELECT feed_offset, value FROM feed_classified
WHERE j IS NOT NULL AND source_db = 'gamedb' AND source_table = 'item_asset'
"""

OWNERSHIP_TRANSFERS_SQL = FEED_CLASSIFIED_SQL + """
SELECT feed_offset AS seq, id,
       TRY_CAST(json_extract_string(j, '$.before.owner_id') AS INTEGER) AS from_owner,
       owner_id AS to_owner, ts_ms
FROM feed_classified
WHERE NOT dropped AND reason IS NULL AND op = 'u'
  AND json_type(j, '$.before.owner_id') IN ('BIGINT', 'UBIGINT')
  AND TRY_CAST(json_extract_string(j, '$.before.owner_id') AS INTEGER) IS NOT NULL
  AND TRY_CAST(json_extract_string(j, '$.before.owner_id') AS INTEGER) <> owner_id
"""

SCHEMA_DRIFT_SQL = FEED_CLASSIFIED_SQL + """,
ours AS (
  SELECT * FROM feed_classified
  WHERE j IS NOT NULL AND (json_type(j, '$.source') IS NULL OR json_type(j, '$.source') = 'NULL'
                           OR (source_db = 'gamedb' AND source_table = 'item_asset'))),
images AS (
  SELECT arrived_at, list_sort(json_keys(j, '$.before')) AS fields FROM ours WHERE before_k = 'OBJECT'
  UNION ALL
  SELECT arrived_at, list_sort(json_keys(j, '$.after')) FROM ours WHERE after_k = 'OBJECT')
SELECT fields, count(*) AS images, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM images GROUP BY fields
"""

FEED_SCAN_SQL = "SELECT feed_offset, feed_partition, arrived_at, value FROM asset_feed"

TABLE_MIX_SQL = FEED_CLASSIFIED_SQL + """
SELECT source_db, source_table, op, count(*) AS records, count(*) FILTER (WHERE reason IS NULL) AS valid
FROM feed_classified GROUP BY 1, 2, 3
"""
