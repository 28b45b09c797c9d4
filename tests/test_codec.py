"""The topic's wire format: encoding, strict decoding and copies."""

from __future__ import annotations

import json

import pytest

from helpers import ev, events_df
from tidemark.operators import codec
from tidemark.spec import TOPIC_SCHEMA


def topic(spark, values):
    return spark.createDataFrame([(i, 0, None, v) for i, v in enumerate(values)], TOPIC_SCHEMA)


def test_encode_keys_in_order_with_nulls(spark):
    e = events_df(spark, [ev(1, "d", 5, 6, None, 7)])
    v = codec.encode_events(e).first().value
    assert list(json.loads(v)) == ["op", "id", "ownerId", "assetInfo", "ts_ms"]
    assert json.loads(v) == {"op": "d", "id": 5, "ownerId": 6, "assetInfo": None, "ts_ms": 7}


def test_round_trip(spark):
    rows = [ev(1, "c", 5, 6, "héllo\t\"q\" 🔥", 7), ev(2, "d", None, 6, None, 8), ev(3, "r", 1, 2, "", -5)]
    enc = codec.encode_events(events_df(spark, rows)).withColumnRenamed("seq", "topic_offset")
    back = codec.decode_records(enc.selectExpr("topic_offset", "0 AS topic_partition",
                                               "CAST(NULL AS TIMESTAMP) AS published_at", "value"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


REJECTS = {
    "extra key": ('{"op":"c","id":1,"ownerId":2,"assetInfo":"a","ts_ms":3,"schemaVersion":2}', "unexpected_keys"),
    "missing key": ('{"op":"c","id":1,"ownerId":2,"ts_ms":3}', "unexpected_keys"),
    "truncated": ('{"op":"c","id":1,"ownerId":2,"assetIn', "not_json"),
    "null payload on update": ('{"op":"u","id":1,"ownerId":2,"assetInfo":null,"ts_ms":3}', "missing_field"),
    "null id on create": ('{"op":"c","id":null,"ownerId":2,"assetInfo":"a","ts_ms":3}', "missing_field"),
    "owner as text": ('{"op":"c","id":1,"ownerId":"2","assetInfo":"a","ts_ms":3}', "bad_type"),
}


@pytest.mark.parametrize("name", sorted(REJECTS))
def test_decode_rejects(spark, name):
    value, reason = REJECTS[name]
    t = topic(spark, [value])
    assert codec.decode_records(t).count() == 0
    assert [(r.value, r.reason) for r in codec.decode_rejects(t).collect()] == [(value, reason)]


def test_coerced_values_are_kept(spark):
    t = topic(spark, ['{"op":"u","id":0,"ownerId":0,"assetInfo":"null","ts_ms":3}',
                      '{"op":"d","id":null,"ownerId":4,"assetInfo":null,"ts_ms":5}'])
    assert sorted(tuple(r) for r in codec.decode_records(t).collect()) == [
        (0, "u", 0, 0, "null", 3), (1, "d", None, 4, None, 5)]


def test_copies_of_an_offset_count_once_and_redeliveries_are_found(spark):
    v = '{"op":"c","id":1,"ownerId":2,"assetInfo":"a","ts_ms":3}'
    t = spark.createDataFrame([(1, 0, None, v), (1, 0, None, v), (9, 1, None, v)], TOPIC_SCHEMA)
    assert codec.decode_records(t).count() == 2
    assert [tuple(r) for r in codec.dedupe_copies(codec.decode_records(t)).collect()] == [(1, "c", 1, 2, "a", 3)]
    assert [tuple(r) for r in codec.redelivered_values(t).collect()] == [(v, 2, 1, 9)]
