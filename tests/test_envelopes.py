"""Change envelopes: the reference's mapper cases, malformed input and the split law."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tidemark.operators import envelope
from tidemark.spec import FEED_SCHEMA


def feed(spark, values):
    return spark.createDataFrame([(i, 0, None, v) for i, v in enumerate(values)], FEED_SCHEMA)


def envelope_text(op, ts, before=None, after=None, **extra):
    body = {"before": before, "after": after, "op": op, "ts_ms": ts}
    body.update(extra)
    return json.dumps(body, ensure_ascii=False)


def row(i, o, a):
    return {"id": i, "owner_id": o, "asset_info": a}


def events(spark, values):
    return [tuple(r) for r in envelope.change_events(feed(spark, values)).orderBy("seq").collect()]


def test_create_update_delete(spark):
    vals = [envelope_text("c", 1672531200000, after=row(101, 123, "some_asset_info")),
            envelope_text("u", 1672534800000, before=row(101, 123, "old_asset_info"),
                          after=row(101, 123, "new_asset_info")),
            envelope_text("d", 1672538400000, before=row(101, 123, "some_asset_info"))]
    assert events(spark, vals) == [
        (0, "c", 101, 123, "some_asset_info", 1672531200000),
        (1, "u", 101, 123, "new_asset_info", 1672534800000),
        (2, "d", 101, 123, None, 1672538400000)]


def test_truncated_json_gives_no_event(spark):
    assert events(spark, ['{"op":"c",']) == []


MALFORMED = {
    "truncated": ('{"op":"c","ts_ms":1,"after":{"id":1,', "not_json"),
    "empty": ("", "null_value"),
    "blank": (" \t\n", "null_value"),
    "null": (None, "null_value"),
    "array": ('[' + envelope_text("c", 1, after=row(1, 2, "a")) + ']', "not_object"),
    "two envelopes": (envelope_text("c", 1, after=row(1, 2, "a")) + "\n" + envelope_text("c", 2, after=row(1, 2, "b")),
                      "not_json"),
    "no asset_info": (envelope_text("c", 1, after={"id": 1, "owner_id": 2}), "missing_field"),
    "old layout": (envelope_text("c", 1, after={"id": 1, "user_id": 2, "account": "a"}), "missing_field"),
    "asset_info null": (envelope_text("c", 1, after=row(1, 2, None)), "missing_field"),
    "owner null": (envelope_text("u", 1, before=row(1, 2, "a"), after=row(1, None, "a")), "missing_field"),
    "id as text": (envelope_text("c", 1, after=row("12", 2, "a")), "bad_type"),
    "id above 32 bits": (envelope_text("c", 1, after=row(3000000000, 2, "a")), "bad_type"),
    "asset_info not text": (envelope_text("c", 1, after=row(1, 2, 5)), "bad_type"),
    "fractional time": ('{"op":"c","ts_ms":1.5,"after":{"id":1,"owner_id":2,"asset_info":"a"}}', "bad_type"),
    "truncate op, no images": (envelope_text("t", 1), "missing_field"),
    "no op": ('{"ts_ms":1,"after":{"id":1,"owner_id":2,"asset_info":"a"}}', "missing_field"),
}


@pytest.mark.parametrize("name", sorted(MALFORMED))
def test_malformed_reason(spark, name):
    value, reason = MALFORMED[name]
    got = envelope.feed_rejects(feed(spark, [value])).collect()
    assert [(r.value, r.reason) for r in got] == [(value, reason)]


def test_delete_needs_no_payload_and_keeps_text_exactly(spark):
    vals = [envelope_text("d", 5, before={"id": 1, "owner_id": 2}),
            envelope_text("c", 6, after=row(3, 4, "  Ｈangul가 \t🔥 ")),
            '{ "ts_ms" : 7 , "op":"u", "after" : {"asset_info":"\\u00e9", "owner_id":4,"id":3}, "before":null}']
    assert events(spark, vals) == [(0, "d", 1, 2, None, 5), (1, "c", 3, 4, "  Ｈangul가 \t🔥 ", 6),
                                   (2, "u", 3, 4, "é", 7)]


def test_other_tables_dropped_and_split_law(spark):
    src = {"db": "gamedb", "table": "item_asset"}
    vals = [envelope_text("c", 1, after=row(1, 2, "a"), source=src),
            envelope_text("c", 1, after=row(1, 2, "a"), source={"db": "gamedb", "table": "wallet"}),
            envelope_text("c", 1, after=row(1, 2, "a"), source={"db": "GameDB", "table": "item_asset"}),
            envelope_text("c", 1, after=row("x", 2, "a"), source=src),
            None, "[1]"]
    f = feed(spark, vals)
    c = envelope.classify_feed(f)
    counts = {r.status: r["count"] for r in c.groupBy("status").count().collect()}
    assert counts == {"valid": 1, "dropped": 2, "reject": 3}
    assert envelope.table_filter(f).count() == 2  # the valid one and the one with a bad id


def test_row_image_and_summary(spark):
    vals = [envelope_text("d", 5, before=row(1, 2, "gone"), after=None),
            envelope_text("r", 6, after=row(3, 4, "snap"), source={"db": "gamedb", "table": "item_asset"}),
            "nope"]
    imgs = [tuple(r) for r in envelope.row_images(feed(spark, vals)).orderBy("feed_offset").collect()]
    assert imgs == [(0, "d", 1, 2, "gone"), (1, "r", 3, 4, "snap")]
    summ = envelope.envelope_summary(feed(spark, vals)).orderBy("feed_offset").collect()
    assert [tuple(r) for r in summ] == [
        (0, True, "d", 5, None, None, True, False),
        (1, True, "r", 6, "gamedb", "item_asset", False, True),
        (2, False, None, None, None, None, None, None)]


def test_ownership_transfer(spark):
    vals = [envelope_text("u", 9, before=row(1, 2, "a"), after=row(1, 3, "a")),
            envelope_text("u", 9, before=row(1, 2, "a"), after=row(1, 2, "b"))]
    got = [tuple(r) for r in envelope.ownership_transfers(feed(spark, vals)).collect()]
    assert got == [(0, 1, 2, 3, 9)]


def test_schema_drift_lists_layouts(spark):
    vals = [envelope_text("u", 9, before=row(1, 2, "a"), after={"id": 1, "owner_id": 2, "asset_info": "b",
                                                               "registered_at": 5})]
    got = {tuple(r.fields): r.images for r in envelope.schema_drift(feed(spark, vals)).collect()}
    assert got == {("asset_info", "id", "owner_id"): 1, ("asset_info", "id", "owner_id", "registered_at"): 1}


def test_whitespace_and_key_order_do_not_matter(spark):
    a = envelope_text("c", 1, after=row(1, 2, "x"))
    b = json.dumps(json.loads(a), indent=2, sort_keys=True)
    assert [e[1:] for e in events(spark, [a])] == [e[1:] for e in events(spark, [b])]
    assert F is not None
