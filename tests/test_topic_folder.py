"""The topic folder: appends, at-least-once copies, stream reads, snapshot envelopes."""

from __future__ import annotations

from helpers import ev, events_df
from tidemark.functions.time import utc
from tidemark.operators import codec, envelope
from tidemark.sources import feed, topic
from tidemark.spec import FEED_SCHEMA


def test_appends_and_copies_read_once(spark, scratch):
    recs = codec.topic_records(events_df(spark, [ev(1, "c", 1, 7, "A", 10), ev(2, "d", 1, 7, None, 20)]))
    folder = f"{scratch}/topic"
    topic.append_batch(recs, folder)
    topic.append_batch(recs, folder)          # a retried delivery stores the records again
    got = sorted(tuple(r) for r in topic.read_topic(spark, folder).collect())
    assert [(k, s) for k, _, s in got] == [("7", 1), ("7", 2)]


def test_stream_append_and_stream_read(spark, scratch):
    recs = codec.topic_records(events_df(spark, [ev(i, "u", 1, i % 3, "x", i) for i in range(6)]))
    src = f"{scratch}/src"
    recs.write.parquet(src)
    stream = spark.readStream.schema(topic.TOPIC_RECORD_SCHEMA).parquet(src)
    q = topic.append_stream(stream, f"{scratch}/topic", f"{scratch}/ck")
    q.awaitTermination()
    q2 = (topic.stream_topic(spark, f"{scratch}/topic").writeStream.format("parquet")
          .option("path", f"{scratch}/copy").option("checkpointLocation", f"{scratch}/ck2")
          .trigger(availableNow=True).start())
    q2.awaitTermination()
    assert topic.read_topic(spark, f"{scratch}/copy").count() == 6


def test_snapshot_envelopes_parse_back_as_reads(spark):
    snap = spark.createDataFrame([(1, 7, "a\\tb"), (2, 8, "")], "id bigint, owner_id int, asset_info string")
    env = feed.snapshot_envelopes(snap, utc(2025, 6, 1))
    f = env.selectExpr("id AS feed_offset", "0 AS feed_partition", "CAST(NULL AS TIMESTAMP) AS arrived_at", "value")
    got = sorted(tuple(r) for r in envelope.change_events(spark.createDataFrame(f.rdd, FEED_SCHEMA)).collect())
    assert got == [(1, "r", 1, 7, "a\\tb", 1748736000000), (2, "r", 2, 8, "", 1748736000000)]
