"""Physical plans: shuffles where expected, filters at the scan, no Python in the hot path."""

from __future__ import annotations

import re

from helpers import ev, events_df
from tidemark.operators import codec, envelope, history


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_shuffles_once(spark, scratch):
    """The owner partitioning serves the copies, the window and the primary-key replacement."""
    events_df(spark, [ev(i, "c", i % 3, i % 2, "x", i) for i in range(20)]).write.parquet(f"{scratch}/e")
    e = spark.read.parquet(f"{scratch}/e")
    p = plan(history.build_history(e, drop_copies=True))
    assert len(re.findall(r"Exchange hashpartitioning", p)) == 1, p
    # Split keys: one exchange for the (key, range) windows, small ones for the per-range table.
    p = plan(history.build_history(e, drop_copies=True, edges=[5.0, 10.0]))
    assert "Exchange hashpartitioning(owner_id#" in p and "_seq_bucket" in p


def test_parsing_runs_in_the_jvm(spark, scratch):
    spark.createDataFrame([(1, 0, None, "{}")], "feed_offset bigint, feed_partition int, arrived_at timestamp, "
                          "value string").write.parquet(f"{scratch}/f")
    f = spark.read.parquet(f"{scratch}/f")
    for df in (envelope.change_events(f), envelope.feed_rejects(f)):
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p, p
    t = f.withColumnRenamed("feed_offset", "topic_offset")
    assert "Python" not in plan(codec.decode_records(t))


def test_point_in_time_reads_only_needed_columns(spark, scratch):
    import datetime as dt

    from helpers import history_df
    from tidemark.operators import temporal

    t0 = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    history_df(spark, [(1, 100, t0, "a", None, True, "c")]).write.parquet(f"{scratch}/h")
    h = spark.read.parquet(f"{scratch}/h")
    p = plan(temporal.point_in_time(h, 100, t0))
    scan = next(line for line in p.split("\n") if "FileScan parquet" in line)
    assert "is_current" not in scan and "op_type" not in scan, scan
    assert "EqualTo(owner_id,100)" in scan, scan


def test_blocks_of_probes_are_not_broadcast(spark, scratch):
    """A small table of probes becomes many blocks; only a shuffle keeps them from being in one place."""
    from helpers import history_df
    from tidemark.functions.time import utc
    from tidemark.operators import temporal

    history_df(spark, [(1, 100, utc(2025, 5, 1), "a", None, True, "c")]).write.parquet(f"{scratch}/h")
    spark.createDataFrame([(1, 100, utc(2025, 5, 2))], "probe_id bigint, owner_id int, as_of timestamp").write.parquet(f"{scratch}/p")
    answers = temporal.probe_answers(spark.read.parquet(f"{scratch}/p"), spark.read.parquet(f"{scratch}/h"))
    join = next(line for line in plan(answers).split("\n") if "Join" in line and "blk" in line)
    assert "SortMergeJoin" in join, join
    assert answers.count() == 1
