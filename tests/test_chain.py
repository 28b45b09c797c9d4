"""The split-key chain, bucket edges and scan spreading."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidemark.operators.chain import bucket_column, next_in_order, order_splits
from tidemark.sources.tables import spread_scan


def brute_next(rows, closes):
    """For each (key, seq, value, closes) row: value of the next row of the key by seq that closes."""
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        rs.sort(key=lambda r: r[1])
        for i, r in enumerate(rs):
            nxt = next((x[2] for x in rs[i + 1:] if (x[3] or not closes)), None)
            out[(key, r[1])] = nxt
    return out


def test_next_in_order_split_equals_plain_and_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), s, rnd.randrange(1000), rnd.random() < 0.4) for s in range(300)]
    df = spark.createDataFrame(rows, "k int, seq long, v long, c boolean")
    for closes in (False, True):
        cond = F.col("c") if closes else None
        want = brute_next(rows, closes)
        plain = next_in_order(df, ["k"], ["seq"], F.col("v"), "n", closes=cond)
        split = next_in_order(bucket_column(df, "seq", [37.5, 120.5, 121.5, 250.5], "b"), ["k"], ["seq"],
                              F.col("v"), "n", closes=cond, bucket="b")
        for got in (plain, split):
            assert {(r.k, r.seq): r.n for r in got.collect()} == want


def test_order_splits_only_cut_large_logs(spark):
    df = spark.range(1000).withColumnRenamed("id", "seq")
    assert order_splits(df, "seq", 5000) is None
    edges = order_splits(df, "seq", 100)
    assert edges == sorted(edges) and 5 <= len(edges) <= 9
    assert order_splits(df, "seq", 100, count=50) is None


def test_spread_leaves_parallel_scans_alone(spark):
    wide = spark.range(0, 1000, 1, 16)
    assert spread_scan(wide, 8) is wide
    narrow = spark.range(0, 1000, 1, 1)
    assert spread_scan(narrow, 8).rdd.getNumPartitions() == 8
