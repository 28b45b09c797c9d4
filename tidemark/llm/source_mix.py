"""Mixing sources to target weights: whole documents whose words add up to each source's share.

Documents count by their exact number of words, so a source is a histogram
with one entry per length, however large it is.  A source's budget first takes
all its documents as often as it can, then the same part of every length, and a
subset-sum over the lengths left fits the remaining words exactly where a fit
exists.  Which documents of a length are taken follows from a seeded order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.stored import stored
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
# Words left to the subset-sum, and those of the longest document on top; it needs a few bytes for each.
FITTED_WORDS = 1 << 16
# Documents of one source and length that one task puts in order at most, on average.
GROUP_ROWS = 1_000_000
SLICES = 4096


def count_words(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size): the number of words of each whole text, 0 for null."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Splitting bytes cuts at space and the characters 9 to 13 only.
            sizes = [len(text.as_py().split()) if text.is_valid else 0 for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64())],
                                             ["doc_id", "source", "size"])

    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                       F.col("text").cast("string").cast("binary")).mapInArrow(
        count, "doc_id long, source string, size long")


def source_targets(sized: DataFrame, weights: Sequence[int] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """(source, place, source_size, target): the words each source should give, one row per source.

    Sources in the order of their names, null last, have the weights in turn.
    All words are shared by weight; what a source can't give with
    ``most_copies`` of each document goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "place", F.row_number().over(by_name) - 1)
    turns = F.array(*[F.lit(float(w)) for w in weights])
    totals = totals.withColumn("weight", F.get(turns, F.col("place") % len(weights))).withColumn(
        "most", F.col("source_size") * F.lit(float(most_copies)))
    # Sources reach their limit in this order as the share of a unit of weight rises.
    first_full = Window.orderBy(F.col("most") / F.col("weight"), "place")
    full_before = F.coalesce(F.sum("most").over(first_full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(first_full.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    share = totals.withColumn("share", (F.sum("source_size").over(everything) - full_before) / others)
    return share.select("source", "place", "source_size", F.least(
        "most", F.col("weight") * F.max("share").over(everything)).alias("target"))


def fit_budget(sizes: Sequence[int], counts: Sequence[int], budget: int) -> np.ndarray:
    """How many documents of each size to take so that their sizes add up to ``budget`` or as near as possible.

    Every size first gives the same part of its documents.  The words still
    missing are a bounded subset-sum problem: a bit for each reachable sum, and
    for each sum the step that reached it first.
    """
    total = sum(s * c for s, c in zip(sizes, counts))
    taken = np.array([c * budget // total for c in counts], np.int64) if total else np.zeros(len(sizes), np.int64)
    rest = budget - int(np.dot(taken, sizes))
    longest_first = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    for i in longest_first:
        more = min(counts[i] - int(taken[i]), max(0, rest - FITTED_WORDS) // sizes[i])
        taken[i] += more
        rest -= more * sizes[i]

    bits, limit = 1, (1 << 2 * rest + 1) - 1
    steps: list[tuple[int, int]] = []               # (size, documents) added together
    reached_by = np.full(2 * rest + 1, -1, np.int32)
    for i in longest_first:
        left, together = counts[i] - int(taken[i]), 1
        while left and not bits >> rest & 1:
            together = min(together, left)
            new = bits << sizes[i] * together & limit & ~bits if sizes[i] * together <= 2 * rest else 0
            if new:
                marks = np.frombuffer(new.to_bytes(2 * rest // 8 + 1, "little"), np.uint8)
                reached_by[np.flatnonzero(np.unpackbits(marks, bitorder="little"))] = len(steps)
                bits |= new
            steps.append((i, together))
            left, together = left - together, together * 2
    below = (bits & (1 << rest + 1) - 1).bit_length() - 1
    above = bits >> rest + 1
    above = rest + (above & -above).bit_length() if above else below
    at = below if rest - below <= above - rest or above == below else above
    while at:
        i, together = steps[reached_by[at]]
        taken[i] += together
        at -= sizes[i] * together
    return taken


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most_copies: int = MOST_COPIES,
                seed: int = 0) -> DataFrame:
    """How often each document is taken so that sources share the words by weight.

    Returns doc_id, source, size, source_size, target and taken (words, with
    repeats) for every row.  A document is taken whole, at most
    ``most_copies`` times; the same rows and seed give the same result.  Null
    and empty texts have size 0, a null source is a source of its own, rows
    that repeat a document count each, and other columns are dropped.
    """
    path = new_work_dir(docs.sparkSession, "source-mix")
    sized = stored(count_words(docs), f"{path}/sizes")
    targets = stored(source_targets(sized, weights, most_copies), f"{path}/targets")
    of_source = sized["source"].eqNullSafe(targets["source"])
    placed = sized.join(targets, of_source).select("doc_id", sized["source"], "size", "place", "source_size", "target")

    lengths = placed.where("size > 0").groupBy("place", "size").agg(
        F.count("*").alias("n"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))

    def fit(source: pd.DataFrame) -> pd.DataFrame:
        total, target = int(source["source_size"].iat[0]), round(source["target"].iat[0])
        taken = fit_budget(source["size"].tolist(), source["n"].tolist(), target % total)
        return pd.DataFrame({"place": source["place"], "size": source["size"], "n": source["n"],
                             "copies": target // total, "more": taken})

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    picks = stored(lengths.repartition(parts, "place").groupBy("place").applyInPandas(
        fit, "place int, size long, n long, copies long, more long"), f"{path}/picks")

    # Large groups of one length are cut into slices of the seeded order, each put in order by itself.
    turn = F.xxhash64("doc_id", F.lit(seed))
    ordered = placed.join(picks, ["place", "size"], "left").withColumn("turn", turn).withColumn(
        "slice", F.when(F.col("n") > GROUP_ROWS, F.floor(F.col("turn") / (2.0 ** 64 / SLICES))).otherwise(0))
    group = ["place", "size", "slice"]
    slices = ordered.where("n > more and more > 0").groupBy(*group).agg(F.count("*").alias("in_slice"))
    before = slices.select(*group, (F.sum("in_slice").over(
        Window.partitionBy("place", "size").orderBy("slice")) - F.col("in_slice")).alias("before"))
    some = ordered.where("n > more and more > 0").join(before, group).withColumn(
        "more", (F.row_number().over(Window.partitionBy(*group).orderBy("turn", "doc_id")) + F.col("before")
                 <= F.col("more")).cast("long"))
    rest = ordered.where("not coalesce(n > more and more > 0, false)").withColumn(
        "more", F.coalesce((F.col("more") > 0).cast("long"), F.lit(0)))
    columns = ["doc_id", "source", "size", "source_size", "target", "copies", "more"]
    return some.select(columns).unionByName(rest.select(columns)).select(
        *columns[:5], (F.col("size") * (F.coalesce("copies", F.lit(0)) + F.col("more"))).alias("taken"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the words the mix takes from each."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
