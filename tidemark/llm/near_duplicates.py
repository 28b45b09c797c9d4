"""Near-duplicate documents: MinHash candidates, sequential Bayesian verification, exact confirmation.

Documents with equal shingle sets are one class from the start.  Signatures of
the classes are cut into bands, and classes that share a band are candidates.
First every candidate is held against the smallest of its bucket, which links
most groups in one pass whatever their size; then only those of a bucket that
are still apart are compared with each other, block by block.  A comparison
looks at one batch of signature values after the other and stops as soon as
the similarity is too unlikely to reach the threshold; what is left is
confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.shingles import shingle_sets
from tidemark.llm.stored import stored
from tidemark.llm.worker_memory import forget
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

PERCENT = 75
# A pair at the threshold shares none of the bands with a probability of 5 in a million.
BANDS, BAND_VALUES = 32, 4
# Chance to give up a pair that reaches the threshold, at each look.
MISS = 1e-5
LOOKS = (64, 128, 256, 512)
# Classes of one bucket compared by one task at once.
BLOCK = 1024
# Fixed size of the filter that keeps documents without candidates from being read twice.
FILTER_BITS = 1 << 23
BATCH_ROWS = 200


@cache
def _multipliers(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray, n: int, seed: int) -> np.ndarray:
    """``n`` MinHash values of a set that isn't empty."""
    out = np.full(n, 0xFFFFFFFF, np.uint64)
    for first in range(0, len(shingles), 4096):  # bounds the memory for very long texts
        hashed = (shingles[first:first + 4096, None] * _multipliers(n, seed)) >> np.uint64(32)
        np.minimum(out, hashed.min(0), out)
    return out


@cache
def least_matches(looks: tuple[int, ...] = LOOKS, percent: int = PERCENT, miss: float = MISS) -> list[int]:
    """How many of the first n values must agree to go on, for each n in ``looks``.

    With every similarity equally likely beforehand, the chance that a pair
    reaches the threshold q after m agreements among n is that of at most m
    successes in n + 1 trials of chance q.  Values are compared by their last
    byte, which agrees by accident once in 256.
    """
    q = percent / 100 + (1 - percent / 100) / 256
    out = []
    for n in looks:
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += math.comb(n + 1, m) * q ** m * (1 - q) ** (n + 1 - m)
        out.append(m)
    return out


def likely_pairs(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the pairs (left[a], right[b]) of signatures may reach the threshold."""
    alive, matches, start = np.arange(len(a)), np.zeros(len(a), int), 0
    for end, least in zip(LOOKS, least_matches()):
        for first in range(0, len(alive), 1 << 16):
            part = alive[first:first + (1 << 16)]
            matches[part] += (left[a[part], start:end] == right[b[part], start:end]).sum(1)
        alive, start = alive[matches[alive] >= least], end
    return alive


def overlap_enough(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether two sets share ``percent`` of their union or more."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def shingle_bands(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, digest, bands): the set's size, a digest of it and its bands' hashes."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        forget()
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(first, BATCH_ROWS)
                sets = shingle_sets(batch.column(1).to_pylist())
                bands = [[xxhash.xxh3_64_intdigest(values.tobytes(), seed) - (1 << 63) for seed, values in enumerate(
                    signature(s, BANDS * BAND_VALUES, 1).reshape(BANDS, BAND_VALUES))] if len(s) else None
                    for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        describe, "doc_id long, n_shingles long, digest binary, bands array<long>")


def _slot(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def candidate_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, signature, shingles) of the documents in ``ids``, and of few others.

    A bitmap of fixed size says which documents may be in ``ids``, so texts are
    read again but never shuffled.  More ids only let more others through.
    """
    slot = _slot("id")
    bitmaps = ids.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    size = 32768  # bits in one of Spark's bitmaps, which are numbered so that value v lies in part v // size + 1
    bits = np.zeros(FILTER_BITS + 2 * size, bool)
    for row in bitmaps:
        values = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
        bits[row["part"] * size:row["part"] * size + len(values)] = values
    wanted = docs.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        bits = np.unpackbits(wanted.value)
        for whole in batches:
            whole = whole.filter(pa.array(bits[whole.column(2).to_numpy()].astype(bool)))
            for first in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(first, BATCH_ROWS)
                sets = shingle_sets(batch.column(1).to_pylist())
                values = [signature(s, LOOKS[-1], 2).astype(np.uint8).tobytes() if len(s) else b"" for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array(values, pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["id", "signature", "shingles"])

    place = F.bitmap_bucket_number(_slot("doc_id")) * size + F.bitmap_bit_position(_slot("doc_id"))
    return docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), place.cast("long").alias("place")).mapInArrow(
        describe, "id long, signature binary, shingles binary")


def _with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    for end in "ab":
        pairs = pairs.join(sets.select(F.col("id").alias(end), F.col(column).alias(f"{column}_{end}")), end)
    return pairs.select("a", "b", f"{column}_a", f"{column}_b")


def probable_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose signatures don't rule the threshold out."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, LOOKS[-1])
                           for i in (2, 3))
            rows = np.arange(batch.num_rows)
            yield batch.select(["a", "b"]).take(pa.array(likely_pairs(left, right, rows, rows)))

    return _with_both(pairs, sets, "signature").mapInArrow(look, "a long, b long")


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (a, b) whose full sets overlap by ``percent`` of their union or more."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                keep.append(overlap_enough(a, b, percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return _with_both(pairs, sets, "shingles").mapInArrow(confirm, "a long, b long")


def links_between_components(buckets: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) within a bucket that join different components, as many as it takes to join them.

    Rows carry their full sets, so a pair is confirmed where it is found and
    nothing but links leaves a task, at most one per row and bucket.

    A large bucket is cut into blocks, and each pair of blocks is a group of
    its own; small buckets share groups of about BLOCK rows.
    """
    labelled = buckets.select("bucket", "id").join(components, "id", "left").withColumn(
        "component_id", F.coalesce("component_id", "id"))
    split = labelled.groupBy("bucket").agg(F.count("*").alias("n"), F.min("component_id").alias("low"),
                                           F.max("component_id").alias("high")).where("low <> high")
    rows = split.agg(F.sum("n")).first()[0] or 0
    groups = max(1, rows // BLOCK)
    blocks = split.select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    cells = (labelled.join(blocks, "bucket")
             .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("across", F.col("own") != F.col("other"))
             .withColumn("cell", F.when(F.col("blocks") == 1, F.pmod("bucket", F.lit(groups))).otherwise(
                 F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        forget()
        values = np.frombuffer(b"".join(cell["signature"]), np.uint8).reshape(-1, LOOKS[-1])
        shingles = [np.frombuffer(x, np.uint64) for x in cell["shingles"]]
        ids, found = cell["id"].to_numpy(), []
        for rows in cell.groupby(["bucket", "across"]).indices.values():
            own, across = cell["own"].to_numpy()[rows], cell["across"].iat[rows[0]]
            component = cell["component_id"].to_numpy()[rows].copy()
            for i, row in enumerate(rows[:-1]):
                # Within a block each pair once; between two blocks only pairs across.
                apart = component[i + 1:] != component[i]
                if across:
                    apart &= own[i + 1:] != own[i]
                rest = i + 1 + np.flatnonzero(apart)
                if not len(rest):
                    continue
                for j in rest[likely_pairs(values, values, np.full(len(rest), row), rows[rest])]:
                    if component[i] != component[j] and overlap_enough(shingles[row], shingles[rows[j]]):
                        found.append((ids[row], ids[rows[j]]))
                        component[component == component[j]] = component[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    parts = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (cells.join(sets, "id")
            .select("cell", "bucket", "across", "own", "id", "component_id", "signature", "shingles")
            .repartition(parts, "cell")  # a given number isn't reduced for small data: comparing costs more than reading
            .groupBy("cell").applyInPandas(compare, "a long, b long"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): the group of every document; its smallest doc_id is kept.

    Documents are linked when their sets of five-word shingles overlap by 75 %
    of their union, and grouped by links.  Null and empty texts and those
    without words are linked with nothing.  Rows that repeat a doc_id get a row
    each; a row without doc_id is a group of its own and kept.  Other columns
    are dropped.
    """
    path = new_work_dir(docs.sparkSession, "near-duplicates")

    described = stored(shingle_bands(docs), f"{path}/bands")
    classes = described.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands"))
    classes = stored(classes, f"{path}/classes")
    shared = classes.select("id", F.posexplode("bands").alias("band", "value")).select(
        F.xxhash64("band", "value").alias("bucket"), "id").distinct()
    pivots = shared.groupBy("bucket").agg(F.min("id").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    buckets = stored(shared.join(pivots.drop("n"), "bucket"), f"{path}/buckets")
    sets = stored(candidate_sets(docs, buckets.select("id").distinct()).dropDuplicates(["id"]), f"{path}/sets")

    stars = buckets.where("id <> pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(confirmed_links(probable_links(stars, sets), sets), f"{path}/links")
    more = stored(links_between_components(buckets, connected_components(links), sets), f"{path}/more-links")
    groups = connected_components(links.unionByName(more))

    group_of = classes.select("digest", "id").join(groups, "id", "left").select(
        "digest", F.coalesce("component_id", "id").alias("group"))
    return (described.select("doc_id", "n_shingles", "digest").join(group_of, "digest", "left")
            .withColumn("component_id", F.coalesce("group", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without their near duplicates, with all their columns."""
    dropped = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
