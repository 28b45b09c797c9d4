"""Ranked lexical search: the best documents for each item of a query set, exactly.

The first pass over the texts keeps how often each document holds the terms of
the items, and the corpus statistics.  The second goes through these counts
block by block.  In a block, a bit for each term of an item gives every document
a mask, and documents with equal masks are one group.  A group's score has a
limit that follows from its mask alone, so groups are scored from the highest
limit down, until no other can reach the best documents found so far.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.stored import stored
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

BEST = 10
# Items searched for at once hold about this many characters; more items take more passes over the texts.
ITEM_CHARS = 8_000_000
BATCH_ROWS = 500
BLOCK_DOCS = 1 << 14
# Masks of one block and item take at most about this many 64-bit words.
MASK_WORDS = 1 << 22
# Documents scored together at least.
SCORED_DOCS = 64

_SEPARATORS = {*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)}
# A-Z as a-z, every separator as a space.
_PLAIN = bytes(0x20 if b in _SEPARATORS else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and all characters beyond ASCII, with A-Z as a-z."""
    return (text or b"").translate(_PLAIN).split()


def _item_blocks(items: DataFrame, item_chars: int) -> Iterator[dict[int | None, Counter[bytes]]]:
    """The terms of each item, for so many items at a time that their texts have about ``item_chars`` characters."""
    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text")).distinct()
    blocks = 1 + (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // item_chars
    for block in range(blocks):
        found: dict[int | None, Counter[bytes]] = defaultdict(Counter)
        for item, text in rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            found[item].update(terms(text))
        yield found


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, ids, counts): the length of each document and how often it holds terms of ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(first, BATCH_ROWS)
                lengths, ids, counts, ends = [], [], [], [0]
                for text in batch.column(1):
                    found = terms(text.as_py())
                    lengths.append(len(found))
                    held, times = np.unique(np.fromiter(map(number, found, repeat(-1)), np.int32, len(found)),
                                            return_counts=True)
                    known = int(len(held) > 0 and held[0] < 0)
                    ids.append(held[known:])
                    counts.append(times[known:])
                    ends.append(ends[-1] + len(held) - known)
                offsets = pa.array(ends, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(lengths, pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids), pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(counts), pa.int64()))],
                    ["doc_id", "n_terms", "ids", "counts"])

    return docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(
        count, "doc_id long, n_terms long, ids array<int>, counts array<long>")


class Item:
    """The terms of one item with their repeats, and the best documents found for it so far."""

    def __init__(self, wanted: dict[int, int], best: int):
        self.terms = np.array(sorted(wanted), np.int64)
        self.repeats = np.array([wanted[t] for t in sorted(wanted)], np.int64)
        self._best = best
        self.docs, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The score below which a document can't be among the best."""
        return int(self.scores[-1]) if len(self.scores) == self._best else 1

    def offer(self, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.concatenate([self.docs, docs[scores > 0]]), np.concatenate([self.scores, scores[scores > 0]])
        order = np.lexsort((docs, -scores))[:self._best]
        self.docs, self.scores = docs[order], scores[order]


class Block:
    """Some documents, by the terms they hold, with what each term adds to their scores."""

    def __init__(self, docs: np.ndarray, places: np.ndarray, ids: np.ndarray, gains: np.ndarray):
        order = np.argsort(ids, kind="stable")  # places stay in order within a term
        self._docs, self._places, self._gains, ids = docs, places[order], gains[order], ids[order]
        self._terms, starts = np.unique(ids, return_index=True)
        self._ends = np.append(starts, len(ids))
        self._most = np.maximum.reduceat(self._gains, starts) if len(ids) else np.zeros(0, np.int64)

    def search(self, item: Item) -> None:
        """Offer ``item`` every document that may be among its best."""
        at = np.minimum(np.searchsorted(self._terms, item.terms), max(0, len(self._terms) - 1))
        held = np.flatnonzero(self._terms[at] == item.terms) if len(self._terms) else []
        if not len(held):
            return
        at, repeats = at[held], item.repeats[held]
        masks = np.zeros((-(-len(at) // 64), len(self._docs)), np.uint64)
        for bit, term in enumerate(at):
            masks[bit // 64, self._places[self._ends[term]:self._ends[term + 1]]] |= np.uint64(1 << bit % 64)
        if len(masks) == 1:
            distinct, group = np.unique(masks[0], return_inverse=True)
            distinct = distinct[None]
        else:
            distinct, group = np.unique(masks, axis=1, return_inverse=True)
        most = np.zeros(distinct.shape[1], np.int64)
        for bit, term in enumerate(at):
            most += (distinct[bit // 64] >> np.uint64(bit % 64) & np.uint64(1)).astype(np.int64) * (
                self._most[term] * repeats[bit])
        by_group = np.argsort(group.ravel(), kind="stable")
        ends = np.cumsum(np.bincount(group.ravel(), minlength=len(most)))
        highest_first = np.argsort(-most, kind="stable")
        first = 0
        while first < len(highest_first) and most[highest_first[first]] >= item.least():
            last, rows = first, 0
            while last < len(highest_first) and rows < SCORED_DOCS and most[highest_first[last]] >= item.least():
                rows += ends[highest_first[last]] - (ends[highest_first[last] - 1] if highest_first[last] else 0)
                last += 1
            places = np.sort(np.concatenate([by_group[ends[g - 1] if g else 0:ends[g]] for g in highest_first[first:last]]))
            item.offer(self._docs[places], self._scores(places, at, repeats))
            first = last

    def _scores(self, places: np.ndarray, at: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(places), np.int64)
        for term, times in zip(at, repeats):
            a, b = self._ends[term], self._ends[term + 1]
            found = np.minimum(np.searchsorted(self._places[a:b], places), b - a - 1)
            scores += np.where(self._places[a:b][found] == places, self._gains[a:b][found] * times, 0)
        return scores


def _best_in_parts(counted: DataFrame, items: dict[int | None, dict[int, int]], weights: np.ndarray, n_docs: int,
                   n_terms: int, best: int) -> DataFrame:
    """(item_id, doc_id, score): the best documents of each item in each part of ``counted``."""
    shared = counted.sparkSession.sparkContext.broadcast((items, weights))
    widest = max((len(wanted) for wanted in items.values()), default=1)
    block_docs = max(1, min(BLOCK_DOCS, MASK_WORDS * 64 // max(1, widest)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weight = shared.value
        searched = {item: Item(terms, best) for item, terms in wanted.items()}
        for whole in batches:
            for first in range(0, whole.num_rows, block_docs):
                batch = whole.slice(first, block_docs)
                docs, lengths = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                ids, counts = (batch.column(i).flatten().to_numpy(zero_copy_only=False) for i in (2, 3))
                places = np.repeat(np.arange(len(docs)), batch.column(2).value_lengths().to_numpy(zero_copy_only=False))
                damping = 25 + 75 * lengths * n_docs // n_terms
                gains = weight[ids] * (1_000_000_000 * counts // (1000 * counts + 8 * damping[places]))
                block = Block(docs, places, ids, gains)
                for item in searched.values():
                    block.search(item)
        found = [(key, doc, score) for key, item in searched.items() for doc, score in zip(item.docs, item.scores)]
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], pa.int64()) for i in range(3)],
                                         ["item_id", "doc_id", "score"])

    return counted.where("size(ids) > 0").select("doc_id", "n_terms", "ids", "counts").mapInArrow(
        search, "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, best: int = BEST, item_chars: int = ITEM_CHARS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents of each item with a score above 0.

    A term weighs more the fewer documents hold it, and adds more the more often
    a document holds it for its length; scores are whole numbers, and of equal
    ones the smaller doc_id comes first.  Every row with a doc_id is a document;
    null texts have no terms.  Texts that share an item_id are one item, repeated
    rows count once.  Other columns are dropped.
    """
    path = new_work_dir(docs.sparkSession, "ranked-search")
    parts = []
    for block, found in enumerate(_item_blocks(items, item_chars)):
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*found.values())))}
        counted = stored(term_counts(docs, vocabulary), f"{path}/counts-{block}")
        n_docs, n_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        # At most one row for each term of these items.
        holding = np.zeros(len(vocabulary) + 1, np.int64)
        for term, n in counted.select(F.explode("ids").alias("id")).groupBy("id").count().collect():
            holding[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        wanted = {item: {vocabulary[t]: n for t, n in counts.items()} for item, counts in found.items()}
        parts.append(stored(_best_in_parts(counted, wanted, weights, n_docs, n_terms, best), f"{path}/best-{block}"))
    spark = docs.sparkSession
    together = spark.read.schema(parts[0].schema).parquet(*[f"{path}/best-{i}" for i in range(len(parts))])
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return together.withColumn("rank", rank).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def benchmark_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
