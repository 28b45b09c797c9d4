"""Packing documents into training sequences of one length with little padding.

Every document is cut into full sequences and a rest.  The lengths of all
pieces form a histogram with one entry per length, however many documents
there are.  Lengths are placed longest first, each into the packs that are
shortest so far and still have room, a whole group of equal packs at a time;
the result is a list of patterns (lengths that share a sequence) with their
numbers.  Pieces then find their place by their rank among pieces of the same
length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.stored import stored
from tidemark.llm.word_ids import share_tokenizer, tokenizer_path, worker_encoder
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 1
BATCH_ROWS = 200

PIECES = "doc_id long, start long, length int, ids_crc32 long, doc_tokens long, part_rank long"


def document_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS,
                    end_id: int = END_ID) -> DataFrame:
    """Cut the ids of each document, ``end_id`` last, into pieces of at most ``size``.

    A null text counts as empty and gives one piece with the end id alone.
    ``part_rank`` numbers pieces of one length inside a partition from 0.
    """
    tokenizer = share_tokenizer(docs.sparkSession, tokenizer_file)
    end, step = np.uint32(end_id).tobytes(), 4 * size
    names = [column.split()[0] for column in PIECES.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH_ROWS):
                encoder = worker_encoder(tokenizer)
                batch, rows = whole.slice(first, BATCH_ROWS), []
                for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                    ids += end
                    for at in range(0, len(ids), step):
                        piece = ids[at:at + step]
                        length = len(piece) // 4
                        rows.append((doc, at // 4, length, zlib.crc32(piece), len(ids) // 4, seen[length]))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int32() if name == "length" else pa.int64())
                     for name, column in zip(names, zip(*rows))], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def pack_lengths(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns (number of sequences, their lengths) that hold each length as often as the histogram says.

    Work and result depend on the number of different lengths, not on the counts.
    """
    packs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)  # by tokens used
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            used = min((u for u in packs if u + length <= size), default=None)
            if used is None:
                fit = min(size // length, left)
                new = left // fit
                packs[fit * length].append((new, (length,) * fit))
                left -= new * fit
                continue
            count, lengths = packs[used].pop()
            if not packs[used]:
                del packs[used]
            # As many as needed to fill these packs evenly, at least one in each pack that is taken.
            each = max(1, min((size - used) // length, left // count))
            taken = min(count, left // each)
            if taken < count:
                packs[used].append((count - taken, lengths))
            packs[used + each * length].append((taken, lengths + (length,) * each))
            left -= taken * each
    return [pack for used in sorted(packs) for pack in packs[used]]


def _slots(patterns: list[tuple[int, tuple[int, ...]]]) -> pd.DataFrame:
    """For each run of equal lengths in a pattern: which ranks of that length it takes, and where they go."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for count, lengths in patterns:
        offset = 0
        for length, run in groupby(lengths):
            each = len(list(run))
            rows.append((length, next_rank[length], first_sequence, offset, each))
            next_rank[length] += count * each
            offset += length * each
        first_sequence += count
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset", "each"]).sort_values(
        ["length", "rank"], ignore_index=True)


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``size`` tokens.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and
    offset; the pieces of a sequence follow each other without gaps.  Rows that
    repeat a document are packed as often as they occur; other columns are
    dropped.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "pieces")
    pieces = stored(document_pieces(docs, tokenizer_file, size, end_id).withColumn("part", F.spark_partition_id()), path)

    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = counts.select("length", "part", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    # At most one row per length: bounded by the sequence length.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.sparkContext.broadcast(_slots(pack_lengths(histogram, size)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table = slots.value
        keys = table["length"].to_numpy(np.int64) << 44 | table["rank"].to_numpy(np.int64)
        at = np.searchsorted(keys, length.to_numpy(np.int64) << 44 | rank.to_numpy(np.int64), "right") - 1
        nth = rank.to_numpy() - table["rank"].to_numpy()[at]
        each = table["each"].to_numpy()[at]
        return pd.DataFrame({"sequence_id": table["sequence"].to_numpy()[at] + nth // each,
                             "offset": table["offset"].to_numpy()[at] + nth % each * length.to_numpy()})

    placed = pieces.join(before, ["length", "part"]).withColumn(
        "place", place("length", F.col("part_rank") + F.col("before")))
    return placed.select("doc_id", "start", F.col("length").cast("long"), "ids_crc32", "doc_tokens",
                         "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"),
                          tokenizer_path(TOKENIZER_FILE, tokenizer_folder))
