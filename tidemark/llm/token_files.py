"""Token ids of documents in Parquet files that training jobs read selectively.

One row holds one document: its id, its number of tokens, the position of its
first token among all tokens and the list of ids.  Rows lie in ascending order
of document id over the files and inside them, so a reader that asks for a
range of documents skips files, row groups and pages by their statistics, and
one that asks for counts or positions never touches the ids.  Ids are
dictionary encoded while a chunk's distinct ids fit a dictionary page, and
delta encoded beyond.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.word_ids import share_tokenizer, tokenizer_path, worker_encoder
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

# Texts handled at once by a Python worker.
BATCH_ROWS = 200
# A worker keeps its words for so long: between two tasks a file is written and the next texts are sorted.
WORDS_KEPT_SECONDS = 6.0

PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 32 << 20,            # row groups: the unit that is skipped and read in parallel
    "parquet.page.size": 256 << 10,            # pages, with an index, for reads of few documents
    "parquet.page.row.count.limit": 1000,
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": 1 << 20,
    "parquet.writer.version": "PARQUET_2_0",   # delta encoding where the dictionary is given up
}


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int | None = None) -> DataFrame:
    """(doc_id, ids) of every whole text, ending with ``end_id`` if given.

    A null text counts as empty.  Repeated rows and null document ids are kept
    as they are; other columns are dropped.  Rows keep their order.
    """
    tokenizer = share_tokenizer(docs.sparkSession, tokenizer_file)
    end = b"" if end_id is None else np.uint32(end_id).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH_ROWS):
                encoder = worker_encoder(tokenizer, WORDS_KEPT_SECONDS)
                batch = whole.slice(first, BATCH_ROWS)
                ids = [x + end for x in encoder.encode(batch.column(1).to_pylist())]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                 pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids array<int>")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = None) -> None:
    """Encode documents and write them to ``path`` in ascending order of doc_id (nulls first).

    Texts are dealt out by ranges of doc_id before they are encoded, so each
    task writes one file and no task holds more than its range.  ``shard``
    numbers the ranges in order.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    tokens = tokenize(ordered, tokenizer_file, end_id)
    (tokens.select("doc_id", F.spark_partition_id().alias("shard"), F.size("ids").alias("n_tokens"), "ids")
     .write.options(**PARQUET_OPTIONS).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows: doc_id, shard, n_tokens, ids.  Filters and column choices reach the files."""
    return spark.read.schema("doc_id long, shard int, n_tokens int, ids array<int>").parquet(path)


def with_starts(tokens: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Add ``start``: how many tokens all documents before a row hold.

    Sums per shard are added up first (one row per file), then running sums
    inside each shard, so nothing is summed over all documents in one task.
    Rows that repeat a doc_id follow each other by length.  ``stored`` are the
    rows as stored, if ``tokens`` has columns worked out from the ids: the sums
    per shard then read no ids.
    """
    shards = (tokens if stored is None else stored).groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    before = shards.select("shard", (F.sum("shard_tokens").over(Window.orderBy("shard"))
                                     - F.col("shard_tokens")).alias("before"))
    inside = (Window.partitionBy("shard").orderBy("doc_id", "n_tokens")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (tokens.withColumn("start", F.sum("n_tokens").over(inside) - F.col("n_tokens"))
            .join(before, "shard").withColumn("start", F.col("start") + F.col("before")).drop("before"))


def ids_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the unsigned crc32 of the ids as little-endian 32-bit integers."""
    schema = "doc_id long, shard int, n_tokens long, ids_crc32 long"

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            data = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4")
            ends = lists.offsets.to_numpy()
            crcs = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2), pa.array(crcs, pa.int64())],
                ["doc_id", "shard", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "shard", F.col("n_tokens").cast("long"), "ids").mapInArrow(checksum, schema)


def token_file_digests(spark: SparkSession, tables_dir: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write the ids of all documents to token files and describe each document as read back from them.

    Returns doc_id, start, n_tokens (with the end id) and ids_crc32.
    """
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path,
                      tokenizer_path(TOKENIZER_FILE, tokenizer_folder), END_ID)
    stored = read_token_files(spark, path)
    return with_starts(ids_checksum(stored), stored).select(
        "doc_id", "start", "n_tokens", "ids_crc32")
