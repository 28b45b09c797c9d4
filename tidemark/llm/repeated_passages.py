"""Removing passages that repeat, found by sorting suffixes only as deep as a passage must be long.

A full suffix array would order every suffix of the corpus to its end.  Here
the order is refined in passes, from the leading bytes on: first by the string
at a window's anchor together with its whole run of windows, which settles runs
that repeat as they are and drops those whose anchor occurs once; then the
windows of the runs that are left are ordered by all their bytes.  The digits of
both passes are 64-bit hashes of these bytes, so equal neighbours in the final
order are the repeated windows, up to hashes that agree by chance.  Each pass is
one range-partitioned sort in which document and position are the last digits,
so a passage that occurs in a third of all documents fills many partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.byte_runs import ANCHOR_BYTES, CHUNK_BYTES, SliceHashes, window_runs
from tidemark.llm.stored import stored
from tidemark.llm.worker_memory import forget
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

WINDOW_BYTES = 100

# A place packs the first byte of a run and its number of windows less one.
LENGTH_BITS = 8


def _keyed(docs: DataFrame) -> DataFrame:
    """(doc, version, text): null ids come first, and texts that share a doc_id differ in their version."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumns({"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))),
                             "version": F.xxhash64(text), "text": text})


def _chunks(texts: list[bytes], window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in joint byte arrays of bounded size: bytes, text numbers, their starts there and in the text."""
    parts: list[tuple[int, int, bytes]] = []
    size = 0
    for number, text in enumerate(texts):
        # A long text is cut so that each window lies in exactly one part.
        for at in range(0, max(1, len(text) - window + 1), CHUNK_BYTES):
            part = text[at:at + CHUNK_BYTES + window - 1]
            parts.append((number, at, part))
            size += len(part)
            if size >= CHUNK_BYTES:
                yield _joined(parts)
                parts, size = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    starts = np.cumsum([0, *(len(p) for _, _, p in parts)])
    return (np.frombuffer(b"".join([p for _, _, p in parts]), np.uint8), np.array([n for n, _, _ in parts]),
            starts, np.array([at for _, at, _ in parts]))


def text_runs(keyed: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """(anchor, content, doc, version, place) for each run of windows with one anchor."""
    names = ["anchor", "content", "doc", "version", "place"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in batches:
            doc, version = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            texts = [t.encode("utf-8", "surrogatepass") for t in batch.column(2).to_pylist()]
            for data, number, starts, offset in _chunks(texts, window):
                first, last, anchor, content = window_runs(data, starts[:-1], starts[1:], window)
                part = np.searchsorted(starts, first, "right") - 1
                row = number[part]
                place = (first - starts[part] + offset[part] << LENGTH_BITS) + last - first
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(doc[row]),
                     pa.array(version[row]), pa.array(place)], names)

    return keyed.select("doc", "version", "text").mapInArrow(
        cut, "anchor long, content long, doc long, version long, place long")


def _columns(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """One sorted partition as arrays; its size is what the sort's partitions have."""
    table = list(batches)
    return [np.concatenate([b.column(i).to_numpy() for b in table]) for i in range(table[0].num_columns)] if table else []


def _copies(columns: list[np.ndarray]) -> np.ndarray:
    """Which sorted rows equal the one before in all columns: the same place of a document that is there twice."""
    return np.append(False, np.logical_and.reduce([c[1:] == c[:-1] for c in columns]))


def repeated_runs(runs: DataFrame) -> DataFrame:
    """(doc, version, place, repeated): runs that occur earlier as a whole, and runs whose windows are still to be compared.

    A run is left out when its anchor's string occurs in no other run, or only
    in copies of the same run.  At the ends of a partition, where the
    neighbours aren't known, runs count as open.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = _columns(batches)
        if not columns:
            return
        anchor, content, *where = columns
        new_anchor = np.append(True, anchor[1:] != anchor[:-1])
        new = new_anchor | np.append(True, content[1:] != content[:-1])
        group = np.cumsum(new_anchor) - 1
        several = np.bincount(group, new) > 1
        several[[0, -1]] = True
        kept = (~new | several[group]) & ~_copies(columns)
        yield pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in where] + [pa.array(~new[kept])],
                                         ["doc", "version", "place", "repeated"])

    keys = ["anchor", "content", "doc", "version", "place"]
    return runs.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(
        scan, "doc long, version long, place long, repeated boolean")


def run_windows(keyed: DataFrame, runs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """(content, doc, version, place) for every window of the given runs (doc, version, place)."""
    by_text = runs.groupBy("doc", "version").agg(F.collect_list("place").alias("places"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, version, text, places in zip(*(c.to_pylist() for c in batch.columns)):
                data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
                places = np.sort(np.array(places))
                first = places >> LENGTH_BITS
                count = (places & (1 << LENGTH_BITS) - 1) + 1
                start = np.repeat(first - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(SliceHashes(data).of(start, start + window).view(np.int64)),
                     pa.array(np.full(len(start), doc)), pa.array(np.full(len(start), version)),
                     pa.array(start << LENGTH_BITS)], ["content", "doc", "version", "place"])

    return keyed.select("doc", "version", "text").join(by_text, ["doc", "version"]).mapInArrow(
        expand, "content long, doc long, version long, place long")


def repeated_windows(windows: DataFrame, path: str) -> DataFrame:
    """(doc, version, place) of the windows that occur earlier."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = _columns(batches)
        if not columns:
            return
        content = columns[0]
        same = (content[1:] == content[:-1]) & ~_copies(columns)[1:]
        # The first and last row of a partition are passed on, to be compared across partitions.
        rows = np.concatenate([np.flatnonzero(same) + 1, [0], [len(content) - 1]])
        kind = np.append(np.zeros(len(rows) - 2, np.int32), [1, 2]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(c[rows]) for c in columns] + [pa.array(kind)], [*keys, "kind"])

    keys = ["content", "doc", "version", "place"]
    schema = "content long, doc long, version long, place long, kind int"
    found = stored(windows.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(scan, schema), path)
    where = keys[1:]
    last = found.where("kind = 2").select("content", F.struct(*where).alias("last"))
    across = found.where("kind = 1").join(last, "content").where(F.col("last") < F.struct(*where))
    return found.where("kind = 0").select(*where).unionByName(across.select(*where))


def repeated_spans(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """(doc, version, spans): for each text with repeated windows, the byte ranges they cover (they may overlap).

    A window repeats when the same bytes also start earlier: in a document with
    a smaller doc_id, or further ahead in the same one.
    """
    if not ANCHOR_BYTES <= window < ANCHOR_BYTES + (1 << LENGTH_BITS):
        raise ValueError(f"windows have {ANCHOR_BYTES} to {ANCHOR_BYTES + (1 << LENGTH_BITS) - 1} bytes")
    path, keyed = new_work_dir(docs.sparkSession, "repeated-passages"), _keyed(docs)
    runs = stored(repeated_runs(text_runs(keyed, window)), f"{path}/runs")
    windows = repeated_windows(run_windows(keyed, runs.where("not repeated"), window), f"{path}/windows")
    start = F.shiftright("place", LENGTH_BITS)
    length = F.col("place").bitwiseAND(F.lit((1 << LENGTH_BITS) - 1))
    covered = runs.where("repeated").select("doc", "version", "place").unionByName(windows)
    return covered.select("doc", "version", F.struct(
        start.alias("start"), (start + length + window).alias("end")).alias("span")).groupBy("doc", "version").agg(
        F.collect_set("span").alias("spans"))


def cut_text(text: bytes, spans: list[dict] | None) -> tuple[bytes, int, int]:
    """The bytes outside all spans, the number of bytes removed and the number of separate gaps."""
    covered = np.zeros(len(text) + 1, np.int32)
    for span in spans or ():
        covered[span["start"]] += 1
        covered[span["end"]] -= 1
    gone = np.cumsum(covered)[:-1] > 0
    gaps = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()), gaps


def remove_repeated(docs: DataFrame, window: int = WINDOW_BYTES, whole_characters: bool = False) -> DataFrame:
    """Add to each document what is left of it: n_bytes, n_removed, n_spans, kept (binary).

    With ``whole_characters``, ``kept`` also lacks the characters that a cut leaves incomplete.

    Null texts count as empty.  Rows that repeat doc_id and text count as one
    document and each get its result; rows without doc_id come before all
    others.  Columns of these names that the input has are replaced.
    """
    added = "n_bytes long, n_removed long, n_spans long, kept binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]
            cuts = [cut_text(t, s) for t, s in zip(texts, batch.column("spans").to_pylist())]
            left = [c[0].decode("utf-8", "ignore").encode() if whole_characters and c[1] else c[0] for c in cuts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(map(len, texts), pa.int64()), pa.array([c[1] for c in cuts], pa.int64()),
                 pa.array([c[2] for c in cuts], pa.int64()), pa.array(left, pa.binary())],
                ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    own = [c for c in docs.columns if c not in ("text", "n_bytes", "n_removed", "n_spans", "kept")]
    keyed = _keyed(docs.select("doc_id", "text", F.struct(*own).alias("row")))
    joined = keyed.join(repeated_spans(docs, window), ["doc", "version"], "left").select("row", "text", "spans")
    row_type = docs.select(*own).schema.simpleString()
    return joined.mapInArrow(cut, f"row {row_type}, {added}").select(
        "row.*", "n_bytes", "n_removed", "n_spans", "kept")


def drop_repeated(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """The documents without their repeated passages, with their own columns.

    Characters that a cut leaves incomplete go too, and so do documents of
    which nothing but white space is left; those that were empty before stay.
    """
    packed = docs.select("doc_id", "text", F.struct("*").alias("own"))
    rest = remove_repeated(packed, window, whole_characters=True).select(
        "own", F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).alias("rest"))
    return rest.where(r"rest is null or rest rlike '\\S'").select(*[
        F.coalesce("rest", "own.text").alias("text") if c == "text" else F.col(f"own.`{c}`") for c in docs.columns])


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document when passages of 100 bytes that occur earlier are removed."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                        F.sha2("kept", 256).alias("kept_sha256"))
