"""Token counts of documents under a unigram model, worked out once per shared prefix.

A text is cut into words, and a word into the pieces of a vocabulary whose
log-probabilities add up highest.  The distinct words of a batch go into a
trie; each of its nodes needs the best score of its prefix only once, however
many words go on from there, and a word's last node keeps its number of tokens.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.byte_bpe import PRE_TOKEN, has_odd_spaces
from tidemark.llm.word_ids import tokenizer_path
from tidemark.llm.worker_memory import keep
from tidemark.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
REMEMBERED_WORDS = 1_000_000
REMEMBERED_BYTES = 64
BATCH_ROWS = 500


def rank_scores(path: str) -> dict[bytes, float]:
    """Log-probabilities of the pieces in a rank file, by Zipf's law.

    Such files list pieces from frequent to rare without frequencies: the n-th
    gets 1 / (n + 2.7), normalised.  Single bytes are always among them, so
    every text can be cut.
    """
    with open(path, "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    total = math.log(sum(1 / (r + 2.7) for r in ranks.values()))
    return {piece: -math.log(rank + 2.7) - total for piece, rank in ranks.items()}


class UnigramCounter:
    """Counts tokens of texts; remembers the counts of words between batches, up to a bound."""

    def __init__(self, scores: dict[bytes, float]):
        self._scores = scores
        self._longest = max(map(len, scores), default=0)
        self._counts: dict[str, int] = {}

    def count_words(self, words: Iterable[bytes]) -> dict[bytes, int]:
        """The number of tokens in the best cut of each word; of equal cuts, the one with fewer tokens.

        Sorted words visit their trie from left to right.  ``best`` holds the
        nodes on the way to the current word: (score, minus tokens) per prefix.
        """
        find, longest = self._scores.get, self._longest
        nowhere = (-math.inf, 0)
        best, last, out = [(0.0, 0)], b"", {}
        for word in sorted(words):
            shared = len(os.path.commonprefix((last, word)))
            del best[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                node = nowhere
                for start in range(max(0, end - longest), end):
                    if (score := find(word[start:end])) is not None:
                        before = best[start]
                        if (way := (before[0] + score, before[1] - 1)) > node:
                            node = way
                best.append(node)
            out[word] = -best[-1][1]
            last = word
        return out

    @staticmethod
    def _chunks(text: str) -> list[str]:
        """The text cut before its spaces, each chunk holding whole words, or else cut into words."""
        if "\0" in text or has_odd_spaces(text):
            return PRE_TOKEN.findall(text)
        return text.replace(" ", "\0 ").split("\0")

    def count(self, texts: Iterable[str | None]) -> list[int]:
        """The number of tokens of each whole text; 0 for null."""
        rows = [self._chunks(text or "") for text in texts]
        known = self._counts
        new = set().union(*rows).difference(known)
        if len(known) + len(new) > REMEMBERED_WORDS:
            known.clear()
            new = set().union(*rows)
        cut = {chunk: [p.encode() for p in PRE_TOKEN.findall(chunk)] for chunk in new}
        counts = self.count_words({p for pieces in cut.values() for p in pieces})
        for chunk, pieces in cut.items():
            known[chunk] = sum(map(counts.__getitem__, pieces))
        out = [sum(map(known.__getitem__, row)) for row in rows]
        for chunk in new:
            if len(chunk) > REMEMBERED_BYTES:
                del known[chunk]
        return out


def count_tokens(docs: DataFrame, scores: dict[bytes, float]) -> DataFrame:
    """(doc_id, n_tokens) of every whole text.

    ``scores`` are log-probabilities of pieces (byte strings) and hold every
    single byte.  A null text has 0 tokens.  Repeated rows are kept, other
    columns dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH_ROWS):
                counter = keep(("unigrams", id(shared.value)), lambda: UnigramCounter(shared.value))
                batch = whole.slice(first, BATCH_ROWS)
                counts = counter.count(batch.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())],
                                                 ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_folder: str | None = None) -> DataFrame:
    """The number of unigram tokens of every document."""
    return count_tokens(read_table(spark, tables_dir, "documents"),
                        rank_scores(tokenizer_path(VOCABULARY_FILE, tokenizer_folder)))
