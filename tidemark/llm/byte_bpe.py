"""Byte-level BPE: texts to token ids and back, with a lexicon of the corpus's frequent words.

Frequent words are counted over all documents, merged once and compiled into a
transducer that every worker maps into memory.  Words outside it are merged by
the tokenizer's own rules, so the lexicon changes the speed and never the ids.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import tempfile
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.lexicon import Lexicon, write_lexicon
from tidemark.llm.stored import stored
from tidemark.llm.word_ids import tokenizer_path
from tidemark.llm.worker_memory import keep
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
LEXICON_WORDS = 1 << 16
LEXICON_WORD_CHARS = 32
# A word must occur this often in one part of the table to be counted for the lexicon.
LEXICON_LEAST = 16
REMEMBERED_WORDS = 1_000_000
REMEMBERED_CHARS = 64
BATCH_ROWS = 200
# Up to this length, looking for the best merge each time is faster than a queue.
SHORT_WORD_BYTES = 100
NO_MERGE = 1 << 62

# How this kind of tokenizer cuts a text before merging; white space as Unicode defines it.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
BETWEEN_OTHERS = re.compile(r"[^\S ] [^\S ]")


def has_odd_spaces(text: str) -> bool:
    """Whether a text can't be cut at its spaces, because one of them stands in a run of white space where it matters."""
    return "  " in text or bool(BETWEEN_OTHERS.search(text))


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in vocabulary files: itself, or one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class ByteBpe:
    """Merges words by the rules of a tokenizers file and turns ids back to bytes."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        value = {letter: byte for byte, letter in enumerate(byte_letters())}

        def raw(token: str) -> bytes:
            return bytes(map(value.__getitem__, token))

        self._ids = {raw(token): i for token, i in spec["model"]["vocab"].items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        # For each pair of ids that merges: its rank and the id it becomes, in one number.
        self._merges = {(self._ids[raw(a)], self._ids[raw(b)]): rank << 32 | self._ids[raw(a) + raw(b)]
                        for rank, (a, b) in enumerate(pairs)}
        self._bytes = [self._ids[bytes([b])] for b in range(256)]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: t for t, i in self._ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self._letters = np.frombuffer(b"".join(self.tokens), np.uint8)
        self._lengths = np.array([len(t) for t in self.tokens])
        self._starts = np.cumsum(self._lengths) - self._lengths

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word: the pair with the lowest rank is joined first, the leftmost of equals."""
        ids, find = [self._bytes[b] for b in word], self._merges.get
        if len(ids) > SHORT_WORD_BYTES:
            return self._merge_long(ids)
        best = [find(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while best and (merge := min(best)) != NO_MERGE:
            i = best.index(merge)
            ids[i:i + 2] = [merge & 0xFFFFFFFF]
            del best[i]
            if i:
                best[i - 1] = find((ids[i - 1], ids[i]), NO_MERGE)
            if i < len(best):
                best[i] = find((ids[i], ids[i + 1]), NO_MERGE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same for a word of any length, with a queue of merges instead of a search for each."""
        find, n = self._merges.get, len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(m, i, ids[i], ids[i + 1]) for i in range(n - 1) if (m := find((ids[i], ids[i + 1]))) is not None]
        heapq.heapify(queue)
        while queue:
            merge, i, left, right = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j == n or ids[j] != right:
                continue
            ids[i], ids[j] = merge & 0xFFFFFFFF, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < n and (m := find((ids[a], ids[b]))) is not None:
                    heapq.heappush(queue, (m, a, ids[a], ids[b]))
        return [i for i in ids if i >= 0]

    def decode(self, ids: Sequence[int]) -> str:
        """The text of a list of ids; bytes that aren't UTF-8 become U+FFFD."""
        ids = np.asarray(ids, np.int64)
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        # The place of every byte among the letters of all tokens.
        places = np.repeat(self._starts[ids] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        return self._letters[places].tobytes().decode("utf-8", "replace")


class TextEncoder:
    """Encodes whole texts, with a lexicon for frequent words and a bounded memory for the others.

    Words of letters alone are whole pieces wherever they stand.  Those that the
    lexicon doesn't have are merged many at a time by ``tokenizer``, the same
    tokenizer as ``bpe``, if it is given.
    """

    def __init__(self, bpe: ByteBpe, lexicon: Lexicon | None = None, tokenizer: "Tokenizer | None" = None):
        self._bpe, self._lexicon, self._tokenizer = bpe, lexicon, tokenizer
        self._starts = np.array([t[:1] == b" " for t in bpe.tokens])  # ids that begin a word
        self._special = regex.compile("|".join(map(regex.escape, bpe.special))) if bpe.special else None
        self._after_space: dict[str, bytes] = {}

    def _encode_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        words = {p: p.encode("utf-8", "surrogatepass") for p in pieces}
        found = self._lexicon.find(list(words.values())) if self._lexicon else [None] * len(words)
        out = {p: np.asarray(ids, "<u4").tobytes() for p, ids in zip(words, found) if ids is not None}
        rest = [p for p, ids in zip(words, found) if ids is None]
        if self._tokenizer:
            out |= self._merge_together([p for p in rest if p[0] == " " and p[1:].isalpha()])
        return out | {p: np.array(self._bpe.merge(words[p]), "<u4").tobytes() for p in rest if p not in out}

    def _merge_together(self, words: list[str]) -> dict[str, bytes]:
        """The ids of words of letters, each after a space: as one text, cut where an id begins with a space."""
        out = {}
        for first in range(0, len(words), 500):
            part = words[first:first + 500]
            ids = np.array(self._tokenizer.encode("".join(part), add_special_tokens=False).ids, "<u4")
            starts = np.flatnonzero(self._starts[ids])
            if len(starts) == len(part):
                data, cuts = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
                out.update(zip(part, [data[a:b] for a, b in zip(cuts, cuts[1:])]))
        return out

    def _encode_slowly(self, text: str) -> bytes:
        """One text cut by the pattern itself, around special tokens."""
        ids, at = [], 0
        marks = [(m.start(), m.end()) for m in self._special.finditer(text)] if self._special else []
        for start, end in [*marks, (len(text), len(text))]:
            pieces = PRE_TOKEN.findall(text, at, start) if not marks else PRE_TOKEN.findall(text[at:start])
            known = self._encode_pieces(set(pieces))
            ids += map(known.__getitem__, pieces)
            if end > start:
                ids.append(np.uint32(self._bpe.special[text[start:end]]).tobytes())
            at = end
        return b"".join(ids)

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers; null counts as empty."""
        texts = [t or "" for t in texts]
        odd = [has_odd_spaces(t) or any(map(t.__contains__, self._bpe.special)) for t in texts]
        rows = [[] if slow else t.split(" ") for t, slow in zip(texts, odd)]
        firsts = {word: PRE_TOKEN.findall(word) for word in {row[0] for row in rows if row}}
        first_pieces = self._encode_pieces(set().union(*firsts.values()))
        known = self._after_space
        new = set().union(*(row[1:] for row in rows)).difference(known)
        if len(known) + len(new) > REMEMBERED_WORDS:
            known.clear()
            new = set().union(*(row[1:] for row in rows))
        # A comma or full stop after letters is a word of its own, so those letters are merged once.
        marked = {word for word in new if word[-1:] in (",", ".") and word[:-1].isalpha()}
        cores = {word[:-1] for word in marked}.difference(known)
        cut = {word: [" " + word] if word.isalpha() else PRE_TOKEN.findall(" " + word) for word in (new - marked) | cores}
        pieces = self._encode_pieces({",", "."}.union(*cut.values()))
        for word, ps in cut.items():
            known[word] = pieces[ps[0]] if len(ps) == 1 else b"".join([pieces[p] for p in ps])
        for word in marked:
            known[word] = known[word[:-1]] + pieces[word[-1]]
        out = [self._encode_slowly(t) if slow else
               b"".join(map(first_pieces.__getitem__, firsts[row[0]])) + b"".join(map(known.__getitem__, row[1:]))
               for t, slow, row in zip(texts, odd, rows)]
        for word in new | cores:
            if len(word) > REMEMBERED_CHARS:
                del known[word]
        return out


def frequent_words(docs: DataFrame, n: int = LEXICON_WORDS) -> list[str]:
    """The ``n`` words (with the space before them) that occur most often over all texts.

    Each part of the table sends the words that it holds LEXICON_LEAST times or
    more, so what is shuffled stays far below the number of words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words.update((text or "").split(" "))
                if len(words) > 2 * REMEMBERED_WORDS:
                    words = Counter({w: c for w, c in words.items() if c >= LEXICON_LEAST})
        kept: Counter[str] = Counter()
        for word, c in words.items():
            if c >= LEXICON_LEAST and len(word) <= LEXICON_WORD_CHARS:
                for piece in PRE_TOKEN.findall(" " + word):
                    kept[piece] += c
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(kept), pa.string()),
                                          "n": pa.array(list(kept.values()), pa.int64())})

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(n)
    # Written first, so that the driver gets ``n`` words in all and not as many from each part.
    return [r["word"] for r in stored(top, new_work_dir(docs.sparkSession, "frequent-words")).collect()]


def share_lexicon(spark: SparkSession, bpe: ByteBpe, words: Iterable[str]) -> str:
    """Compile words to a lexicon file, hand it to all executors and return its name there."""
    file, path = tempfile.mkstemp(prefix="lexicon-", suffix=".npy")
    os.close(file)
    write_lexicon(path, {w: bpe.merge(w) for w in (word.encode() for word in words) if w})
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def _worker_bpe(tokenizer_json: str) -> ByteBpe:
    return keep(("bytes", hash(tokenizer_json)), lambda: ByteBpe(tokenizer_json))


def _worker_encoder(tokenizer_json: str, lexicon: str) -> TextEncoder:
    def make() -> TextEncoder:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return TextEncoder(ByteBpe(tokenizer_json), Lexicon(SparkFiles.get(lexicon)), tokenizer)

    return keep(("texts", hash(tokenizer_json), lexicon), make)


def encode_documents(docs: DataFrame, tokenizer_file: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """(doc_id, ids) of every whole text.

    A null text counts as empty and has no ids.  Special tokens written out in
    a text become their ids.  Repeated rows are kept, other columns dropped.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    lexicon = share_lexicon(spark, ByteBpe(tokenizer.value), frequent_words(docs, lexicon_words))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH_ROWS):
                encoder = _worker_encoder(tokenizer.value, lexicon)
                batch = whole.slice(first, BATCH_ROWS)
                ids = encoder.encode(batch.column(1).to_pylist())
                ends = pa.array(np.cumsum([0, *map(len, ids)]) // 4, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), "<i4")))],
                    ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``text`` to rows of (doc_id, ids); null ids give an empty text."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH_ROWS):
                bpe = _worker_bpe(tokenizer.value)
                batch = whole.slice(first, BATCH_ROWS)
                texts = [bpe.decode(ids.values.to_numpy() if ids.is_valid else ()) for ids in batch.column(1)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def round_trip_digests(spark: SparkSession, tables_dir: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Encode and decode all documents; per document the number of tokens and digests of ids and text."""
    path = tokenizer_path(TOKENIZER_FILE, tokenizer_folder)
    ids = stored(encode_documents(read_table(spark, tables_dir, "documents"), path), new_work_dir(spark, "byte-ids"))
    decoded = decode_documents(ids, path)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
