"""Token ids of whole texts, word by word, with a tokenizer file of the tokenizers library.

For tokenizers that drop white space and never merge across it, the ids of a
text are the ids of its words in a row.  Frequent words are then encoded once
per Python worker instead of once per occurrence.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tidemark.llm.worker_memory import IDLE_SECONDS, keep

# Words remembered by one Python worker; the memory is emptied when it is full.
REMEMBERED_WORDS = 1_000_000
# Longer words are encoded each time, so that the memory has a bound in bytes too.
REMEMBERED_CHARS = 64
# After a letter, a row of these marks is a piece of its own.  An apostrophe may take letters with it.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# Letters below this one are letters in every version of Unicode.
_LATER_LETTERS = "\u0250"


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send one tokenizer file (a few MB) to the executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def worker_encoder(tokenizer: Broadcast, idle_seconds: float = IDLE_SECONDS) -> "WordEncoder":
    """This worker's encoder for a shared tokenizer; its memory lasts from task to task."""
    return keep(("words", hash(tokenizer.value)), lambda: WordEncoder(tokenizer.value), idle_seconds)


def _without_patterns(tokenizer: dict) -> dict:
    """The tokenizer for words of letters alone: each is one piece, so white space cuts them and no pattern is needed."""
    def steps(part: str, kind: str) -> list[dict]:
        found = tokenizer[part] or {}
        return found.get(kind) or ([found] if found else [])

    normalizers = [s for s in steps("normalizer", "normalizers") if s["type"] != "Replace"]
    cuts = [{"type": "WhitespaceSplit"}, *(s for s in steps("pre_tokenizer", "pretokenizers") if s["type"] != "Split")]
    return {**tokenizer, "normalizer": {"type": "Sequence", "normalizers": normalizers},
            "pre_tokenizer": {"type": "Sequence", "pretokenizers": cuts}}


class WordEncoder:
    """Encodes texts to little-endian 32-bit ids by joining the ids of their words."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        settings = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._letters = Tokenizer.from_str(json.dumps(_without_patterns(settings)))
        for tokenizer in (self._tokenizer, self._letters):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        suffix = settings["model"].get("end_of_word_suffix")
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a word
        if suffix:
            self._ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._known: dict[str, bytes] = {"": b""}

    def _ids(self, text: str, tokenizer=None) -> np.ndarray:
        # The fast form leaves out the places of tokens in the text, which nobody needs here.
        return np.array((tokenizer or self._tokenizer).encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode_one(self, word: str) -> bytes:
        return self._ids(word).tobytes()

    def _encode_letters(self, words: list[str], tokenizer=None) -> None:
        """Remember words of letters alone; many are encoded as one text and told apart by their last ids."""
        for first in range(0, len(words), 500):
            part = words[first:first + 500]
            ids = self._ids(" ".join(part), tokenizer)
            ends = np.flatnonzero(self._ends[ids]) + 1
            if len(ends) == len(part):
                data, cuts = ids.tobytes(), [0, *(4 * ends).tolist()]
                self._known.update(zip(part, [data[a:b] for a, b in zip(cuts, cuts[1:])]))
            else:
                self._known.update((word, self._encode_one(word)) for word in part)

    def _learn(self, words: set[str]) -> None:
        known, plain, letters, marked = self._known, set(), set(), []
        for word in words:
            # After a mark, other marks may join it, and normalising parts some letters (such as U+095C) into a letter
            # and a mark.
            core = word.rstrip(MARKS)
            if core.isascii():
                is_letters, group = core.isalpha(), plain
            else:
                is_letters = unicodedata.normalize("NFC", core).lower().isalpha()
                group = plain if max(core) < _LATER_LETTERS else letters
            if is_letters:
                if core not in known:
                    group.add(core)
                if len(core) < len(word):
                    marked.append((word, core))
            else:
                known[word] = self._encode_one(word)
        self._encode_letters(list(plain), self._letters)
        self._encode_letters(list(letters))
        for word, core in marked:
            marks = word[len(core):]
            if marks not in known:
                known[marks] = self._encode_one(marks)
            known[word] = known[core] + known[marks]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text, four bytes each; null counts as empty."""
        rows = [(t or "").replace("\n", " ").split(" ") for t in texts]
        new = set().union(*rows).difference(self._known)
        if len(self._known) + len(new) > REMEMBERED_WORDS:
            self._known = {"": b""}
            new = set().union(*rows) - {""}
        self._learn(new)
        out = [b"".join(map(self._known.__getitem__, row)) for row in rows]
        for word in new:
            if len(word) > REMEMBERED_CHARS:
                core = word.rstrip(MARKS)
                for part in {word, core, word[len(core):]} - {""}:
                    self._known.pop(part, None)
        return out
