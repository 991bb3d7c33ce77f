"""Tokenizer files on the cluster, and the cut of a text into words that can be encoded one by one.

The vocabulary file is read once on the driver and broadcast (a few MB, whatever the corpus), so
executors need no copy of it. Words are runs of bytes other than ASCII white space. A tokenizer that
drops white space and never joins characters across it gives a text the ids of its words, one after
the other, so each worker encodes a word once and looks it up from then on.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"
MAX_KEPT = 500_000  # words in a worker's table; there may be an older table beside it
MAX_KEPT_BYTES = 64  # longer words are encoded each time

_PLAIN = re.compile(rb"([A-Za-z]+)([.,]?)")
_loaded: dict[int, Tokenizer] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def load(content: bytes) -> Tokenizer:
    """The tokenizer of a broadcast file, parsed once per worker."""
    key = hash(content)
    if key not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        tokenizer = Tokenizer.from_str(content.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _loaded[key] = tokenizer
    return _loaded[key]


class WordTable(dict):
    """What ``make`` gives for the ids of each word. When it holds over MAX_KEPT, words in use move on to a new table."""

    def __init__(self, tokenizer: Tokenizer, make: Callable[[list[int]], object]):
        super().__init__()
        self.tokenizer = tokenizer
        self.make = make
        self.older: dict[bytes, object] = {}
        # Where case is dropped and letters part from punctuation, the model alone encodes plain words much faster.
        self.plain = tokenizer.encode("Ab.", add_special_tokens=False).ids == self._model_ids("ab") + self._model_ids(".")

    def _model_ids(self, piece: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(piece)]

    def cover(self, words: set[bytes]) -> set[bytes]:
        """Hold all ``words``, encoding those that are new; returns these."""
        if len(self) > MAX_KEPT:
            self.older = dict(self)
            self.clear()
        new, other = words.difference(self), []
        moved = self.older.keys() & new
        self.update((w, self.older[w]) for w in moved)
        new -= moved
        marks = {mark: self._model_ids(mark) if mark else [] for mark in ("", ".", ",")}
        for word in new:
            if self.plain and (m := _PLAIN.fullmatch(word)):
                self[word] = self.make(self._model_ids(m[1].decode().lower()) + marks[m[2].decode()])
            else:
                other.append(word)
        found = self.tokenizer.encode_batch_fast([w.decode() for w in other], add_special_tokens=False)
        self.update((w, self.make(e.ids)) for w, e in zip(other, found))
        return new

    def forget_long(self, words: set[bytes]) -> None:
        for w in words:
            if len(w) > MAX_KEPT_BYTES:
                self.pop(w, None)
