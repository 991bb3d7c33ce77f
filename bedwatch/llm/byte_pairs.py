"""Byte-level BPE: encode texts as token ids without a single merge, and decode them.

Merging pairs by rank gives a text exactly one row of tokens, and of all rows that spell it, that is the only one
in which every two neighbours *fit*: merging their own bytes gives back these two. So the encoder looks for a row
whose neighbours fit. The automaton of the vocabulary finds the longest token at a place (it works on characters, so
bytes are read as Latin-1). This is tried first, then its prefixes.
Where none fits, the last token is taken back and its end is closed for good: what leads up to a place is settled,
so no later attempt could do better there. Each place is closed at most once, which makes the time linear, also for
text that the split pattern can't cut. Which tokens fit is worked out once for each pair, and remembered.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedwatch.llm import vocab
from bedwatch.sources.landed import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The split pattern that belongs to the vocabulary: no token reaches across its matches.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_KEPT = 400_000  # pieces a worker keeps; when full, those in use move on to a new table
MAX_KEPT_CHARS = 64  # longer pieces are encoded each time
_SLICE = 500

_coders: dict[int, ByteCoder] = {}


class ByteCoder:
    """Encoder and decoder for one vocabulary, given as ranks of byte strings; the rank is the id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.texts = {i: token for token, i in ranks.items()}
        self.finder = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, i in ranks.items():
            self.finder.add_word(token.decode("latin-1"), i)
        self.reach = max(map(len, ranks))
        self.fits = lru_cache(2**18)(self._fits)
        self.edges = lru_cache(None)(self._edges)  # the next three hold at most an entry per token or prefix of one
        self.shorter = lru_cache(None)(self._shorter)
        self.longest: dict[str, tuple[int, int]] = {}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @classmethod
    def of(cls, content: bytes) -> ByteCoder:
        """The coder of a rank file: a token in base64 and its rank on each line; made once per worker."""
        key = hash(content)
        if key not in _coders:
            _coders[key] = cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())})
        return _coders[key]

    def merged(self, data: bytes, until: int = 1) -> list[bytes]:
        """Tokens by the definition: join the neighbours of lowest rank, the leftmost first, until none can be joined
        or ``until`` are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > until:
            ranks = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == len(self.ranks):
                break
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edges(self, token: int) -> tuple[list, list] | None:
        """The parts that stand at the left and right edge of a token while it is merged, each with the ranks of the
        merges that make it and that end it. None for a token that merging never makes."""
        text = self.texts[token]
        if self.merged(text) != [text]:
            return None
        sides = []
        for side in (0, -1):
            part, end, found = text, len(self.ranks), []
            while True:
                made = self.ranks[part] if len(part) > 1 else -1
                found.append((part, made, end))
                if len(part) == 1:
                    break
                part, end = self.merged(part, until=2)[side], made
            sides.append(found)
        return tuple(sides)

    def _fits(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left`` (-1: stand at the start): no merge ever joins parts across the border.

        Parts that are at the border at the same time are joined if that merge comes before those that end them;
        of equal ranks, the merge further left comes first.
        """
        after = self.edges(right)
        if left < 0 or not after:
            return bool(after)
        for a, a_made, a_end in self.edges(left)[1]:
            for b, b_made, b_end in after[0]:
                if a_made < b_end and b_made < a_end and (rank := self.ranks.get(a + b)) is not None and rank < a_end and rank <= b_end:
                    return False
        return True

    def _shorter(self, token: int) -> tuple[int, int]:
        """The longest token that is a true prefix of ``token``, and its length; (-1, 0) if there is none."""
        return self._within(self.texts[token][:-1])

    def _within(self, text: bytes) -> tuple[int, int]:
        return next(((self.ranks[text[:n]], n) for n in range(len(text), 0, -1) if text[:n] in self.ranks), (-1, 0))

    def _longest(self, text: str) -> tuple[int, int]:
        """The longest token at the start of ``text``, and its length."""
        path = text[:self.finder.longest_prefix(text)]
        if path not in self.longest:
            self.longest[path] = self._within(path.encode("latin-1"))
        return self.longest[path]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        text, size, reach = piece.decode("latin-1"), len(piece), self.reach
        fits, closed, ids, last, at = self.fits, bytearray(size + 1), [], -1, 0
        token, n = self._longest(text[:reach])
        while True:
            while n and (closed[at + n] or not fits(last, token)):
                token, n = self.shorter(token)
            if n:
                ids.append(token)
                at += n
                if at == size:
                    return ids
                last = token
                token, n = self._longest(text[at:at + reach])
            elif ids:
                closed[at] = 1
                token = ids.pop()
                n = len(self.texts[token])
                at -= n
                last = ids[-1] if ids else -1
            else:
                raise ValueError("the vocabulary lacks a byte of the text")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian 4-byte numbers."""
        split = regex.compile(SPLIT).findall
        pieces = [split(t) for t in texts]
        if len(self.known) > MAX_KEPT // 2:
            self.older, self.known = self.known, {}
        new = set(filterfalse(self.known.__contains__, chain.from_iterable(pieces)))
        self.known.update((p, self.older[p] if p in self.older else array("i", self.encode_piece(p.encode())).tobytes()) for p in new)
        out = [b"".join(map(self.known.__getitem__, p)) for p in pieces]
        for p in new:
            if len(p) > MAX_KEPT_CHARS:
                del self.known[p]
        return out

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.texts.__getitem__, ids))


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id and ids (array of int), without special tokens; their strings are ordinary text.

    A null or empty text has no ids. Repeated rows and rows that share an id or have none are encoded each. Other
    columns are ignored. An empty table gives an empty one.
    """
    content = vocab.broadcast_file(docs.sparkSession, rank_file)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteCoder.of(content.value)
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                part = batch.slice(at, _SLICE)
                found = coder.encode(part.column("text").to_pylist())
                ends = np.cumsum([0, *(len(x) // 4 for x in found)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("id"), ids], ["id", "ids"])

    return rows.mapInArrow(encoded, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, rank_file: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the bytes that its ids stand for in place of the ids; null ids give none.

    The bytes are UTF-8 if the ids are those of a whole text; ``cast("string")`` then gives it back. Other columns stay.
    """
    content = vocab.broadcast_file(encoded.sparkSession, rank_file)
    kept = [c for c in encoded.columns if c not in (ids_col, text_col)]
    rows = encoded.select(*kept, ids_col)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteCoder.of(content.value)
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                part = batch.slice(at, _SLICE)
                texts = [coder.decode(ids.values.to_pylist()) if ids.is_valid else b"" for ids in part.column(ids_col)]
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), pa.array(texts, pa.binary())], [*kept, text_col])

    schema = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept]
    return rows.mapInArrow(decoded, ", ".join([*schema, f"`{text_col}` binary"]))


def document_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all ``documents``, then decode the ids: their number, their checksum and that of the decoded bytes."""
    ranks = vocab.tokenizer_path(RANK_FILE)
    ids = encode(read_table(spark, folder, "documents"), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    summed = ids.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(listed.cast("binary"), 256).alias("ids_sha256"), "ids")
    return decode(summed, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
