"""Encode texts as SentencePiece ids with seeded merge dropout, and decode them again.

Byte-pair encoding merges neighbouring pieces, the best-scored pair first. Here a candidate merge is
skipped for good when a hash of seed, word, variant, place and merged piece falls below the dropout
rate. So one text has many segmentations, one per seed, each of which can be made again anywhere; and a
word is cut in up to ``variants`` ways within one run. Every segmentation decodes to the same text.

Pieces never reach across the start of a run of spaces, so texts are encoded word by word, each word
once per worker and variant, and all new words of a batch at the same time, as a matrix of pieces.
A long word, such as a line without spaces, is encoded alone: its candidate merges wait in a heap, so
the time grows little faster than its length.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections.abc import Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedwatch.llm import vocab
from bedwatch.sources.landed import read_table

PIECE_MODEL = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in the vocabulary
DROPOUT = 0.1
VARIANTS = 4
MAX_KEPT = 1_000_000  # words a worker keeps over all variants
UNITS = re.compile(rb"\n| *[^ \n]+| +")
LONG_WORD = 256  # bytes beyond which a word is encoded alone
_NEVER = np.iinfo(np.int32).max
_SLICE = 500

_codecs: dict[tuple, PieceCodec] = {}


class PieceCodec:
    """Encoder and decoder for one model file with byte fallback, and the words that a worker has met."""

    def __init__(self, model: bytes, dropout: float = 0.0, seed: int = 0, variants: int = 1):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.dropout, self.seed, self.size = dropout, seed, sp.get_piece_size()
        every = range(self.size)
        plain = {sp.id_to_piece(i): i for i in every if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))}
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.texts = [b""] * self.size
        for piece, i in plain.items():
            self.texts[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.texts[i] = bytes([b])
        self.by_rank = np.array(sorted(every, key=lambda i: -sp.get_score(i)), np.int32)
        rank = np.argsort(self.by_rank)
        pairs = sorted((plain[p[:at]] * self.size + plain[p[at:]], rank[i]) for p, i in plain.items() for at in range(1, len(p)) if p[:at] in plain and p[at:] in plain)
        self.pairs = np.array([p for p, _ in pairs], np.int64)
        self.ranks = np.array([r for _, r in pairs], np.int32)
        self.rank_of = dict(zip(self.pairs.tolist(), self.ranks.tolist()))
        self.chars = np.full(0x110000, -1, np.int32)  # -1: spelled in bytes
        for piece, i in plain.items():
            if len(piece) == 1 and piece != SPACE:
                self.chars[ord(piece)] = i
        self.chars[ord(" ")] = plain[SPACE]
        self.known: list[dict[bytes, bytes]] = [{} for _ in range(variants)]
        self.older: list[dict[bytes, bytes]] = [{} for _ in range(variants)]  # full tables, from which words in use move on

    def _rank(self, left: np.ndarray, right: np.ndarray, start: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Rank of the piece that two neighbours make, or _NEVER if there is none or the merge is skipped."""
        pair = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        rank = np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.ranks[at], _NEVER)
        if self.dropout:
            x = key + start.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + rank.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
            x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            rank = np.where(x < np.uint64(self.dropout * 2.0**64), _NEVER, rank)
        return rank

    def _rank_one(self, left: int, right: int, start: int, key: int) -> int:
        """As :meth:`_rank`, for one pair."""
        rank = self.rank_of.get(left * self.size + right, _NEVER) if left >= 0 and right >= 0 else _NEVER
        if self.dropout and rank != _NEVER:
            x = (key + start * 0x9E3779B97F4A7C15 + rank * 0xC2B2AE3D27D4EB4F) % 2**64
            x = (x ^ (x >> 31)) * 0xBF58476D1CE4E5B9 % 2**64
            x = (x ^ (x >> 29)) * 0x94D049BB133111EB % 2**64
            return _NEVER if x < int(self.dropout * 2.0**64) else rank
        return rank

    def _segment(self, words: list[str], keys: np.ndarray) -> list[bytes]:
        """Ids (4 bytes each) of words of similar length: one row of pieces per word, one merge per row and step."""
        lengths = np.array([len(w) for w in words])
        wide = int(lengths.max()) + 1
        filled = np.arange(wide) < lengths[:, None]
        pieces, start = np.full(filled.shape, -1, np.int32), np.zeros(filled.shape, np.int32)
        pieces[filled] = self.chars[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        start[:] = np.arange(wide)
        ranks = self._rank(pieces[:, :-1], pieces[:, 1:], start[:, :-1], keys[:, None])
        rows = np.arange(len(words))
        ids, counts, spelled = np.zeros(filled.shape, np.int32), np.zeros(len(words), np.int64), {}
        while len(rows):
            at = np.argmin(ranks, axis=1)
            best = ranks[np.arange(len(rows)), at]
            if (done := best == _NEVER).any():
                own, n, wide = pieces[done], lengths[done], pieces.shape[1]
                ids[rows[done], :wide], counts[rows[done]] = own, n
                for i in np.flatnonzero(((own < 0) & (np.arange(wide) < n[:, None])).any(axis=1)):
                    row = rows[done][i]
                    spelled[row] = self._with_bytes(words[row], own[i, :n[i]], start[done][i])
                go = ~done
                rows, lengths, keys, at, best = (x[go] for x in (rows, lengths, keys, at, best))
                if not len(rows):
                    break
                wide = int(lengths.max()) + 1
                pieces, start, ranks = pieces[go, :wide], start[go, :wide], ranks[go, :wide - 1]
            line = np.arange(len(rows))
            pieces[line, at] = self.by_rank[best]
            after = np.arange(pieces.shape[1] - 1) > at[:, None]
            np.copyto(pieces[:, :-1], pieces[:, 1:].copy(), where=after)
            np.copyto(start[:, :-1], start[:, 1:].copy(), where=after)
            np.copyto(ranks[:, :-1], ranks[:, 1:].copy(), where=after[:, :-1])
            pieces[:, -1], start[:, -1], ranks[:, -1] = -1, 0, _NEVER
            lengths = lengths - 1
            ranks[line, at] = self._rank(pieces[line, at], pieces[line, at + 1], start[line, at], keys)
            before = np.maximum(at - 1, 0)
            ranks[line, before] = self._rank(pieces[line, before], pieces[line, before + 1], start[line, before], keys)
        data = ids[np.arange(ids.shape[1]) < counts[:, None]].astype("<i4").tobytes()
        ends = (4 * np.cumsum(counts)).tolist()
        out = [data[begin:end] for begin, end in zip([0, *ends], ends)]
        for row, own in spelled.items():
            out[row] = own
        return out

    def _segment_long(self, word: str, key: int) -> bytes:
        """As :meth:`_segment`, for one word: pieces are a linked list, known by where they start."""
        n = len(word)
        chars = self.chars[np.frombuffer(word.encode("utf-32-le"), np.uint32)]
        first = self._rank(chars[:-1], chars[1:], np.arange(n - 1), np.full(n - 1, key, np.uint64))
        places = np.flatnonzero(first != _NEVER)
        agenda = ((first[places].astype(np.int64) << 32) | places).tolist()
        heapq.heapify(agenda)
        pieces, rank, after, before = chars.tolist(), [*first.tolist(), _NEVER], list(range(1, n + 1)), list(range(-1, n - 1))
        while agenda:
            best, at = divmod(heapq.heappop(agenda), 2**32)
            if rank[at] != best:
                continue  # one of its pieces has gone into another merge
            gone = after[at]
            pieces[at], after[at], rank[gone] = int(self.by_rank[best]), after[gone], _NEVER
            if after[at] < n:
                before[after[at]] = at
            for i in (before[at], at):
                if i >= 0:
                    rank[i] = self._rank_one(pieces[i], pieces[after[i]], i, key) if after[i] < n else _NEVER
                    if rank[i] != _NEVER:
                        heapq.heappush(agenda, (rank[i] << 32) | i)
        starts, at = [], 0
        while at < n:
            starts.append(at)
            at = after[at]
        return self._with_bytes(word, np.array([pieces[i] for i in starts]), np.array(starts))

    def _with_bytes(self, word: str, pieces: np.ndarray, starts: np.ndarray) -> bytes:
        ids: list[int] = []
        for piece, at in zip(pieces.tolist(), starts.tolist()):
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in word[at].encode()]
        return np.array(ids, "<i4").tobytes()

    def _key(self, word: bytes, variant: int) -> int:
        return zlib.crc32(word, self.seed) * 2**20 + variant

    def _learn(self, words: list[bytes], variant: int) -> None:
        words.sort(key=len)
        while words and len(words[-1]) > LONG_WORD:
            word = words.pop()
            self.known[variant][word] = self._segment_long(word.decode(), self._key(word, variant))
        at = 0
        while at < len(words):
            n = max(1, min(8192, 200_000 // (len(words[min(len(words), at + 8192) - 1]) + 1)))
            part = words[at:at + n]
            keys = np.array([self._key(w, variant) for w in part], np.uint64)
            self.known[variant].update(zip(part, self._segment([w.decode() for w in part], keys)))
            at += n

    def encode(self, texts: list[bytes], variants: list[int]) -> list[bytes]:
        """Ids of each text, as little-endian 4-byte numbers."""
        words = [UNITS.findall(b" " + t) if t else [] for t in texts]
        long = []
        for v in range(len(self.known)):
            if len(self.known[v]) > MAX_KEPT // (2 * len(self.known)):
                self.older[v], self.known[v] = self.known[v], {}
            known, older = self.known[v], self.older[v]
            new = set(filterfalse(known.__contains__, chain.from_iterable(w for w, x in zip(words, variants) if x == v)))
            moved = {w: older[w] for w in new if w in older}
            known.update(moved)
            new.difference_update(moved)
            self._learn(list(new), v)
            long += [(known, w) for w in new if len(w) > vocab.MAX_KEPT_BYTES]
        out = [b"".join(map(self.known[v].__getitem__, w)) for w, v in zip(words, variants)]
        for known, w in long:
            del known[w]
        return out

    def decode(self, ids: list[int]) -> bytes:
        """The text of ``ids``, without the space that encoding puts before it."""
        return b"".join(map(self.texts.__getitem__, ids))[1:]


def _codec(model: bytes, *options) -> PieceCodec:
    key = (hash(model), *options)
    if key not in _codecs:
        _codecs[key] = PieceCodec(model, *options)
    return _codecs[key]


def encode(docs: DataFrame, model_file: str, dropout: float = DROPOUT, seed: int = 0, variants: int = VARIANTS,
           id_col: str = "doc_id", text_col: str = "text", copy_col: str | None = None,
           keep: tuple[str, ...] = ()) -> DataFrame:
    """Per row of ``docs``: id, n_ids, ids (array of int) and the columns ``keep``.

    A null or empty text has no ids. Characters outside the vocabulary, and the vocabulary's own sign for a
    space, are spelled in bytes, so nothing is lost. Repeated rows get equal ids, unless ``copy_col`` numbers them: up to ``variants`` copies in a
    row are then cut in different ways. Other columns are ignored.
    """
    model = vocab.broadcast_file(docs.sparkSession, model_file)
    first = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(variants))
    variant = F.pmod(first + F.col(copy_col), F.lit(variants)) if copy_col else first
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"), variant.cast("int").alias("variant"), *keep)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value, dropout, seed, variants)
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                part = batch.slice(at, _SLICE)
                found = codec.encode(part.column("text").to_pylist(), part.column("variant").to_pylist())
                ends = np.cumsum([0, *(len(x) // 4 for x in found)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(ends), pa.int32()), ids, *map(part.column, keep)], ["id", "n_ids", "ids", *keep])

    kept = "".join(f", `{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(encoded, f"id {rows.schema['id'].dataType.simpleString()}, n_ids int, ids array<int>{kept}").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model_file: str, id_col: str = "doc_id") -> DataFrame:
    """``encoded`` with the text that its column ids stands for; null ids give an empty text."""
    model = vocab.broadcast_file(encoded.sparkSession, model_file)
    rows = encoded.select(F.col(id_col).alias("id"), "n_ids", "ids")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value, 0.0, 0, 1)
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                part = batch.slice(at, _SLICE)
                texts = [codec.decode(ids.values.to_pylist() if ids.is_valid else []).decode() for ids in part.column("ids")]
                yield part.append_column("text", pa.array(texts, pa.string()))

    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_ids int, ids array<int>, text string"
    return rows.mapInArrow(decoded, schema).withColumnRenamed("id", id_col)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of all ``documents``, with the length and checksum of the text that they decode to."""
    model = vocab.tokenizer_path(PIECE_MODEL)
    texts = decode(encode(read_table(spark, folder, "documents"), model), model)
    return texts.select("doc_id", "n_ids", "ids", F.octet_length("text").cast("bigint").alias("text_bytes"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
