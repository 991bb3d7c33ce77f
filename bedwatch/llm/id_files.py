"""Token ids in compact binary files: byte planes, compressed apart, with an index.

Layout of a file (all numbers little-endian)::

    chunk*   4 zstandard frames: the 1st, 2nd, 3rd and 4th bytes of up to BLOCK ids
    index    zstandard frame of JSON: chunks [offset, ids, sizes of the 4 frames], documents [id, ids]
    footer   offset of the index (8 bytes), its size (8 bytes), b"IDPLANE1"

Ids below 65,536 leave two planes of zeros, and the high bytes repeat far more than whole ids do. The
index finds any chunk, so a reader can start at any position. Documents are dealt over the files by
range of their id, so the files in their order hold the corpus in its order.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedwatch.llm import vocab
from bedwatch.sources.landed import read_table
from bedwatch.sources.storage import new_work_dir

BLOCK = 262_144
MAGIC = b"IDPLANE1"
END_ID = 1
_SLICE = 500

_tables: dict[int, vocab.WordTable] = {}


def _id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class IdWriter:
    """Writes one file; ids arrive as little-endian 4-byte numbers, document by document."""

    def __init__(self, out):
        self.out, self.at, self.parts, self.held = out, 0, [], 0
        self.chunks: list = []
        self.documents: list = []
        self.packer = zstandard.ZstdCompressor(level=1)

    def add(self, doc_id: int, ids: bytes) -> None:
        self.documents.append([doc_id, len(ids) // 4])
        self.parts.append(ids)
        self.held += len(ids)
        if self.held >= 4 * BLOCK:
            self._flush(whole=True)

    def _flush(self, whole: bool) -> None:
        ids = b"".join(self.parts)
        end = len(ids) // (4 * BLOCK) * 4 * BLOCK if whole else len(ids)
        for at in range(0, end, 4 * BLOCK):
            planes = np.frombuffer(ids[at:min(end, at + 4 * BLOCK)], np.uint8).reshape(-1, 4).T
            frames = [self.packer.compress(p.tobytes()) for p in planes]
            self.chunks.append([self.at, planes.shape[1], [len(x) for x in frames]])
            for frame in frames:
                self._write(frame)
        self.parts, self.held = [ids[end:]], len(ids) - end

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def close(self) -> None:
        self._flush(whole=False)
        at, index = self.at, self.packer.compress(json.dumps({"chunks": self.chunks, "documents": self.documents}).encode())
        self._write(index + struct.pack("<qq", at, len(index)) + MAGIC)


def read_ids(source) -> Iterator[tuple[int, bytes]]:
    """Each document of an open file: its id, and its token ids as little-endian 4-byte numbers."""
    source.seek(source.size() - 24)
    at, size, magic = struct.unpack("<qq8s", source.read(24))
    if magic != MAGIC:
        raise ValueError("not a file of token ids")
    unpack = zstandard.ZstdDecompressor().decompress
    source.seek(at)
    index = json.loads(unpack(source.read(size)))
    chunks, held = iter(index["chunks"]), b""
    for doc_id, n in index["documents"]:
        parts, have = [held], len(held)
        while have < 4 * n:
            offset, ids, sizes = next(chunks)
            source.seek(offset)
            planes = [np.frombuffer(unpack(source.read(s)), np.uint8) for s in sizes]
            parts.append(np.stack(planes, axis=1).tobytes())
            have += 4 * ids
        held = b"".join(parts)
        yield doc_id, held[:4 * n]
        held = held[4 * n:]


def write_id_files(docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   end_id: int = END_ID) -> DataFrame:
    """Encode all texts into files under ``folder``; returns the manifest, one row per file: shard, path, ids.

    Documents follow each other by ascending id (a whole number), those of one id by text. A null text
    is empty and leaves the end id alone. A task that runs again writes a file of another name, and only
    the file of the attempt that succeeded is in the manifest. An empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    content = vocab.broadcast_file(spark, tokenizer_file)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        table = _tables.setdefault(hash(content.value), vocab.WordTable(vocab.load(content.value), _id_bytes))
        shard, end = TaskContext.get().partitionId(), struct.pack("<I", end_id)
        store, base = fs.FileSystem.from_uri(folder)
        path = f"{base}/ids-{shard:06d}-{uuid.uuid4().hex}.idp"
        total = 0
        with store.open_output_stream(path) as out:
            writer = IdWriter(out)
            for batch in (b for group in ([first], batches) for b in group):
                for at in range(0, batch.num_rows, _SLICE):
                    part = batch.slice(at, _SLICE).to_pydict()
                    words = [x.split() for x in part["text"]]
                    new = table.cover(set().union(*words))
                    for doc_id, own in zip(part["id"], words):
                        ids = b"".join([*map(table.__getitem__, own), end])
                        writer.add(doc_id, ids)
                        total += len(ids) // 4
                    table.forget_long(new)
            writer.close()
        yield pa.RecordBatch.from_pydict({"shard": [shard], "path": [path], "ids": [total]})

    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    ordered.mapInArrow(written, "shard bigint, path string, ids bigint").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_id_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Each document of the files: doc_id, start (ids before it), n_tokens, ids_crc32 of its 4-byte ids."""
    files = max(1, manifest.count())
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    placed = manifest.withColumn("first", F.coalesce(F.sum("ids").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                start, out = row["first"], []
                with store.open_input_file(row["path"]) as source:
                    for doc_id, ids in read_ids(source):
                        out.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
                        start += len(ids) // 4
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.select("path", "first").repartition(files).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``documents`` as token-id files, then read them back: where each document lies and its checksum."""
    out = new_work_dir(spark, "token-ids")
    manifest = write_id_files(read_table(spark, folder, "documents"), out, vocab.tokenizer_path(vocab.WORD_TOKENIZER))
    return read_id_files(manifest, out)
