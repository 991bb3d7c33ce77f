"""WARC archives inside ZIP packages: writing them, and reading single records without unpacking.

A package holds ``archive/data.warc.gz``, in which each record is a gzip member of its own, and
``indexes/index.cdxj`` with a line of JSON per record (offset, length). Both members are stored
uncompressed, so a record lies in the package at the member's place plus its offset. The reader finds
the members through the central directory, following the ZIP64 records of packages beyond 4 GB or
65,535 members, and fetches each record by its byte range.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedwatch.sources.landed import read_table
from bedwatch.sources.storage import new_work_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
MIN_REVISIT_BYTES = 100
DATE = "2000-01-01T00:00:00Z"  # the pages carry no time of capture; a fixed one keeps reruns alike
_WHOLE = 0xFFFFFFFF
_TAIL = 65_557  # the end record with its longest comment


def members(source) -> dict[str, tuple[int, int]]:
    """Place and size of each stored member of an open ZIP package, from its central directory."""
    end = source.size()
    source.seek(max(0, end - _TAIL))
    tail = source.read(min(end, _TAIL))
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP package: it has no end record")
    count, size, start = struct.unpack("<HII", tail[at + 10:at + 20])
    if count == 0xFFFF or size == _WHOLE or start == _WHOLE:
        source.seek(end - len(tail) + at - 20)
        mark, _, where, _ = struct.unpack("<4sIQI", source.read(20))
        if mark != b"PK\x06\x07":
            raise ValueError("the package lacks its ZIP64 locator")
        source.seek(where)
        count, size, start = struct.unpack("<QQQ", source.read(56)[32:56])
    source.seek(start)
    directory, at, found = source.read(size), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        place, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: only the fields that did not fit, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                full = next(wide) if full == _WHOLE else full
                packed = next(wide) if packed == _WHOLE else packed
                place = next(wide) if place == _WHOLE else place
            extra = extra[4 + n:]
        if method == zipfile.ZIP_STORED:
            source.seek(place + 26)
            n_local, n_local_extra = struct.unpack("<HH", source.read(4))
            found[name] = (place + 30 + n_local + n_local_extra, packed)
        at += 46 + n_name + n_extra + n_comment
    return found


def _record(row: dict) -> bytes:
    """One WARC record. A revisit has the HTTP header alone, with the length of the payload that it refers to."""
    payload = row["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"] or "about:blank")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{row['page_id']}>", f"WARC-Target-URI: {url}",
            f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha256:{row['digest']}", "Content-Type: application/http; msgtype=response"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = http if revisit else http + payload
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Fields of one record, checked against its own digest: page_id, url, payload (None for a revisit) and more."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
    number = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "payload_bytes": length, "payload_digest": digest,
            "record_type": kind, "refers_to": number("WARC-Refers-To"), "payload": payload if kind == "response" else None}


def read_package(source) -> Iterator[dict]:
    """The records of an open package, each fetched by the byte range that the index names."""
    found = members(source)
    (data, _), (index, size) = found[DATA], found[INDEX]
    source.seek(index)
    for line in source.read(size).splitlines():
        entry = json.loads(line)
        source.seek(data + entry["offset"])
        yield parse_record(gzip.decompress(source.read(entry["length"])))


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """page_id, url, payload, digest and refers_to: the smallest page_id with the same payload, where that is
    another page and the payload has ``min_bytes`` or more. A null html is an empty payload."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    first = (
        rows.filter(F.octet_length("payload") >= min_bytes).groupBy(F.col("digest").alias("same"))
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).filter("first < last").drop("last")
    )
    joined = rows.join(first, rows["digest"] == first["same"], "left")
    return joined.select("page_id", "url", "payload", "digest", F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to"))


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html), a package per task; returns their paths.

    Page ids are whole numbers. A null url becomes about:blank, and control characters in it are escaped.
    A task that runs again writes a package of another name; only that of the successful attempt is listed.
    """
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        store, base = fs.FileSystem.from_uri(folder)
        path, index, at = f"{base}/pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.wacz", [], 0
        with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(zipfile.ZipInfo(DATA), "w", force_zip64=True) as data:
                for batch in (b for group in ([first], batches) for b in group):
                    for start in range(0, batch.num_rows, 500):
                        for row in batch.slice(start, 500).to_pylist():
                            record = gzip.compress(_record(row), 4, mtime=0)
                            data.write(record)
                            index.append(json.dumps({"page_id": row["page_id"], "offset": at, "length": len(record)}))
                            at += len(record)
            package.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
        yield pa.RecordBatch.from_pydict({"path": [path]})

    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    with_revisits(pages).mapInArrow(written, "path string").write.parquet(f"{folder}/packages")
    return pages.sparkSession.read.parquet(f"{folder}/packages")


def read_packages(packages: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all packages: page_id, url, payload_bytes, payload_digest, record_type, refers_to and,
    with ``payloads``, the payload itself (null for a revisit)."""
    columns = ["page_id bigint", "url string", "payload_bytes bigint", "payload_digest string", "record_type string", "refers_to bigint", *["payload binary"] * payloads]
    schema = pa.schema([(name, {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind]) for name, kind in map(str.split, columns)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            with store.open_input_file(path) as source:
                rows = []
                for record in read_package(source):
                    rows.append({name: record[name] for name in schema.names})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return packages.repartition(max(1, packages.count())).mapInArrow(read, ", ".join(columns))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages``, then read the archives back: payload size, digest and kind of each record."""
    out = new_work_dir(spark, "archives")
    packages = write_packages(read_table(spark, folder, "pages"), out)
    return read_packages(packages, out, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
