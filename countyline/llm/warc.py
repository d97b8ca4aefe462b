"""Web captures in WARC files: written from a page table and read back as one row per capture.

A capture is a transaction of three records: the request, the response or a revisit, and metadata.
The last two name the request's record in WARC-Concurrent-To, and reading joins them by it.  Pages
with equal payloads are stored once: all but one become revisit records, which keep the HTTP headers
and refer to the stored response.  Every record is a gzip member of its own, so files can be read
from any record on.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyline.llm.files import list_files, make_folder, open_file, write_file, write_id
from countyline.session import materialize

FILE_BYTES = 64 << 20
READ_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _urn(*parts) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, parts)))}>"


def _record(headers: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def _clean(url: str | None) -> str:
    return "".join(f"%{ord(c):02X}" if c in "\r\n" else c for c in url or "")


def write_captures(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write each row of (page_id, url, html) as a capture; returns one row per file: file, captures.

    Of pages with equal html the one with the largest page_id is stored and the others revisit it.
    A null html is an empty payload, a null url an empty one; rows that repeat the largest page_id
    are each stored; a row without page_id is stored as a response that nothing refers to.  Other
    columns are ignored, and an empty table writes no file.  A later write to the same folder adds
    captures of its own, which do not refer to earlier ones.
    """
    spark = pages.sparkSession
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.unhex(F.sha1(F.col("html").cast("binary"))))
    repeated = pages.groupBy(F.col("digest").alias("same")).agg(F.max("page_id").alias("stored"), F.count("page_id").alias("n")).filter("n > 1").drop("n")
    marked = pages.join(repeated, F.col("digest") == F.col("same"), "left").select("page_id", "url", "html", F.when(F.col("page_id") < F.col("stored"), F.col("stored")).alias("refers_to"))

    own_id = write_id()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n_files, seen = TaskContext.get().partitionId(), 0, 0
        records: list[bytes] = []
        size = captures = 0

        def flush() -> pa.RecordBatch:
            nonlocal n_files, size, captures
            name = f"{folder}/captures-{own_id}-{part:06d}-{n_files:06d}.warc.gz"
            write_file(name, lambda out: [out.write(r) for r in records])
            row = pa.RecordBatch.from_pydict({"file": [name], "captures": [captures]})
            records.clear()
            n_files, size, captures = n_files + 1, 0, 0
            return row

        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns, strict=True):
                seen += 1
                page_id, url, payload, refers_to = page_id.as_py(), _clean(url.as_py()), html.as_py().encode(), refers_to.as_py()
                request = _urn("request", own_id, part, seen)
                common = {"WARC-Date": captured_at, "WARC-Target-URI": url}
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                answer = common | {
                    "WARC-Type": "response" if refers_to is None else "revisit",
                    "WARC-Record-ID": _urn("page", own_id, page_id) if page_id is not None else _urn("response", own_id, part, seen),
                    "WARC-Concurrent-To": request,
                    "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
                    "Content-Type": "application/http; msgtype=response",
                }
                if refers_to is not None:
                    answer |= {"WARC-Refers-To": _urn("page", own_id, refers_to), "WARC-Profile": REVISIT_PROFILE}
                about = json.dumps({"page_id": page_id, "refers_to": refers_to}).encode()
                own = [
                    _record(common | {"WARC-Type": "request", "WARC-Record-ID": request, "Content-Type": "application/http; msgtype=request"}, f"GET {url} HTTP/1.1\r\n\r\n".encode()),
                    _record(answer, http + (payload if refers_to is None else b"")),
                    _record(common | {"WARC-Type": "metadata", "WARC-Record-ID": _urn("metadata", own_id, part, seen), "WARC-Concurrent-To": request, "Content-Type": "application/json"}, about),
                ]
                records += own
                size += sum(map(len, own))
                captures += 1
                if size >= FILE_BYTES:
                    yield flush()
        if records:
            yield flush()

    make_folder(spark, folder)
    files = marked.mapInArrow(write, "file string, captures long")
    return materialize(files, "written-archives")


class _Unpacked:
    """Text of a gzip file of many members, read piece by piece."""

    def __init__(self, file: BinaryIO):
        self.file, self.data, self.unpack = file, bytearray(), zlib.decompressobj(wbits=31)

    def more(self) -> bool:
        rest = self.unpack.unused_data if self.unpack.eof else b""
        if self.unpack.eof:
            self.unpack = zlib.decompressobj(wbits=31)
        packed = rest or self.file.read(READ_BYTES)
        self.data += self.unpack.decompress(packed)
        return bool(packed)

    def until(self, end: bytes) -> bytes | None:
        while (at := self.data.find(end)) < 0:
            if not self.more():
                return None
        return self.take(at + len(end))

    def take(self, n: int) -> bytes:
        while len(self.data) < n and self.more():
            pass
        out = bytes(self.data[:n])
        del self.data[:n]
        return out


def _headers(head: bytes) -> dict[str, str]:
    lines = (x.split(":", 1) for x in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in x)
    return {k.strip().lower(): v.strip() for k, v in lines}


def records_of(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, with names in lower case, and block of each record of a WARC file."""
    text = _Unpacked(file)
    while (head := text.until(b"\r\n\r\n")) is not None:
        headers = _headers(head)
        block = text.take(int(headers["content-length"]))
        text.take(4)
        yield headers, block


def read_records(spark: SparkSession, folder: str, with_blocks: bool = True) -> DataFrame:
    """All records of the WARC files in ``folder``, with the digest and size of stored payloads.

    A response's ``payload_bytes`` and ``payload_digest`` come from the payload itself, a revisit's
    from its headers.  ``block`` is null unless asked for, except for metadata.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                with open_file(path) as file:
                    for headers, block in records_of(file):
                        kind = headers["warc-type"]
                        n = digest = None
                        if kind in ("response", "revisit"):
                            http, _, payload = block.partition(b"\r\n\r\n")
                            n = len(payload) if kind == "response" else int(_headers(http)["content-length"])
                            digest = sha1_base32(payload) if kind == "response" else headers["warc-payload-digest"].removeprefix("sha1:")
                        keep = block if with_blocks or kind == "metadata" else None
                        rows.append((kind, headers["warc-record-id"], headers.get("warc-concurrent-to"), headers.get("warc-refers-to"), headers.get("warc-target-uri"), n, digest, keep))
                        size += len(keep or b"")
                        if size > FILE_BYTES // 8 or len(rows) >= 5000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    names = ["type", "record_id", "concurrent_to", "refers_to", "url", "payload_bytes", "payload_digest", "block"]
    types = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.binary()]
    schema = "type string, record_id string, concurrent_to string, refers_to string, url string, payload_bytes long, payload_digest string, block binary"
    files = list_files(spark, folder, "*.warc.gz").select("path").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path")
    return files.mapInArrow(read, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: the nested ``request``, ``response`` and ``metadata`` records.

    A response or revisit and its metadata belong to the request that they are concurrent to.  A
    capture without one of them has null there; a response or metadata record whose request is
    missing still gives a row.  Records of other types are left out.
    """
    row = F.struct(*[F.col(c) for c in records.columns])
    requests = records.filter("type = 'request'").select(F.col("record_id").alias("id"), row.alias("request"))
    answers = records.filter("type in ('response', 'revisit')").select(F.coalesce("concurrent_to", "record_id").alias("id"), row.alias("response"))
    notes = records.filter("type = 'metadata'").select(F.coalesce("concurrent_to", "record_id").alias("id"), row.alias("metadata"))
    return requests.join(answers, "id", "full").join(notes, "id", "full").drop("id")
