"""Web archives (WARC 1.1): distributed writing and a sequential reader.

One gzip member per record, so a reader can start at any record and a damaged
one spoils no other.  A page whose payload another page already has becomes a
``revisit`` that refers to it and carries no payload.

Archives are binary files, which Spark has no writer for, so the tasks write
them through ``pyarrow.fs``, to any file system it knows by the folder's URI.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.llm.storage import saved

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = re.compile(r"<urn:page:(-?\d+)>")
_CONTROL = re.compile(r"[\x00-\x20\x7f]")


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One record as a gzip member; with ``refers_to``, a revisit without payload.

    The block is the HTTP response; its Content-Length is the payload's in a
    revisit too.  Control characters and spaces in a URL are percent-encoded.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", "WARC-Date: 1970-01-01T00:00:00Z"]
    head.append(f"WARC-Record-ID: <urn:page:{page_id}>" if page_id is not None else f"WARC-Record-ID: <{uuid.uuid4().urn}>")
    if url is not None:
        head.append("WARC-Target-URI: " + _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    head += [
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        f"WARC-Block-Digest: sha1:{digest(block)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


class _Members:
    """Reads a file of gzip members as one stream, decompressing no more than is asked for."""

    def __init__(self, file: BinaryIO, chunk: int = 1 << 16) -> None:
        self.file, self.chunk = file, chunk
        self.raw, self.ready = b"", bytearray()
        self.member = zlib.decompressobj(31)
        self.inside = False

    def _more(self) -> bool:
        while True:
            if self.member.eof:
                self.raw, self.member, self.inside = self.member.unused_data, zlib.decompressobj(31), False
            if not self.raw:
                self.raw = self.file.read(self.chunk)
                if not self.raw:
                    if self.inside:
                        raise ValueError("the archive ends inside a record")
                    return False
            data = self.member.decompress(self.raw, self.chunk)
            self.raw, self.inside = self.member.unconsumed_tail, True
            if data:
                self.ready += data
                return True

    def take(self, size: int) -> bytes:
        """Exactly ``size`` bytes."""
        while len(self.ready) < size:
            if not self._more():
                raise ValueError("a record is shorter than its Content-Length")
        out = bytes(self.ready[:size])
        del self.ready[:size]
        return out

    def until(self, end: bytes) -> bytes | None:
        """The bytes before the next ``end``, which is skipped; None at the end of the file."""
        seen = 0
        while (at := self.ready.find(end, max(0, seen - len(end)))) < 0:
            seen = len(self.ready)
            if not self._more():
                if self.ready:
                    raise ValueError("the archive ends inside a header")
                return None
        return self.take(at + len(end))[:at]


def records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record, in order.

    Blocks are framed by Content-Length and checked against the block digest;
    memory holds one record.
    """
    stream = _Members(file)
    while (head := stream.until(b"\r\n\r\n")) is not None:
        first, *lines = head.decode().split("\r\n")
        if not first.startswith("WARC/"):
            raise ValueError("a record does not start with its WARC version")
        fields = {name.lower(): value.strip() for name, value in (line.split(":", 1) for line in lines)}
        block = stream.take(int(fields["content-length"]))
        if stream.take(4) != b"\r\n\r\n":
            raise ValueError("a record is longer than its Content-Length")
        wanted = fields.get("warc-block-digest")
        if wanted and wanted != f"sha1:{digest(block)}":
            raise ValueError(f"block digest of {fields.get('warc-record-id')} does not match")
        yield fields, block


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, max_file_bytes: int = 1 << 30) -> DataFrame:
    """Write every row of ``page_id, url, html`` as a record; returns the files as ``path``.

    A null ``html`` is an empty payload.  Of the pages with equal payloads of
    at least ``min_bytes``, the one with the smallest id is the response (each
    row of it, should it be repeated) and the others revisit it; rows without
    an id are always responses.  Only digests are grouped, so a payload that
    many pages share gathers nowhere.

    Each task writes files of about ``max_file_bytes`` under a name of its own
    attempt, and only those of successful attempts are listed, so a lost
    executor leaves no record missing or doubled.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("content"))
    shared = keyed.where((F.octet_length(payload) >= min_bytes) & F.col("page_id").isNotNull())
    shared = shared.groupBy("content").agg(F.min("page_id").alias("original"), F.max("page_id").alias("_last"))
    shared = saved(shared.where(F.col("original") < F.col("_last")).drop("_last"), "payloads")
    refers_to = F.when(F.col("page_id") > F.col("original"), F.col("original"))
    rows = keyed.join(shared, "content", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        paths, out, size = [], None, 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                if out is None or size >= max_file_bytes:
                    if out is not None:
                        out.close()
                    name = f"part-{TaskContext.get().partitionId():05d}-{len(paths):03d}-{uuid.uuid4().hex}.warc.gz"
                    paths.append(f"{folder.rstrip('/')}/{name}")
                    out, size = system.open_output_stream(f"{root}/{name}", compression=None), 0
                data = record(row[0], row[1], (row[2] or "").encode(), row[3])
                out.write(data)
                size += len(data)
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], names=["path"])

    return saved(rows.mapInArrow(write, "path string"), "archives")


def read_archives(files: DataFrame, batch_bytes: int = 8 << 20) -> DataFrame:
    """Every record of the archives named by ``path``, read from first to last.

    ``page_id, url, record_type, refers_to, payload_bytes, payload_digest,
    payload``; a revisit has the length and digest of the payload it refers to
    and a null payload.  A response whose payload does not match its digest is
    an error.  Files are spread over the tasks; each is read as a stream.
    """
    schema = (
        "page_id bigint, url string, record_type string, refers_to bigint, "
        "payload_bytes bigint, payload_digest string, payload binary"
    )
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def number(value: str | None) -> int | None:
        found = _ID.fullmatch(value or "")
        return int(found[1]) if found else None

    def row(fields: dict[str, str], block: bytes) -> tuple:
        http, _, payload = block.partition(b"\r\n\r\n")
        response = fields["warc-type"] == "response"
        wanted = fields["warc-payload-digest"].removeprefix("sha1:")
        if response and digest(payload) != wanted:
            raise ValueError(f"payload digest of {fields.get('warc-record-id')} does not match")
        length = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
        return (
            number(fields.get("warc-record-id")),
            fields.get("warc-target-uri"),
            fields["warc-type"],
            number(fields.get("warc-refers-to")),
            length,
            wanted,
            payload if response else None,
        )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with system.open_input_stream(name, compression=None) as file:
                    for fields, block in records(file):
                        rows.append(row(fields, block))
                        size += len(block)
                        if size >= batch_bytes:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return files.select("path").repartition(max(1, files.count())).mapInArrow(read, schema)
