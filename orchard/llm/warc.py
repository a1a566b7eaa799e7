"""Web archives (WARC): write, make seekable, and read.

Archives are first written as one gzip stream each, which can only be read from its
start. The normaliser inflates such a stream once, writes every record as a gzip member of
its own and lists the members' offsets in a file beside the archive, so that single
records can be read.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from hashlib import sha256
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.session import run_dir
from orchard.sources.sinks import write_table

#: Uncompressed bytes after which a task begins its next archive.
ARCHIVE_BYTES = 32 << 20
_CHUNK = 1 << 20
_END = b"\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def page_urn(page_id: int | None) -> str:
    """The name of a page's record; that of a page without an id ends with the colon."""
    return f"urn:page:{'' if page_id is None else page_id}"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One WARC record. A revisit has the headers of the page's answer, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http.encode() + _END + (payload if refers_to is None else b"")
    target = quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else page_urn(page_id)
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{page_urn(page_id)}>", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{page_urn(refers_to)}>", f"WARC-Profile: {_REVISIT}"]
    return "\r\n".join(head).encode() + _END + block + _END


def headers(head: bytes) -> dict[str, str]:
    """The named fields of a WARC or HTTP head."""
    lines = head.decode("utf-8").split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines if line)


def inflated(stream: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip file with any number of members, piece by piece."""
    inflate = zlib.decompressobj(31)
    while data := stream.read(_CHUNK):
        while data:
            yield inflate.decompress(data)
            data = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(31)
    if inflate.unconsumed_tail or inflate.flush():
        raise ValueError("the archive ends within a record")


def records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Cut a WARC stream into its records; holds one record at a time."""
    buffer = bytearray()
    need = 0
    for piece in pieces:
        buffer += piece
        while True:
            if not need:
                end = buffer.find(_END)
                if end < 0:
                    break
                need = end + 8 + int(headers(bytes(buffer[:end]))["Content-Length"])
            if len(buffer) < need:
                break
            yield bytes(buffer[:need])
            del buffer[:need]
            need = 0
    if buffer:
        raise ValueError("the archive ends within a record")


def normalise(source: str, target: str) -> int:
    """Rewrite an archive with one gzip member per record; returns the number of records.

    ``target`` + ".idx" gets one JSON line per record: its id, offset and length.
    """
    storage, source = fs.FileSystem.from_uri(source)
    target = storage.normalize_path(fs.FileSystem.from_uri(target)[1])
    entries, offset = [], 0
    with storage.open_input_stream(source, compression=None) as stream, \
            storage.open_output_stream(target, compression=None) as out:
        for item in records(inflated(stream)):
            member = _gzip(item)
            out.write(member)
            name = headers(item[:item.index(_END)])["WARC-Record-ID"]
            entries.append(json.dumps({"id": name, "offset": offset, "length": len(member)}))
            offset += len(member)
    with storage.open_output_stream(f"{target}.idx", compression=None) as out:
        out.write("".join(f"{e}\n" for e in entries).encode())
    return len(entries)


def _gzip(data: bytes) -> bytes:
    deflate = zlib.compressobj(1, zlib.DEFLATED, 31)
    return deflate.compress(data) + deflate.flush()


def read_record(archive: pa.NativeFile, offset: int, length: int) -> dict:
    """One record by its place in a normalised archive; checks the payload's digest."""
    archive.seek(offset)
    item = zlib.decompress(archive.read(length), 31)
    head, block = item.split(_END, 1)
    fields = headers(head)
    http, payload = block[:-4].split(_END, 1)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    kind = fields["WARC-Type"]
    if kind == "response" and sha256(payload).hexdigest() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload doesn't match its digest")
    number = lambda name: fields.get(name, "")[len("<urn:page:"):-1]
    page = lambda name: int(number(name)) if number(name) else None
    return {"page_id": page("WARC-Record-ID"), "payload_bytes": int(headers(http)["Content-Length"]),
            "payload_digest": digest, "record_type": kind, "refers_to": page("WARC-Refers-To"),
            "url": fields["WARC-Target-URI"], "payload": payload if kind == "response" else None}


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100) -> DataFrame:
    """Write pages as WARC records and return the list of archives, ``path`` and ``records``.

    ``pages`` has ``page_id``, ``url`` and ``html``. The payload is the html in UTF-8, a null
    counts as empty. Among pages with equal payloads of ``least_bytes`` or more, that
    with the smallest page_id keeps the payload, and the others refer to it. Archives get
    names of their own for each attempt, and the list, written last, names only those of
    tasks that succeeded.
    """
    body = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), body.alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    originals = (pages.where(F.octet_length("html") >= least_bytes).groupBy("digest")
                 .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
                 .where("copies > 1").drop("copies"))
    pages = pages.join(originals, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("original") != F.col("page_id"), F.col("original")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = fs.FileSystem.from_uri(folder)
        storage.create_dir(root, recursive=True)
        out, written = None, []
        for batch in batches:
            for at in range(batch.num_rows):
                if out is None:
                    name = f"{uuid4().hex}.warc.gz"
                    out = storage.open_output_stream(f"{root}/{name}", compression=None)
                    deflate, size, count = zlib.compressobj(1, zlib.DEFLATED, 31), 0, 0
                item = record(*(c[at].as_py() for c in batch.columns))
                out.write(deflate.compress(item))
                size, count = size + len(item), count + 1
                if size >= ARCHIVE_BYTES:
                    out = _closed(out, deflate)
                    written.append((f"{folder}/{name}", count))
        if out is not None:
            _closed(out, deflate)
            written.append((f"{folder}/{name}", count))
        yield pa.RecordBatch.from_arrays([pa.array([w[0] for w in written], pa.string()),
                                          pa.array([w[1] for w in written], pa.int64())], ["path", "records"])

    return write_table(pages.mapInArrow(write, "path string, records long"), f"{folder}/written")


def _closed(out: pa.NativeFile, deflate) -> None:
    out.write(deflate.flush())
    out.close()


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Make every archive seekable; returns the list of the new ones, as ``archives`` is."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = fs.FileSystem.from_uri(folder)
        storage.create_dir(root, recursive=True)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                target = f"{folder}/{uuid4().hex}.warc.gz"
                count = normalise(path, target)
                yield pa.RecordBatch.from_arrays([pa.array([target]), pa.array([count])], ["path", "records"])

    return write_table(_one_each(archives).mapInArrow(rewrite, "path string, records long"), f"{folder}/written")


def _one_each(archives: DataFrame) -> DataFrame:
    """The paths dealt out evenly, about one to a task."""
    return archives.select("path").repartition(max(1, min(10_000, archives.count())))


def read_archives(archives: DataFrame, payload: bool = True) -> DataFrame:
    """The records of normalised archives, read by their offsets.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``
    and ``url``, and with ``payload`` also the payload, null for revisits.
    """
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])
    ddl = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
           "url string")
    if payload:
        schema, ddl = schema.append(pa.field("payload", pa.binary())), f"{ddl}, payload binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                storage, path = fs.FileSystem.from_uri(path)
                with storage.open_input_stream(f"{path}.idx", compression=None) as file:
                    places = [json.loads(line) for line in file.read().splitlines()]
                with storage.open_input_file(path) as archive:
                    for at in range(0, len(places), 200):
                        rows = [read_record(archive, p["offset"], p["length"]) for p in places[at:at + 200]]
                        yield pa.RecordBatch.from_pylist(rows, schema)

    return _one_each(archives).mapInArrow(read, ddl)


def archived(pages: DataFrame) -> DataFrame:
    """Archive pages in shared storage, normalise the archives and read them back.

    Returns one row per page, as ``read_archives`` does without payloads. An empty table
    gives an empty result; repeated rows give repeated records, and a page without an id one
    without an id.
    """
    folder = run_dir(pages.sparkSession, "warc")
    whole = write_archives(pages, f"{folder}/whole")
    return read_archives(normalise_archives(whole, f"{folder}/records"), payload=False)
