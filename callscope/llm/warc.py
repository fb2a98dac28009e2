"""Write pages as WARC archives and read them back in parallel, byte range by byte range.

Every record is a gzip member of its own. A reading task scans its range for the gzip
magic number, takes a place for a member if a WARC record's headers decode from it, and
owns the records that start inside its range, wherever they end.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.bpe import slices
from callscope.session import durable

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 32 << 20
READ_BYTES = 4 << 20
HEAD_BYTES = 512  # unpacked first, to tell a record from other bytes
PIECE_BYTES = 16 << 10
ARCHIVE_BYTES = 1 << 30
PAGE_ID = "urn:page:"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member. A revisit keeps the HTTP headers, with the payload's length, and drops the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"{PAGE_ID}{page_id}")
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{PAGE_ID}{page_id}>",
            "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest(payload)}"}
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<{PAGE_ID}{refers_to}>", "WARC-Profile": IDENTICAL}
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    gzip = zlib.compressobj(wbits=31)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + gzip.flush()


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    path = re.sub("^file:/+", "/", path)
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """pages(page_id, url, html) with refers_to: among equal payloads of at least least_bytes,
    the one with the largest page_id, and null for that one itself and for smaller payloads."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    marked = pages.where("page_id IS NOT NULL").select("page_id", "url", "html", F.sha2(payload, 256).alias("payload"), F.length(payload).alias("bytes"))
    last = (marked.where(F.col("bytes") >= least_bytes).groupBy("payload").agg(F.max("page_id").alias("last"), F.min("page_id").alias("other"))
            .where("last != other").drop("other"))
    return (marked.join(last, "payload", "left")
            .select("page_id", "url", "html", F.when(F.col("last") != F.col("page_id"), F.col("last")).alias("refers_to")))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages(page_id, url, html, refers_to) to folder; returns (path, bytes) of each archive.

    folder must be one that all executors share. Every attempt of a task writes files of its
    own, and only those of attempts that succeed are in the result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        out, size, name = None, 0, ""
        done = lambda: pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})
        for batch in batches:
            for rows in slices(batch):
                for page in rows.to_pylist():
                    if out is None:
                        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
                        out, size = store.open_output_stream(f"{root}/{name}", compression=None), 0
                    member = record(page["page_id"], page["url"], (page["html"] or "").encode(), page["refers_to"])
                    out.write(member)
                    size += len(member)
                    if size >= ARCHIVE_BYTES:
                        out.close()
                        out = None
                        yield done()
        if out is not None:
            out.close()
            yield done()

    return durable(pages.select("page_id", "url", "html", "refers_to").mapInArrow(run, "path string, bytes long"))


def members(source: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The unpacked WARC records that start in [start, end) of an open archive."""
    size, at = source.size(), start
    base, window = start, b""

    def load(position: int, least: int) -> None:
        nonlocal base, window
        if position < base or position + least > base + len(window):
            source.seek(position)
            base, window = position, source.read(max(least, READ_BYTES))

    while at < end:
        load(at, min(len(MAGIC), size - at))
        found = window.find(MAGIC, at - base)
        if found < 0:
            at = max(at + 1, base + len(window) - len(MAGIC) + 1)
            if base + len(window) >= size:
                return
            continue
        at = base + found
        if at >= end:
            return
        unpack, data, position = zlib.decompressobj(wbits=31), [], at
        try:
            while not unpack.eof and position < size:
                load(position, 1)
                piece = window[position - base:position - base + (PIECE_BYTES if data else HEAD_BYTES)]
                got = unpack.decompress(piece)
                position += len(piece) - len(unpack.unused_data)
                data.append(got)
                if len(data) == 1 and got and not got.startswith(b"WARC/"[: len(got)]):
                    raise zlib.error("not a WARC record")
            text = b"".join(data)
            if not unpack.eof or not text.startswith(b"WARC/"):
                raise zlib.error("not a whole WARC record")
        except zlib.error:
            at += 1
            continue
        yield text
        at = position


def parse(text: bytes) -> dict:
    """A record's page_id, url, payload (None for a revisit), payload_bytes, payload_digest, record_type, refers_to."""
    head, _, block = text.partition(b"\r\n\r\n")
    head = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(head["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda name: int(head[name].strip("<>").removeprefix(PAGE_ID)) if name in head else None
    full = head["WARC-Type"] == "response"
    return {"page_id": page("WARC-Record-ID"), "url": head["WARC-Target-URI"], "payload": payload if full else None,
            "payload_bytes": len(payload) if full else int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": digest(payload) if full else head["WARC-Payload-Digest"].removeprefix("sha1:"),
            "record_type": head["WARC-Type"], "refers_to": page("WARC-Refers-To")}


def read_archives(archives: DataFrame, with_payload: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of archives(path, bytes), read in ranges of range_bytes.

    Returns page_id, url, payload_bytes, payload_digest, record_type, refers_to and, with
    with_payload, the payload (null for a revisit). What is no WARC record is skipped.
    """
    ranges = (archives.where("bytes > 0").select("path", "bytes", F.explode(F.expr(f"sequence(0L, bytes - 1, {range_bytes}L)")).alias("start"))
              .select("path", "start", F.least(F.col("start") + range_bytes, "bytes").alias("end")))
    fields = [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
              ("record_type", pa.string()), ("refers_to", pa.int64())] + [("payload", pa.binary())] * with_payload
    schema = pa.schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            store, path = open_store(part["path"])
            with store.open_input_file(path) as source:
                rows, size = [], 0
                for text in members(source, part["start"], part["end"]):
                    row = parse(text)
                    rows.append({name: row[name] for name, _ in fields})
                    size += len(text) if with_payload else 300
                    if size > READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    kinds = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long" + ", payload binary" * with_payload
    # A number of its own keeps adaptive execution from packing these few small rows into one task.
    tasks = archives.agg(F.sum(F.ceil(F.col("bytes") / range_bytes))).first()[0]
    return ranges.repartition(max(1, int(tasks or 0))).mapInArrow(run, kinds)


def round_trip(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archive pages(page_id, url, html) and list the records read back.

    A null html is an empty payload, a null url becomes a URN. Rows without page_id are left
    out; repeated rows give repeated records. Other columns are ignored.
    """
    return read_archives(write_archives(revisits(pages, least_bytes), folder), with_payload=False)
