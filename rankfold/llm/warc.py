"""Web archives: writing pages as WARC files and reading them back in splits.

Every record is a gzip member of its own, so an archive can be read from any byte:
a task scans its range for the gzip magic, accepts a place only if a WARC header
decodes there, and owns the records that start inside its range.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.llm.arrow_text import chunks
from rankfold.llm.landing import land, run_folder

SPLIT_BYTES = 16 << 20
FILE_BYTES = 1 << 30
READ_BYTES = 1 << 20
COMPRESSION = 3
MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(page_id: int, url: str | None, payload: bytes, first: int, date: str) -> bytes:
    """One gzip member: a response, or a revisit of page ``first`` without payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "response" if first == page_id else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or "urn:unknown"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if first != page_id:
        head |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": REVISIT_PROFILE}
        payload = b""
    head["Content-Length"] = str(len(http) + len(payload))
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    member = zlib.compressobj(COMPRESSION, zlib.DEFLATED, 31)
    return member.compress(text.encode() + http + payload + b"\r\n\r\n") + member.flush()


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def parse_record(record: bytes) -> dict | None:
    """The page of a response or revisit record; None for other records."""
    head, _, rest = record.partition(b"\r\n\r\n")
    head = _headers(head)
    page = re.fullmatch(r"<urn:page:(-?\d+)>", head.get("warc-record-id", ""))
    if head.get("warc-type") not in ("response", "revisit") or not page:
        return None
    http, _, payload = rest[: int(head["content-length"])].partition(b"\r\n\r\n")
    own = {"page_id": int(page[1]), "url": None if head["warc-target-uri"] == "urn:unknown" else head["warc-target-uri"], "record_type": head["warc-type"]}
    if head["warc-type"] == "revisit":
        first = int(re.fullmatch(r"<urn:page:(-?\d+)>", head["warc-refers-to"])[1])
        return own | {"refers_to": first, "payload_bytes": int(_headers(http)["content-length"]), "payload_digest": head["warc-payload-digest"].removeprefix("sha1:"), "payload": None}
    return own | {"refers_to": None, "payload_bytes": len(payload), "payload_digest": payload_digest(payload), "payload": payload}


def read_range(file: pa.NativeFile, start: int, stop: int, size: int) -> Iterator[bytes]:
    """Uncompressed records whose gzip member starts at a byte from ``start`` to
    before ``stop``; the last one may end beyond."""
    at, held, base = start, b"", start

    def upto(end: int) -> None:
        nonlocal held
        while base + len(held) < min(end, size):
            held += file.read_at(min(READ_BYTES, size - base - len(held)), base + len(held))

    while at < stop:
        held, base = held[at - base :], at
        upto(at + READ_BYTES)
        found = held.find(MAGIC)
        if found < 0:
            at = base + max(1, len(held) - len(MAGIC) + 1)
            continue
        at = base + found
        if at >= stop:
            return
        member, parts, read = zlib.decompressobj(31), [], found
        try:
            while not member.eof:
                upto(base + read + READ_BYTES)
                piece = held[read : read + READ_BYTES]
                if not piece:
                    break
                parts.append(member.decompress(piece))
                read += len(piece)
                if not parts[0].startswith(b"WARC/"[: len(parts[0])]):
                    break
        except zlib.error:
            parts = []
        record = b"".join(parts)
        if member.eof and record.startswith(b"WARC/"):
            yield record
            at = base + read - len(member.unused_data)
        else:
            at += 1


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 0, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives below ``folder`` and return
    their ``path`` and ``size``.

    Of pages with equal payloads of at least ``least_revisit`` bytes the smallest
    page_id becomes a response and the others revisit it. Null html is an empty
    payload; rows without a page_id are left out. Files of failed attempts are not
    in the returned list. ``folder`` must be one that all executors can write to.
    """
    own = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("html")).where("page_id is not null")
    own = own.withColumn("digest", F.when(F.length("html") >= least_revisit, F.sha1("html")).otherwise(F.concat(F.lit("own "), F.col("page_id"))))
    first = own.groupBy("digest").agg(F.min("page_id").alias("first"))
    rows = own.join(first, "digest").select("page_id", "url", "html", "first")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = pyarrow.fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        written, name, file = [], "", None
        for part in chunks(batches, "html"):
            for page_id, url, html, source in zip(*(c.to_pylist() for c in part.columns)):
                if file is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    file = system.open_output_stream(f"{root}/{name}", compression=None)
                file.write(write_record(page_id, url, html, source, date))
                if file.tell() >= FILE_BYTES:
                    written.append((f"{folder}/{name}", file.tell()))
                    file = file.close()
        if file is not None:
            written.append((f"{folder}/{name}", file.tell()))
            file.close()
        yield pa.RecordBatch.from_pylist([{"path": p, "size": n} for p, n in written], pa.schema([("path", pa.string()), ("size", pa.int64())]))

    return land(rows.mapInArrow(run, "path string, size long"), "archives")


def read_archives(files: DataFrame) -> DataFrame:
    """Pages in the archives listed by ``files`` (path, size): identity, url, record
    type, digest and length of the full payload, and the payload of responses.
    Records of other kinds and damaged members are passed over."""
    ranges = files.select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size"), F.lit(SPLIT_BYTES).cast("long"))).alias("start"))
    ranges = ranges.where("start < size")
    spread = ranges.repartition(max(1, ranges.count()), "path", "start")
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, size, start in (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))):
            system, name = pyarrow.fs.FileSystem.from_uri(path)
            with system.open_input_file(name) as file:
                rows, held = [], 0
                for record in read_range(file, start, min(start + SPLIT_BYTES, size), size):
                    if page := parse_record(record):
                        rows.append(page)
                        held += len(record)
                    if held >= READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spread.mapInArrow(run, RECORDS)


def archive_round_trip(pages: DataFrame, least_revisit: int = 0) -> DataFrame:
    """Write the pages to archives in the shared folder and read them back."""
    return read_archives(write_archives(pages, run_folder(pages.sparkSession, "warc"), least_revisit))
