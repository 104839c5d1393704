"""WARC archives with a two-level capture index.

Every task writes gzip-per-record WARC 1.1 files.  Of pages with equal payloads
only the first is stored in full; the others become ``revisit`` records.  The
index sorts captures by their reversed-host URL key into compressed blocks, and
a sparse directory keeps the first key of each block.  A lookup searches the
directory, then one block, and reads just the record's bytes.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.storage import new_file, open_file_system, stored
from matchlytics.session import fresh_location

CAPTURES = "url_key string, page_id long, url string, file string, offset long, length long"
DIRECTORY = "first_key string, last_key string, file string, offset long, length long, captures long"
RECORDS = (
    "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
    "refers_to long, payload binary"
)
CAPTURE_TYPES = pa.schema(
    [
        ("url_key", pa.string()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
DIRECTORY_TYPES = pa.schema(
    [
        ("first_key", pa.string()),
        ("last_key", pa.string()),
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("captures", pa.int64()),
    ]
)
RECORD_TYPES = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
    ]
)
CAPTURES_PER_BLOCK = 3000
FILE_BYTES = 1 << 30
ID_SPACE = 0x6D61746368004C79  # upper half of the records' UUIDs; the page id is the lower half
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """Sort key that keeps a domain's pages together: ``com,example,www)/path?query``."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:  # not a URL, e.g. an unclosed [
        return (url or "").lower()
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def record_id(page_id: int | None) -> str:
    """The record's URI; a page without an id gets a random one."""
    if page_id is None:
        return f"<urn:uuid:{uuid.uuid4()}>"
    return f"<urn:uuid:{uuid.UUID(int=ID_SPACE << 64 | page_id % 2**64)}>"


def page_of(record_uri: str) -> int:
    low = uuid.UUID(record_uri.strip("<>")[9:]).int % 2**64
    return low - 2**64 if low >= 2**63 else low


def digest_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member holding a response, or a revisit where ``refers_to`` is set."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest_base32(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + " ".join(url.split()))
    if refers_to is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {record_id(refers_to)}"]
    raw = "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(raw) + packer.flush()


def parse_record(member: bytes) -> dict:
    """Headers and payload of one gzip member written by :func:`warc_record`."""
    raw = zlib.decompress(member, 31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:])["Content-Length"]
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "record_type": fields["WARC-Type"],
        "payload_bytes": int(length),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": page_of(fields["WARC-Refers-To"]) if revisit else None,
        "payload": None if revisit else payload,
    }


def mark_revisits(pages: DataFrame, min_payload: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest page_id with the same payload, null for that page itself."""
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("_sha1"))
    firsts = stored(
        keyed.where(F.octet_length("html") >= min_payload).groupBy("_sha1").agg(F.min("page_id").alias("_first")),
        "first_captures",
    )
    other = F.when(F.col("page_id") != F.col("_first"), F.col("_first"))
    return keyed.join(firsts, "_sha1", "left").select("page_id", "url", "html", other.alias("refers_to"))


@dataclass(frozen=True)
class Archive:
    """A written archive: the sparse block directory leads to everything else."""

    folder: str
    directory: DataFrame


def write_archive(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", min_payload: int = 0) -> Archive:
    """Write a record for each row of ``pages`` (page_id, url, html) and index the captures.

    Payloads of at least ``min_payload`` bytes are stored once.  A null html is an
    empty payload, and a null url is indexed under an empty host.  Rows that
    repeat the id of a payload's first page, and rows without an id, are responses
    too.  Further columns are ignored; an empty table gives an empty archive.
    """
    spark = pages.sparkSession
    folder = fresh_location(spark, "archive")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, out, name, at = None, None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, html, first in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or at >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    files, root = open_file_system(folder)
                    files.create_dir(root, recursive=True)
                    name, at = new_file(root, ".warc.gz"), 0
                    out = files.open_output_stream(name, compression=None)
                record = warc_record(page_id, url, html.encode(), first, date)
                out.write(record)
                rows.append((url_key(url), page_id, url, name, at, len(record)))
                at += len(record)
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("url_key", "page_id", "url", "file", "offset", "length"), r)) for r in rows],
                schema=CAPTURE_TYPES,
            )
        if out is not None:
            out.close()

    captures = stored(mark_revisits(pages, min_payload).mapInArrow(write, CAPTURES), "captures")

    def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        out, name, at = None, "", 0

        def block(lines: list[dict]) -> dict:
            nonlocal out, name, at
            if out is None:
                files, root = open_file_system(folder)
                name = new_file(root, ".cdx.gz")
                out = files.open_output_stream(name, compression=None)
            packed = zlib.compress("\n".join(map(json.dumps, lines)).encode())
            out.write(packed)
            at += len(packed)
            return {
                "first_key": lines[0]["url_key"],
                "last_key": lines[-1]["url_key"],
                "file": name,
                "offset": at - len(packed),
                "length": len(packed),
                "captures": len(lines),
            }

        for batch in batches:
            rows += batch.to_pylist()
            done = []
            while len(rows) >= CAPTURES_PER_BLOCK:
                done.append(block(rows[:CAPTURES_PER_BLOCK]))
                rows = rows[CAPTURES_PER_BLOCK:]
            yield pa.RecordBatch.from_pylist(done, schema=DIRECTORY_TYPES)
        if rows:
            yield pa.RecordBatch.from_pylist([block(rows)], schema=DIRECTORY_TYPES)
        if out is not None:
            out.close()

    order = ["url_key", "page_id", "file", "offset"]
    sorted_captures = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    return Archive(folder, stored(sorted_captures.mapInArrow(write_blocks, DIRECTORY), "capture_directory"))


def read_block(files, row: dict) -> list[dict]:
    """The captures of one index block, in key order."""
    with files.open_input_file(row["file"]) as source:
        packed = source.read_at(row["length"], row["offset"])
    return [json.loads(line) for line in zlib.decompress(packed).decode().split("\n")]


def read_archive(archive: Archive, payloads: bool = True) -> DataFrame:
    """Every record of the archive, found through the index and read by byte range."""
    folder = archive.folder

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = open_file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(read_block(files, row), schema=CAPTURE_TYPES)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = open_file_system(folder)
        source, name = None, None
        for batch in batches:
            rows = []
            for capture in batch.to_pylist():
                if capture["file"] != name:
                    if source is not None:
                        source.close()
                    name = capture["file"]
                    source = files.open_input_file(name)
                record = parse_record(source.read_at(capture["length"], capture["offset"]))
                if not payloads:
                    record["payload"] = None
                rows.append({"page_id": capture["page_id"], "url": capture["url"]} | record)
            yield pa.RecordBatch.from_pylist(rows, schema=RECORD_TYPES)
        if source is not None:
            source.close()

    stretch = F.floor(F.col("offset") / (16 << 20))  # neighbours in a file are read together
    captures = archive.directory.repartition("file", "offset").mapInArrow(entries, CAPTURES)
    return captures.repartition("file", stretch).sortWithinPartitions("file", "offset").mapInArrow(records, RECORDS)


def find_captures(archive: Archive, url: str) -> list[dict]:
    """All captures of ``url`` with their payloads: directory, block, then the records' bytes."""
    key = url_key(url)
    files, _ = open_file_system(archive.folder)
    found = []
    for row in archive.directory.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).toLocalIterator():
        block = read_block(files, row.asDict())
        at = bisect.bisect_left(block, key, key=lambda capture: capture["url_key"])
        while at < len(block) and block[at]["url_key"] == key:
            capture = block[at]
            with files.open_input_file(capture["file"]) as source:
                found.append(capture | parse_record(source.read_at(capture["length"], capture["offset"])))
            at += 1
    return found
