"""Web pages in WARC archives: a deterministic writer and a reader.

Pages are sorted by id into ranges that depend only on the ids, each range
is written by one task, and a file is closed when its compressed size
reaches a limit.  Headers, record ids and digests are made from the page, so
the same pages give the same bytes.  A payload that several pages share is
stored once, with the largest page id; the others become revisit records
that refer to it and keep its length and digest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitlake.llm.common import in_key_order, in_small_batches, key_splits, small_side, stored
from fitlake.llm.files import OpenFile, manifest, read_files, write_files

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_IDS = uuid.UUID("6f2d0c1e-7f2b-5f0a-9a39-0a5f6f7f4c11")
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_RECORDS = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(_IDS, str(page_id))}>"


def _head(first: str, fields: list[tuple[str, object]]) -> bytes:
    return "".join([f"{first}\r\n", *(f"{k}: {v}\r\n" for k, v in fields if v is not None), "\r\n"]).encode()


def _one_line(text: str | None) -> str | None:
    """A header value: control characters would end the header."""
    return None if text is None else "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in text)


def warc_record(page: dict, date: str) -> bytes:
    """One record as a gzip member of its own."""
    payload = (page["html"] or "").encode()
    digest = base64.b32encode(bytes.fromhex(page["sha1"])).decode()
    revisit = page["revisit"]
    block = _head("HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", page["payload_bytes"])])
    block += b"" if revisit else payload
    head = _head(
        "WARC/1.1",
        [
            ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", record_id(page["page_id"])),
            ("WARC-Date", date), ("WARC-Target-URI", _one_line(page["url"])), ("WARC-Page-ID", page["page_id"]),
            ("WARC-Profile", PROFILE if revisit else None), ("WARC-Refers-To", record_id(page["latest"]) if revisit else None),
            ("WARC-Refers-To-Page-ID", page["latest"] if revisit else None), ("WARC-Payload-Digest", f"sha1:{digest}"),
            ("WARC-Block-Digest", "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block)),
        ],
    )
    return gzip.compress(head + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(
    pages: DataFrame, folder: str, shard_bytes: int = 64 << 20, roll_bytes: int = 1 << 30,
    min_revisit_bytes: int = 0, date: str = "2024-01-01T00:00:00Z",
) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files in the new
    ``folder`` on shared storage and return the manifest.

    A task gets about ``shard_bytes`` of html; a file ends at ``roll_bytes``
    compressed.  Payloads of at least ``min_revisit_bytes`` that recur are
    stored once.  NULL html is an empty payload; NULL urls leave the header
    out.  Repeated rows of the page that holds a payload are responses too.
    Rows without a page_id come first and refer to the page that has one."""
    html = F.coalesce("html", F.lit(""))
    facts = in_small_batches(pages).select("page_id", "url", "html", F.sha1(html.cast("binary")).alias("sha1"), F.octet_length(html).cast("long").alias("payload_bytes"))
    latest = stored(
        facts.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("sha1")
        .agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    size = facts.agg(F.sum("payload_bytes")).first()[0] or 0
    splits = key_splits(pages, "page_id", min(100_000, 1 + size // shard_bytes))
    marked = facts.join(small_side(latest), "sha1", "left").withColumn(
        "revisit", F.coalesce(F.col("latest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("latest")), F.lit(False))
    )

    def add(file: OpenFile, page: dict) -> None:
        file.write(warc_record(page, date))

    def begin(file: OpenFile) -> None:
        info = b"software: fitlake\r\nformat: WARC File Format 1.1\r\n"
        fields = [("WARC-Type", "warcinfo"), ("WARC-Record-ID", record_id(f"{file.shard}/{file.part}")), ("WARC-Date", date)]
        fields += [("Content-Type", "application/warc-fields"), ("Content-Length", len(info))]
        file.write(gzip.compress(_head("WARC/1.1", fields) + info + b"\r\n\r\n", 6, mtime=0))

    ordered = in_key_order(marked, "page_id", splits, F.col("sha1"), F.col("url"))
    return write_files(ordered, folder, ".warc.gz", add, begin, lambda file: None, roll_bytes)


def _fields(stream) -> dict[str, str] | None:
    """The header lines up to the empty one; None at the end of the file."""
    if not stream.readline():
        return None
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        found[name] = value
    return found


def read_archives(files: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """One row per response and revisit record of the archives that the
    manifest ``files`` lists.  Length and digest are those of the full
    payload.  A response whose payload differs from its digest raises an
    error.  ``payloads`` False leaves the payload column NULL."""

    def read(source: pa.NativeFile, entry: dict) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        with gzip.GzipFile(fileobj=source) as stream:
            while head := _fields(stream):
                block = stream.read(int(head["Content-Length"]))
                stream.read(4)
                if head["WARC-Type"] == "warcinfo":
                    continue
                http, _, payload = block.partition(b"\r\n\r\n")
                digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                length = int(http.rpartition(b"Content-Length: ")[2])
                if head["WARC-Type"] == "response" and (
                    len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest
                ):
                    raise ValueError(f"damaged record {head['WARC-Record-ID']} in {entry['file']}")
                page, target = head.get("WARC-Page-ID"), head.get("WARC-Refers-To-Page-ID")
                rows.append((page and int(page), head.get("WARC-Target-URI"), head["WARC-Type"], target and int(target), length, digest, payload if payloads else None))
                if len(rows) == 500:
                    yield _batch(rows)
                    rows = []
        if rows:
            yield _batch(rows)

    return read_files(files, folder, read, RECORDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _RECORDS, strict=True)], schema=_RECORDS)


__all__ = ["manifest", "read_archives", "warc_record", "write_archives"]
