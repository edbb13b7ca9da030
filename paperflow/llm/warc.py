"""Writes web pages as WARC archives and reads archives back, with segment reassembly.

A page becomes a ``response`` record, or a ``revisit`` record when another page has the same
payload.  Responses carry an HTTP message in chunked transfer coding.  A block longer than a
segment is cut: the first part stays in the response, the others follow as ``continuation``
records.  The reader groups these by the identifier of their origin, orders them by segment
number, checks the total length and decodes the chunks.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from uuid import UUID, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperflow.session import run_folder
from paperflow.sources.tables import read_table

# Payloads from this size on are stored once.
REVISIT_BYTES = 1000
SEGMENT_BYTES = 32 * 1024
CHUNK_BYTES = 8 * 1024
# Bounds the size of an archive file, which one task reads at a time.
RECORDS_PER_FILE = 1000
WARC_DATE = "2024-01-01T00:00:00Z"

RECORD_SCHEMA = ("id string, type string, uri string, refers_to string, digest string, "
                 "origin string, segment int, total_bytes long, block binary")
PAGE_SCHEMA = ("id string, type string, uri string, refers_to string, payload_bytes long, "
               "payload_digest string, payload binary, problem string")


def row_uuid(row: int, page_id: int | None) -> UUID:
    """Identifier of the record of a row: a bit that says whether it has a page id, its number, the page id."""
    return UUID(int=((page_id is None) << 127) + (row << 64) + (page_id or 0) % (1 << 64))


def urn(identifier: UUID) -> str:
    return f"<urn:uuid:{identifier}>"


def page_of(record: Column) -> Column:
    """The page id in the URN of a row's record, null for a row without one."""
    page_id = F.conv(F.regexp_replace(F.right(record, F.lit(18)), "[->]", ""), 16, -10).cast("long")
    return F.when(F.substring(record, 11, 1) < "8", page_id)


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in HTTP chunked transfer coding."""
    parts = [payload[k:k + size] for k in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; ValueError if its framing is broken."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part, at = body[end + 2:end + 2 + size], end + 4 + size
        if len(part) < size or body[at - 2:at] != b"\r\n":
            raise ValueError("chunk cut off")
        parts.append(part)


def record(headers: dict[str, object], block: bytes) -> bytes:
    """A WARC record without the two line breaks that end it."""
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(row: int, page_id: int | None, url: str | None, payload: bytes, refers_to: dict | None,
                 segment_bytes: int) -> Iterator[bytes]:
    """The records of one row; ``refers_to`` has the row and page_id of the response that a revisit repeats."""
    own = row_uuid(row, page_id)
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    common = {"WARC-Date": WARC_DATE, "WARC-Target-URI": re.sub(r"\s", "%20", url) if url else None}
    first = {"WARC-Record-ID": urn(own), **common, "WARC-Payload-Digest": digest,
             "Content-Type": "application/http;msgtype=response"}
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: %d\r\n\r\n" % len(payload)
        yield record({"WARC-Type": "revisit", **first, "WARC-Profile": profile, "WARC-Refers-To": urn(row_uuid(**refers_to))}, head)
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[k:k + segment_bytes] for k in range(0, len(block), segment_bytes)]
    yield record({"WARC-Type": "response", **first, "WARC-Segment-Number": 1 if len(parts) > 1 else None}, parts[0])
    for k, part in enumerate(parts[1:], 2):
        yield record({
            "WARC-Type": "continuation", "WARC-Record-ID": urn(uuid5(own, str(k))), **common, "WARC-Segment-Number": k,
            "WARC-Segment-Origin-ID": urn(own),
            "WARC-Segment-Total-Length": len(block) if k == len(parts) else None}, part)


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write every row of ``pages`` (page_id, url, html) to gzipped WARC files below ``path``.

    Null html is an empty payload.  Of equal payloads of at least REVISIT_BYTES, a row with the
    largest id is the response and all others revisit it.  Rows that repeat an id or have none get
    records of their own.  Rows are told apart by their place in ``pages``, which has to be a stored
    table or a projection of one, so that it gives the same rows in the same order when it is read again.
    """
    rows = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url",
                        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    # Only numbers and digests are grouped and joined; payloads meet their answer by row number.
    keys = rows.where(F.length("payload") >= REVISIT_BYTES).select(F.struct("page_id", "row").alias("key"), F.sha2("payload", 256).alias("content"))
    groups = keys.groupBy("content").agg(F.max("key").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = keys.join(groups, "content").where("key.row != refers_to.row").select("key.row", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [r for x in zip(*(c.to_pylist() for c in batch.columns), strict=True) for r in page_records(*x, segment_bytes)]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])

    made = rows.join(revisits, "row", "left").select("row", "page_id", "url", "payload", "refers_to").mapInArrow(run, "record binary")
    # The text writer puts out a string's bytes as they are; the separator is what ends a record.
    (made.select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("zlib.compress.level", "BEST_SPEED").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of an archive."""
    at = 0
    while (at := data.find(b"WARC/1.", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        at = end + 4 + int(headers["content-length"])
        yield headers, data[end + 4:at]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``, segments apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to", "warc-payload-digest", "warc-segment-origin-id")
        schema = pa.schema([*((n, pa.string()) for n in ("id", "type", "uri", "refers_to", "digest", "origin")),
                            ("segment", pa.int32()), ("total_bytes", pa.int64()), ("block", pa.binary())])
        for batch in batches:
            for content in batch.column(0):
                data = content.as_py()
                if data[:2] == b"\x1f\x8b":
                    data = b"".join(_members(data))
                rows = [[*(h.get(n) for n in names), *(int(h[n]) if n in h else None for n in (
                    "warc-segment-number", "warc-segment-total-length")), block] for h, block in parse_records(data)]
                for k in range(0, len(rows), 200):
                    columns = zip(*rows[k:k + 200], strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(run, RECORD_SCHEMA)


def _members(data: bytes) -> Iterator[bytes]:
    """Contents of the gzip members of a file."""
    while data:
        member = zlib.decompressobj(31)
        yield member.decompress(data)
        data = member.unused_data


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Every page of the archives below ``path``, its segments put together.

    ``payload`` is null for a revisit.  ``problem`` says what is wrong with a page that has a
    missing segment, a wrong length, broken chunks or another digest than stated.
    """
    records = read_records(spark, path)
    whole = records.where("segment IS NULL").select("id", "type", "uri", "refers_to", "digest", F.lit(None).cast("long").alias("total_bytes"),
                                                    F.array(F.struct(F.lit(1).alias("segment"), "block")).alias("parts"))
    parts = records.where("segment IS NOT NULL").groupBy(F.coalesce("origin", "id").alias("id")).agg(
        *(F.max(F.when(F.col("origin").isNull(), F.col(c))).alias(c) for c in ("type", "uri", "refers_to", "digest")),
        F.coalesce(F.max("total_bytes"), F.lit(-1)).alias("total_bytes"),
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.string()), ("type", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("problem", pa.string())])
        for batch in batches:
            rows = [[*x[:4], *_payload(*x[4:], x[1])] for x in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            columns = list(zip(*rows, strict=True)) or [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return whole.unionByName(parts).select("id", "type", "uri", "refers_to", "digest", "total_bytes", "parts").mapInArrow(run, PAGE_SCHEMA)


def _payload(digest: str | None, total: int | None, parts: list[dict], kind: str) -> tuple[int | None, str | None, bytes | None, str | None]:
    """(size, hexadecimal digest, payload, problem) of a page from its ordered segments."""
    block = b"".join(p["block"] for p in parts)
    stated = base64.b32decode(digest.removeprefix("sha1:")).hex() if digest else None
    if [p["segment"] for p in parts] != list(range(1, len(parts) + 1)) or total is not None and total != len(block):
        return None, stated, None, "segments missing"
    head, _, body = block.partition(b"\r\n\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
    if kind == "revisit":
        size = headers.get(b"content-length")
        return int(size) if size else None, stated, None, None
    try:
        payload = unchunked(body) if headers.get(b"transfer-encoding", b"").lower() == b"chunked" else body
    except ValueError:
        return None, stated, None, "broken chunks"
    actual = hashlib.sha1(payload).hexdigest()
    return len(payload), actual, payload, None if stated in (None, actual) else "other digest than stated"


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives in a new folder of this run, and read every page back, one row for each row."""
    path = run_folder(spark, "warc")
    write_archives(read_table(spark, folder, "pages", ["page_id", "url", "html"]), path)
    return read_pages(spark, path).select(
        page_of(F.col("id")).alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        page_of(F.col("refers_to")).alias("refers_to"), "problem")
