"""Write web pages as WARC archives and read archives back, segmented and chunked records included.

Archives follow WARC 1.1, each record a gzip member.  A payload that occurs again is stored as a ``revisit`` that
names the response holding it.  Blocks above ``SEGMENT_BYTES`` continue in further records, and bodies above
``CHUNK_BYTES`` are framed as HTTP chunks, as servers send them.  The reader puts both together again.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.llm.binary_files import read_files, write_blocks
from epiframe.sources.tables import read_table
from epiframe.sources.workspace import run_folder

SEGMENT_BYTES = 1 << 16
CHUNK_BYTES = 1 << 14
#: Records are written in groups of about this many compressed bytes, so many groups to a file.
GROUP_BYTES = 1 << 20
GROUPS_PER_FILE = 32
DATE = "2024-01-01T00:00:00Z"
RECORD = (
    "record_id string, record_type string, refers_to string, origin_id string, segment int, total_length long, "
    "payload_digest string, block binary"
)


def _member(data: bytes) -> bytes:
    return gzip.compress(data, compresslevel=3, mtime=0)


#: What ends a record, as a gzip member of its own.
END_MARK = _member(b"\r\n\r\n")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers give it."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(body: bytes) -> bytes:
    """A body in HTTP's chunked transfer framing."""
    parts = [body[i : i + CHUNK_BYTES] for i in range(0, len(body), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The body inside chunked framing; chunk extensions and trailers are dropped."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        if end + 2 + size > len(body):
            raise ValueError("a chunk ends early")
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def http_payload(block: bytes) -> tuple[bytes, int]:
    """The decoded body of an HTTP response and the length that its header gives (or the body has)."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = dict(line.lower().split(b":", 1) for line in head.split(b"\r\n")[1:] if b":" in line)
    if b"chunked" in fields.get(b"transfer-encoding", b""):
        body = unchunked(body)
        return body, len(body)
    return body, int(fields.get(b"content-length", len(body)))


def _record(kind: str, record_id: str, fields: list[tuple[str, object]], block: bytes) -> bytes:
    head = [("WARC-Type", kind), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", DATE), *fields, ("Content-Length", len(block))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head if v is not None).encode() + b"\r\n" + block


def page_records(record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> Iterator[bytes]:
    """The WARC records of one page: a revisit, or a response in as many segments as it needs."""
    long = len(payload) > CHUNK_BYTES and refers_to is None
    framing = "Transfer-Encoding: chunked" if long else f"Content-Length: {len(payload)}"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n{framing}\r\n\r\n".encode()
    common = [
        ("WARC-Target-URI", None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]")),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record("revisit", record_id, [*common, ("WARC-Profile", profile), ("WARC-Refers-To", f"<{refers_to}>")], block)
        return
    block += chunked(payload) if long else payload
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    yield _record("response", record_id, [*common, ("WARC-Segment-Number", 1 if len(parts) > 1 else None)], parts[0])
    for number, part in enumerate(parts[1:], 2):
        fields = [("WARC-Segment-Origin-ID", f"<{record_id}>"), ("WARC-Segment-Number", number)]
        fields += [("WARC-Segment-Total-Length", len(block))] if number == len(parts) else []
        yield _record("continuation", f"{record_id}:{number}", fields, part)


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``version``, which counts the rows of one page_id from 1."""
    repeated = rows.where("page_id IS NOT NULL").groupBy("page_id").agg(F.count("*").alias("n")).where("n > 1").select("page_id")
    once = F.lit(1).alias("version")
    if repeated.isEmpty():
        return rows.select("*", once)
    order = Window.partitionBy("page_id").orderBy(F.sha1("html"), "url")
    several = rows.join(repeated, "page_id", "left_semi").select("*", F.row_number().over(order).alias("version"))
    return rows.join(repeated, "page_id", "left_anti").select("*", once).union(several)


def _record_name(page: int, version: int) -> str:
    return f"urn:page:{page}" if version == 1 else f"urn:page:{page}/{version}"


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``; null html counts as empty).

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with the smallest page_id is a response, the others are revisits.
    A page without an id is always a response.  Rows that repeat a page_id are versions of the page, each with a record of its own.
    """
    html = F.coalesce("html", F.lit(""))
    versions = _numbered(pages.select(F.col("page_id").cast("long"), "url", html.alias("html")))
    digests = versions.where((F.octet_length("html") >= min_revisit_bytes) & F.col("page_id").isNotNull()).select(
        F.struct("page_id", "version").alias("row"), F.sha1("html").alias("digest")
    )
    firsts = digests.groupBy("digest").agg(F.min("row").alias("first"), F.max("row").alias("last")).where("first != last")
    again = digests.join(firsts, "digest").where("row != first").select("row.*", F.col("first.page_id").alias("first"), F.col("first.version").alias("first_version"))
    rows = versions.join(again, ["page_id", "version"], "left")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        for batch in batches:
            names = ("page_id", "version", "url", "html", "first", "first_version")
            for page, version, url, html, first, first_version in zip(*(batch.column(c) for c in names), strict=True):
                refers_to = _record_name(first.as_py(), first_version.as_py()) if first.is_valid else None
                record_id = _record_name(page.as_py(), version.as_py()) if page.is_valid else f"urn:uuid:{uuid4()}"
                held += [_member(r) for r in page_records(record_id, url.as_py(), html.as_buffer().to_pybytes(), refers_to)]
                if sum(map(len, held)) >= GROUP_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([END_MARK.join(held)], pa.binary())], names=["records"])
                    held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([END_MARK.join(held)], pa.binary())], names=["records"])

    write_blocks(rows.mapInArrow(records, "records binary"), path, END_MARK, GROUPS_PER_FILE)


def archive_records(content: bytes) -> Iterator[dict]:
    """The records of one archive, compressed or not, with their headers' fields in small letters."""
    stream: io.BufferedIOBase = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        fields = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.strip().lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError("a record ends early")
        yield {**fields, "block": block}


def _row(record: dict) -> dict:
    """A record's fields as the columns of ``RECORD``."""
    ids = {key: value.strip("<>") for key, value in record.items() if key.endswith("-id") or key == "warc-refers-to"}
    segment, total = record.get("warc-segment-number"), record.get("warc-segment-total-length")
    return {
        "record_id": ids["warc-record-id"],
        "record_type": record["warc-type"],
        "refers_to": ids.get("warc-refers-to"),
        "origin_id": ids.get("warc-segment-origin-id", ids["warc-record-id"]),
        "segment": None if segment is None else int(segment),
        "total_length": None if total is None else int(total),
        "payload_digest": record.get("warc-payload-digest", "").removeprefix("sha1:"),
        "block": record["block"],
    }


def _reassembled(parts: pd.DataFrame) -> pd.DataFrame:
    """One record from its segments, once all are there and have the stated length."""
    parts = parts.drop_duplicates("segment").sort_values("segment")
    block = b"".join(parts["block"])
    if list(parts["segment"]) != list(range(1, len(parts) + 1)) or len(block) != parts["total_length"].max():
        raise ValueError(f"segments of {parts['origin_id'].iloc[0]} are missing")
    return parts.iloc[:1].assign(block=[block])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every response and revisit of the archives with its whole payload.

    Returns ``record_id``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` and ``payload`` (null for a
    revisit, whose size and digest come from its headers).  A record whose segments are incomplete fails the job.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(c, pa.string()) for c in ("record_id", "record_type", "refers_to", "origin_id")]
            + [("segment", pa.int32()), ("total_length", pa.int64()), ("payload_digest", pa.string()), ("block", pa.binary())]
        )
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for r in archive_records(content.as_py()):
                    if r["warc-type"] in ("response", "revisit", "continuation"):
                        rows.append(_row(r))
                        held += len(r["block"])
                    if held >= GROUP_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, payloads = [], [], []
            for kind, digest, block in zip(*(batch.column(c).to_pylist() for c in ("record_type", "payload_digest", "block")), strict=True):
                payload, size = http_payload(block)
                sizes.append(size)
                digests.append(digest if kind == "revisit" else payload_digest(payload))
                payloads.append(None if kind == "revisit" else payload)
            columns = [batch.column(c) for c in ("record_id", "record_type", "refers_to")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sizes, pa.int64()), pa.array(digests), pa.array(payloads, pa.binary())],
                names=["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"],
            )

    records = read_files(spark, path).mapInArrow(parsed, RECORD)
    segmented = records.where("segment IS NOT NULL").groupBy("origin_id").applyInPandas(_reassembled, RECORD)
    return records.where("segment IS NULL").union(segmented).mapInArrow(
        decoded, "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives and report what the archives hold."""
    path = f"{run_folder(spark, 'warc')}/archives"
    write_archives(read_table(spark, tables_dir, "pages"), path)
    page, first = (F.regexp_extract(c, r"urn:page:(-?\d+)(?:/\d+)?$", 1).try_cast("long").alias(n) for c, n in (("record_id", "page_id"), ("refers_to", "refers_to")))
    return read_archives(spark, path).select(page, "payload_bytes", "payload_digest", "record_type", first)
