"""WARC archives: writing pages and reading them back.

Payloads are framed as chunked HTTP bodies. A record whose block exceeds
SEGMENT_BYTES continues in further records. Reading groups continuation records
by the record they originate from, orders them by segment number, verifies the
total length and removes the chunk framing.

Archives are ordinary gzip files written by Spark's text writer, whose line
separator is the blank lines that end a WARC record.
"""

from __future__ import annotations

import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colloq.llm.tables import join_counted
from colloq.session import materialize, scratch_path

SEGMENT_BYTES = 65_536
CHUNK_BYTES = 8_192
RECORDS_PER_ARCHIVE = 1_000
RECORD_END = "\r\n\r\n"
PIECE = ("record string, page_id long, kind string, refers_to long, segment int, total long, "
         "digest string, block binary")


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> Iterator[bytes]:
    """Records of one page, without the blank lines behind each.

    A page with ``refers_to`` is a revisit and only states its payload's length
    and digest.
    """
    record = f"<urn:uuid:{uuid.uuid4()}>"
    common = {
        "WARC-Record-ID": record, "WARC-Date": "1970-01-01T00:00:00Z", "X-Page-Id": page_id,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "urn:none")}
    digest = {"WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    http = {"Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        head = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        yield _record({"WARC-Type": "revisit", **common, **digest, **http, "X-Refers-To-Page": refers_to}, head)
        return
    chunks = [payload[k : k + CHUNK_BYTES] for k in range(0, len(payload), CHUNK_BYTES)]
    body = b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in [*chunks, b""])
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + body
    parts = [block[k : k + SEGMENT_BYTES] for k in range(0, len(block), SEGMENT_BYTES)]
    first = {"WARC-Type": "response", **common, **digest, **http}
    if len(parts) == 1:
        yield _record(first, block)
        return
    yield _record(first | {"WARC-Segment-Number": 1}, parts[0])
    for number, part in enumerate(parts[1:], 2):
        last = {"WARC-Segment-Total-Length": len(block)} if number == len(parts) else {}
        yield _record({
            "WARC-Type": "continuation", **common, "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
            "WARC-Segment-Origin-ID": record, "WARC-Segment-Number": number, **last}, part)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record for each page (page_id, url, html, refers_to) to a new folder of archives.

    All records of a page go to one archive, which a retried task replaces whole.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                html = (page["html"] or "").encode("utf-8", "replace")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(page_records(page["page_id"], page["url"], html, page["refers_to"])), pa.binary())],
                    ["record"])

    (pages.select("page_id", "url", "html", "refers_to").mapInArrow(records, "record binary")
     .select(F.col("record").cast("string"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder))


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and block of each record of a gzip archive."""
    raw = b""
    while data:
        member = zlib.decompressobj(31)
        raw += member.decompress(data)
        data = member.unused_data
    at = 0
    while at < len(raw):
        end = raw.index(b"\r\n\r\n", at)
        lines = raw[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        size = int(headers["content-length"])
        yield headers, raw[end + 4 : end + 4 + size]
        at = end + 4 + size + len(RECORD_END)


def decode_body(block: bytes) -> bytes:
    """The payload of an HTTP message, without chunk framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    payload, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(payload)
        payload.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda text: None if text is None else int(text)
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for h, block in parse_archive(content.as_py()):
                page = h.get("x-page-id")
                rows.append({
                    "record": h.get("warc-segment-origin-id") or h["warc-record-id"], "page_id": number(page),
                    "kind": h["warc-type"], "refers_to": number(h.get("x-refers-to-page")),
                    "segment": number(h.get("warc-segment-number")), "total": number(h.get("warc-segment-total-length")),
                    "digest": h.get("warc-payload-digest", "").removeprefix("sha1:") or None, "block": block})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=batch_schema)


batch_schema = pa.schema([
    ("record", pa.string()), ("page_id", pa.int64()), ("kind", pa.string()), ("refers_to", pa.int64()),
    ("segment", pa.int32()), ("total", pa.int64()), ("digest", pa.string()), ("block", pa.binary())])


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode whole blocks. ``intact``: segments complete, length and digest as stated."""
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            block, segments, intact = r["block"], r["segments"], True
            if segments:
                block = b"".join(s["block"] for s in segments)
                intact = ([s["segment"] for s in segments] == list(range(1, len(segments) + 1))
                          and segments[-1]["total"] == len(block))
            row = {"page_id": r["page_id"], "record_type": r["kind"], "refers_to": r["refers_to"],
                   "payload_digest": r["digest"], "payload": None, "payload_bytes": None, "intact": intact}
            if r["kind"] == "revisit":
                row["payload_bytes"] = int(re.search(rb"(?i)content-length: *(\d+)", block)[1])
            elif intact:
                payload = decode_body(block)
                row |= {"payload": payload, "payload_bytes": len(payload),
                        "intact": payload_digest(payload) == r["digest"]}
            out.append(row)
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
            ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
            ("payload_digest", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
            ("intact", pa.bool_())]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page record of the archives in ``folder``.

    page_id, record_type, refers_to, payload_digest, payload (null for revisits),
    payload_bytes and intact. A record with a missing segment, a wrong total
    length or a wrong digest is returned with ``intact`` false.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    pieces = materialize(files.mapInArrow(_pieces, PIECE))
    names = ["page_id", "kind", "refers_to", "digest"]
    piece = F.struct("segment", "block", "total")
    none = F.array().cast("array<struct<segment:int,block:binary,total:bigint>>")
    single = pieces.where("segment is null").select(*names, "block", none.alias("segments"))
    joined = (
        pieces.where("segment is not null").groupBy("record").agg(
            *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in names],
            F.sort_array(F.collect_list(piece)).alias("segments"))
        .select(*names, F.lit(None).cast("binary").alias("block"), "segments"))
    return single.union(joined).mapInArrow(
        _payloads, "page_id long, record_type string, refers_to long, payload_digest string, payload binary, "
                   "payload_bytes long, intact boolean")


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with ``refers_to``: the largest page_id with the same payload.

    It is null for that page itself, and for every row that repeats its id.
    Null html counts as empty. Pages without an id refer to one that has one.
    """
    key = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    copied = materialize(
        pages.select("page_id", key.alias("_key")).groupBy("_key")
        .agg(F.max("page_id").alias("_last"), F.count(F.lit(1)).alias("_pages")).where("_pages > 1").drop("_pages"))
    return join_counted(pages.withColumn("_key", key), copied, "_key").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("_last")), F.col("_last"))).drop("_key", "_last")


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page of the ``pages`` table and list the records read back."""
    archives = scratch_path(spark, "warc")
    write_archives(mark_revisits(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")), archives)
    return read_archives(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")
