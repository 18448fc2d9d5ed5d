"""Web archives: writing pages as WARC records, and reading records back whole.

A record longer than a segment is stored as a first segment and continuation
records that name it as their origin.  Reading gathers the segments of an
origin, orders them by number, verifies the total length, and decodes the
chunked transfer framing of the HTTP response inside.

Spark's text source does the storage in both directions, so archives can lie in
any store that Spark reaches.  A record is one value and the blank lines after
it are the writer's separator; the reader separates at version lines and joins
again what a payload that quotes such a line has cut.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapforge.sources.storage import materialize, run_folder

VERSION = b"WARC/1.1\r\n"
AFTER_RECORD = "\r\n\r\n"
CHUNK = 4096
SEGMENT = 8192
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "origin_id": "WARC-Segment-Origin-ID",
    "segment": "WARC-Segment-Number", "total_length": "WARC-Segment-Total-Length", "digest": "WARC-Payload-Digest",
    "url": "WARC-Target-URI", "page_id": "X-Page-ID", "refers_to": "X-Refers-To-Page-ID",
}


def payload_digest(payload: bytes) -> str:
    """SHA-1 of a payload in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return VERSION + f"{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def _chunked(payload: bytes) -> bytes:
    parts = (payload[i:i + CHUNK] for i in range(0, len(payload), CHUNK))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def page_records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str, segment: int) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response in one or more segments."""
    record_id = f"<urn:uuid:{uuid.uuid4()}>"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id, "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, safe="%:/?#[]@!$&'()*+,;=~"), "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response", "X-Page-ID": page_id,
    }
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        block = f"{http}Content-Length: {len(payload)}\r\n\r\n".encode()
        yield _record(fields | {"WARC-Profile": REVISIT_PROFILE, "X-Refers-To-Page-ID": refers_to}, block)
        return
    block = f"{http}Transfer-Encoding: chunked\r\n\r\n".encode() + _chunked(payload)
    if len(block) <= segment:
        yield _record(fields, block)
        return
    yield _record(fields | {"WARC-Segment-Number": 1}, block[:segment])
    for number, start in enumerate(range(segment, len(block), segment), 2):
        last = start + segment >= len(block)
        yield _record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
            "WARC-Segment-Origin-ID": record_id, "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if last else None,
        }, block[start:start + segment])


def write_archives(pages: DataFrame, folder: str, segment: int = SEGMENT, revisit_from: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as compressed WARC files into the new folder ``folder``.

    A null html is an empty payload.  Of equal payloads of at least
    ``revisit_from`` bytes the page with the smallest id holds the payload, and
    the others are revisits of it.  Rows repeated with that id hold it too, and
    so do rows without an id where no row of the group has one.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("sha", F.sha2("payload", 256))
    firsts = (
        rows.filter(F.octet_length("payload") >= revisit_from).groupBy("sha")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("sha", "first")
    )
    firsts = materialize(firsts, run_folder(pages.sparkSession, "repeated-payloads"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                made = list(page_records(*(v.as_py() for v in row), date, segment))
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])

    written = rows.join(firsts, "sha", "left").select("page_id", "url", "payload", refers.alias("refers_to")).mapInArrow(records, "record binary")
    written.select(F.col("record").cast("string")).write.option("lineSep", AFTER_RECORD).option("compression", "gzip").text(folder)


def _parse(piece: bytes) -> tuple[dict[str, str], bytes, bool]:
    """Header fields, block, and whether the block is all there."""
    head, _, rest = piece.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n") if ": " in line)
    length = int(fields.get("Content-Length", 0))
    return fields, rest[:length], len(rest) >= length


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the WARC files in ``folder``, a row each, in columns named by ``RECORD_FIELDS`` plus ``block`` and ``whole``.

    ``whole`` is false for a record cut off by the end of its file.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, held = None, b""

        def row(piece: bytes) -> dict:
            fields, block, whole = _parse(piece)
            return {column: fields.get(name) for column, name in RECORD_FIELDS.items()} | {"block": block, "whole": whole}

        for batch in batches:
            rows = []
            for path, piece in zip(batch["path"], batch["piece"]):
                path, piece = path.as_py(), piece.as_py()
                if held and path == file:
                    piece = held + VERSION + piece
                elif held:
                    rows.append(row(held))
                file, held = path, b""
                if piece and not _parse(piece)[2]:
                    held = piece
                elif piece:
                    rows.append(row(piece))
            yield pa.RecordBatch.from_pylist(rows, schema)
        if held:
            yield pa.RecordBatch.from_pylist([row(held)], schema)

    schema = pa.schema([(c, pa.string()) for c in RECORD_FIELDS] + [("block", pa.binary()), ("whole", pa.bool_())])
    lines = spark.read.option("lineSep", VERSION.decode()).text(folder)
    pieces = lines.select(F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("piece"))
    typed = ", ".join(f"{c} string" for c in RECORD_FIELDS)
    records = pieces.mapInArrow(parse, f"{typed}, block binary, whole boolean")
    return records.withColumns({c: F.col(c).cast("long") for c in ("segment", "total_length", "page_id", "refers_to")})


def reassemble(records: DataFrame) -> DataFrame:
    """Records with their segments joined; ``whole`` is false where a segment is missing or the total length is wrong.

    Records in one piece pass straight through.  A continuation whose first
    segment is missing comes out as a row of type ``continuation``.
    """
    columns = records.columns
    single, parts = records.filter("segment IS NULL"), records.filter("segment IS NOT NULL")
    first = {c: F.max(F.when(F.col("origin_id").isNull(), F.col(c))).alias(c) for c in columns if c not in ("block", "whole", "segment")}
    first["total_length"] = F.max("total_length").alias("total_length")
    first["record_type"] = F.coalesce(first["record_type"], F.lit("continuation")).alias("record_type")
    joined = parts.groupBy(F.coalesce("origin_id", "record_id").alias("origin")).agg(
        *first.values(), F.max("segment").alias("segment"), F.count(F.lit(1)).alias("n"),
        F.expr("listagg(block) WITHIN GROUP (ORDER BY segment)").alias("block"), F.every("whole").alias("whole"),
    )
    sound = F.col("whole") & (F.col("n") == F.col("segment")) & F.col("total_length").eqNullSafe(F.octet_length("block"))
    return single.unionByName(joined.withColumn("whole", sound).select(*columns))


def decode_http(block: bytes) -> tuple[int, bytes]:
    """Length and payload of an HTTP message; the payload is unframed if it is sent in chunks.

    A message that only announces its length, as revisits do, has an empty payload.
    """
    head, _, body = block.partition(b"\r\n\r\n")
    fields = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n") if b": " in line)
    if fields.get(b"transfer-encoding") != b"chunked":
        return int(fields.get(b"content-length", len(body))), body
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0 and (size := int(body[at:end].split(b";")[0], 16)):
        parts.append(body[end + 2:end + 2 + size])
        at = end + 2 + size + 2
    payload = b"".join(parts)
    return len(payload), payload


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per page in the archives: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, ``url``, ``payload``, ``intact``.

    ``intact`` says that the record is whole and, for a response, that its
    payload has the digest stored with it.  A revisit's payload is null.
    """
    @F.arrow_udf("struct<size: long, payload: binary, digest: string>")
    def decode(blocks: pa.Array) -> pa.Array:
        found = [decode_http(b.as_py()) for b in blocks]
        return pa.StructArray.from_arrays([
            pa.array([n for n, _ in found], pa.int64()), pa.array([p for _, p in found], pa.binary()),
            pa.array([payload_digest(p) for _, p in found], pa.string()),
        ], ["size", "payload", "digest"])

    pages = reassemble(read_records(spark, folder)).withColumn("http", decode("block"))
    stored, response = F.substring_index("digest", ":", -1), F.col("record_type") == "response"
    return pages.select(
        "page_id", F.col("http.size").alias("payload_bytes"), F.when(response, F.col("http.digest")).otherwise(stored).alias("payload_digest"),
        "record_type", "refers_to", "url", F.when(response, F.col("http.payload")).alias("payload"),
        (F.col("whole") & (~response | (stored == F.col("http.digest")))).alias("intact"),
    )
