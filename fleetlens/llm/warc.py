"""Web archives: write pages as WARC records and read archives back, segmented records included.

A long record is stored as a first segment and ``continuation`` records that
name it as their origin; they may lie in any archive. Reading groups them by
that origin, orders them by segment number, checks the total length, and then
decodes the HTTP chunks of the joined block.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARCHIVE_BYTES = 64 << 20
SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 16 << 10
CRLF = b"\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def chunked(payload: bytes) -> bytes:
    """The payload in HTTP chunked transfer framing."""
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in HTTP chunked transfer framing; chunk extensions are skipped."""
    parts, at = [], 0
    while True:
        end = body.index(CRLF, at)
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        if body[end + 2 + size : end + 4 + size] != CRLF:
            raise ValueError("chunk without an end")
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(headers: dict[str, object], block: bytes) -> bytes:
    """One gzip member with a WARC record; headers without a value are left out."""
    lines = [f"{k}: {''.join(c if c.isprintable() else '%%%02X' % ord(c) for c in str(v))}" for k, v in headers.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(head + CRLF + CRLF + block + CRLF + CRLF, 1, mtime=0)


def page_records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str, segment: int) -> Iterator[bytes]:
    """The record of a page; several where its block is longer than a segment."""
    name = f"<urn:uuid:{uuid.uuid4()}>"
    common = {"WARC-Date": date, "WARC-Target-URI": url}
    first = {"WARC-Record-ID": name, **common, "WARC-Page-ID": page_id, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        block = status + b"Content-Length: %d\r\n\r\n" % len(payload)
        yield record({"WARC-Type": "revisit", **first, "WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To-Page-ID": refers_to}, block)
        return
    block = status + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    pieces = [block[i : i + segment] for i in range(0, len(block), segment)]
    yield record({"WARC-Type": "response", **first, "WARC-Segment-Number": 1 if len(pieces) > 1 else None}, pieces[0])
    for i, piece in enumerate(pieces[1:], 2):
        total = len(block) if i == len(pieces) else None
        headers = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", **common}
        yield record({**headers, "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": i, "WARC-Segment-Total-Length": total}, piece)


def write_archives(pages: DataFrame, folder: str, min_payload: int = 0, segment_bytes: int = SEGMENT_BYTES, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html); return the list of archives.

    Of the pages with equal payloads of at least ``min_payload`` bytes, the one
    with the smallest id is stored as a response and the others as revisits of
    it; so are further rows with that id. A null html is an empty payload. A page
    with a null id is a response of its own. Archives of about ``archive_bytes``
    go to ``folder``, which all machines must share. The list, a table beside
    them, names the archives of the successful attempt of each task alone: read
    archives through it.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.encode("html", "utf-8"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    digests = pages.where("page_id is not null").select("page_id", F.sha1("payload").alias("digest"), F.length("payload").alias("size"))
    firsts = digests.where(F.col("size") >= min_payload).groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    repeats = digests.join(firsts, "digest").where("page_id > refers_to").groupBy("page_id", "digest").agg(F.min("refers_to").alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pa.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        buffer, names = io.BytesIO(), []

        def close() -> None:
            names.append(f"{uuid.uuid4().hex}.warc.gz")
            with store.open_output_stream(f"{root}/{names[-1]}", compression=None) as out:
                out.write(buffer.getvalue())
            buffer.seek(0)
            buffer.truncate()

        for batch in batches:
            for i in range(batch.num_rows):
                page_id, url, payload, refers_to = (column[i].as_py() for column in batch.columns)
                for data in page_records(page_id, url, payload, refers_to, date, segment_bytes):
                    buffer.write(data)
                    if buffer.tell() >= archive_bytes:
                        close()
        if buffer.tell():
            close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["archive"])

    keyed = pages.withColumn("digest", F.sha1("payload")).join(repeats, ["page_id", "digest"], "left")
    listing = f"{folder}-list"
    keyed.select("page_id", "url", "payload", "refers_to").mapInArrow(run, "archive string").write.parquet(listing)
    return pages.sparkSession.read.schema("archive string").parquet(listing).select(F.concat(F.lit(f"{folder}/"), "archive").alias("archive"))


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        size = int(headers["content-length"])
        block = stream.read(size)
        if len(block) != size:
            raise ValueError("the archive ends within a record")
        yield headers, block


def http_payload(block: bytes) -> tuple[bytes, int]:
    """Decoded body of an HTTP response, and its length as the headers or else the body give it."""
    head, _, body = block.partition(CRLF + CRLF)
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(CRLF)[1:])}
    if fields.get(b"transfer-encoding", b"").lower() == b"chunked":
        body = unchunked(body)
    return body, int(fields.get(b"content-length", len(body)))


RECORDS = "name string, page_id long, record_type string, refers_to long, payload_digest string, segment int, total long, block binary"
#: Archives are read by so many tasks at most.
MOST_TASKS = 10_000
PAGES = "page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per stored page: id, type, digest, and the payload (empty for revisits) with its full length.

    ``archives`` lists paths in a column ``archive``. A missing or repeated
    segment, a wrong total length or a payload that differs from its digest is
    an error. Records of other types are skipped.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("name", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])
        number = lambda text: None if text is None else int(text)
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, name = pa.fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with store.open_input_stream(name, compression=None) as raw, gzip.open(raw) as stream:
                for h, block in parse_records(stream):
                    kind = h["warc-type"]
                    if kind not in ("response", "revisit", "continuation"):
                        continue
                    origin = h["warc-segment-origin-id"] if kind == "continuation" else h["warc-record-id"]
                    digest = h.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    rows.append((origin, number(h.get("warc-page-id")), kind, number(h.get("warc-refers-to-page-id")), digest, number(h.get("warc-segment-number")), number(h.get("warc-segment-total-length")), block))
                    size += len(block)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page_ids, kinds, refers, digests, totals, parts = batch.columns
            payloads, sizes = [], []
            for kind, digest, total, segments in zip(kinds.to_pylist(), digests.to_pylist(), totals.to_pylist(), parts.to_pylist()):
                block = b"".join(s["block"] for s in segments)
                if len(segments) > 1 and ([s["segment"] for s in segments] != list(range(1, len(segments) + 1)) or total != len(block)):
                    raise ValueError("segments are missing, repeated or cut off")
                payload, size = http_payload(block)
                if kind == "response" and digest is not None and payload_digest(payload) != digest:
                    raise ValueError("a payload differs from its digest")
                payloads.append(payload)
                sizes.append(size)
            yield pa.RecordBatch.from_arrays([page_ids, kinds, refers, digests, pa.array(sizes, pa.int64()), pa.array(payloads, pa.binary())], ["page_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"])

    # A given number of partitions is kept; of its own accord Spark would merge the short list into one task.
    records = archives.select("archive").repartition(min(max(archives.count(), 1), MOST_TASKS)).mapInArrow(parse, RECORDS)
    segment = F.struct("segment", "block")
    columns = ["page_id", "record_type", "refers_to", "payload_digest", "total"]
    single = records.where("segment is null").select(*columns, F.array(segment).alias("parts"))
    first = lambda c: F.max(F.when(F.col("record_type") != "continuation", F.col(c))).alias(c)
    joined = records.where("segment is not null").groupBy("name").agg(*map(first, columns[:-1]), F.max("total").alias("total"), F.sort_array(F.collect_list(segment)).alias("parts"))
    return single.union(joined.select(*columns, "parts")).mapInArrow(decode, PAGES)
