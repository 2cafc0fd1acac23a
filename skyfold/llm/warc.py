"""Web pages in WARC archives: writing them, and reading any archive's records back.

Archives are written and read by Spark's text source, so they may lie in any
store that Spark reaches, and writes are committed as a whole.  A record is one
row of text that ends in the line break Spark adds; when reading, the beginning
of a version line, whichever the version, separates the rows.  A payload may hold
such a line too: a row that is shorter than its record's Content-Length is joined
with those after it.  Compressed
archives are read by one task each, so such records are never torn apart.

Long records are written in segments.  To read them, the continuation records
are grouped by the id of the record they continue, put in the order of their
segment numbers, and checked against the total length that the last one states.
Then the chunked transfer framing of the HTTP response is decoded.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

VERSION = "WARC/1.1\r\n"
#: Begins every record but the first of a file.
SEPARATOR = "\nWARC/"
SEGMENT_BYTES, CHUNK_BYTES = 32 << 10, 8 << 10
#: Content that a task gathers before it hands rows on.
BATCH_BYTES = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
#: Not part of the standard: the length of the payload that a revisit record leaves out.
PAYLOAD_LENGTH = "X-Payload-Length"

PART = "id string, type string, uri string, refers_to string, digest string, stated_bytes long, segment int, total long, block binary"
RECORD = "id string, type string, uri string, refers_to string, payload_digest string, payload_bytes long, payload binary, complete boolean"
ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """A record without its final line break, which the text source adds."""
    head = "".join(f"{name}: {value}\r\n" for name, value in {**fields, "Content-Length": len(block)}.items() if value is not None)
    return VERSION.encode() + head.encode() + b"\r\n" + block + b"\r\n\r"


def _cut(data: bytes, size: int) -> Iterator[bytes]:
    """``data`` in pieces of at most ``size`` bytes, cut between UTF-8 characters."""
    start = 0
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data) and end > start + 1 and data[end] & 0xC0 == 0x80:
            end -= 1
        yield data[start:end]
        start = end


def page_records(key: str, url: str | None, date: str, digest: str, payload: bytes, refers_to: str | None, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response in one or more segments."""
    record_id = f"<{key}>"
    fields = {"WARC-Type": "response", "WARC-Record-ID": record_id, "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}",
              "WARC-Target-URI": url and quote(url, safe="%/:=&?~#+!$,;'@()*[]"), "Content-Type": "application/http; msgtype=response"}
    if refers_to:
        revisit = {"WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{refers_to}>", PAYLOAD_LENGTH: len(payload)}
        yield _record({**fields, **revisit}, HTTP + b"\r\n")
        return
    chunks = b"".join(b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in _cut(payload, CHUNK_BYTES))
    block = HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunks + b"0\r\n\r\n"
    segments = list(_cut(block, segment_bytes))
    if len(segments) == 1:
        yield _record(fields, block)
        return
    yield _record({**fields, "WARC-Segment-Number": 1}, segments[0])
    for number, segment in enumerate(segments[1:], 2):
        yield _record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<{key}:{number}>", "WARC-Date": date, "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": number, "WARC-Segment-Total-Length": len(block) if number == len(segments) else None,
        }, segment)


def write_pages(
    pages: DataFrame, path: str, date: str, segment_bytes: int = SEGMENT_BYTES, min_revisit_bytes: int = 0,
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> None:
    """Write ``pages`` as compressed archives under ``path``, one record for every row.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the largest id is a response and the others are revisits of it; shorter
    ones are all responses.  A null html is an empty payload.  Record ids are
    ``urn:page:<id>:<digest of URL and payload>``, so pages may share an id or have
    none.  Rows that repeat all three become equal records.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    rows = rows.withColumn("sha1", F.sha1("html"))
    latest = rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("sha1").agg(F.max(F.struct("id", "url")).alias("latest"), F.count("*").alias("pages")).where("pages > 1")
    rows = rows.join(latest.drop("pages"), "sha1", "left")

    def record_key(page: object, url: str | None, sha1: str) -> str:
        return f"urn:page:{page}:{hashlib.sha1(f'{sha1} {url}'.encode()).hexdigest()}"

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for page, url, sha1, html, latest in zip(*(batch[c].to_pylist() for c in ("id", "url", "sha1")), batch["html"].cast(pa.binary()).to_pylist(), batch["latest"].to_pylist()):
                revisited = None if latest is None or latest["id"] in (None, page) else record_key(latest["id"], latest["url"], sha1)
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                records += page_records(record_key(page, url, sha1), url, date, digest, html, revisited, segment_bytes)
            yield pa.record_batch([pa.array(records, pa.binary()).cast(pa.string())], names=["value"])

    rows.mapInArrow(written, "value string").write.option("lineSep", "\n").option("compression", "gzip").text(path)


def _record_bytes(data: bytes) -> int | None:
    """The length of the record that ``data`` begins with, as its header states it; more than there is while the header has no end."""
    head = data.find(b"\r\n\r\n")
    if head < 0:
        return len(data) + 1
    length = re.search(rb"(?im)^content-length:\s*(\d+)", data[:head])
    return head + 4 + int(length[1]) if length else None


def _parts(rows: Iterator[tuple[str, bytes]]) -> Iterator[tuple]:
    """The records in the rows of one or more archives, each with its file; one that its file cuts short has no block."""
    separator = SEPARATOR.encode()
    file, held, size, needed = None, [], 0, 0
    for name, row in rows:
        if name != file:
            if held:
                yield _part(separator.join(held), short=True)
            file, held = name, []
        size = size + len(separator) + len(row) if held else len(row)
        held.append(row)
        if len(held) > 1 and size < needed:
            continue
        data, held = separator.join(held), []
        while data.strip():
            needed = _record_bytes(data)
            if needed is None:
                yield _part(data, short=True)
                break
            if len(data) < needed:
                held, size = [data], len(data)
                break
            yield _part(data[:needed])
            # A record that no line break separates from this one is in the same row.
            data = data[needed:].lstrip()
            if not data.startswith(separator.strip()):
                break
    if held:
        yield _part(separator.join(held), short=True)


def _part(record: bytes, short: bool = False) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")) if colon}
    text = lambda name: fields.get(name)
    number = lambda name: int(fields[name]) if fields.get(name, "").isdecimal() else None
    origin = text("warc-segment-origin-id") or text("warc-record-id")
    strip = lambda uri: uri and uri.strip("<>")
    return (strip(origin), text("warc-type"), text("warc-target-uri"), strip(text("warc-refers-to")), (text("warc-payload-digest") or "").rpartition(":")[2] or None,
            number(PAYLOAD_LENGTH.lower()), number("warc-segment-number"), number("warc-segment-total-length"), None if short else block)


def dechunked(body: bytes) -> tuple[bytes, bool]:
    """The payload in a chunked body, and whether its framing is whole."""
    parts, at = [], 0
    while (line := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:line].partition(b";")[0], 16)
        except ValueError:
            break
        if not size:
            return b"".join(parts), True
        parts.append(body[line + 2:line + 2 + size])
        at = line + 4 + size
    return b"".join(parts), False


def payload(block: bytes) -> tuple[bytes, bool]:
    """The payload of an HTTP response, and whether it is whole; of another block, all of it."""
    if not block.startswith(b"HTTP/"):
        return block, True
    head, _, body = block.partition(b"\r\n\r\n")
    if re.search(rb"(?im)^transfer-encoding:.*chunked", head):
        return dechunked(body)
    return body, True


def _finished(part: dict, block: bytes | None, whole: bool = True) -> tuple:
    if part["type"] == "revisit":
        content, length, digest = None, part["stated_bytes"], part["digest"]
    else:
        content, framed = payload(block or b"")
        length, whole = len(content), whole and framed and block is not None
        digest = base64.b32encode(hashlib.sha1(content).digest()).decode()
    return part["id"], part["type"], part["uri"], part["refers_to"], digest, length, content, whole


def _batch(rows: list[tuple], columns: str) -> pa.RecordBatch:
    names, types = zip(*(column.split() for column in columns.split(", ")))
    return pa.record_batch([pa.array(c, ARROW_TYPES[t]) for c, t in zip(list(zip(*rows)) or [()] * len(types), types)], names=names)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives under ``path``, segments put together.

    Columns: id, type, uri, refers_to, payload_digest (SHA-1 of the payload in
    base32), payload_bytes, payload, complete.  A revisit has no payload, but its
    digest and length where the archive states them.  ``complete`` is false when a segment is missing,
    the total length is wrong or a record or its framing ends early; the payload
    is then what is there.
    """
    rows = spark.read.option("lineSep", SEPARATOR).text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value"))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        names = [column.split()[0] for column in PART.split(", ")]
        pairs = (pair for batch in batches for pair in zip(batch["file"].to_pylist(), batch["value"].to_pylist()))
        return (dict(zip(names, part)) for part in _parts(pairs))

    def gathered(found: Iterator[tuple], columns: str, content: int) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in found:
            held.append(row)
            size += len(row[content] or b"")
            if size > BATCH_BYTES:
                yield _batch(held, columns)
                held, size = [], 0
        yield _batch(held, columns)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return gathered((_finished(p, p["block"]) for p in parts(batches) if p["segment"] is None), RECORD, -2)

    def segmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return gathered((tuple(p.values()) for p in parts(batches) if p["segment"] is not None), PART, -1)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for segments in batch["segments"].to_pylist():
                # Equal records have equal segments, so each number comes as often as the record.
                numbers = {part["segment"]: part for part in segments}
                block = b"".join(part["block"] or b"" for part in numbers.values())
                total = next((part["total"] for part in segments if part["total"] is not None), None)
                found = _finished(segments[0], block, total == len(block) and list(numbers) == list(range(1, len(numbers) + 1)))
                records += [found] * sum(part["segment"] == segments[0]["segment"] for part in segments)
            yield _batch(records, RECORD)

    pieces = rows.mapInArrow(segmented, PART)
    segments = F.struct("segment", *(c for c in pieces.columns if c != "segment"))
    grouped = pieces.groupBy("id").agg(F.sort_array(F.collect_list(segments)).alias("segments"))
    return rows.mapInArrow(whole, RECORD).union(grouped.select("segments").mapInArrow(joined, RECORD))


def page_report(records: DataFrame) -> DataFrame:
    """What the records say of each archived page: page_id, payload_bytes, payload_digest, record_type, refers_to (a page id), complete."""
    page = lambda column: F.expr(f"try_cast(split_part({column}, ':', 3) as bigint)")
    return records.select(
        page("id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page("refers_to").alias("refers_to"), "complete"
    )
