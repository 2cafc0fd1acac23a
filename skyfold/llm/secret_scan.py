"""Secrets in texts, also inside encoded layers.

A text is scanned for assignments (``password = ...``), access keys and long hex
strings.  Parts that look base64-encoded or compressed are decoded and put on a
worklist as layers of their own, which are scanned and unwrapped in the same way
until nothing new appears.  URL and Unicode escapes are replaced in the whole
layer at once, since a secret may be escaped in part only; of the result, just
what touches a replaced escape is new.  A layer whose content was met before is
skipped, so no cycle can keep the list busy.  Every layer can tell which part of
the text a part of it came from, so a find in any depth is a span of the text
itself.

Compressed layers are unpacked and scanned in overlapping parts of bounded size.
A layer inside one that reaches beyond a part and its overlap is unpacked as a
stream, in parts of its own, so neither its size nor its place matters.  Besides
the text and its decoded copies, a scan holds some parts for each level of such
layers.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ASSIGN_HINTS = (b"passw", b"secret", b"token", b"api")
ACCESS = re.compile(rb"AKIA[A-Z0-9]{12,}")
HEX = re.compile(rb"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex")
DECODED = "decoded_"

# As long as the shortest secret when encoded (token=abcd1234), or shorter lines that may be so together.
# Possessive, and begun only where a run begins, so that very long words take linear time.
BASE64_CHARS = 19
BASE64 = re.compile(rb"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{%d,}+(?:%b)*+|[A-Za-z0-9+/_-]++(?:%b)++)" % (BASE64_CHARS, *[rb"[ \t]*+\r?\n[ \t]*+[A-Za-z0-9+/_-]++"] * 2))
# An escape whose first character is escaped itself, however often, is resolved in one go.
ESCAPE = re.compile(rb"%(?:25)*([0-9A-Fa-f]{2})|\\(?:u005[Cc]|x5[Cc])*(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))")
ESCAPE_BEGUN = re.compile(rb"[%\\][0-9A-Za-z]*\Z")
STREAM = re.compile(rb"\x1f\x8b\x08|BZh[1-9]|\xfd7zXZ\x00|x[\x01\x5e\x9c\xda]")
UNPACKERS = {b"\x1f": lambda: zlib.decompressobj(31), b"x": zlib.decompressobj, b"B": bz2.BZ2Decompressor, b"\xfd": lzma.LZMADecompressor}
# May stand between the streams of one file.
PADDING = re.compile(rb"\x00*")
# A layer without any of these has neither secrets nor layers of its own.
SIGNS = re.compile(b"|".join([b"(?i:%b)" % b"|".join(ASSIGN_HINTS), ACCESS.pattern, HEX.pattern, ESCAPE.pattern, STREAM.pattern, BASE64.pattern]))
# Compressed data is fed in small pieces, so that what precedes a damaged place is scanned.
FEED_BYTES = 256
PART_BYTES, OVERLAP_BYTES = 8 << 20, 1 << 16
MAGIC_BYTES = 6
URL_SAFE, BREAKS = bytes.maketrans(b"-_", b"+/"), b" \t\r\n"
BASE64_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_" + BREAKS

SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])


Place = Callable[[int, int], tuple[int, int]]


class Layer(NamedTuple):
    """Decoded content; ``place`` gives for a span of it the span of the text that it stands for.

    ``touches_new`` tells whether a span has or adjoins bytes that the layer around this one doesn't have.
    """

    data: bytes
    place: Place
    touches_new: Callable[[int, int], bool] = lambda start, end: True


def base_spans(data: bytes) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end (in bytes) of the secrets written openly in ``data``."""
    lower = data.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        for found in ASSIGN.finditer(data):
            if len(found[2]) >= 8:
                yield "assign", *found.span()
    if b"AKIA" in data:
        for found in ACCESS.finditer(data):
            yield "access", *found.span()
    for found in HEX.finditer(data):
        yield "hex", *found.span()


def _character(escape: re.Match[bytes]) -> bytes:
    """What an escape stands for."""
    digits = escape[escape.lastindex]
    return bytes.fromhex(digits.decode()) if len(digits) == 2 else chr(int(digits, 16)).encode("utf-8", "replace")


def _unescaped(layer: Layer) -> Layer:
    """``layer`` with all its escapes replaced by the characters they stand for."""
    data, at = bytearray(), 0
    # For each escape its span in the layer and that of its character in the result.
    spans = array("q")
    for found in ESCAPE.finditer(layer.data):
        data += layer.data[at:found.start()]
        made, at = len(data), found.end()
        data += _character(found)
        spans.extend((found.start(), at, made, len(data)))
    data += layer.data[at:]
    first, last, begun, ended = np.frombuffer(spans, np.int64).reshape(-1, 4).T

    def before(place: int) -> tuple[int, bool]:
        """The last escape that begins up to a place of the result, and whether the place is in its character."""
        escape = int(np.searchsorted(begun, place, side="right")) - 1
        return escape, escape >= 0 and place < ended[escape]

    def outer(place: int, inside: np.ndarray) -> int:
        escape, within = before(place)
        return int(inside[escape]) if within else place + (int(last[escape] - ended[escape]) if escape >= 0 else 0)

    def place(start: int, end: int) -> tuple[int, int]:
        return layer.place(outer(start, first), outer(end - 1, last - 1) + 1)

    def touches_new(start: int, end: int) -> bool:
        escape, _ = before(end)
        return escape >= 0 and ended[escape] > start - 1

    return Layer(bytes(data), place, touches_new)


def _base64(layer: Layer, start: int, end: int) -> Iterator[Layer]:
    """What a run of base64, line breaks aside, stands for when begun at each of its first four characters, as a name or path may precede it."""
    run = layer.data[start:end]
    coded = run.translate(URL_SAFE, BREAKS)
    if len(coded) < BASE64_CHARS:
        return

    def placed(skipped: int) -> Place:
        def place(first: int, last: int) -> tuple[int, int]:
            places = np.flatnonzero(np.frombuffer(run, np.uint8) > 32)[[skipped + first * 4 // 3, skipped + (last - 1) * 4 // 3 + 1]]
            return layer.place(start + int(places[0]), start + int(places[1]) + 1)
        return place

    for skipped in range(4):
        whole = len(coded) - ((len(coded) - skipped) % 4 == 1)
        data = base64.b64decode(coded[skipped:whole] + b"=" * ((skipped - whole) % 4))
        if SIGNS.search(data):
            yield Layer(data, placed(skipped))


def _streams(data: bytes, at: int) -> Iterator[tuple[bytes, int, bool]]:
    """The content of the compressed streams that follow each other from ``at`` on, in pieces, each with the place reached and whether a stream ends there."""
    while STREAM.match(data, at):
        unpacker = UNPACKERS[data[at:at + 1]]()
        try:
            while not unpacker.eof:
                piece = data[at:at + FEED_BYTES] if getattr(unpacker, "needs_input", True) else b""
                if not piece and getattr(unpacker, "needs_input", True):
                    return
                at += len(piece)
                content = unpacker.decompress(piece, PART_BYTES)
                yield content, at - len(unpacker.unused_data), unpacker.eof
        except (zlib.error, lzma.LZMAError, OSError, EOFError):
            return
        at = PADDING.match(data, at - len(unpacker.unused_data)).end()


def _from(chunks: Iterator[bytes], offset: int) -> Iterator[bytes]:
    """``chunks`` without their first ``offset`` bytes."""
    for chunk in chunks:
        if offset < len(chunk):
            yield chunk[offset:]
        offset = max(0, offset - len(chunk))


def _unescaped_stream(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """A stream with its escapes replaced."""
    held = b""
    for chunk in chunks:
        data = held + chunk
        unfinished = ESCAPE_BEGUN.search(data, max(0, len(data) - FEED_BYTES))
        end = unfinished.start() if unfinished else len(data)
        yield ESCAPE.sub(_character, data[:end])
        held = data[end:]
    yield ESCAPE.sub(_character, held)


def _base64_stream(chunks: Iterator[bytes], skipped: int) -> Iterator[bytes]:
    """What the base64 at the beginning of a stream stands for, but for its first characters."""
    held = b""
    for chunk in chunks:
        run = chunk[:len(chunk) - len(chunk.lstrip(BASE64_LETTERS))]
        coded = held + run.translate(URL_SAFE, BREAKS)
        coded, skipped = coded[skipped:], max(0, skipped - len(coded))
        whole = len(coded) & ~3
        yield base64.b64decode(coded[:whole])
        held = coded[whole:]
        if len(run) < len(chunk):
            break
    if len(held) > 1:
        yield base64.b64decode(held + b"=" * (-len(held) % 4))


def _unpacked_stream(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The content of the compressed streams at the beginning of a stream."""
    unpacker, waiting = None, b""
    for chunk in chunks:
        waiting += chunk
        while waiting:
            if unpacker is None:
                waiting = waiting.lstrip(b"\x00")
                if len(waiting) < MAGIC_BYTES:
                    break
                if not STREAM.match(waiting):
                    return
                unpacker = UNPACKERS[waiting[:1]]()
            try:
                content = unpacker.decompress(waiting[:FEED_BYTES], PART_BYTES)
                waiting = waiting[FEED_BYTES:]
                while not unpacker.eof and not getattr(unpacker, "needs_input", True):
                    yield content
                    content = unpacker.decompress(b"", PART_BYTES)
            except (zlib.error, lzma.LZMAError, OSError, EOFError):
                return
            yield content
            if unpacker.eof:
                waiting, unpacker = unpacker.unused_data + waiting, None


def _reaching_on(data: bytes) -> Iterator[tuple[int, Callable[[Iterator[bytes]], Iterator[bytes]]]]:
    """Where layers begin that reach beyond ``data`` and its overlap with the next part, and how each is decoded."""
    limit = len(data) - OVERLAP_BYTES
    run = len(data.rstrip(BASE64_LETTERS))
    if run <= limit:
        yield from ((run, partial(_base64_stream, skipped=skipped)) for skipped in range(4))
    at = 0
    while (found := STREAM.search(data, at)) and found.start() <= limit:
        end, ended = found.start(), False
        for _, end, ended in _streams(data, found.start()):
            pass
        if end >= len(data) and not ended:
            yield found.start(), _unpacked_stream
        at = end if ended else found.end()


def _parts(source: Callable[[], Iterator[bytes]], place: Place, around: frozenset[bytes] = frozenset()) -> Iterator[Layer]:
    """The content of a stream in overlapping parts, and the parts of what reaches across them.

    ``source`` opens the stream anew for each such layer.  ``around`` has digests
    of the streams around this one, which end the search when one comes again.
    """
    data, offset, fresh, escaped, within = b"", 0, 0, False, around
    for chunk in chain(source(), [None]):
        if chunk is not None:
            data += chunk
            fresh += len(chunk)
        if not fresh or chunk is not None and fresh < PART_BYTES:
            continue
        yield Layer(data, place)
        if chunk is None and not offset:
            return
        if not offset:
            digest = hashlib.sha256(data).digest()
            if digest in around:
                return
            within = around | {digest}
        if not escaped and ESCAPE.search(data):
            escaped = True
            yield from _parts(lambda: _unescaped_stream(source()), place, around)
        if chunk is not None:
            for start, decoded in _reaching_on(data):
                if start or not offset:
                    yield from _parts(lambda: decoded(_from(source(), offset + start)), place, within)
            offset += len(data) - OVERLAP_BYTES
            data, fresh = data[-OVERLAP_BYTES:], 0


def _unpacked(layer: Layer) -> Iterator[Layer]:
    """The content of the compressed streams in a layer, in parts; streams that follow each other are one content, and what can't be unpacked ends it."""
    at = 0
    while found := STREAM.search(layer.data, at):
        start, at = found.span()
        if not layer.touches_new(start, at):
            continue
        end, sound = start, False
        for _, end, ended in _streams(layer.data, start):
            sound |= ended
        at = end if sound else at
        if end > start:
            span = layer.place(start, end)
            yield from _parts(lambda: (content for content, _, _ in _streams(layer.data, start)), lambda *_: span)


def unwrapped(layer: Layer) -> Iterator[Layer]:
    """The layers that are encoded directly in ``layer``."""
    yield from _unpacked(layer)
    for found in BASE64.finditer(layer.data):
        if layer.touches_new(*found.span()):
            yield from _base64(layer, *found.span())
    if ESCAPE.search(layer.data):
        yield _unescaped(layer)


def secret_spans(text: bytes) -> list[tuple[str, int, int]]:
    """All secrets of a text in UTF-8 as kind, start and end in code points, by start, then kind.

    Finds in decoded layers have the kind ``decoded_assign`` and so on and span
    what they were decoded from.
    """
    found = set(base_spans(text))
    if ESCAPE.search(text) or BASE64.search(text):
        work, met = [unwrapped(Layer(text, lambda start, end: (start, end)))], set()
        while work:
            layer = next(work[-1], None)
            if layer is None:
                work.pop()
            elif layer.data and (digest := hashlib.sha256(b"%d:" % layer.place(0, 1)[0] + layer.data).digest()) not in met:
                met.add(digest)
                found |= {(DECODED + kind, *layer.place(start, end)) for kind, start, end in base_spans(layer.data) if layer.touches_new(start, end)}
                work.append(unwrapped(layer))
    if found and not text.isascii():
        points, before, count = {}, 0, 0
        for place in sorted({place for _, *span in found for place in span}):
            count += int(np.count_nonzero((np.frombuffer(text, np.uint8, place - before, before) & 0xC0) != 0x80))
            points[place], before = count, place
        found = {(kind, points[start], points[end]) for kind, start, end in found}
    order = {kind: n for n, kind in enumerate([*KINDS, *(DECODED + k for k in KINDS)])}
    return sorted(found, key=lambda span: (span[1], order[span[0]], span[2]))


def find_secrets(docs: DataFrame, text_col: str = "text", name: str = "secrets") -> DataFrame:
    """``docs`` with an array of the secrets in each whole text: structs of kind, start and end (code points, end exclusive).

    A null or empty text has an empty array.  All rows stay, and all columns but one called ``name``, which is replaced.
    """
    docs = docs.drop(name)
    names = docs.columns
    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.ArrayType(SPAN))])
    at = names.index(text_col)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(SPAN.names, span)) for span in secret_spans(t)] if t else [] for t in batch.column(at).cast(pa.binary()).to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(spans, SPANS)], names=schema.names)

    return docs.mapInArrow(scanned, schema)


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def secret_report(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Per row its id, counts of the open secrets, their digest, and all spans as ``kind:start:end`` joined by commas."""
    found = find_secrets(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        F.col("id").alias(id_col), *map(count, KINDS),
        F.sha2(joined(F.filter("secrets", lambda s: ~s["kind"].startswith(DECODED))), 256).alias("base_sha256"),
        joined("secrets").alias("spans"),
    )


def redacted(text: str, mark: str) -> str:
    """``text`` with its secrets replaced; those that overlap or touch are replaced together."""
    parts, at = [], 0
    for _, start, end in secret_spans(text.encode()):
        if start > at or not parts:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame, text_col: str = "text", length_col: str | None = None, mark: str = "[removed]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mark``; rows without secrets are unchanged.

    ``length_col``, if given, is set to the new length of the texts that changed.
    A null text stays null.
    """
    at, length = docs.columns.index(text_col), docs.columns.index(length_col) if length_col else None

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch.column(at).to_pylist()
            new = [redacted(t, mark) if t else t for t in old]
            columns = batch.columns
            columns[at] = pa.array(new, columns[at].type)
            if length is not None:
                lengths = [n if a == b else len(b) for a, b, n in zip(old, new, columns[length].to_pylist())]
                columns[length] = pa.array(lengths, columns[length].type)
            yield pa.record_batch(columns, schema=batch.schema)

    return docs.mapInArrow(cleaned, docs.schema)
