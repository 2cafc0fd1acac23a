"""Exact deduplication of texts by Grace hashing.

Two texts are copies when they are identical after white space (space, tab,
newline, vertical tab, form feed, carriage return) is removed; a null text
counts as empty.  Of the copies, the row with the longest original text stays,
then the one with the smallest id (a null id comes last).

The work is a Grace hash join of the table with itself:

1. Each task folds the copies inside every Arrow batch into one row, so that a
   text with very many copies reaches the shuffle as a few rows per task.
2. The rows are shuffled by the digest of their content.
3. A task whose rows do not fit its memory budget deals them into spill files by
   the next four bits of the digest, and does the same to any file that is still
   too large.  The rows of a bucket that fits go into an open-addressing table
   that compares complete contents, so equal digests alone never make a copy.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

WHITESPACE = b" \t\n\x0b\x0c\r"
MEMORY_BYTES = 64 << 20
#: Spill files that one bucket is dealt into: one for each value of half a byte.
FANOUT = 16
DIGEST, COPIES = "digest", "copies"


def content(text: bytes | None) -> bytes:
    """What makes a text equal to another: its bytes without white space."""
    return (text or b"").translate(None, WHITESPACE)


class ContentTable:
    """An open-addressing hash table that numbers distinct contents from 0.

    Slots are probed one after another from the place that the digest names; an
    occupied slot matches only when the complete contents are equal.
    """

    def __init__(self, capacity: int):
        self.mask = (1 << (2 * capacity + 1).bit_length()) - 1
        self.slots = [-1] * (self.mask + 1)
        self.contents: list[bytes] = []

    def number(self, digest: bytes, content: bytes) -> int:
        at = int.from_bytes(digest[-8:]) & self.mask
        while (found := self.slots[at]) >= 0:
            if self.contents[found] == content:
                return found
            at = (at + 1) & self.mask
        self.slots[at] = len(self.contents)
        self.contents.append(content)
        return self.slots[at]


def fold(rows: pa.Table, text: str, order: str) -> pa.Table:
    """One row for each distinct content of ``rows``: the one that stays, with all copies counted."""
    contents = [content(t) for t in rows[text].cast(pa.binary()).to_pylist()]
    if DIGEST in rows.column_names:
        digests, copies = rows[DIGEST].to_pylist(), rows[COPIES].to_pylist()
    else:
        digests, copies = [hashlib.sha256(c).digest() for c in contents], [1] * len(contents)
    lengths = pc.fill_null(pc.utf8_length(rows[text]), 0).to_pylist()
    ids = rows[order].to_pylist()
    table, kept, totals, best = ContentTable(len(contents)), [], [], []
    for row, (digest, text_content) in enumerate(zip(digests, contents)):
        entry = table.number(digest, text_content)
        rank = (-lengths[row], ids[row] is None, ids[row])
        if entry == len(kept):
            kept.append(row)
            totals.append(copies[row])
            best.append(rank)
            continue
        totals[entry] += copies[row]
        if rank < best[entry]:
            kept[entry], best[entry] = row, rank
    out, counts = rows.take(pa.array(kept, pa.int64())), pa.array(totals, pa.int64())
    if DIGEST in rows.column_names:
        # Folded rows go into the same files as rows that still come, so they keep the schema to the letter.
        at = rows.column_names.index(COPIES)
        return out.set_column(at, rows.schema.field(at), counts)
    return out.append_column(DIGEST, pa.array([digests[row] for row in kept], pa.binary())).append_column(COPIES, counts)


def _deal(rows: pa.Table, level: int, files: list[pa.ipc.RecordBatchStreamWriter]) -> None:
    """Append each row to the spill file that half a byte of its digest, the ``level``-th, names."""
    shift = 0 if level % 2 else 4
    parts = [(d[level // 2] >> shift) & 15 for d in rows[DIGEST].to_pylist()]
    for part, file in enumerate(files):
        if chosen := [row for row, p in enumerate(parts) if p == part]:
            file.write_table(rows.take(pa.array(chosen, pa.int64())))


def buckets(batches: Iterable[pa.RecordBatch], text: str, order: str, memory: int, level: int = 0) -> Iterator[pa.Table]:
    """The rows of ``batches`` in folded tables of about ``memory`` bytes; copies always meet in one table."""
    held, size, sinks, files = [], 0, [], []
    for batch in batches:
        if files:
            _deal(pa.Table.from_batches([batch]), level, files)
            continue
        held.append(batch)
        size += batch.nbytes
        if size > memory:
            rows = fold(pa.Table.from_batches(held), text, order).combine_chunks()
            if rows.nbytes > memory // 2 and rows.num_rows > 1 and level < 2 * hashlib.sha256().digest_size:
                sinks = [tempfile.TemporaryFile() for _ in range(FANOUT)]
                files = [pa.ipc.new_stream(sink, rows.schema) for sink in sinks]
                _deal(rows, level, files)
                held = []
            else:
                held, size = rows.to_batches(), rows.nbytes
    if held:
        yield fold(pa.Table.from_batches(held), text, order)
    for file, sink in zip(files, sinks):
        file.close()
        sink.seek(0)
        with sink, pa.ipc.open_stream(sink) as bucket:
            yield from buckets(bucket, text, order, memory, level + 1)


def distinct_texts(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", memory: int = MEMORY_BYTES) -> DataFrame:
    """The row that stays of each distinct text, with ``copies`` (rows it stands for) and ``digest`` (SHA-256 of its content).

    All columns of ``docs`` are kept.  ``memory`` is how many bytes of rows a
    task holds before it spills.  An empty table gives an empty result.
    """
    names = docs.columns
    text, order = f"c{names.index(text_col)}", f"c{names.index(id_col)}"
    rows = docs.toDF(*(f"c{i}" for i in range(len(names))))
    schema = rows.withColumns({DIGEST: F.lit(b""), COPIES: F.lit(0).cast("long")}).schema

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from fold(pa.Table.from_batches([batch]), text, order).to_batches()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in buckets(batches, text, order, memory):
            yield from rows.to_batches()

    merged = rows.mapInArrow(combine, schema).repartition(F.col(DIGEST)).mapInArrow(merge, schema)
    return merged.toDF(*names, *(_free(name, names) for name in (DIGEST, COPIES)))


def _free(name: str, taken: list[str]) -> str:
    while name in taken:
        name += "_"
    return name


def drop_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each distinct text, in its own columns."""
    found = distinct_texts(docs, text_col, id_col)
    return found.drop(*found.columns[len(docs.columns):])


def copy_groups(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """For every row of ``docs`` its id, which id stays of its group, the group's size and the content's digest.

    Columns: ``id_col``, keep_id, group_size, kept, text_sha256.  Only texts that
    have copies are joined back to the rows, by digest; Spark splits the rows of
    a text with very many copies over several tasks.  Rows that share both text
    and id are all marked as kept.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    copied = distinct_texts(slim, "text", "id").where("copies > 1").select("digest", F.col("id").alias("keep"), "copies")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256(content(t)).digest() for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch["id"], pa.array(found, pa.binary())], names=["id", "digest"])

    rows = slim.mapInArrow(digests, slim.select("id", F.lit(b"").alias("digest")).schema)
    keep = F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("keep"))
    return rows.join(copied, "digest", "left").select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
