"""Packing tokenised documents into training sequences with a steady mixture of sources.

Every document (its token ids, then an end id) is laid into sequences of a fixed
number of tokens and cut where a sequence is full, so that each id lies in
exactly one piece.

The order of the documents is set by deficit round-robin over one queue per
source.  For each window of tokens a source earns its target share of the
window; it sends whole documents as long as it has earned them and carries the
rest, its deficit, to the next window.  Documents are dealt at random to lanes
that are packed at the same time.  A lane begins with the deficits that all
lanes before it leave, which follow from their token counts alone, so the
mixture also evens out across lanes.

The last tokens of a lane are cut into sequences whose lengths are powers of
two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, starmap
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from skyfold.llm.tables import written
from skyfold.llm.tokens import WordIds, fragment_ids, shared_tokenizer

SEQUENCE_TOKENS, END_ID = 2048, 1
#: Tokens that the sources share out in one round.
WINDOW_TOKENS = 64 * SEQUENCE_TOKENS
#: Tokens of deficits that a lane takes over at most where the shares are given.
CARRIED_TOKENS = 4 * SEQUENCE_TOKENS
PIECE = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def tokenised(docs: DataFrame, tokenizer_json: str, text_col: str, id_col: str, source_col: str, end_id: int) -> DataFrame:
    """id, source, row (a number for every row), ``ids`` (the bytes of 32-bit or, if they suffice, 16-bit numbers) and ``tokens``.

    Words are encoded one by one and each worker remembers those it has met, so
    the tokenizer has to be one that ``WordIds`` suits.
    """
    shared = shared_tokenizer(docs.sparkSession, tokenizer_json)
    slim = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"),
    )
    schema = T.StructType([*slim.drop("text").schema.fields, T.StructField("ids", T.BinaryType()), T.StructField("tokens", T.LongType())])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = fragment_ids(shared.value, WordIds)
        width = id_type(known.tokenizer.get_vocab_size())
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            ids = [np.frombuffer(known.of(t or b"") + end, "<u4").astype(width) for t in texts]
            columns = [pa.array([i.tobytes() for i in ids], pa.binary()), pa.array([len(i) for i in ids], pa.int64())]
            yield pa.record_batch([*batch.columns[:3], *columns], names=schema.names)

    return slim.mapInArrow(encoded, schema)


def id_type(vocabulary_size: int) -> str:
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


class Mixer:
    """Deficit round-robin over the documents of one lane, a queue for each source."""

    def __init__(self):
        self.shares: dict[str, float] = {}
        self.deficits: dict[str, float] = {}
        self.queues: dict[str, deque] = defaultdict(deque)
        self.waiting = 0

    def expect(self, source: str, share: float, deficit: float) -> None:
        self.shares[source], self.deficits[source] = share, deficit

    def add(self, source: str, document: tuple, tokens: int) -> None:
        self.queues[source].append((tokens, document))
        self.waiting += tokens

    def window(self) -> Iterator[tuple]:
        """The documents that the sources send in one round; at least one while any is waiting."""
        waiting = {source: queue for source, queue in self.queues.items() if queue}
        short = [ceil((queue[0][0] - self.deficits[s]) / (self.shares[s] * WINDOW_TOKENS)) for s, queue in waiting.items() if self.shares[s]]
        rounds = max(1, min(short, default=1))
        for source, queue in waiting.items():
            self.deficits[source] += rounds * self.shares[source] * WINDOW_TOKENS
            while queue and (self.deficits[source] >= queue[0][0] or not short):
                tokens, document = queue.popleft()
                self.deficits[source] -= tokens
                self.waiting -= tokens
                yield document


class Sequences:
    """Lays documents end to end and gives a row for every piece of a finished sequence."""

    def __init__(self, lane: int, length: int):
        self.number, self.length, self.room = lane << 32, length, length
        self.pieces: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        while start < len(ids):
            taken = min(self.room, len(ids) - start)
            self.pieces.append((doc_id, start, ids[start:start + taken], len(ids)))
            start += taken
            self.room -= taken
            if not self.room:
                yield from self._finish(self.pieces)
                self.pieces, self.room = [], self.length

    def _finish(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, tokens in pieces:
            yield doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), tokens, self.number, offset
            offset += len(ids)
        self.number += 1

    def end(self) -> Iterator[tuple]:
        """What is left, in sequences whose lengths are powers of two, the longest first."""
        left, rest = self.length - self.room, deque(self.pieces)
        while left:
            room, pieces = 1 << left.bit_length() - 1, []
            left -= room
            while room:
                doc_id, start, ids, tokens = rest.popleft()
                pieces.append((doc_id, start, ids[:room], tokens))
                if len(ids) > room:
                    rest.appendleft((doc_id, start + room, ids[room:], tokens))
                room -= len(pieces[-1][2])
            yield from self._finish(pieces)


def pack(
    docs: DataFrame, tokenizer_json: str, shares: Mapping[str, float] | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID, text_col: str = "text", id_col: str = "doc_id", source_col: str = "source",
) -> DataFrame:
    """One row for every piece of a document in a sequence.

    Columns: ``id_col``, start (the document's tokens before the piece), length,
    ids_crc32 (of the ids as unsigned little-endian 32-bit numbers), doc_tokens,
    sequence_id, offset (of the piece in its sequence).

    ``shares`` gives the target share of each source; sources that it doesn't
    name are packed when the others are through.  By default a source's target is
    its share of all tokens.  Within a lane, given shares hold in every window until
    a source runs out.  A null text counts as empty and gives the end id
    alone, null sources form one source, and repeated rows are packed each.
    """
    spark = docs.sparkSession
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ready = written(tokenised(docs, tokenizer_json, text_col, id_col, source_col, end_id), "tokenised")
    ready = ready.withColumn("lane", F.pmod("row", F.lit(lanes)).cast("int"))

    counts = ready.groupBy("lane", "source").agg(F.sum("tokens").alias("tokens"))
    if shares is None:
        unnamed = F.lit(False)
        totals = counts.groupBy("source").agg(F.sum("tokens").alias("share"))
        share = F.col("share") / F.lit(totals.agg(F.sum("share")).first()[0] or 1)
    else:
        unnamed = ~F.col("source").isin([s for s, v in shares.items() if v])
        totals = spark.createDataFrame([(s, float(v)) for s, v in shares.items()], "source string, share double")
        share = F.coalesce("share", F.lit(0.0)) / (sum(shares.values()) or 1)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sent = F.coalesce(F.sum("tokens").over(before.partitionBy("source").orderBy("lane")), F.lit(0))
    # One row per lane: as many as there are shuffle partitions.
    through = counts.groupBy("lane").agg(F.sum("tokens").alias("all")).select("lane", F.coalesce(F.sum("all").over(before.orderBy("lane")), F.lit(0)).alias("all"))
    deficit = share * F.col("all") - F.col("sent")
    if shares is not None:
        # What a source owes because another has run out isn't made up for, so a lane carries little.
        deficit = F.greatest(F.least(deficit, share * CARRIED_TOKENS), -share * CARRIED_TOKENS)
    carried = counts.withColumn("sent", sent).join(through, "lane").join(totals, "source", "left").select(
        "lane", "source", share.alias("share"), deficit.alias("deficit")
    )
    rows = ready.withColumn("place", F.xxhash64("row")).unionByName(carried, allowMissingColumns=True)
    rows = rows.repartitionById(lanes, F.col("lane"))
    if shares is not None:
        # A document comes when its source, sending no more than its share, would get to it, so that no source keeps others waiting.
        sent = F.coalesce(F.sum("tokens").over(before.partitionBy("lane", "source").orderBy("place")), F.lit(0))
        turns = (F.when(F.col("source") == source, sent / float(share)) for source, share in shares.items() if share)
        rows = rows.withColumn("place", F.coalesce(*turns, sent.cast("double")))
    # Shares first; sources without one last, so that they needn't wait in memory.
    rows = rows.sortWithinPartitions(F.col("share").isNull(), unnamed, "place")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, sequences = Mixer(), None
        for batch in batches:
            pieces = []
            columns = (batch[c].to_pylist() for c in ("lane", "source", "share", "deficit", "id", "ids", "tokens"))
            for lane, source, share, deficit, doc_id, ids, tokens in zip(*columns):
                sequences = sequences or Sequences(lane, sequence_tokens)
                if ids is None:
                    mixer.expect(source, share, deficit)
                    continue
                mixer.add(source, (doc_id, np.frombuffer(ids, f"<u{len(ids) // tokens}")), tokens)
                if mixer.waiting > 2 * WINDOW_TOKENS:
                    pieces += chain.from_iterable(starmap(sequences.add, mixer.window()))
            yield table(pieces, batch["id"].type)
        if sequences:
            while mixer.waiting:
                yield table(chain.from_iterable(starmap(sequences.add, mixer.window())), batch["id"].type)
            yield table(sequences.end(), batch["id"].type)

    def table(pieces: Iterable[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*pieces)) or [()] * len(schema)
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, [id_type, *[pa.int64()] * len(PIECE)])], names=schema.names)

    schema = T.StructType([ready.schema["id"], *(T.StructField(c, T.LongType()) for c in PIECE)])
    return rows.mapInArrow(packed, schema).withColumnRenamed("id", id_col)
