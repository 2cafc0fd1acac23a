"""Byte-level BPE encoding and decoding of whole texts, by forced boundaries.

A byte pair that stands inside no vocabulary token can never end up inside one,
so the text can be cut there.  The fragments are encoded independently and their
ids concatenated.  Since most fragments of a text come up again and again, each
worker encodes a fragment once and looks it up afterwards.

The tokenizer first splits a text by a pattern that looks at neighbouring
characters (letters, digits, other signs, white space, apostrophes).  Of the
forced boundaries, only those are used that leave this split as it is:

- never inside a character;
- before white space always, after white space only there, because the split of
  a run of white space depends on what follows it;
- after a non-ASCII character, which may be white space, only before white space;
- before an apostrophe only after an ASCII letter or digit, because after other
  signs it doesn't begin a contraction.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

from skyfold.llm.tokens import FragmentIds, byte_alphabet, fragment_ids, shared_tokenizer

SPACES = b"\t\n\x0b\x0c\r "
#: Bytes of rows that a task turns into tokens or texts at a time.
PART_BYTES = 4 << 20
IDS, DECODED = T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())


@lru_cache(1)
def vocabulary(json_text: str) -> list[bytes]:
    """The bytes of every token, by id."""
    spec, alphabet = json.loads(json_text), byte_alphabet()
    tokens = {i: bytes(alphabet[c] for c in token) for token, i in spec["model"]["vocab"].items() if all(c in alphabet for c in token)}
    tokens |= {added["id"]: added["content"].encode() for added in spec["added_tokens"]}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


@lru_cache(1)
def cuts(json_text: str) -> np.ndarray:
    """For each byte pair, as first * 256 + second, whether the text is cut between the two."""
    inside = np.zeros((256, 256), bool)
    for token in vocabulary(json_text):
        values = np.frombuffer(token, np.uint8)
        inside[values[:-1], values[1:]] = True
    byte = np.arange(256)
    space, ascii_byte, continues = np.isin(byte, list(SPACES)), byte < 0x80, (byte >= 0x80) & (byte < 0xC0)
    alphanumeric = np.array([b < 0x80 and chr(b).isalnum() for b in byte])
    steady = ascii_byte & ~space
    allowed = (steady[:, None] & ~continues[None, :]) | space[None, :]
    allowed[:, ord("'")] &= alphanumeric
    return (allowed & ~inside).ravel()


def fragments(text: bytes, cut: np.ndarray) -> Iterator[bytes]:
    """``text`` in UTF-8, cut at its forced boundaries."""
    values = np.frombuffer(text, np.uint8)
    at = (np.flatnonzero(cut[values[:-1].astype(np.uint16) << 8 | values[1:]]) + 1).tolist()
    return map(text.__getitem__, map(slice, [0, *at], [*at, len(text)]))


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts of about ``PART_BYTES``."""
    for batch in batches:
        rows = max(1, batch.num_rows * PART_BYTES // max(1, batch.nbytes))
        yield from (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def token_ids(texts: pa.Array, known: FragmentIds, cut: np.ndarray) -> pa.ListArray:
    """The token ids of each text."""
    ids = [b"".join(map(known.__getitem__, fragments(text, cut))) if text else b"" for text in texts.cast(pa.binary()).to_pylist()]
    ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32))


def spelled(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The text of each list of token ids; ``tokens`` holds the bytes of every token."""
    found = tokens.take(ids.flatten())
    # The bytes of an Arrow array lie end to end, which is the text.
    data = memoryview(found.buffers()[2] or b"")
    places = np.append(0, np.cumsum(pc.binary_length(found).fill_null(0)))
    ends = places[np.append(0, np.cumsum(pc.list_value_length(ids).fill_null(0)))].tolist()
    return pa.array([str(data[start:end], "utf-8", "replace") for start, end in zip(ends, ends[1:])], pa.string())


def encode(docs: DataFrame, tokenizer_json: str, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The id of every row and ``ids``, the token ids of its whole text.

    The ids are those that the tokenizers library gives for the whole text
    without adding special tokens; the strings of special tokens inside a text
    become their ids.  A null or empty text has no ids.
    """
    shared = shared_tokenizer(docs.sparkSession, tokenizer_json)
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, cut = fragment_ids(shared.value), cuts(shared.value)
        for batch in parts(batches):
            yield pa.record_batch([batch["id"], token_ids(batch["text"], known, cut)], names=["id", "ids"])

    return slim.mapInArrow(encoded, T.StructType([slim.schema["id"], IDS])).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokenizer_json: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded`` (an earlier one is replaced): the text of each row's token ids, special tokens included.

    Bytes that form no character become U+FFFD.  A null list gives an empty text.
    """
    shared = shared_tokenizer(encoded.sparkSession, tokenizer_json)
    encoded = encoded.drop(DECODED.name)
    at = encoded.columns.index(ids_col)
    schema = T.StructType([*encoded.schema.fields, DECODED])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(vocabulary(shared.value), pa.binary())
        for batch in parts(batches):
            yield pa.record_batch([*batch.columns, spelled(batch.column(at), tokens)], names=schema.names)

    return encoded.mapInArrow(decoded, schema)


def round_trip(docs: DataFrame, tokenizer_json: str, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Per row its token count, the digest of its ids (decimal, joined by commas) and the digest of the decoded text.

    Texts are encoded and decoded by the same worker, so a task needs only one.
    """
    shared = shared_tokenizer(docs.sparkSession, tokenizer_json)
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([slim.schema["id"], IDS, DECODED])

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, cut, tokens = fragment_ids(shared.value), cuts(shared.value), pa.array(vocabulary(shared.value), pa.binary())
        for batch in parts(batches):
            ids = token_ids(batch["text"], known, cut)
            yield pa.record_batch([batch["id"], ids, spelled(ids, tokens)], names=schema.names)

    return slim.mapInArrow(both, schema).select(
        F.col("id").alias(id_col),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
