"""Near-duplicate texts by 64-bit SimHash fingerprints.

A bit of a fingerprint is 1 when it is set in over half the XXH64 hashes (seed
42) of a text's word shingles, repeats included.  Words are what stands between
white space, with A-Z lower-cased.  A text with fewer words than a shingle has
one hash, that of all its words; a text without words (null, empty, only white
space) has fingerprint zero.

Fingerprints that differ in at most ``max_bits`` bits are linked.  Such a pair
shares at least ``8 - max_bits`` of its eight bytes in their positions, so the
links are found through an inverted index of positional bytes:

1. Every distinct fingerprint is posted under groups of byte positions, chosen
   so that any pair with the guaranteed number of shared bytes meets in one.
2. Where fingerprints meet, their shared positional bytes are tallied, pairs
   that reach the guaranteed minimum stay, and their bit distance is verified.

Many near copies of one text meet in one posting list.  A long list is cut into
blocks that are compared pairwise in separate tasks, and a task returns only
links that join two groups, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from skyfold.operators.components import connected_components
from skyfold.llm.tables import written

SEED, BYTES = 42, 8
#: Fingerprints of a posting list that one task compares with as many others.
BLOCK = 8192


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a text in UTF-8."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    shingles = map(slice, [0, *ends], (end - 1 for end in ends[size - 1:]))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, map(joined.__getitem__, shingles), repeat(SEED))), np.uint8).reshape(-1, BYTES)
    ones = sum(np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64) for part in np.array_split(hashes, len(hashes) // 65536 + 1))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, shingle_words: int = 3, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The id and the fingerprint (a long with the 64 bits) of every row."""
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch["text"].cast(pa.binary()).to_pylist()], np.uint64)
            yield pa.record_batch([batch["id"], pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    return slim.mapInArrow(hashed, slim.select("id", F.lit(0).cast("long").alias("fingerprint")).schema)


def posting_positions(shared: int) -> list[tuple[int, ...]]:
    """Groups of byte positions such that any ``shared`` of the eight positions contain one.

    The positions are split into halves, each with every group of
    ``ceil(shared / 2)`` of its positions: of the shared bytes, at least that
    many lie in one half.
    """
    size = -(-shared // 2)
    return [group for half in (range(0, 4), range(4, 8)) for group in combinations(half, size)]


def _near(one: np.ndarray, other: np.ndarray, max_bits: int) -> np.ndarray:
    """Which fingerprints of ``one`` are linked to which of ``other``, as a matrix."""
    differ = one[:, None] ^ other[None, :]
    shared = (differ[..., None].view(np.uint8) == 0).sum(axis=-1, dtype=np.uint8)
    near = shared >= BYTES - max_bits
    near[near] = np.bitwise_count(differ[near]) <= max_bits
    return near


def linking(fingerprints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Pairs of indices of linked fingerprints that connect whatever all links would connect.

    A fingerprint outside every ball opens one, which takes all that are linked
    to it.  Links between two balls matter only while the balls aren't connected
    yet, and can exist only if their centres lie within three times the distance.
    """
    free, balls, links = np.arange(len(fingerprints)), [], []
    while len(free):
        near = _near(fingerprints[free[:1]], fingerprints[free], max_bits)[0]
        balls.append(free[near])
        links += [(int(free[0]), int(member)) for member in free[near][1:]]
        free = free[~near]
    members, owner = (np.concatenate(balls), np.repeat(np.arange(len(balls)), [len(b) for b in balls])) if balls else (free, free)
    centres = fingerprints[[ball[0] for ball in balls]]
    group = np.arange(len(balls))
    for i, ball in enumerate(balls):
        close = np.bitwise_count(centres[i] ^ centres) <= 3 * max_bits
        for start in range(0, len(ball), 256):
            others = np.flatnonzero(close[owner] & (group != group[i])[owner])
            if not len(others):
                break
            near = _near(fingerprints[ball[start:start + 256]], fingerprints[members[others]], max_bits)
            reached = np.flatnonzero(near.any(axis=0))
            joined, first = np.unique(group[owner[others[reached]]], return_index=True)
            links += [(int(ball[start + near[:, at].argmax()]), int(members[others[at]])) for at in reached[first]]
            group[np.isin(group, joined)] = group[i]
    return links


def near_links(nodes: DataFrame, max_bits: int = 3, block: int = BLOCK) -> DataFrame:
    """Links (a, b) between nodes with near fingerprints, enough of them to connect each component.

    ``nodes`` has a long ``node`` and its ``fingerprint``, no fingerprint twice.
    """
    if not 0 <= max_bits < BYTES:
        raise ValueError("max_bits must be from 0 to 7")
    value = lambda position: F.shiftrightunsigned("fingerprint", 8 * position).bitwiseAND(255)
    keys = [
        F.struct(F.lit(n).alias("group"), sum((value(p) * (1 << 8 * i) for i, p in enumerate(positions)), F.lit(0).cast("long")).alias("bytes"))
        for n, positions in enumerate(posting_positions(BYTES - max_bits))
    ]
    index = nodes.select("node", "fingerprint", F.explode(F.array(*keys)).alias("key"))
    lists = index.groupBy("key").count().where("count > 1").select("key", F.ceil(F.col("count") / block).alias("blocks"))
    # Each block meets every block of its list, itself included, in the task of that pair of blocks.
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    met = index.join(lists, "key").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = met.groupBy("key", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")).agg(
        F.collect_list("node").alias("nodes"), F.collect_list("fingerprint").alias("fingerprints")
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for nodes, values in zip(batch["nodes"], batch["fingerprints"]):
                values = values.values.to_numpy().view(np.uint64)
                for one, other in linking(values, max_bits) if len(values) > 1 else ():
                    a.append(nodes[one].as_py())
                    b.append(nodes[other].as_py())
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return pairs.select("nodes", "fingerprints").mapInArrow(linked, "a long, b long")


def near_copy_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """For every row its id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id it is linked to through any chain.

    Ids are whole numbers.  A null id stays out of ``component_id``, which is
    null only for a fingerprint that has no other id.
    """
    found = written(fingerprints(docs, shingle_words, text_col, id_col), "fingerprints")
    nodes = found.groupBy("fingerprint").agg(F.min("id").cast("long").alias("node"))
    roots = connected_components(near_links(nodes.where("node is not null"), max_bits))
    classes = nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return found.join(classes, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id.

    Rows that share an id are one document, and rows without an id stay.
    """
    groups = near_copy_groups(docs, shingle_words, max_bits, text_col, id_col)
    dropped = groups.where(f"`{id_col}` != component_id").select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
