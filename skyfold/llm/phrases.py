"""Phrases whose words stand together more often than chance would have it.

A text is lower-cased (A-Z), split into pieces at ``.,;:!?`` and line breaks, and
each piece into words at spaces and tabs.  Phrases lie within a piece and are
counted for each language.

Every run of words has a Rabin-Karp fingerprint, taken from prefix sums of a
polynomial over its words.  Counting goes by length: a run can be frequent only
if the shorter runs inside it are, so each pass over the texts shuffles just the
fingerprints that are still possible, added up beforehand for each block of
texts.  What is known to be frequent reaches the tasks as a table of bits of
bounded size: a bit set by chance costs a needless count and changes no result.

The last pass compares the words behind equal fingerprints and writes out the
frequent phrases only, with their number and a pointer to an occurrence.  These
are added up by their text, so the counts are exact whatever fingerprints collide.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window, functions as F

from skyfold.llm.tables import written

LONGEST, MIN_COUNT, TOP = 5, 100, 2000
NO_LANGUAGE = "und"
#: Bytes of text that are worked on at once; a longer text is worked on alone.
BLOCK_BYTES = 4 << 20
#: Phrases that a task hands over at once.
ROWS_AT_ONCE = 20_000
#: Bits for each frequent run in the table of known runs, and the most it may have (64 MB).
BITS_EACH, MOST_BITS = 32, 1 << 29
SLICE_BITS = 1 << 15
#: Makes every id of a document positive; more words than a text can have.
ID_SHIFT, MOST_WORDS = (1 << 63) + 1, 10 ** 13

SPACE, BREAK = b" \n"
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
BASE = 0x9E3779B97F4A7C15


@lru_cache(1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of BASE and of its inverse modulo 2^64."""
    rows = [np.full(size, base, np.uint64) for base in (BASE, pow(BASE, -1, 1 << 64))]
    for row in rows:
        row[0] = 1
    return np.multiply.accumulate(rows[0]), np.multiply.accumulate(rows[1])


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit numbers spread evenly over all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def polynomial(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives the fingerprints of the runs of ``values`` from some places to others."""
    up, down = powers(1 << max(21, len(values).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:len(values)])])
    return lambda starts, ends: mixed((sums[ends] - sums[starts]) * down[starts])


class Block(NamedTuple):
    """Texts of one language as words: each word's number in ``vocabulary``, its piece and the byte where it begins in the joined texts."""

    words: np.ndarray
    pieces: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array
    fingerprints: Callable[[np.ndarray, np.ndarray], np.ndarray]


def as_block(texts: list[bytes], language: str) -> Block:
    """The words of ``texts``, joined by line breaks."""
    data = np.frombuffer(b"\n".join(texts).translate(PLAIN), np.uint8)
    breaks = data == BREAK
    between = breaks | (data == SPACE)
    edges = np.flatnonzero(np.diff(between, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([np.zeros(1, np.int64), np.cumsum(ends - starts)])
    coded = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[~between])]).dictionary_encode()
    vocabulary, words = coded.dictionary, coded.indices.to_numpy()
    limits = np.frombuffer(vocabulary.buffers()[1], np.int64)[:len(vocabulary) + 1]
    letters = np.frombuffer(vocabulary.buffers()[2] or b"", np.uint8)[:limits[-1] if len(limits) else 0].astype(np.uint64) + np.uint64(1)
    values = polynomial(letters)(limits[:-1], limits[1:]) ^ np.uint64(xxhash.xxh64_intdigest(language))
    return Block(words, np.searchsorted(np.flatnonzero(breaks), starts), starts, vocabulary, polynomial(mixed(values)[words]))


def is_known(table: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Which fingerprints have their bit set in ``table``."""
    slots = fingerprints & np.uint64(8 * len(table) - 1)
    return (table[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def runs(block: Block, size: int, part: int, table: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``size`` words begin whose runs of ``part`` words are all known, and their fingerprints."""
    count = max(len(block.words) - size + 1, 0)
    possible = block.pieces[:count] == block.pieces[size - 1:size - 1 + count]
    if table is not None:
        places = np.arange(len(block.words) - part + 1) if count else np.zeros(0, int)
        known = is_known(table, block.fingerprints(places, places + part))
        for i in range(size - part + 1):
            possible = possible & known[i:i + count]
    at = np.flatnonzero(possible)
    return at, block.fingerprints(at, at + size)


def phrase_counts(block: Block, size: int, table: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where each different known run of ``size`` words begins first, and how often it occurs."""
    at, found = runs(block, size, size, table)
    while len(at):
        _, first, group = np.unique(found, return_index=True, return_inverse=True)
        alike = np.ones(len(at), bool)
        for i in range(size):
            alike &= block.words[at + i] == block.words[at[first[group]] + i]
        yield from zip(at[first].tolist(), np.bincount(group[alike]).tolist())
        # Other words with the same fingerprint are counted by themselves.
        at, found = at[~alike], found[~alike]


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[int], list[bytes]]]:
    """Language, ids and texts of blocks of documents of one language."""
    for batch in batches:
        groups: dict[str, tuple[list[int], list[bytes]]] = {}
        sizes: Counter[str] = Counter()
        # Texts leave the batch one by one, so that there is no second copy of them all.
        for doc_id, language, text in zip(*(batch[c].to_pylist() for c in ("id", "lang")), (text.as_py() for text in batch["text"].cast(pa.binary()))):
            if sizes[language] and sizes[language] + len(text) > BLOCK_BYTES:
                yield language, *groups.pop(language)
                sizes[language] = 0
            ids, texts = groups.setdefault(language, ([], []))
            ids.append(doc_id)
            texts.append(text)
            sizes[language] += len(text)
        yield from ((language, *group) for language, group in groups.items())


def frequent_runs(docs: DataFrame, sizes: tuple[int, ...], part: int, known: Broadcast | None, min_count: int) -> DataFrame:
    """Fingerprints of the runs of ``sizes`` words that occur ``min_count`` times, of those whose runs of ``part`` words are known."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, _, texts in blocks(batches):
            block = as_block(texts, language)
            for size in sizes:
                found, counts = np.unique(runs(block, size, part, known and known.value)[1], return_counts=True)
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(counts)], names=["run", "n"])

    return docs.mapInArrow(counted, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).select("run")


def known_runs(found: DataFrame) -> Broadcast:
    """The fingerprints in ``found`` as a table of bits for every task; at most MOST_BITS, gathered in slices."""
    bits = min(max(SLICE_BITS, 1 << (BITS_EACH * found.count()).bit_length()), MOST_BITS)
    # Spark's bitmap functions count from 1.
    slot = F.col("run").bitwiseAND(bits - 1) + 1
    slices = found.groupBy(F.bitmap_bucket_number(slot).alias("number")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    table = np.zeros((bits // SLICE_BITS, SLICE_BITS // 8), np.uint8)
    for row in slices.collect():
        table[row.number - 1] = np.frombuffer(row.bits, np.uint8)
    return found.sparkSession.sparkContext.broadcast(table.reshape(-1))


def phrase_rows(language: str, ids: list[int], texts: list[bytes], longest: int, table: np.ndarray) -> Iterator[tuple]:
    """Language, length, text, number and first place (id of the document and number of the word) of the known phrases; first the empty phrase, once for each word."""
    block = as_block(texts, language)
    yield language, 0, "", len(block.words), None, None
    vocabulary = block.vocabulary.to_pylist()
    first_words = np.searchsorted(block.starts, np.cumsum([0, *(len(text) + 1 for text in texts[:-1])]))
    for size in range(1, longest + 1):
        for at, n in phrase_counts(block, size, table):
            document = int(np.searchsorted(first_words, at, side="right")) - 1
            phrase = b" ".join(vocabulary[i] for i in block.words[at:at + size].tolist())
            yield language, size, phrase.decode(), n, ids[document], at - int(first_words[document])


def phrase_batches(batches: Iterator[pa.RecordBatch], longest: int, table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows of ``phrase_rows`` for all documents, at most ROWS_AT_ONCE together."""
    kinds = {"lang": pa.string(), "words": pa.int32(), "phrase": pa.string(), "n": pa.int64(), "doc_id": pa.int64(), "first_word": pa.int64()}
    for block in blocks(batches):
        for rows in batched(phrase_rows(*block, longest, table), ROWS_AT_ONCE):
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds.values())], names=list(kinds))


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``min_count`` times in a language: lang, words, phrase, n and where one is (doc_id, first_word).

    Phrases have their words joined by a space.  The empty phrase has the number
    of all words of its language.  A null text counts as empty, a null language as
    ``und``.  Ids are whole numbers.
    """
    slim = docs.select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.coalesce(F.col(f"`{lang_col}`"), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")
    )
    # Words, then pairs of frequent words, then longer runs of frequent pairs.
    found = written(frequent_runs(slim, (1,), 1, None, min_count), "runs")
    for part, sizes in ((1, (2,)), (2, tuple(range(3, longest + 1)))):
        found = found.union(written(frequent_runs(slim, sizes, part, known_runs(found), min_count), "runs"))
    known = known_runs(found)
    rows = slim.mapInArrow(lambda batches: phrase_batches(batches, longest, known.value), "lang string, words int, phrase string, n long, doc_id long, first_word long")
    # A place is a single number (0 for a document without id), so that tasks add up phrases without sorting all their rows.
    place = F.expr(f"coalesce(cast(doc_id as decimal(20,0)) + {ID_SHIFT}, 0) * {MOST_WORDS} + first_word")
    counted = rows.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"), F.min(place).alias("place"))
    return counted.where((F.col("n") >= min_count) | (F.col("words") == 0)).select(
        "lang", "words", "phrase", "n", F.expr(f"cast(nullif(cast((place - place % {MOST_WORDS}) / {MOST_WORDS} as decimal(20,0)), 0) - {ID_SHIFT} as long) as doc_id"),
        F.expr(f"cast(place % {MOST_WORDS} as long) as first_word"),
    )


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP, **columns: str) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would together: lang, rank, phrase, a, l, r, n, score, doc_id, first_word.

    A phrase that occurs ``a`` times is cut in two, whose parts occur ``l`` and
    ``r`` times among ``n`` words; its score is 1000 a n / (l r), rounded down, at
    the cut where that is lowest.  A phrase that always stands inside one longer
    phrase is left out.  Ties go to the more frequent phrase, then by text.
    """
    phrases = written(frequent_phrases(docs, min_count, longest, **columns), "phrases")
    whole = phrases.where("words > 1").withColumnRenamed("n", "a")
    # Every phrase inside a longer one, with the number of the most frequent such one.
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice(F.split("phrase", " "), at, size), " "))))
    longer = whole.where("words > 2").select("lang", "a", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    alone = whole.join(longer, ["lang", "phrase"], "left").where("within is null or within < a")

    cuts = alone.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    for side, phrase in (("l", "substring_index(phrase, ' ', k)"), ("r", "substring_index(phrase, ' ', k - words)")):
        parts = phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias(side))
        cuts = cuts.withColumn("part", F.expr(phrase)).join(parts, ["lang", "part"]).drop("part")
    cuts = cuts.join(phrases.where("words = 0").select("lang", "n"), "lang")
    # Decimals of 38 digits hold the products exactly.
    exact = {name: F.col(name).cast("decimal(19,0)") for name in "alrn"}
    cuts = cuts.withColumns({"above": exact["a"] * exact["n"] * 1000, "below": exact["l"] * exact["r"]}).withColumn("score", F.expr("above div below"))
    lowest = cuts.groupBy("lang", "phrase", "a", "n", "doc_id", "first_word").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score", "doc_id", "first_word"
    )
