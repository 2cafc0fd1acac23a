"""Keeping benchmark passages out of training text, with Spark expressions alone.

Texts are taken as words of letters, digits and non-ASCII characters, A-Z in
lower case.  Every run of ``window_words`` words of a benchmark item is a window;
an item with fewer words is one window, and an item without words has none.  The
hashes of all windows are broadcast, each run of words of the training texts is
looked up there, and the words themselves are compared where a hash is found.
A word inside any window that occurs is hit.

A benchmark too large to broadcast is joined by shuffling instead, with the same
result.  A null text has no words.  Items that share an id are one item; a null
id counts as an empty one.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window, functions as F

WINDOW_WORDS = 10
#: Bytes of benchmark windows that every executor can hold.
BROADCAST_BYTES = 256 << 20

SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def text_words(text: Column | str) -> Column:
    """The words of a text as an array; an empty one for null."""
    plain = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase + SEPARATORS, ascii_lowercase + " " * len(SEPARATORS))
    return F.array_remove(F.split(plain, " +"), "")


def benchmark_windows(items: DataFrame, window_words: int = WINDOW_WORDS, text_col: str = "text", id_col: str = "item_id") -> DataFrame:
    """Every distinct window of ``items``: its ``window`` (an array of words) and ``items``, the ids of the items that hold it."""
    words = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), text_words(text_col).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window_words - 1), F.lit(1)))
    windows = words.select("item", F.explode(F.transform(starts, lambda at: F.slice("words", at, window_words))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item").alias("items"))


def window_hits(docs: DataFrame, items: DataFrame, kept: list[str], window_words: int = WINDOW_WORDS, text_col: str = "text", broadcast_bytes: int = BROADCAST_BYTES, **item_cols) -> DataFrame:
    """Where windows of ``items`` occur in ``docs``: row (a number for each row), n_words, start and end (words), items.

    Every row of ``docs`` has a first record, with or without a hit, whose struct
    ``kept`` holds the columns of that name; in its other records it is null.
    """
    windows = benchmark_windows(items, window_words, **item_cols)
    size = F.octet_length(F.array_join("window", " ")) + F.octet_length(F.array_join("items", " ")) + 16 * (F.size("window") + F.size("items") + 4)
    # At most window_words lengths.
    lengths = windows.groupBy(F.size("window").alias("words")).agg(F.sum(size).alias("bytes")).collect()
    gram = lambda words, at, length: F.xxhash64(*(F.get(words, at + n) for n in range(length)))
    by_length = F.lit(None).cast("long")
    for length in (r.words for r in lengths):
        by_length = F.when(F.size("window") == length, gram(F.col("window"), F.lit(0), length)).otherwise(by_length)
    known = windows.withColumn("gram", by_length)
    if sum(r.bytes for r in lengths) <= broadcast_bytes:
        known = F.broadcast(known)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(F.col(f"`{c}`") for c in kept)).alias("all"), text_words(f"`{text_col}`").alias("words"))
    runs = rows.select("row", "all", "words", F.posexplode_outer("words").alias("at", "word")).withColumn("at", F.coalesce("at", F.lit(0)))
    grams = [gram(F.col("words"), F.col("at"), r.words) for r in lengths] or [F.lit(None).cast("long")]
    runs = runs.withColumn("gram", grams[0] if len(grams) == 1 else F.explode(F.array(*grams)))
    same = (runs.gram == known.gram) & (F.slice("words", F.col("at") + 1, F.size("window")) == F.col("window"))
    return runs.join(known, same, "left").where("at = 0 or window is not null").select(
        "row", F.when(F.col("at") == 0, F.col("all")).alias("kept"), F.size("words").cast("long").alias("n_words"),
        F.col("at").alias("start"), (F.col("at") + F.coalesce(F.size("window"), F.lit(0))).alias("end"), "items",
    )


def leaks(docs: DataFrame, items: DataFrame, kept: list[str], **options) -> DataFrame:
    """For every row of ``docs``: kept, n_words, n_hit, items (sorted ids) and spans (structs of start and end, in words, that don't overlap)."""
    hits = window_hits(docs, items, kept, **options)
    before = F.max("end").over(Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    fresh = hits.withColumn("start", F.greatest("start", F.coalesce(before, F.lit(0))))
    span = F.when(F.col("end") > F.col("start"), F.struct("start", "end"))
    return fresh.groupBy("row").agg(
        F.first("kept", ignorenulls=True).alias("kept"), F.max("n_words").alias("n_words"),
        F.sum(F.greatest(F.col("end") - F.col("start"), F.lit(0))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"), F.collect_list(span).alias("spans"),
    ).drop("row")


def leak_report(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Per row its words, how many of them are hit, the number and digest of the items found, and whether it is contaminated."""
    return leaks(docs, items, [id_col], **options).select(
        f"kept.{id_col}", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_leaked(docs: DataFrame, items: DataFrame, max_share: float = 0.0, **options) -> DataFrame:
    """``docs`` without the rows in which more than ``max_share`` of the words are hit."""
    found = leaks(docs, items, docs.columns, **options)
    return found.where(F.col("n_hit") <= max_share * F.col("n_words")).select("kept.*")


def cut_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the words that are hit, and what follows each up to the next word, cut out of the texts."""
    found = leaks(docs, items, docs.columns, text_col=text_col, **options)
    other, text = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F", F.col(f"kept.`{text_col}`")
    # A piece is a word with what follows it; what precedes the first word is a piece of its own.
    pieces, first = F.split(text, f"(?<=[{other}])(?=[^{other}])"), F.when(text.rlike(f"^[{other}]"), 1).otherwise(0)
    left = F.filter("pieces", lambda _, i: ~F.exists("spans", lambda s: (i - F.col("first") >= s.start) & (i - F.col("first") < s.end)))
    cut = found.withColumns({"pieces": pieces, "first": first})
    new = F.when(F.size("spans") > 0, F.array_join(left, "")).otherwise(text)
    return cut.select(*(new.alias(c) if c == text_col else F.col(f"kept.`{c}`") for c in docs.columns))
