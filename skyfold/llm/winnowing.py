"""Document fingerprints by winnowing, built with Spark expressions alone.

A text is lower-cased and taken as words (what stands between white space; an
ideograph, kana or Hangul syllable is a word of its own).  Every run of
``gram_words`` words is hashed.  Of each window of ``window`` consecutive hashes
the smallest is chosen, the rightmost one of equals, and kept with its position.
So any passage of ``gram_words + window - 1`` words that two texts share gives
them a hash in common, and its positions say where.

A chosen hash is one long: 31 bits of hash above 32 bits that count positions
down, which makes the smallest long the rightmost smallest hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

GRAM_WORDS, WINDOW = 3, 4
LAST = (1 << 31) - 1
WORD = r"[぀-ヿ㐀-鿿가-힯]|[^\s぀-ヿ㐀-鿿가-힯]+"


def winnow(docs: DataFrame, text_col: str, name: str, gram_words: int = GRAM_WORDS, window: int = WINDOW) -> DataFrame:
    """``docs`` with an array ``name`` of the chosen hashes of each whole text, in order.

    A text with fewer words than a gram gives one hash, of all its words; a null
    text and one without words give an empty array.
    """
    words, hashes = f"{name} words", f"{name} hashes"
    rows = docs.withColumn(words, F.regexp_extract_all(F.lower(F.coalesce(text_col, F.lit(""))), F.lit(WORD), F.lit(0)))
    gram = lambda word, i: F.xxhash64(word, *(F.get(words, i + n) for n in range(1, gram_words)))
    ranked = F.transform(words, lambda word, i: F.shiftleft(gram(word, i).bitwiseAND(LAST), 32) + (LAST - i))
    # Grams and windows that reach beyond the text are dropped, but for the first.
    full = lambda values, width: F.slice(values, 1, F.greatest(F.size(values) - (width - 1), F.lit(1)))
    rows = rows.withColumn(hashes, ranked).withColumn(hashes, full(F.col(f"`{hashes}`"), gram_words))
    width = 1
    while width < window:
        step = min(width, window - width)
        rows = rows.withColumn(hashes, F.transform(hashes, lambda value, i: F.least(value, F.get(hashes, i + step))))
        width += step
    return rows.withColumn(name, F.array_distinct(full(F.col(f"`{hashes}`"), window))).drop(words, hashes)


def hashes(fingerprint: Column | str) -> Column:
    """The distinct hashes of a fingerprint, without their positions."""
    return F.array_distinct(F.transform(fingerprint, lambda value: F.shiftright(value, 32)))


def readable(fingerprint: Column | str) -> Column:
    """A fingerprint as text: ``hash@position`` (hexadecimal, word number from 0), separated by spaces."""
    one = lambda value: F.concat(F.lower(F.hex(F.shiftright(value, 32))), F.lit("@"), LAST - value.bitwiseAND((1 << 32) - 1))
    return F.array_join(F.transform(fingerprint, one), " ")


def likeness(one: Column | str, other: Column | str) -> Column:
    """How alike two sets of hashes are, from 0 to 1: twice the shared ones against all; two empty sets are alike."""
    total = F.size(one) + F.size(other)
    return F.when(total > 0, 2 * F.size(F.array_intersect(one, other)) / total).otherwise(F.lit(1.0))
