"""Text expressions: Unicode trimming, missing tokens and labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: U+0009-U+000D, U+0020,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# Spark's one-argument trim() only removes ASCII spaces.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space.

    ``btrim`` with an explicit character set is a plain scan from both ends,
    far cheaper than a Unicode-aware regular expression.
    """
    return F.btrim(c, F.lit(UNICODE_WHITE_SPACE))


def null_if_missing(c: Column, tokens: Iterable[str]) -> Column:
    """Trim ``c`` and return null when the trimmed upper-case text is a missing token."""
    value = strip_unicode(c)
    upper_tokens = sorted({t.upper() for t in tokens})
    return F.when(F.upper(value).isin(upper_tokens), F.lit(None).cast("string")).otherwise(value)


def is_blank(c: Column) -> Column:
    """True when the text holds nothing but Unicode white space.

    Trimming from the front settles it at the first other character.
    """
    return F.ltrim(c, F.lit(UNICODE_WHITE_SPACE)) == F.lit("")


def show_none(c: Column) -> Column:
    """Text of ``c``, with a null shown as 'None' as a Python f-string prints it."""
    return F.coalesce(c.cast("string"), F.lit("None"))


def route_label(origin: Column, destination: Column) -> Column:
    """'ORG -> DST'; null when either end is null."""
    return F.concat(origin, F.lit(" -> "), destination)


def route_detail(code: Column, origin: Column, destination: Column) -> Column:
    """'CODE (ORG -> DST)', with null parts shown as 'None'."""
    return F.concat(
        show_none(code), F.lit(" ("), show_none(origin), F.lit(" -> "), show_none(destination), F.lit(")")
    )


def compact_number(value: Column, prefix: str = "") -> Column:
    """Compact label: 1.76B / 2.35M / 1.2K by magnitude, else a rounded integer with commas.

    Rounding is half-to-even on the exact binary value (``format_number``); the
    thousands separators it adds are removed in the B/M/K branches.
    """
    v = value.cast("double")
    m = F.abs(v)

    def scaled(divisor: float, digits: int, suffix: str) -> Column:
        text = F.regexp_replace(F.format_number(v / F.lit(divisor), digits), ",", "")
        return F.concat(F.lit(prefix), text, F.lit(suffix))

    return (
        F.when(m >= 1e9, scaled(1e9, 2, "B"))
        .when(m >= 1e6, scaled(1e6, 2, "M"))
        .when(m >= 1e3, scaled(1e3, 1, "K"))
        .otherwise(F.concat(F.lit(prefix), F.format_number(v, 0)))
    )
