"""Cleaning: Unicode trimming, missing tokens, strict date parsing, deduplication
and column-name standardisation.

All cleaning is a single projection over the input schema, so Catalyst prunes the
expressions of columns a later step never reads, and the Parquet scan reads only
the columns that are used.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfold.functions.dates import parse_date, parse_datetime
from skyfold.functions.text import null_if_missing
from skyfold.operators.columns import qcol
from skyfold.rules import DEFAULT_RULES
from skyfold.sources.parquet import read_path


def clean_missing_values(df: DataFrame, tokens: Iterable[str] = DEFAULT_RULES.missing_tokens) -> DataFrame:
    """Trim every text column and null the missing tokens; other columns pass through.

    Values keep their case and inner spacing; column names, order and rows are kept.
    """
    tokens = tuple(tokens)
    exprs = []
    changed = False
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            exprs.append(null_if_missing(qcol(field.name), tokens).alias(field.name))
            changed = True
        else:
            exprs.append(qcol(field.name))
    return df.select(*exprs) if changed else df


def parse_dates(
    df: DataFrame,
    date_columns: Sequence[str] = (),
    datetime_columns: Sequence[str] = (),
) -> DataFrame:
    """Parse the named columns; values that do not match become null.

    Date columns take whole-value yyyy-m-d text; datetime columns take
    yyyy-m-d h:m:s with optional fractional seconds and become ``timestamp_ntz``.
    Absent columns, and columns that aren't text, are left alone.
    Values are not trimmed here (``clean_table`` trims first).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    replace = {}
    for name in date_columns:
        if name in types and isinstance(types[name], T.StringType):
            replace[name] = parse_date(qcol(name))
    for name in datetime_columns:
        if name in types and isinstance(types[name], T.StringType):
            replace[name] = parse_datetime(qcol(name))
    if not replace:
        return df
    return df.select(*[(replace[c].alias(c) if c in replace else qcol(c)) for c in df.columns])


def clean_table(
    df: DataFrame,
    *,
    date_columns: Sequence[str] = (),
    datetime_columns: Sequence[str] = (),
    drop_duplicates: bool = True,
    tokens: Iterable[str] = DEFAULT_RULES.missing_tokens,
) -> DataFrame:
    """Trim and null tokens, parse dates on the trimmed text, then drop exact repeats.

    Deduplication runs after normalisation, so rows that differed only in padding
    or in the spelling of a missing token collapse too.  It is a hash aggregate
    over all columns with a map-side partial step, so heavily repeated rows are
    collapsed before the shuffle.
    """
    out = parse_dates(clean_missing_values(df, tokens), date_columns, datetime_columns)
    return out.dropDuplicates() if drop_duplicates else out


def one_row_each(df: DataFrame, key: str) -> DataFrame:
    """One row for each value of ``key``; where rows differ, each column takes its smallest value that isn't null."""
    others = (F.min(qcol(c)).alias(c) for c in df.columns if c != key)
    return df.groupBy(qcol(key)).agg(*others).select(*map(qcol, df.columns))


def scan_clean_table(
    spark: SparkSession,
    path: str,
    *,
    date_columns: Sequence[str] = (),
    datetime_columns: Sequence[str] = (),
    tokens: Iterable[str] = DEFAULT_RULES.missing_tokens,
) -> DataFrame:
    """Lazily cleaned view of a Parquet table, keeping repeated rows."""
    return clean_table(
        read_path(spark, path),
        date_columns=date_columns,
        datetime_columns=datetime_columns,
        drop_duplicates=False,
        tokens=tokens,
    )


def _standard_name(name: str, underscores: bool) -> str:
    out = re.sub(r"^\s+|\s+$", "", name).lower()
    return out.replace(" ", "_") if underscores else out


def standardize_column_names(df: DataFrame, *, underscores: bool = True) -> DataFrame:
    """Strip surrounding white space from names and lower-case them.

    With ``underscores`` each inner space also becomes ``_``.  Two columns that
    end up with the same name raise ``ValueError`` rather than being silently
    merged (Spark resolves names case-insensitively by default).
    """
    names = [_standard_name(c, underscores) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new.lower() in seen:
            raise ValueError(f"columns {seen[new.lower()]!r} and {old!r} both become {new!r}")
        seen[new.lower()] = old
    return df.toDF(*names)
