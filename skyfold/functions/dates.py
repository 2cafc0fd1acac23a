"""Strict, session-independent date and datetime parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value layouts.  The datetime layout has a space separator and optional
# fractional seconds; date-only, 'T'-separated and padded values do not match.
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
FULL_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATETIME_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]+)?\z"


def parse_date(c: Column) -> Column:
    """Text yyyy-m-d to a date; anything else (impossible dates included) to null."""
    text = c.cast("string")
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def parse_datetime(c: Column) -> Column:
    """Text yyyy-m-d h:m:s[.f] to a timestamp without time zone, else null.

    The cast to ``timestamp_ntz`` reads the wall-clock value literally, so the
    session time zone (and daylight-saving gaps in it) cannot shift the result.
    """
    text = c.cast("string")
    return F.when(text.rlike(DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def lenient_date(c: Column, dtype: str) -> Column:
    """Calendar date of a column of any type: dates stay, timestamps lose their time,
    text must hold a whole yyyy-mm-dd date, anything else becomes null."""
    if dtype == "date":
        return c
    if dtype.startswith("timestamp"):
        return F.to_date(c)
    if dtype == "string":
        return F.when(c.rlike(FULL_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
    return F.lit(None).cast("date")


def iso_weekday(c: Column) -> Column:
    """ISO day of week: Monday 1 to Sunday 7."""
    return F.weekday(c) + F.lit(1)
