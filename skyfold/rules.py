"""Business rules and table settings shared by every operator."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The six source tables, in the order the source lists them.
RAW_TABLES: tuple[str, ...] = (
    "airplanes",
    "airports",
    "flights",
    "passengers",
    "routes",
    "tickets",
)

# Tables that hold the fact rows and are never deduplicated by the batch build.
LARGE_TABLES: tuple[str, ...] = ("tickets",)

# The four tables the flight master is built from.
CORE_TABLES: tuple[str, ...] = ("flights", "routes", "airplanes", "airports")

# Columns parsed as dates (yyyy-m-d) during cleaning, per table.
DATE_COLUMNS_BY_TABLE: dict[str, tuple[str, ...]] = {
    "airplanes": ("build_date", "maintenance_last_acheck", "maintenance_last_bcheck"),
    "passengers": ("birth_date",),
}

# Columns parsed as datetimes (yyyy-m-d h:m:s[.fraction]) during cleaning, per table.
DATETIME_COLUMNS_BY_TABLE: dict[str, tuple[str, ...]] = {
    "flights": ("departure", "arrival"),
    "tickets": ("departure",),
}


@dataclass(frozen=True)
class Rules:
    """Thresholds and labels of the business features.

    Every band applies when the value is strictly below its upper bound; a value
    at or above the last bound, or a null value, falls into the last label.
    """

    # Text values read as missing after trimming, compared in upper case.
    missing_tokens: tuple[str, ...] = ("", "NA", "N/A", "NULL", "NONE", "NAN")
    # Route distance bands in kilometres.
    distance_bounds: tuple[float, ...] = (1500, 4000, 8000)
    distance_labels: tuple[str, ...] = ("short", "medium", "long", "very long")
    # Airport tax bands per passenger.
    tax_bounds: tuple[float, ...] = (20, 50)
    tax_labels: tuple[str, ...] = ("low", "medium", "high")
    # Passenger age groups in years.
    age_bounds: tuple[float, ...] = (18, 35, 55)
    age_labels: tuple[str, ...] = ("under 18", "18-34", "35-54", "55+")
    days_per_year: float = 365.25
    # Aircraft model family: first upper-case keyword found wins.
    model_families: tuple[tuple[str, str], ...] = (("AIRBUS", "Airbus"), ("BOEING", "Boeing"))
    model_family_other: str = "Other"
    # Calendar year aircraft age is measured against.
    age_reference_year: int = 2026
    # Default length of dashboard top-N lists and of the detail table.
    top_n: int = 10
    detail_rows: int = 100
    # Rows fetched per round trip when copying a source table.
    fetch_size: int = 50_000
    # Passenger age reference date; None means today (set it for repeatable runs).
    reference_date: dt.date | None = field(default=None)


DEFAULT_RULES = Rules()

# Reference date used by the registered jobs so that ages do not drift with the clock.
JOB_REFERENCE_DATE = dt.date(2025, 6, 1)
