"""Enrichment: business features added to each cleaned table.

Every feature is added only when its input columns exist (and, for the date
features, have the right type), and it replaces a column of the same name, so
enriching a table twice gives the same table.  All features are row-wise
expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfold.functions.bands import band
from skyfold.functions.dates import iso_weekday, lenient_date
from skyfold.operators.columns import dtype_of, has, is_timestamp, qcol
from skyfold.rules import DEFAULT_RULES, Rules


def _with(df: DataFrame, features: dict) -> DataFrame:
    """Add or replace several columns in one projection."""
    return df.withColumns(features) if features else df


def enrich_flights(flights: DataFrame) -> DataFrame:
    """Departure date parts, ISO weekday, weekend flag and scheduled minutes."""
    if not is_timestamp(dtype_of(flights, "departure")):
        return flights
    dep = F.col("departure")
    weekday = iso_weekday(dep)
    features = {
        "departure_date": F.to_date(dep),
        "departure_year": F.year(dep),
        "departure_month": F.month(dep),
        "departure_weekday": weekday,
        "departure_hour": F.hour(dep),
        "is_weekend": weekday >= F.lit(6),
    }
    if is_timestamp(dtype_of(flights, "arrival")):
        # Whole minutes by the clock, truncated toward zero; negative when arrival is earlier.
        features["scheduled_duration_minutes"] = F.expr("cast(cast(arrival - departure as interval minute) as bigint)")
    return _with(flights, features)


def enrich_airplanes(airplanes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Total seats, cabin flags and model family."""
    features = {}
    seats = [c for c in ("seats_business", "seats_premium", "seats_economy") if has(airplanes, c)]
    if seats:
        total = None
        for c in seats:
            term = F.coalesce(F.col(c), F.lit(0))
            total = term if total is None else total + term
        features["total_seats"] = total.cast("bigint")
    if has(airplanes, "seats_business"):
        features["has_business_class"] = F.coalesce(F.col("seats_business"), F.lit(0)) > 0
    if has(airplanes, "seats_premium"):
        features["has_premium_class"] = F.coalesce(F.col("seats_premium"), F.lit(0)) > 0
    if has(airplanes, "model"):
        model = F.upper(F.col("model").cast("string"))
        family = None
        for keyword, label in rules.model_families:
            cond = model.contains(keyword)
            family = F.when(cond, F.lit(label)) if family is None else family.when(cond, F.lit(label))
        features["model_family"] = (
            family.otherwise(F.lit(rules.model_family_other)) if family is not None else F.lit(rules.model_family_other)
        )
    return _with(airplanes, features)


def enrich_routes(routes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distance band, flight hours, average speed and parent-route flag."""
    features = {}
    if has(routes, "distance"):
        features["distance_band"] = band(F.col("distance"), rules.distance_bounds, rules.distance_labels)
    if has(routes, "flight_minutes"):
        features["flight_hours"] = F.col("flight_minutes").cast("double") / F.lit(60.0)
    if has(routes, "distance", "flight_minutes"):
        minutes = F.col("flight_minutes").cast("double")
        speed = F.col("distance").cast("double") / (minutes / F.lit(60.0))
        # One decimal, ties to even, guarded so that no division by zero is evaluated.
        features["average_speed"] = F.when(minutes > 0, F.rint(speed * 10) / 10)
    if has(routes, "parent_route"):
        features["has_parent_route"] = F.col("parent_route").isNotNull()
    return _with(routes, features)


def enrich_airports(airports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Display label 'City (IATA)', coordinates flag and airport tax band."""
    features = {}
    if has(airports, "city", "iata_code"):
        features["airport_label"] = F.concat(
            F.col("city").cast("string"), F.lit(" ("), F.col("iata_code").cast("string"), F.lit(")")
        )
    if has(airports, "latitude", "longitude"):
        features["has_coordinates"] = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    if has(airports, "airport_tax"):
        features["airport_tax_band"] = band(F.col("airport_tax"), rules.tax_bounds, rules.tax_labels)
    return _with(airports, features)


def enrich_passengers(
    passengers: DataFrame,
    *,
    reference_date: dt.date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Age in whole years of 365.25 days, age group and VIP flag.

    ``reference_date`` defaults to ``rules.reference_date`` and then to today.
    """
    ref_date = reference_date or rules.reference_date
    ref = F.lit(ref_date) if ref_date is not None else F.current_date()
    features = {}
    if isinstance(dtype_of(passengers, "birth_date"), T.DateType):
        birth = F.col("birth_date")
        age = F.floor(F.datediff(ref, birth) / F.lit(rules.days_per_year))
        features["age_years"] = age.cast("bigint")
        features["age_group"] = F.when(birth.isNotNull(), band(age, rules.age_bounds, rules.age_labels))
    if has(passengers, "vipcard"):
        features["has_vip_card"] = F.col("vipcard").isNotNull()
    return _with(passengers, features)


def enrich_tables(
    tables: Mapping[str, DataFrame],
    *,
    reference_date: dt.date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Enrich each table by its name after removing a ``_clean`` suffix.

    Unknown tables (tickets included) pass through unchanged.
    """
    out = {}
    for name, df in tables.items():
        base = name.removesuffix("_clean")
        if base == "flights":
            out[base] = enrich_flights(df)
        elif base == "airplanes":
            out[base] = enrich_airplanes(df, rules)
        elif base == "routes":
            out[base] = enrich_routes(df, rules)
        elif base == "airports":
            out[base] = enrich_airports(df, rules)
        elif base == "passengers":
            out[base] = enrich_passengers(df, reference_date=reference_date, rules=rules)
        else:
            out[base] = df
    return out


def add_date_parts(df: DataFrame, date_col: str) -> DataFrame:
    """Replace ``date_col`` by its calendar date (leniently) and add year, month and
    ISO weekday columns."""
    dtype = dtype_of(df, date_col)
    if dtype is None:
        raise ValueError(f"column {date_col!r} not found")
    day = lenient_date(qcol(date_col), dtype.simpleString())
    out = df.withColumn(date_col, day)
    d = qcol(date_col)
    return out.withColumns({"year": F.year(d), "month": F.month(d), "weekday": iso_weekday(d)})
