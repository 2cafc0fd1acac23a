"""Aggregations: the seven published outputs and the generic category summaries.

Every aggregation is a ``groupBy().agg()``: Spark computes partial aggregates
before the shuffle, so the shuffle carries one row per group and task however
skewed a key is.  Revenue is summed as DECIMAL (exact, order-independent) and
turned into double only at the end.  Sums over no values are 0, means over no
values are null, and null keys form a group of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.functions.dates import lenient_date
from skyfold.operators.columns import dtype_of, qcol
from skyfold.operators.quantiles import percentile_summary
from skyfold.rules import DEFAULT_RULES, Rules


def sum0(c: Column | str) -> Column:
    """Sum that is 0, not null, over no values."""
    return F.coalesce(F.sum(c), F.lit(0))


def mean_of(c: Column | str) -> Column:
    """Mean as double from the exact sum and count (null when there is no value)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast("double") / F.count(col)


def ranked(df: DataFrame, metric: str, keys: Sequence[str], descending_nulls_first: bool = False) -> DataFrame:
    """Sort by ``metric`` descending and then by the keys ascending with nulls first."""
    m = F.col(metric).desc_nulls_first() if descending_nulls_first else F.col(metric).desc()
    return df.orderBy(m, *[qcol(k).asc_nulls_first() for k in keys])


ROUTE_KEYS = ("route_code", "route_origin", "route_destination")
AIRCRAFT_KEYS = ("airplane", "airplane_model")
MAINTENANCE_COLUMNS = (
    "airplane",
    "airplane_model",
    "airplane_build_date",
    "airplane_maintenance_flight_hours",
    "airplane_total_flight_distance",
)


def flights_by_route(master: DataFrame) -> DataFrame:
    """Flights per route with mean route distance and mean scheduled minutes."""
    agg = master.groupBy(*ROUTE_KEYS).agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.avg(F.col("route_distance").cast("double")).alias("avg_distance_km"),
        F.avg(F.col("route_flight_minutes").cast("double")).alias("avg_duration_min"),
    )
    return ranked(agg, "total_flights", ROUTE_KEYS)


def flights_by_continent(master: DataFrame) -> DataFrame:
    """Flights and total route distance per origin continent."""
    agg = master.groupBy("origin_continent").agg(
        F.count(F.lit(1)).alias("total_flights"),
        sum0(F.col("route_distance")).cast("bigint").alias("total_distance_km"),
    )
    return ranked(agg, "total_flights", ["origin_continent"])


def fleet_usage(master: DataFrame) -> DataFrame:
    """Flights and total route distance per aircraft and model."""
    agg = master.groupBy(*AIRCRAFT_KEYS).agg(
        F.count(F.lit(1)).alias("total_flights"),
        sum0(F.col("route_distance")).cast("bigint").alias("total_distance_km"),
    )
    return ranked(agg, "total_flights", AIRCRAFT_KEYS)


def fleet_maintenance(master: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct flown aircraft with maintenance figures and age in years."""
    distinct = master.select(*MAINTENANCE_COLUMNS).distinct()
    build = F.col("airplane_build_date")
    dtype = dtype_of(master, "airplane_build_date")
    day = lenient_date(build, dtype.simpleString()) if dtype is not None else build
    return distinct.withColumn("aircraft_age_years", (F.lit(rules.age_reference_year) - F.year(day)).cast("int"))


def route_labels(routes_enriched: DataFrame) -> DataFrame:
    """The route columns revenue rows are labelled with."""
    return routes_enriched.select(
        "route_code",
        F.col("origin").alias("route_origin"),
        F.col("destination").alias("route_destination"),
        "distance_band",
    )


REVENUE_BY_ROUTE_COLUMNS = (
    "route_code", "route_origin", "route_destination", "distance_band",
    "n_tickets", "total_revenue", "avg_ticket_price",
)


def label_route_revenue(per_route: DataFrame, routes_enriched: DataFrame) -> DataFrame:
    """Left-join route labels onto per-route revenue; a code on k route rows gives k rows."""
    labels = route_labels(routes_enriched)
    joined = per_route.join(labels, per_route["route_code"] == labels["route_code"], "left").select(
        per_route["route_code"], "route_origin", "route_destination", "distance_band",
        "n_tickets", "total_revenue", "avg_ticket_price",
    )
    return ranked(joined, "total_revenue", REVENUE_BY_ROUTE_COLUMNS[:4])


def revenue_by_route(tickets: DataFrame, routes_enriched: DataFrame) -> DataFrame:
    """Tickets, revenue and mean fare per route, aggregated first and labelled after.

    Aggregating before the join keeps the fact table out of the join: only one
    row per route code meets the routes table.
    """
    per_route = tickets.groupBy("route_code").agg(
        F.count(F.lit(1)).alias("n_tickets"),
        sum0("total_amount").cast("double").alias("total_revenue"),
        mean_of("price").alias("avg_ticket_price"),
    )
    return label_route_revenue(per_route, routes_enriched)


def revenue_by_month(tickets: DataFrame) -> DataFrame:
    """Tickets and revenue per departure year and month, in time order."""
    dep = F.col("departure")
    agg = tickets.groupBy(F.year(dep).alias("year"), F.month(dep).alias("month")).agg(
        F.count(F.lit(1)).alias("n_tickets"),
        sum0("total_amount").cast("double").alias("total_revenue"),
    )
    return agg.orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())


def revenue_by_class(tickets: DataFrame) -> DataFrame:
    """Tickets, revenue and mean fare per cabin class (case kept)."""
    agg = tickets.groupBy("class").agg(
        F.count(F.lit(1)).alias("n_tickets"),
        sum0("total_amount").cast("double").alias("total_revenue"),
        mean_of("price").alias("avg_ticket_price"),
    )
    return ranked(agg, "total_revenue", ["class"])


def revenue_cube(tickets: DataFrame, *by: str) -> DataFrame:
    """Exact ticket pre-aggregate at (route, year, month, class) grain, apart for each value of the columns ``by``.

    It has at most routes x months x classes rows however many tickets there are,
    and the three revenue outputs roll up from it exactly (decimal sums), so a
    build scans the tickets once instead of three times.
    """
    dep = F.col("departure")
    return tickets.groupBy(
        *by, "route_code", F.year(dep).alias("year"), F.month(dep).alias("month"), "class"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_amount").alias("amount"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_n"),
    )


def _rollup(cube: DataFrame, keys: Sequence[str], with_price: bool) -> DataFrame:
    aggs = [
        F.sum("n").cast("bigint").alias("n_tickets"),
        sum0("amount").cast("double").alias("total_revenue"),
    ]
    if with_price:
        aggs.append((F.sum("price_sum").cast("double") / F.sum("price_n")).alias("avg_ticket_price"))
    return cube.groupBy(*keys).agg(*aggs)


def revenue_outputs_from_cube(cube: DataFrame, routes_enriched: DataFrame) -> dict[str, DataFrame]:
    """The three revenue outputs rolled up from ``revenue_cube``."""
    by_route = label_route_revenue(_rollup(cube, ["route_code"], True), routes_enriched)
    by_month = _rollup(cube, ["year", "month"], False).orderBy(
        F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()
    )
    by_class = ranked(_rollup(cube, ["class"], True), "total_revenue", ["class"])
    return {"revenue_by_route": by_route, "revenue_by_month": by_month, "revenue_by_class": by_class}


def top_categories(df: DataFrame, column: str, top_n: int = 10) -> DataFrame:
    """The ``top_n`` most frequent values of ``column`` (null is a value) with ``n_rows``."""
    counts = df.groupBy(qcol(column).alias(column)).agg(F.count(F.lit(1)).alias("n_rows"))
    return ranked(counts, "n_rows", [column]).limit(top_n)


def numeric_summary_by_category(
    df: DataFrame,
    category: str,
    value: str,
    top_n: int = 10,
    *,
    exact: bool = True,
) -> DataFrame:
    """Per category: rows, mean, median, min and max of ``value``; top N by mean.

    The median is exact by default (see ``skyfold.operators.quantiles``); with
    ``exact=False`` it is a ``percentile_approx`` estimate.  The other columns,
    the ranking and the cut are exact either way.
    """
    base = df.select(qcol(category).alias(category), qcol(value).cast("double").alias("_x"))
    summary = percentile_summary(
        base,
        [category],
        "_x",
        {f"median_{value}": 0.5},
        extra={
            "n_rows": F.count(F.lit(1)),
            f"avg_{value}": F.avg("_x"),
            f"min_{value}": F.min("_x"),
            f"max_{value}": F.max("_x"),
        },
        exact=exact,
    ).select(category, "n_rows", f"avg_{value}", f"median_{value}", f"min_{value}", f"max_{value}")
    return ranked(summary, f"avg_{value}", [category], descending_nulls_first=True).limit(top_n)


def monthly_trend(df: DataFrame, date_col: str) -> DataFrame:
    """Rows per calendar year and month of a date-like column, in time order."""
    dtype = dtype_of(df, date_col)
    if dtype is None:
        raise ValueError(f"column {date_col!r} not found")
    day = lenient_date(qcol(date_col), dtype.simpleString())
    agg = df.groupBy(F.year(day).alias("year"), F.month(day).alias("month")).agg(F.count(F.lit(1)).alias("n_rows"))
    return agg.orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())



