"""Dashboard queries: filter lists, a selection over the master, KPIs and top-N.

A selection is a mapping of master column to value.  A value that is None, ''
or 'All', or that names a column the master lacks, filters nothing; the rest
are ANDed equality filters, which Catalyst pushes into the master scan.  The
revenue a selection sees is per route (``visible_route_revenue``): a left semi
join of the stored route revenue with the selected flights, so the route list
never leaves the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.functions.text import compact_number, route_detail, route_label, show_none
from skyfold.operators.columns import qcol
from skyfold.operators.metrics import (
    REVENUE_BY_ROUTE_COLUMNS,
    ROUTE_KEYS,
    fleet_maintenance,
    fleet_usage,
    flights_by_continent,
    flights_by_route,
)
from skyfold.rules import DEFAULT_RULES, Rules
from skyfold.session import checkpoint

# Master columns offered as dashboard filters.
FILTER_COLUMNS = ("origin_continent", "route_distance_band", "airplane_model_family")


def _is_noop(value) -> bool:
    return value is None or value == "" or value == "All"


def apply_filter(df: DataFrame, column: str, value) -> DataFrame:
    """Equality filter on one column; a no-op for None, '', 'All' or an absent column."""
    if _is_noop(value) or column not in df.columns:
        return df
    return df.where(qcol(column) == F.lit(value))


def filter_selection(master: DataFrame, selection: Mapping[str, object] | None) -> DataFrame:
    """Master rows equal to every effective value of ``selection``."""
    out = master
    for column, value in (selection or {}).items():
        out = apply_filter(out, column, value)
    return out


def filter_options(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value): sorted distinct non-null values per column; absent columns give no rows."""
    present = [c for c in dict.fromkeys(columns) if c in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([], "column string, value string")
    # The combinations that occur are few, so the table is read once and only they are taken apart.
    combinations = df.select(*map(qcol, present)).distinct()
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), qcol(c).cast("string").alias("value")) for c in present]))
    return combinations.select(pairs.alias("_p")).select("_p.*").where("value is not null").distinct().orderBy("column", "value")


def visible_route_revenue(revenue_by_route: DataFrame, selected: DataFrame) -> DataFrame:
    """Route revenue rows whose route is flown by at least one selected flight.

    A route brings all its revenue even if only some of its flights are selected;
    a null route code matches nothing.  The selected flights are first reduced
    to their distinct route codes (a partial aggregation, so a route carrying a
    large share of the flights is one row per task), which bounds the semi
    join's right side by the number of routes.
    """
    routes = selected.select("route_code").where(F.col("route_code").isNotNull()).distinct()
    return revenue_by_route.join(routes, revenue_by_route["route_code"] == routes["route_code"], "left_semi")


def _one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row frames with disjoint columns into one row (union + max, no cross join)."""
    cols = [c for f in frames for c in f.columns]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.agg(*[F.max(c).alias(c) for c in cols])


def _top_route_from_counts(counts: DataFrame, total: DataFrame) -> DataFrame:
    """Busiest route from per-route counts ``n``; the '-' row when ``total`` is 0."""
    best = counts.orderBy(F.col("n").desc(), *[F.col(k).asc_nulls_first() for k in ROUTE_KEYS]).limit(1)
    best = best.select(
        *ROUTE_KEYS,
        F.col("n").cast("bigint").alias("n"),
        F.concat(show_none(F.col("route_origin")), F.lit(" -> "), show_none(F.col("route_destination"))).alias("route"),
        route_detail(F.col("route_code"), F.col("route_origin"), F.col("route_destination")).alias("route_detail"),
    )
    empty = total.where("_rows = 0").select(
        *[F.lit(None).cast("string").alias(k) for k in ROUTE_KEYS],
        F.lit(None).cast("bigint").alias("n"),
        F.lit("-").alias("route"),
        F.lit("-").alias("route_detail"),
    )
    return best.unionByName(empty)


def top_route(selected: DataFrame) -> DataFrame:
    """The busiest (route_code, route_origin, route_destination), ties to the smallest keys.

    Labels show a null part as 'None'.  With no selected rows the single row is
    all nulls with '-' labels.
    """
    counts = selected.groupBy(*ROUTE_KEYS).agg(F.count(F.lit(1)).alias("n"))
    total = selected.agg(F.count(F.lit(1)).alias("_rows"))
    return _top_route_from_counts(counts, total)


def top_continent(selected: DataFrame) -> DataFrame:
    """The origin continent with most selected flights (ties to the smallest name,
    null first), or '-' with 0 flights when nothing is selected."""
    counts = selected.groupBy("origin_continent").agg(F.count(F.lit(1)).cast("bigint").alias("total_flights"))
    best = counts.orderBy(F.col("total_flights").desc(), F.col("origin_continent").asc_nulls_first()).limit(1)
    empty = selected.agg(F.count(F.lit(1)).alias("_rows")).where("_rows = 0").select(
        F.lit("-").alias("origin_continent"), F.lit(0).cast("bigint").alias("total_flights")
    )
    return best.unionByName(empty)


def overview_kpis(selected: DataFrame, revenue_by_route: DataFrame) -> DataFrame:
    """One row: flights, revenue and tickets of visible routes, aircraft in view, top route.

    Every figure derives from one count of the selection per (route, aircraft):
    Spark reuses that aggregate's exchange for the flight count, the distinct
    aircraft, the top route and the set of visible routes, so the selection is
    read once.
    """
    per = selected.groupBy(*ROUTE_KEYS, "airplane").agg(F.count(F.lit(1)).alias("_n"))
    flights = per.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("flights"),
        (F.count_distinct("airplane") + F.when(F.count_if(F.col("airplane").isNull()) > 0, 1).otherwise(0))
        .cast("bigint")
        .alias("aircraft_in_view"),
    )
    # Visible routes come from the shared counts too; the count is part of the
    # join condition so the optimizer keeps this branch on the shared aggregate
    # (a bare distinct would be folded straight onto the selection).
    # The join is null-safe with the left side's null codes removed first: same
    # result as an equi-join, but no "route_code is not null" filter is inferred
    # into the selection, which would make this branch's scan differ.
    flown = per.groupBy("route_code").agg(F.sum("_n").alias("_flights"))
    coded = revenue_by_route.where(F.col("route_code").isNotNull())
    visible = coded.join(
        flown, coded["route_code"].eqNullSafe(flown["route_code"]) & (flown["_flights"] > 0), "left_semi"
    )
    revenue = visible.agg(
        F.coalesce(F.sum("total_revenue"), F.lit(0.0)).cast("double").alias("total_revenue"),
        F.coalesce(F.sum("n_tickets"), F.lit(0)).cast("bigint").alias("tickets"),
    )
    counts = per.groupBy(*ROUTE_KEYS).agg(F.sum("_n").alias("n"))
    total = per.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"))
    best = _top_route_from_counts(counts, total).select(F.col("route").alias("top_route"))
    return _one_row(flights, revenue, best).select("flights", "total_revenue", "tickets", "aircraft_in_view", "top_route")


def top_routes_by_flights(selected: DataFrame, top_n: int = DEFAULT_RULES.top_n) -> DataFrame:
    """Top N routes by flights in the selection, labelled 'ORG -> DST' (null if an end is null)."""
    return flights_by_route(selected).limit(top_n).withColumn(
        "route", route_label(F.col("route_origin"), F.col("route_destination"))
    )


def top_aircraft(selected: DataFrame, top_n: int = DEFAULT_RULES.top_n) -> DataFrame:
    """Top N aircraft by flights in the selection."""
    return fleet_usage(selected).limit(top_n)


def _by_revenue(visible_revenue: DataFrame) -> DataFrame:
    return visible_revenue.orderBy(
        F.col("total_revenue").desc(), *[F.col(k).asc_nulls_first() for k in REVENUE_BY_ROUTE_COLUMNS[:4]]
    )


def top_routes_by_revenue(visible_revenue: DataFrame, top_n: int = DEFAULT_RULES.top_n) -> DataFrame:
    """Top N visible routes by revenue, labelled 'ORG -> DST'."""
    return _by_revenue(visible_revenue).limit(top_n).withColumn(
        "route", route_label(F.col("route_origin"), F.col("route_destination"))
    )


def detail_revenue_table(visible_revenue: DataFrame, rows: int = DEFAULT_RULES.detail_rows) -> DataFrame:
    """The visible routes with most revenue, unlabelled: the detail table."""
    return _by_revenue(visible_revenue).limit(rows)


def revenue_trend(revenue_by_month: DataFrame) -> DataFrame:
    """Monthly revenue with ``period`` = first day of the month; never filtered."""
    period = F.when(F.col("year").isNotNull() & F.col("month").isNotNull(), F.make_date("year", "month", F.lit(1)))
    return revenue_by_month.withColumn("period", period).orderBy(F.col("period").asc_nulls_first())


def display_labels(revenue_by_route: DataFrame) -> DataFrame:
    """Compact revenue and ticket labels and 'CODE (ORG -> DST)' on route revenue rows."""
    return revenue_by_route.withColumns({
        "revenue_label": compact_number(F.col("total_revenue"), "$"),
        "tickets_label": compact_number(F.col("n_tickets"), ""),
        "route_detail": route_detail(F.col("route_code"), F.col("route_origin"), F.col("route_destination")),
    })


@dataclass
class DashboardView:
    """Every result a dashboard shows for one selection, as lazy DataFrames."""

    selected: DataFrame
    visible_revenue: DataFrame
    kpis: DataFrame
    top_route: DataFrame
    top_continent: DataFrame
    top_routes: DataFrame
    continents: DataFrame
    top_aircraft: DataFrame
    fleet_scatter: DataFrame
    top_revenue_routes: DataFrame
    revenue_trend: DataFrame
    revenue_by_class: DataFrame
    detail: DataFrame

    def sections(self) -> dict[str, DataFrame]:
        return {
            "kpis": self.kpis,
            "top_route": self.top_route,
            "top_continent": self.top_continent,
            "top_routes_by_flights": self.top_routes,
            "flights_by_continent": self.continents,
            "top_aircraft": self.top_aircraft,
            "fleet_maintenance": self.fleet_scatter,
            "top_routes_by_revenue": self.top_revenue_routes,
            "revenue_trend": self.revenue_trend,
            "revenue_by_class": self.revenue_by_class,
            "detail_revenue_table": self.detail,
        }

    def no_flights(self) -> bool:
        """True when the selection keeps no flight (runs a LIMIT 1 job)."""
        return self.selected.isEmpty()

    def no_revenue(self) -> bool:
        """True when no visible route has revenue rows (runs a LIMIT 1 job)."""
        return self.visible_revenue.isEmpty()


def dashboard_view(
    master: DataFrame,
    revenue_by_route: DataFrame,
    revenue_by_month: DataFrame,
    revenue_by_class: DataFrame,
    selection: Mapping[str, object] | None = None,
    *,
    top_n: int = DEFAULT_RULES.top_n,
    rules: Rules = DEFAULT_RULES,
    checkpoint_selection: bool = False,
) -> DashboardView:
    """All sections of one dashboard selection, sharing one filtered master plan.

    Route, continent, fleet and maintenance sections follow the selection; route
    revenue follows it per route; the monthly trend and class revenue never do.
    With ``checkpoint_selection`` the filtered master is written once to the
    shared checkpoint folder and every section reads it from there, which pays
    off when a dashboard shows all sections of one selection.
    """
    selected = filter_selection(master, selection)
    if checkpoint_selection:
        selected = checkpoint(selected)
    visible = visible_route_revenue(revenue_by_route, selected)
    return DashboardView(
        selected=selected,
        visible_revenue=visible,
        kpis=overview_kpis(selected, revenue_by_route),
        top_route=top_route(selected),
        top_continent=top_continent(selected),
        top_routes=top_routes_by_flights(selected, top_n),
        continents=flights_by_continent(selected),
        top_aircraft=top_aircraft(selected, top_n),
        fleet_scatter=fleet_maintenance(selected, rules),
        top_revenue_routes=top_routes_by_revenue(visible, top_n),
        revenue_trend=revenue_trend(revenue_by_month),
        revenue_by_class=revenue_by_class,
        detail=detail_revenue_table(visible, rules.detail_rows),
    )
