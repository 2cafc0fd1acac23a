"""Ready-to-run jobs: each takes a session and the folder of raw airline tables.

Every job reads the six raw tables (``<root>/<name>.parquet``), applies the
cleaning its input needs and runs one operator over the whole tables, returning
a lazy DataFrame.  Jobs that must write (builds, extracts) write into a fresh
folder under the session's shared checkpoint folder and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators import clean, dashboard, dependencies, enrich, joins, metrics, network, profiling, ticket_reports, trends
from skyfold.plans import build, contracts
from skyfold.rules import JOB_REFERENCE_DATE, RAW_TABLES, Rules
from skyfold.session import new_work_dir
from skyfold.sources import parquet

# Rules with the passenger reference date pinned, so job results do not drift.
JOB_RULES = Rules(reference_date=JOB_REFERENCE_DATE)

# The dashboard selection the selection jobs answer: European origins flown by
# Airbus aircraft, any distance band.
SELECTION = {
    "origin_continent": "Europe",
    "route_distance_band": "All",
    "airplane_model_family": "Airbus",
}


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return parquet.read_table(spark, root, name)


def cleaned(spark: SparkSession, root: str, name: str, *, drop_duplicates: bool = True) -> DataFrame:
    return build.clean_named(raw(spark, root, name), name, drop_duplicates=drop_duplicates)


def tickets_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned tickets with every repeat kept (each repeat counts toward revenue)."""
    return cleaned(spark, root, "tickets", drop_duplicates=False)


def routes_enriched(spark: SparkSession, root: str) -> DataFrame:
    return enrich.enrich_routes(cleaned(spark, root, "routes"), JOB_RULES)


def master(spark: SparkSession, root: str) -> DataFrame:
    """The flight master built from the four cleaned core tables."""
    return joins.flight_master(
        cleaned(spark, root, "flights"),
        cleaned(spark, root, "routes"),
        cleaned(spark, root, "airplanes"),
        cleaned(spark, root, "airports"),
        JOB_RULES,
    )


def selected(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.filter_selection(master(spark, root), SELECTION)


def raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: raw(spark, root, name) for name in sorted(RAW_TABLES)}


# --- the flight master and its published aggregates -------------------------

def flight_master_job(spark: SparkSession, root: str) -> DataFrame:
    return master(spark, root)


def revenue_cube_job(spark: SparkSession, root: str) -> DataFrame:
    """Tickets and revenue by route, month and class, from which the revenue outputs roll up."""
    total = lambda column: F.coalesce(F.col(column).cast("double"), F.lit(0.0))
    return metrics.revenue_cube(tickets_clean(spark, root)).select(
        "route_code", "year", "month", "class", F.col("n").alias("n_tickets"), total("amount").alias("total_revenue"),
        total("price_sum").alias("total_price"), F.col("price_n").alias("n_prices"),
    )


def flights_by_route_job(spark: SparkSession, root: str) -> DataFrame:
    return metrics.flights_by_route(master(spark, root))


def flights_by_continent_job(spark: SparkSession, root: str) -> DataFrame:
    return metrics.flights_by_continent(master(spark, root))


def fleet_usage_job(spark: SparkSession, root: str) -> DataFrame:
    return metrics.fleet_usage(master(spark, root))


def fleet_maintenance_job(spark: SparkSession, root: str) -> DataFrame:
    return metrics.fleet_maintenance(master(spark, root), JOB_RULES)


def revenue_by_route_job(spark: SparkSession, root: str) -> DataFrame:
    return metrics.revenue_by_route(tickets_clean(spark, root), routes_enriched(spark, root))


def revenue_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return metrics.revenue_by_month(tickets_clean(spark, root))


def revenue_by_class_job(spark: SparkSession, root: str) -> DataFrame:
    return metrics.revenue_by_class(tickets_clean(spark, root))


# --- reports through tickets ---------------------------------------------------

def published(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as table ``name`` to a fresh folder and read back."""
    spark = df.sparkSession
    return parquet.read_path(spark, parquet.write_table(df, new_work_dir(spark, name), name))


def passenger_activity_job(spark: SparkSession, root: str) -> DataFrame:
    """Trips, spending and preferred cabin per passenger, written for reuse."""
    activity = ticket_reports.passenger_activity(cleaned(spark, root, "passengers"), tickets_clean(spark, root), JOB_RULES)
    return published(activity, "passenger_activity")


def passenger_segments_job(spark: SparkSession, root: str) -> DataFrame:
    """Buyers, tickets and revenue by country, age group and VIP card."""
    segments = ticket_reports.passenger_segments(cleaned(spark, root, "passengers"), tickets_clean(spark, root), JOB_RULES)
    return published(segments, "passenger_segments")


def fleet_capacity_job(spark: SparkSession, root: str) -> DataFrame:
    """Seats offered, tickets sold, hours, fuel and revenue per aircraft."""
    planes, flights, routes = (cleaned(spark, root, name) for name in ("airplanes", "flights", "routes"))
    return published(ticket_reports.fleet_capacity(planes, flights, routes, tickets_clean(spark, root), JOB_RULES), "fleet_capacity")


def route_efficiency_job(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per kilometre, fare per minute and tickets per flight of every route."""
    routes, flights = cleaned(spark, root, "routes"), cleaned(spark, root, "flights")
    return published(ticket_reports.route_efficiency(routes, flights, tickets_clean(spark, root)), "route_efficiency")


def airport_tax_impact_job(spark: SparkSession, root: str) -> DataFrame:
    """Ticket taxes and their share of revenue per origin airport."""
    routes, airports = cleaned(spark, root, "routes"), cleaned(spark, root, "airports")
    return published(ticket_reports.airport_tax_impact(tickets_clean(spark, root), routes, airports), "airport_tax_impact")


def reconcile_tickets_job(spark: SparkSession, root: str) -> DataFrame:
    """Check all tickets, write the valid and the quarantined ones, and return the quarantine."""
    # Rows of one id meet once, both to drop repeats and to find conflicts.
    tickets = tickets_clean(spark, root).repartition("ticket_id").dropDuplicates()
    others = [cleaned(spark, root, name) for name in ("passengers", "flights", "routes")]
    checked = published(ticket_reports.ticket_problems(tickets, *others), "tickets_checked")
    published(checked.where("size(problems) = 0").drop("problems"), "tickets_valid")
    return published(checked.where("size(problems) > 0"), "tickets_quarantined")


# --- the flight network ----------------------------------------------------------

def aircraft_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of flights that need the same aircraft at the same time."""
    return network.aircraft_conflicts(clean.one_row_each(cleaned(spark, root, "flights"), "flight_id"))


def fastest_connections_job(spark: SparkSession, root: str) -> DataFrame:
    """The fastest itinerary of up to three flights between any two airports, for each day of departure."""
    return network.fastest_connections(master(spark, root))


def airport_importance_job(spark: SparkSession, root: str) -> DataFrame:
    """Every airport's weight in the flight network."""
    return network.airport_importance(master(spark, root), cleaned(spark, root, "airports"))


# --- changes of revenue, keys of a table ----------------------------------------

def revenue_breaks_job(spark: SparkSession, root: str) -> DataFrame:
    """The levels of each route's monthly revenue."""
    return trends.revenue_breaks(tickets_clean(spark, root))


def table_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """The keys of the flights table, and which of its columns determine others."""
    return dependencies.table_keys(cleaned(spark, root, "flights"))


# --- cleaning ----------------------------------------------------------------

def clean_missing_values_job(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_missing_values(raw(spark, root, "airports"))


def parse_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return clean.parse_dates(raw(spark, root, "passengers"), date_columns=("birth_date",))


def parse_datetimes_job(spark: SparkSession, root: str) -> DataFrame:
    return clean.parse_dates(raw(spark, root, "tickets"), datetime_columns=("departure",))


def clean_table_job(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(spark, root, "airplanes")


def scan_clean_table_job(spark: SparkSession, root: str) -> DataFrame:
    path = parquet.table_path(spark, root, "tickets")
    return clean.scan_clean_table(spark, path, **build.clean_settings("tickets"))


def clean_to_parquet_job(spark: SparkSession, root: str) -> DataFrame:
    path = parquet.table_path(spark, root, "passengers")
    out = new_work_dir(spark, "clean-to-parquet")
    return build.clean_to_parquet(spark, path, out, "passengers_clean", **build.clean_settings("passengers"))


def clean_tickets_to_parquet_job(spark: SparkSession, root: str) -> DataFrame:
    return build.clean_tickets_to_parquet(spark, root, new_work_dir(spark, "tickets-clean"))


# --- enrichment --------------------------------------------------------------

def enrich_flights_job(spark: SparkSession, root: str) -> DataFrame:
    return enrich.enrich_flights(cleaned(spark, root, "flights"))


def enrich_airplanes_job(spark: SparkSession, root: str) -> DataFrame:
    return enrich.enrich_airplanes(cleaned(spark, root, "airplanes"), JOB_RULES)


def enrich_routes_job(spark: SparkSession, root: str) -> DataFrame:
    return routes_enriched(spark, root)


def enrich_airports_job(spark: SparkSession, root: str) -> DataFrame:
    return enrich.enrich_airports(cleaned(spark, root, "airports"), JOB_RULES)


def enrich_passengers_job(spark: SparkSession, root: str) -> DataFrame:
    return enrich.enrich_passengers(cleaned(spark, root, "passengers"), rules=JOB_RULES)


def enrich_tables_job(spark: SparkSession, root: str) -> DataFrame:
    tables = {f"{name}_clean": cleaned(spark, root, name) for name in sorted(RAW_TABLES)}
    enriched = enrich.enrich_tables(tables, rules=JOB_RULES)
    return profiling.table_shapes(enriched)


def add_date_parts_job(spark: SparkSession, root: str) -> DataFrame:
    return enrich.add_date_parts(raw(spark, root, "airplanes"), "build_date")


def monthly_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return metrics.monthly_trend(cleaned(spark, root, "flights"), "departure")


# --- joins and audits ---------------------------------------------------------

def prefixed_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    return joins.prefixed_lookup(
        cleaned(spark, root, "flights"), cleaned(spark, root, "airplanes"), "airplane", "aircraft_registration", "airplane_"
    )


def check_join_job(spark: SparkSession, root: str) -> DataFrame:
    return joins.check_join(
        cleaned(spark, root, "flights"), cleaned(spark, root, "routes"), "route_code", "route_code", "flights to routes"
    )


def check_master_joins_job(spark: SparkSession, root: str) -> DataFrame:
    return joins.check_master_joins(
        cleaned(spark, root, "flights"),
        cleaned(spark, root, "routes"),
        cleaned(spark, root, "airplanes"),
        cleaned(spark, root, "airports"),
        master(spark, root),
    )


# --- category summaries --------------------------------------------------------

def top_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return metrics.top_categories(tickets_clean(spark, root), "class", 10)


def numeric_summary_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return metrics.numeric_summary_by_category(tickets_clean(spark, root), "class", "price", 10)


def numeric_summary_by_category_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return metrics.numeric_summary_by_category(tickets_clean(spark, root), "class", "price", 10, exact=False)


# --- dashboard ------------------------------------------------------------------

def filter_flights_job(spark: SparkSession, root: str) -> DataFrame:
    """Master rows of the dashboard selection."""
    return selected(spark, root)


def filter_options_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.filter_options(master(spark, root), (*dashboard.FILTER_COLUMNS, "no_such"))


def _visible(spark: SparkSession, root: str) -> DataFrame:
    revenue = metrics.revenue_by_route(tickets_clean(spark, root), routes_enriched(spark, root))
    return dashboard.visible_route_revenue(revenue, selected(spark, root))


def visible_route_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return _visible(spark, root)


def overview_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    revenue = metrics.revenue_by_route(tickets_clean(spark, root), routes_enriched(spark, root))
    return dashboard.overview_kpis(selected(spark, root), revenue)


def top_route_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.top_route(selected(spark, root))


def top_continent_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.top_continent(selected(spark, root))


def top_routes_by_flights_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.top_routes_by_flights(selected(spark, root), 10)


def top_aircraft_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.top_aircraft(selected(spark, root), 10)


def top_routes_by_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.top_routes_by_revenue(_visible(spark, root), 10)


def detail_revenue_table_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.detail_revenue_table(_visible(spark, root), 100)


def revenue_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.revenue_trend(metrics.revenue_by_month(tickets_clean(spark, root)))


def display_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.display_labels(metrics.revenue_by_route(tickets_clean(spark, root), routes_enriched(spark, root)))


def dashboard_view_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every dashboard section for the selection: (section, rows)."""
    tickets = tickets_clean(spark, root)
    view = dashboard.dashboard_view(
        master(spark, root),
        metrics.revenue_by_route(tickets, routes_enriched(spark, root)),
        metrics.revenue_by_month(tickets),
        metrics.revenue_by_class(tickets),
        SELECTION,
        rules=JOB_RULES,
    )
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("section"), "rows")
        for name, df in view.sections().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- storage, profiling and the build ----------------------------------------------

def load_tables_job(spark: SparkSession, root: str) -> DataFrame:
    tables = parquet.load_tables(spark, root, (*RAW_TABLES, "no_such_table"))
    return profiling.table_shapes(tables)


def summary_statistics_job(spark: SparkSession, root: str) -> DataFrame:
    return profiling.summary_statistics(raw_tables(spark, root))


def summary_statistics_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return profiling.summary_statistics(raw_tables(spark, root), exact=False)


def missing_value_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return profiling.missing_value_counts(raw_tables(spark, root))


def profile_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return profiling.profile_columns(raw(spark, root, "tickets"))


def profile_columns_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return profiling.profile_columns(raw(spark, root, "tickets"), exact=False)


def describe_table_job(spark: SparkSession, root: str) -> DataFrame:
    return profiling.describe_table(raw(spark, root, "flights"))


def table_shapes_job(spark: SparkSession, root: str) -> DataFrame:
    return profiling.table_shapes(raw_tables(spark, root))


def preview_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return profiling.preview_columns(raw(spark, root, "airplanes"), ["aircraft_registration", "model", "build_date", "no_such"], 10)


def clean_raw_tables_job(spark: SparkSession, root: str) -> DataFrame:
    report, _ = build.clean_raw_tables(spark, root, new_work_dir(spark, "clean"), tables=RAW_TABLES)
    return report


def build_dashboard_data_job(spark: SparkSession, root: str) -> DataFrame:
    return build.build_dashboard_data(spark, root, new_work_dir(spark, "build"), rules=JOB_RULES)


def validate_outputs_job(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "build")
    build.build_dashboard_data(spark, root, out, rules=JOB_RULES)
    return contracts.validate_outputs(spark, out)


def flight_aggregates_job(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "flight-aggregates")
    path = parquet.write_table(master(spark, root), out, build.MASTER)
    return build.flight_aggregates(spark, path, out, JOB_RULES)


def revenue_aggregates_job(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "revenue-aggregates")
    return build.revenue_aggregates(spark, raw(spark, root, "tickets"), routes_enriched(spark, root), out)


def raw_profile_report_job(spark: SparkSession, root: str) -> DataFrame:
    return build.raw_profile_report(spark, root, new_work_dir(spark, "profile"))
