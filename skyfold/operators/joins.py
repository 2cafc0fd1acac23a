"""Joins: prefixed dimension lookups, the flight master and join audits.

Dimension tables (routes, airplanes, airports) are small next to flights, so
Catalyst plans each lookup as a broadcast hash join whenever the dimension's
estimated size is under ``spark.sql.autoBroadcastJoinThreshold``; AQE re-checks
the size at run time and falls back to a (skew-split) sort-merge join when a
dimension is larger.  The fact side is therefore never shuffled for the lookups,
and the hot route that carries a large share of the flights costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.operators.columns import has, qcol
from skyfold.operators.enrich import enrich_airplanes, enrich_airports, enrich_flights, enrich_routes
from skyfold.rules import DEFAULT_RULES, Rules


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Rename every column to ``prefix + name``."""
    return df.toDF(*[prefix + c for c in df.columns])


def prefixed_lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, prefix: str) -> DataFrame:
    """Left-join ``dim`` onto ``fact`` with every dimension column prefixed.

    The dimension key stays in the result as ``prefix + dim_key``.  Null or unknown
    fact keys keep their row with null dimension columns; a key present k times
    in the dimension yields k rows (duplicates are reported by ``check_join``).
    """
    right = prefix_columns(dim, prefix)
    cond = fact[f"`{fact_key}`"] == right[f"`{prefix}{dim_key}`"]
    return fact.join(right, cond, "left")


def flight_master(
    flights: DataFrame,
    routes: DataFrame,
    airplanes: DataFrame,
    airports: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """One row per flight with route, aircraft and both airports joined on.

    Flight columns keep their names; dimension columns arrive as ``route_*``,
    ``airplane_*``, ``origin_*`` and ``destination_*``.  ``is_domestic_route`` and
    ``is_same_continent_route`` compare the two airports and are null when either
    side is unknown.
    """
    master = prefixed_lookup(enrich_flights(flights), enrich_routes(routes, rules), "route_code", "route_code", "route_")
    master = prefixed_lookup(master, enrich_airplanes(airplanes, rules), "airplane", "aircraft_registration", "airplane_")
    ports = enrich_airports(airports, rules)
    master = prefixed_lookup(master, ports, "route_origin", "iata_code", "origin_")
    master = prefixed_lookup(master, ports, "route_destination", "iata_code", "destination_")
    flags = {}
    if has(master, "origin_country", "destination_country"):
        flags["is_domestic_route"] = F.col("origin_country") == F.col("destination_country")
    if has(master, "origin_continent", "destination_continent"):
        flags["is_same_continent_route"] = F.col("origin_continent") == F.col("destination_continent")
    return master.withColumns(flags) if flags else master


def check_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, name: str) -> DataFrame:
    """One-row audit of a left join on one key, computed from per-key counts.

    The join itself is never run: each side is reduced to (key, rows) with a
    partial aggregation, and the two count tables are joined.  Repeated keys thus
    cannot multiply rows inside the audit, and a hot key costs one row.

    joined_rows  = sum over left keys of left_rows * max(right_rows, 1)
    unmatched    = left rows whose key is null or absent on the right
    duplicate_right_keys = distinct right key values seen more than once, all
    nulls counting as one value.
    """
    lc = left.groupBy(qcol(left_key).alias("_k")).agg(F.count(F.lit(1)).alias("_l"))
    rc = right.groupBy(qcol(right_key).alias("_k")).agg(F.count(F.lit(1)).alias("_r"))
    both = lc.join(rc, lc["_k"] == rc["_k"], "full_outer")
    l_rows, r_rows = F.col("_l"), F.col("_r")
    report = both.agg(
        F.coalesce(F.sum(l_rows), F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce(F.sum(l_rows * F.coalesce(r_rows, F.lit(1))), F.lit(0)).cast("bigint").alias("joined_rows"),
        F.coalesce(F.sum(F.when(r_rows.isNull(), l_rows)), F.lit(0)).cast("bigint").alias("unmatched_rows"),
        F.count_if(r_rows > 1).cast("bigint").alias("duplicate_right_keys"),
    )
    return report.select(
        F.lit(name).alias("join"),
        "left_rows",
        "joined_rows",
        "unmatched_rows",
        "duplicate_right_keys",
        (F.col("joined_rows") == F.col("left_rows")).alias("row_count_ok"),
        (F.col("unmatched_rows") == 0).alias("all_keys_matched"),
    )


def check_row_count(left: DataFrame, joined: DataFrame, name: str) -> DataFrame:
    """One-row comparison of the row counts of a table and of the table built from it."""
    counts = left.select(F.lit(1).alias("_l"), F.lit(0).alias("_j")).unionByName(
        joined.select(F.lit(0).alias("_l"), F.lit(1).alias("_j"))
    )
    report = counts.agg(
        F.coalesce(F.sum("_l"), F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce(F.sum("_j"), F.lit(0)).cast("bigint").alias("joined_rows"),
    )
    return report.select(
        F.lit(name).alias("join"),
        "left_rows",
        "joined_rows",
        F.lit(None).cast("bigint").alias("unmatched_rows"),
        F.lit(None).cast("bigint").alias("duplicate_right_keys"),
        (F.col("joined_rows") == F.col("left_rows")).alias("row_count_ok"),
        F.lit(None).cast("boolean").alias("all_keys_matched"),
    )


def check_master_joins(
    flights: DataFrame,
    routes: DataFrame,
    airplanes: DataFrame,
    airports: DataFrame,
    master: DataFrame,
) -> DataFrame:
    """Five-row audit: the four master joins and the final row count."""
    parts = [
        check_join(flights, routes, "route_code", "route_code", "flights to routes"),
        check_join(flights, airplanes, "airplane", "aircraft_registration", "flights to airplanes"),
        check_join(routes, airports, "origin", "iata_code", "routes to origin airports"),
        check_join(routes, airports, "destination", "iata_code", "routes to destination airports"),
        check_row_count(flights, master, "final flight dashboard table"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
