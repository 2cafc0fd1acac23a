"""Reports that join the other tables through tickets, and the check of tickets before that.

All functions take cleaned tables.  Reports reduce tickets to one row per key before
they meet another table, so a key that holds a large share of them costs one row
per task.  Where the other tables repeat a key with differing rows, each column
takes its smallest value that isn't null, so a join never multiplies tickets.
Keys compare exactly.  A ratio is null where its divisor is null or 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.operators.enrich import enrich_airplanes, enrich_passengers
from skyfold.operators.metrics import mean_of, sum0
from skyfold.rules import DEFAULT_RULES, Rules

UPPER_CABINS = ("business", "premium")


def one_per_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """One row for each ``key`` that isn't null, with the smallest value of each column."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.min(c).alias(c) for c in columns])


def known_passengers(passengers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """id, country, age_group and has_vip_card (true if any row of the id has a card)."""
    people = one_per_key(passengers, "id", "country", "birth_date", "vipcard")
    return enrich_passengers(people, rules=rules).select("id", "country", "age_group", "has_vip_card")


def passenger_activity(passengers: DataFrame, tickets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Trips, spending and preferred cabin of every passenger, those without tickets included.

    ``top_class`` is in lower case; of equally frequent classes the first in the
    alphabet counts.  Tickets are first added up by route and by class, so that no
    task has to keep the routes or classes of a passenger.
    """
    sold = tickets.select(F.col("passenger_id").alias("id"), "route_code", F.lower("class").alias("class"), "total_amount", "departure").where("id is not null")
    by_route = sold.groupBy("id", "route_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount"), F.min("departure").alias("first"), F.max("departure").alias("last")
    )
    trips = by_route.groupBy("id").agg(
        F.sum("n").alias("n_tickets"),
        F.count("route_code").alias("n_routes"),
        sum0("amount").cast("double").alias("total_spent"),
        F.min("first").alias("first_departure"),
        F.max("last").alias("last_departure"),
    )
    by_class = sold.where("class is not null").groupBy("id", "class").agg(F.count(F.lit(1)).alias("n"))
    top = by_class.groupBy("id").agg(F.min(F.struct(-F.col("n"), "class"))["class"].alias("top_class"))
    found = known_passengers(passengers, rules).join(trips, "id", "left").join(top, "id", "left")
    return found.fillna(0, ["n_tickets", "n_routes", "total_spent"])


def passenger_segments(passengers: DataFrame, tickets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """What passengers are worth by country, age group and VIP card.

    Tickets of nobody known form the segment with nulls in all three.
    """
    upper = F.lower("class").isin(*UPPER_CABINS)
    buyers = tickets.groupBy(F.col("passenger_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount"), F.count_if(upper).alias("upper")
    )
    revenue = sum0("amount").cast("double")
    return buyers.join(known_passengers(passengers, rules), "id", "left").groupBy("country", "age_group", "has_vip_card").agg(
        F.count("id").alias("n_passengers"),
        F.sum("n").alias("n_tickets"),
        revenue.alias("total_revenue"),
        F.try_divide(revenue, F.count("id")).alias("avg_spend"),
        (F.sum("upper") / F.sum("n")).alias("upper_cabin_share"),
    )


def fleet_capacity(
    airplanes: DataFrame, flights: DataFrame, routes: DataFrame, tickets: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """How full every aircraft flies and what it burns, those without flights included."""
    seats = ("seats_business", "seats_premium", "seats_economy")
    planes = enrich_airplanes(one_per_key(airplanes, "aircraft_registration", "model", "fuel_gallons_hour", *seats), rules)
    sold = tickets.groupBy("flight_id").agg(F.count(F.lit(1)).alias("sold"), F.sum("total_amount").alias("amount"))
    flown = (
        one_per_key(flights, "flight_id", "airplane", "route_code")
        .join(sold, "flight_id", "left")
        .join(one_per_key(routes, "route_code", "flight_minutes"), "route_code", "left")
        .groupBy(F.col("airplane").alias("aircraft_registration"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            sum0("sold").alias("tickets"),
            sum0("flight_minutes").alias("minutes"),
            sum0("amount").cast("double").alias("total_revenue"),
        )
    )
    used = planes.join(flown, "aircraft_registration", "left").fillna(0, ["flights", "tickets", "minutes", "total_revenue"])
    used = used.withColumns({"seats_offered": F.col("flights") * F.col("total_seats"), "flight_hours": F.col("minutes") / 60})
    return used.select(
        "aircraft_registration", "model", "flights", "total_seats", "seats_offered", "tickets",
        F.try_divide("tickets", "seats_offered").alias("load_factor"), "flight_hours",
        (F.col("flight_hours") * F.col("fuel_gallons_hour")).alias("fuel_gallons"), "total_revenue",
    )


def route_efficiency(routes: DataFrame, flights: DataFrame, tickets: DataFrame) -> DataFrame:
    """The commercial yield of every route, those without flights or tickets included."""
    flown = flights.groupBy("route_code").agg(F.count(F.lit(1)).alias("n_flights"))
    sold = tickets.groupBy("route_code").agg(
        F.count(F.lit(1)).alias("n_tickets"),
        sum0("total_amount").cast("double").alias("total_revenue"),
        mean_of("total_amount").alias("fare"),
    )
    known = one_per_key(routes, "route_code", "origin", "destination", "distance", "flight_minutes")
    both = known.join(flown, "route_code", "left").join(sold, "route_code", "left").fillna(0, ["n_flights", "n_tickets", "total_revenue"])
    return both.select(
        *known.columns, "n_flights", "n_tickets", "total_revenue",
        F.try_divide("total_revenue", "distance").alias("revenue_per_km"),
        F.try_divide("fare", "flight_minutes").alias("fare_per_minute"),
        F.try_divide("n_tickets", "n_flights").alias("tickets_per_flight"),
    )


def airport_tax_impact(tickets: DataFrame, routes: DataFrame, airports: DataFrame) -> DataFrame:
    """What taxes weigh at every origin airport, those without tickets included.

    Tickets whose route or origin is unknown are counted in a row without an airport.
    """
    taxes = F.col("airport_tax") + F.col("local_tax")
    taxed_total = F.when(taxes.isNotNull(), F.col("total_amount"))
    per_route = tickets.groupBy("route_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_amount").alias("amount"),
        F.sum(taxes).alias("taxes"),
        F.count(taxes).alias("taxed"),
        F.sum(F.when(F.col("total_amount").isNotNull(), taxes)).alias("share_taxes"),
        F.sum(taxed_total).alias("share_amount"),
    )
    known = one_per_key(airports, "iata_code", "country", "continent", "airport_tax")
    origins = one_per_key(routes, "route_code", "origin").join(known.select("iata_code"), F.col("origin") == F.col("iata_code"))
    per_airport = per_route.join(origins, "route_code", "left").groupBy("iata_code").agg(
        F.sum("n").alias("n_tickets"),
        sum0("amount").cast("double").alias("total_revenue"),
        F.try_divide(F.sum("taxes").cast("double"), F.sum("taxed")).alias("avg_ticket_tax"),
        F.try_divide(F.sum("share_taxes").cast("double"), F.sum("share_amount").cast("double")).alias("tax_share"),
    )
    return known.join(per_airport, "iata_code", "full").fillna(0, ["n_tickets", "total_revenue"])


def ticket_problems(tickets: DataFrame, passengers: DataFrame, flights: DataFrame, routes: DataFrame) -> DataFrame:
    """Every ticket with ``problems``, the names of the checks that it fails; empty for a valid one.

    - ``conflicting_id``: a different ticket has the same id
    - ``unknown_passenger``, ``unknown_flight``, ``unknown_route``: null or not in its table
    - ``route_mismatch``: the flight is known, but not on the ticket's route
    - ``amount_mismatch``: the total isn't the sum of price and taxes
    """
    people = passengers.select(F.col("id").alias("passenger_id"), F.lit(True).alias("_passenger")).distinct()
    flown = flights.groupBy("flight_id").agg(F.collect_set("route_code").alias("_flown"))
    known = routes.select("route_code", F.lit(True).alias("_route")).distinct()
    joined = tickets.withColumn("_same_id", F.count(F.lit(1)).over(Window.partitionBy("ticket_id"))).join(people, "passenger_id", "left")
    joined = joined.join(flown, "flight_id", "left").join(known, "route_code", "left")
    checks = {
        "conflicting_id": F.col("_same_id") > 1,
        "unknown_passenger": F.col("_passenger").isNull(),
        "unknown_flight": F.col("_flown").isNull(),
        "unknown_route": F.col("_route").isNull(),
        "route_mismatch": ~F.array_contains("_flown", F.col("route_code")),
        "amount_mismatch": F.col("total_amount") != F.col("price") + F.col("airport_tax") + F.col("local_tax"),
    }
    problems = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks.items()]))
    return joined.select(*tickets.columns, problems.alias("problems"))
