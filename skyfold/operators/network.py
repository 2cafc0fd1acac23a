"""The flight network: double-booked aircraft, connections and important airports.

Joins by time go through bins: a row is joined only with what lies in the same
bins, so a busy aircraft or hub is spread over as many tasks as it has bins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.session import checkpoint

# Hours in a bin when looking for overlapping flights.
BIN_HOURS = 6
# Hours on the ground between two flights: at least, and less than.
CONNECTION_HOURS = (1, 24)
MAX_FLIGHTS = 3
# Share of an airport's weight that it passes on along its flights.
DAMPING = 0.85


def aircraft_conflicts(flights: DataFrame, bin_hours: int = BIN_HOURS) -> DataFrame:
    """Pairs of flights that need the same aircraft at the same time, each once.

    ``flights`` has one row per flight_id.  The earlier flight of a pair is looked
    up in every bin it reaches into, the later one only where it departs.  Flights
    without an aircraft or an arrival after the departure are left out.
    """
    hour = lambda time: F.floor(F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), time) / bin_hours)
    known = flights.where("airplane is not null and arrival > departure").select("airplane", "flight_id", "departure", "arrival")
    first = known.select("airplane", *(F.col(c).alias(f"first_{c}") for c in known.columns[1:]), F.explode(F.sequence(hour(F.col("departure")), hour(F.col("arrival")))).alias("bin"))
    second = known.select("airplane", *(F.col(c).alias(f"second_{c}") for c in known.columns[1:]), hour(F.col("departure")).alias("bin"))
    later = F.struct("first_departure", "first_flight_id") < F.struct("second_departure", "second_flight_id")
    return first.join(second, ["airplane", "bin"]).where(later & (F.col("second_departure") < F.col("first_arrival"))).select(
        "airplane", "first_flight_id", "second_flight_id", F.col("second_departure").alias("overlap_start"), F.least("first_arrival", "second_arrival").alias("overlap_end")
    )


def airport_flights(master: DataFrame) -> DataFrame:
    """Flights of the master between two known airports: origin, destination, flight_id, departure, arrival."""
    known = master.where("origin_iata_code is not null and destination_iata_code is not null")
    return known.select(F.col("origin_iata_code").alias("origin"), F.col("destination_iata_code").alias("destination"), "flight_id", "departure", "arrival")


def fastest_connections(master: DataFrame, max_flights: int = MAX_FLIGHTS, hours: tuple[int, int] = CONNECTION_HOURS) -> DataFrame:
    """The fastest itinerary between any two airports on each day of departure, with up to ``max_flights`` flights.

    Itineraries grow flight by flight.  Of those from one airport on one day that
    end with the same flight after the same stops, only the one that departs last
    can be part of a fastest one, so all others are dropped before the next
    flight is added.  An itinerary never comes to an airport twice.  Ties go to
    fewer flights, the earlier departure, then the smaller flight ids.
    """
    flights = airport_flights(master).where("origin != destination and arrival > departure").distinct()
    found = longest = flights.select(
        "origin", F.to_date("departure").alias("departure_date"), F.array("origin", "destination").alias("stops"), F.array("flight_id").alias("flight_ids"), "departure", "arrival",
    )
    least, most = (F.make_dt_interval(hours=F.lit(n)) for n in hours)
    following = flights.select(F.col("origin").alias("stop"), F.to_date("departure").alias("day"), "destination", "flight_id", F.col("departure").alias("next_departure"), F.col("arrival").alias("next_arrival"))
    for _ in range(max_flights - 1):
        days = F.sequence(F.to_date(F.col("arrival") + least), F.to_date(F.col("arrival") + most))
        waiting = longest.withColumns({"stop": F.element_at("stops", -1), "day": F.explode(days)})
        in_time = (F.col("next_departure") >= F.col("arrival") + least) & (F.col("next_departure") < F.col("arrival") + most)
        joined = waiting.join(following, ["stop", "day"]).where(in_time & ~F.array_contains("stops", F.col("destination")))
        departs_last = F.struct((F.lit("2000-01-01").cast("timestamp_ntz") - F.col("departure")).alias("late"), F.array_append("flight_ids", F.col("flight_id")).alias("flight_ids"), "departure")
        longest = joined.groupBy("origin", "departure_date", F.array_append("stops", F.col("destination")).alias("stops"), "flight_id", "next_departure", F.col("next_arrival").alias("arrival")).agg(
            F.min(departs_last).alias("best")
        ).select("origin", "departure_date", "stops", "best.flight_ids", "best.departure", "arrival")
        found = found.unionByName(longest)
    fastest = F.struct((F.col("arrival") - F.col("departure")).alias("time"), F.size("flight_ids").alias("n_flights"), "departure", "flight_ids", "arrival")
    best = found.groupBy("origin", F.element_at("stops", -1).alias("destination"), "departure_date").agg(F.min(fastest).alias("best"))
    return best.select("origin", "destination", "departure_date", "best.n_flights", "best.flight_ids", "best.departure", "best.arrival")


def airport_importance(master: DataFrame, airports: DataFrame, accuracy: float = 0.001, damping: float = DAMPING) -> DataFrame:
    """Every airport's departures, arrivals and weight in the network; the weights add up to 1.

    Each airport passes the share ``damping`` of its weight on along its flights
    in equal parts; all the rest is spread evenly over all airports.  The weights
    are worked out in rounds until each is within ``accuracy`` (relative) of the
    solution.  Rounds work on one row for each pair of airports with flights.
    """
    pairs = checkpoint(airport_flights(master).groupBy("origin", "destination").count())
    total = lambda end, name: pairs.groupBy(F.col(end).alias("iata_code")).agg(F.sum("count").alias(name))
    nodes = airports.select("iata_code").join(total("origin", "departures"), "iata_code", "left").join(total("destination", "arrivals"), "iata_code", "left").fillna(0)
    nodes = checkpoint(nodes)
    number = nodes.count()
    nodes = nodes.withColumn("score", F.lit(1.0 / number if number else 0.0))
    idle, off = F.sum(F.when(F.col("departures") == 0, F.col("score"))), float(number)
    # A round brings the weights closer by the factor ``damping`` at least, and none is below the even share of the rest.
    while off * damping / (1 - damping) > accuracy * (1 - damping) / number if number else False:
        spread = ((1 - damping) + damping * (nodes.agg(idle).first()[0] or 0.0)) / number
        sent = nodes.withColumnRenamed("iata_code", "origin").join(pairs, "origin").groupBy(F.col("destination").alias("iata_code")).agg(
            F.sum(F.col("score") * F.col("count") / F.col("departures")).alias("received")
        )
        score = spread + damping * F.coalesce("received", F.lit(0.0))
        moved = checkpoint(nodes.join(sent, "iata_code", "left").select("iata_code", "departures", "arrivals", score.alias("score"), F.abs(score - F.col("score")).alias("change")))
        off, nodes = moved.agg(F.sum("change")).first()[0], moved.drop("change")
    return nodes
