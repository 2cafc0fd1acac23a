import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from skyfold import jobs
from skyfold.operators.network import aircraft_conflicts, airport_importance, fastest_connections

DAY = dt.datetime(2024, 2, 28)


def at(hours):
    return DAY + dt.timedelta(hours=hours)


def test_conflicts_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    flights = [(f"F{i:03}", rng.choice(["A", "B", None]), at(start), at(start + rng.choice([-3, 0, 1, 4, 6, 12, 30, 200]))) for i in range(150) for start in [rng.randrange(300)]]
    flights += [("G1", "A", at(5), None), ("G2", "C", at(0), at(6)), ("G3", "C", at(6), at(12)), ("G4", "C", at(-3000), at(3000))]
    rows = aircraft_conflicts(spark.createDataFrame(flights, "flight_id string, airplane string, departure timestamp_ntz, arrival timestamp_ntz")).collect()
    known = [f for f in flights if f[1] and f[3] and f[3] > f[2]]
    expected = [
        (a[1], a[0], b[0], b[2], min(a[3], b[3])) for a in known for b in known
        if a[1] == b[1] and (a[2], a[0]) < (b[2], b[0]) and b[2] < a[3]
    ]
    assert sorted(map(tuple, rows)) == sorted(expected) and len(expected) > 100


def itineraries(flights, most):
    """All itineraries, one flight after the other."""
    found = [[f] for f in flights if f[0] != f[1] and f[4] > f[3]]
    for i in found:
        yield i
        if len(i) < most:
            seen = {i[0][0], *(f[1] for f in i)}
            found += [[*i, f] for f in flights if f[0] == i[-1][1] and f[1] not in seen and f[4] > f[3] and dt.timedelta(hours=1) <= f[3] - i[-1][4] < dt.timedelta(hours=24)]


def test_connections_equal_listing_every_itinerary(spark):
    rng = random.Random(8)
    flights = [(rng.choice("ABCDEF"), rng.choice("ABCDEF"), f"F{i % 60:03}", at(start), at(start + rng.choice([-1, 1, 2, 5, 23]))) for i in range(90) for start in [rng.randrange(96)]]
    best = {}
    for legs in itineraries(sorted(set(flights)), 4):
        key = (legs[0][0], legs[-1][1], legs[0][3].date())
        this = (legs[-1][4] - legs[0][3], len(legs), legs[0][3], [f[2] for f in legs], legs[-1][4])
        best[key] = min(best.get(key, this), this)
    master = spark.createDataFrame(flights * 2 + [(None, "A", "N", at(0), at(1))], "origin_iata_code string, destination_iata_code string, flight_id string, departure timestamp_ntz, arrival timestamp_ntz")
    rows = fastest_connections(master, max_flights=4).collect()
    assert {tuple(r)[:3]: (r.arrival - r.departure, *tuple(r)[3:4], r.departure, r.flight_ids, r.arrival) for r in rows} == best
    assert len(rows) == len(best) and {r.n_flights for r in rows} == {1, 2, 3, 4}


def dense(codes, flights):
    """The weights from the linear equations."""
    counts = np.zeros((len(codes), len(codes)))
    for a, b in flights:
        counts[codes.index(b), codes.index(a)] += 1
    sent = counts.sum(axis=0)
    passed = np.where(sent > 0, counts / np.maximum(sent, 1), 1 / len(codes))
    return np.linalg.solve(np.eye(len(codes)) - 0.85 * passed, np.full(len(codes), 0.15 / len(codes)))


def test_importance_equals_the_linear_equations(spark, sf0001):
    codes = list("ABCDEFGH")
    flights = [tuple(p) for p in "AB AB AB BC CA CD DE EE EF GA".split()]
    airports = spark.createDataFrame([(c,) for c in codes], "iata_code string")
    master = spark.createDataFrame([(*f, "F", DAY, DAY) for f in flights], "origin_iata_code string, destination_iata_code string, flight_id string, departure timestamp_ntz, arrival timestamp_ntz")
    rows = {r.iata_code: r for r in airport_importance(master, airports).collect()}
    assert np.allclose([rows[c].score for c in codes], dense(codes, flights), rtol=1e-3)
    assert (rows["A"].departures, rows["A"].arrivals, rows["H"].departures, rows["H"].arrivals) == (3, 2, 0, 0)
    assert airport_importance(master, airports.limit(0)).collect() == []
    alone = airport_importance(master.limit(0), airports).collect()
    assert all(abs(r.score - 1 / 8) < 1e-12 for r in alone)

    rows = jobs.airport_importance_job(spark, sf0001).collect()
    codes = [r.iata_code for r in rows]
    flown = jobs.master(spark, sf0001).where(F.col("origin_iata_code").isNotNull() & F.col("destination_iata_code").isNotNull()).select("origin_iata_code", "destination_iata_code").collect()
    assert np.allclose([r.score for r in rows], dense(codes, [tuple(f) for f in flown]), rtol=1e-3)
    assert abs(sum(r.score for r in rows) - 1) < 1e-9
