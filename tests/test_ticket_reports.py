import datetime as dt
from decimal import Decimal

import pytest

from skyfold import jobs
from skyfold.operators import ticket_reports as reports
from skyfold.rules import Rules

RULES = Rules(reference_date=dt.date(2025, 6, 1))
MARCH, MAY = dt.datetime(2024, 3, 1, 8), dt.datetime(2024, 5, 1, 9)


def _ticket(ticket, passenger, flight, route, departure, cabin, *amounts):
    return (ticket, passenger, flight, route, departure, cabin, *(None if a is None else Decimal(a) for a in amounts))


def _tickets(spark, *more):
    rows = [
        _ticket(1, 1, "F1", "R1", MARCH, "Economy", 80, 10, 10, 100),
        _ticket(1, 1, "F1", "R1", MARCH, "economy", 80, 10, 10, 100),
        _ticket(2, 1, "F1", "R1", MARCH, "BUSINESS", 180, 10, 10, 200),
        _ticket(4, 1, "F2", "R2", MAY, "business", 50, None, 5, 60),
        _ticket(5, 9, "F9", "R9", None, None, 10, 1, 1, 12),
        _ticket(6, None, None, None, None, "premium", 10, 1, 1, 20),
        *more,
    ]
    return spark.createDataFrame(
        rows,
        "ticket_id long, passenger_id long, flight_id string, route_code string, departure timestamp_ntz, class string, "
        "price decimal(10,2), airport_tax decimal(8,2), local_tax decimal(8,2), total_amount decimal(12,2)",
    )


def _passengers(spark):
    rows = [(1, "Chile", dt.date(1990, 1, 1), None), (1, "Brazil", None, "V7"), (2, None, None, None)]
    return spark.createDataFrame(rows, "id long, country string, birth_date date, vipcard string")


def _flights(spark):
    rows = [("F1", "A1", "R1"), ("F1", "A1", "R3"), ("F2", "A1", "R2"), ("F3", None, "R1")]
    return spark.createDataFrame(rows, "flight_id string, airplane string, route_code string")


def _routes(spark):
    rows = [("R1", "X", "Y", 1000, 90), ("R1", "X", "Y", 900, None), ("R2", "Y", None, 0, None), ("R3", "X", "Z", 100, 10)]
    return spark.createDataFrame(rows, "route_code string, origin string, destination string, distance long, flight_minutes long")


def _rows(df):
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def test_passenger_activity(spark):
    assert _rows(reports.passenger_activity(_passengers(spark), _tickets(spark), RULES)) == {
        1: ("Brazil", "35-54", True, 4, 2, 460.0, MARCH, MAY, "business"),
        2: (None, None, False, 0, 0, 0.0, None, None, None),
    }


def test_passengers_with_many_classes_and_routes(spark, capsys):
    """Equally frequent classes go by the alphabet, nulls don't count, and no task keeps the classes of a passenger."""
    sold = [_ticket(i, 2, "F1", route, MARCH, cabin, 1, 1, 1, 3) for i, (route, cabin) in enumerate([(None, None), (None, None), (None, None), ("R1", "b"), ("R2", "A"), ("R2", "a"), ("R3", "B"), ("R4", "c")])]
    activity = reports.passenger_activity(_passengers(spark), _tickets(spark, *sold), RULES)
    assert _rows(activity)[2] == (None, None, False, 8, 4, 24.0, MARCH, MARCH, "a")
    activity.explain()
    assert "ObjectHashAggregate" not in capsys.readouterr().out


def test_passenger_segments(spark):
    assert _rows(reports.passenger_segments(_passengers(spark), _tickets(spark), RULES)) == {
        "Brazil": ("35-54", True, 1, 4, 460.0, 460.0, 0.5),
        None: (None, None, 1, 2, 32.0, 32.0, 0.5),
    }


def test_fleet_capacity(spark):
    planes = spark.createDataFrame(
        [("A1", "m", 1, None, 3, 100), ("A2", None, None, None, None, None)],
        "aircraft_registration string, model string, seats_business long, seats_premium long, seats_economy long, fuel_gallons_hour long",
    )
    assert _rows(reports.fleet_capacity(planes, _flights(spark), _routes(spark), _tickets(spark))) == {
        "A1": ("m", 2, 4, 8, 4, 0.5, 1.5, 150.0, 460.0),
        "A2": (None, 0, 0, 0, 0, None, 0.0, None, 0.0),
    }


def test_route_efficiency(spark):
    found = _rows(reports.route_efficiency(_routes(spark), _flights(spark), _tickets(spark)))
    assert found == {
        "R1": ("X", "Y", 900, 90, 2, 3, 400.0, pytest.approx(400 / 900), pytest.approx(400 / 3 / 90), 1.5),
        "R2": ("Y", None, 0, None, 1, 1, 60.0, None, None, 1.0),
        "R3": ("X", "Z", 100, 10, 1, 0, 0.0, 0.0, None, 0.0),
    }


def test_airport_tax_impact(spark):
    airports = spark.createDataFrame([("X", "c", "k", 20.0), ("W", None, None, None)], "iata_code string, country string, continent string, airport_tax double")
    assert _rows(reports.airport_tax_impact(_tickets(spark), _routes(spark), airports)) == {
        "X": ("c", "k", 20.0, 3, 400.0, 20.0, 0.15),
        "W": (None, None, None, 0, 0.0, None, None),
        None: (None, None, None, 3, 92.0, 2.0, 0.125),
    }


def test_ticket_problems(spark):
    tickets = _tickets(spark, _ticket(7, 2, "F2", "R1", None, None, 1, 1, 1, 3))
    found = reports.ticket_problems(tickets, _passengers(spark), _flights(spark), _routes(spark))
    assert found.columns == [*tickets.columns, "problems"]
    unknown = ["unknown_passenger", "unknown_flight", "unknown_route"]
    assert sorted((row.ticket_id, row.problems) for row in found.collect()) == [
        (1, ["conflicting_id"]), (1, ["conflicting_id"]), (2, []), (4, []), (5, unknown), (6, [*unknown, "amount_mismatch"]), (7, ["route_mismatch"]),
    ]


def test_tickets_are_shuffled_by_id_once(spark):
    tickets = _tickets(spark).repartition("ticket_id").dropDuplicates()
    plan = reports.ticket_problems(tickets, _passengers(spark), _flights(spark), _routes(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(ticket_id") == 1


def test_every_ticket_counts_once(spark, data_root):
    odd = f"{data_root}/odd"
    total = jobs.raw(spark, odd, "tickets").count()
    for job in (jobs.passenger_segments_job, jobs.airport_tax_impact_job):
        assert job(spark, odd).agg({"n_tickets": "sum"}).first()[0] == total


def test_valid_and_quarantined_tickets_are_all_tickets(spark, sf0001, monkeypatch):
    written, publish = {}, jobs.published
    monkeypatch.setattr(jobs, "published", lambda df, name: written.setdefault(name, publish(df, name)))
    quarantined = jobs.reconcile_tickets_job(spark, sf0001)
    tickets = jobs.cleaned(spark, sf0001, "tickets")
    both = written["tickets_valid"].unionByName(quarantined.drop("problems"))
    assert quarantined.count() and both.count() == tickets.count()
    assert both.exceptAll(tickets.select(both.columns)).isEmpty()
