"""The batch build over small tables: what it writes, and what makes it fail or warn."""
import datetime as dt
import logging
from decimal import Decimal

import pytest

from skyfold.operators.dashboard import top_aircraft
from skyfold.operators.metrics import fleet_usage, monthly_trend
from skyfold.sources import parquet

DAY = dt.datetime(2024, 5, 6, 7, 0)
TABLES = {
    "airports": ("iata_code string, city string, country string, continent string, latitude double, longitude double, airport_tax double",
                 [("OSL", "Oslo ", "Norway", "Europe", 60.2, 11.1, 20.0), ("JFK", "N/A", "USA", "North America", None, None, 50.0)]),
    "airplanes": ("aircraft_registration string, model string, seats_business bigint, seats_premium bigint, seats_economy bigint, crew_members bigint, build_date string, "
                  "maintenance_flight_hours bigint, total_flight_distance bigint", [("LN-1", "Airbus A350", 30, 0, 300, 12, "2019-02-01", 700, 90_000)]),
    "routes": ("route_code string, origin string, destination string, parent_route string, leg_number bigint, distance bigint, flight_minutes bigint",
               [("RT1", "OSL", "JFK", None, 1, 5900, 480)]),
    "flights": ("flight_id string, route_code string, airplane string, departure timestamp_ntz, arrival timestamp_ntz",
                [("F1", "RT1", "LN-1", DAY, DAY + dt.timedelta(hours=8)), ("F2", "RT1", "LN-1", DAY, None), ("F2", "RT1", "LN-1", DAY, None), ("F3", "RT8", None, DAY, None)]),
    "passengers": ("id bigint, birth_date string, vipcard string", [(1, "1990-01-01", None), (1, "1990-01-01", " none ")]),
    "tickets": ("ticket_id bigint, route_code string, departure string, class string, price decimal(10,2), total_amount decimal(12,2)",
                [(1, "RT1", "2024-05-06 07:00:00", " economy", Decimal(100), Decimal(120)), (1, "RT1", "2024-05-06 07:00:00", "economy", Decimal(100), Decimal(120)),
                 (2, "RT8", "TBA", "N/A", Decimal(50), None)]),
}
ROWS = {"airports_clean": 2, "airplanes_clean": 1, "routes_clean": 1, "flights_clean": 3, "passengers_clean": 1, "master": 3, "flights_by_route": 2, "flights_by_continent": 2,
        "fleet_usage": 2, "fleet_maintenance": 2, "revenue_by_route": 2, "revenue_by_month": 2, "revenue_by_class": 2}


@pytest.fixture()
def raw(spark, tmp_path):
    for name, (schema, rows) in TABLES.items():
        parquet.write_table(spark.createDataFrame(rows, schema), str(tmp_path / "raw"), name)
    return tmp_path / "raw"


def test_aircraft_and_months_by_hand(spark):
    rows = [("A", "x", 100, dt.date(2024, 1, 31)), ("A", "x", None, dt.date(2024, 1, 1)), ("B", None, 7, dt.date(2023, 12, 31)), (None, None, 1, None)]
    master = spark.createDataFrame(rows, "airplane string, airplane_model string, route_distance bigint, departure date")
    usage = {(r.airplane, r.airplane_model, r.total_flights, r.total_distance_km) for r in fleet_usage(master).collect()}
    assert usage == {("A", "x", 2, 100), ("B", None, 1, 7), (None, None, 1, 1)}
    assert top_aircraft(master, 1).first().airplane == "A"
    assert [tuple(r)[:2] for r in monthly_trend(master, "departure").where("year is not null").collect()] == [(2023, 12), (2024, 1)]
