import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from skyfold import jobs
from skyfold.operators.metrics import (
    fleet_maintenance,
    flights_by_continent,
    numeric_summary_by_category,
    revenue_by_class,
    revenue_by_month,
    revenue_by_route,
    revenue_cube,
    revenue_outputs_from_cube,
    top_categories,
)


def _master(spark):
    return spark.createDataFrame(
        [("Europe", None, "A1", None), ("Europe", None, "A1", None), (None, 100, None, dt.date(2000, 6, 15))],
        "origin_continent string, route_distance bigint, airplane string, airplane_build_date date",
    )


def test_sum_over_nulls_is_zero(spark):
    rows = {r.origin_continent: r for r in flights_by_continent(_master(spark)).collect()}
    assert rows["Europe"].total_flights == 2 and rows["Europe"].total_distance_km == 0
    assert rows[None].total_distance_km == 100


def test_fleet_maintenance_age(spark):
    m = _master(spark).withColumns({
        "airplane_model": F.lit("x"), "airplane_maintenance_flight_hours": F.lit(1), "airplane_total_flight_distance": F.lit(2),
    })
    rows = {r.airplane: r for r in fleet_maintenance(m).collect()}
    assert len(rows) == 2 and rows[None].aircraft_age_years == 26 and rows["A1"].aircraft_age_years is None


def _tickets(spark):
    return spark.createDataFrame(
        [
            ("R1", dt.datetime(2024, 1, 5), "economy", Decimal("100.00"), Decimal("110.00")),
            ("R1", dt.datetime(2024, 1, 5), "economy", Decimal("100.00"), Decimal("110.00")),  # a repeat counts again
            ("R2", dt.datetime(2024, 2, 1), "Business", None, None),
            (None, None, None, Decimal("10.50"), Decimal("12.00")),
        ],
        "route_code string, departure timestamp_ntz, class string, price decimal(10,2), total_amount decimal(12,2)",
    )


def _routes(spark):
    return spark.createDataFrame(
        [("R1", "MAD", "BCN", "short"), ("R1", "MAD", "BCN", "short"), ("R3", "X", "Y", "long")],
        "route_code string, origin string, destination string, distance_band string",
    )


def test_revenue_by_route_labels_and_multiplicity(spark):
    rows = revenue_by_route(_tickets(spark), _routes(spark)).collect()
    r1 = [r for r in rows if r.route_code == "R1"]
    assert len(r1) == 2 and r1[0].n_tickets == 2 and r1[0].total_revenue == 220.0 and r1[0].avg_ticket_price == 100.0
    r2 = [r for r in rows if r.route_code == "R2"][0]
    assert r2.total_revenue == 0.0 and r2.avg_ticket_price is None and r2.route_origin is None
    assert [r for r in rows if r.route_code is None][0].n_tickets == 1


def test_month_and_class_groups(spark):
    months = {(r.year, r.month): r.n_tickets for r in revenue_by_month(_tickets(spark)).collect()}
    assert months == {(2024, 1): 2, (2024, 2): 1, (None, None): 1}
    classes = {r["class"]: r.total_revenue for r in revenue_by_class(_tickets(spark)).collect()}
    assert classes == {"economy": 220.0, "Business": 0.0, None: 12.0}


def test_cube_rollups_equal_direct_outputs(spark):
    tickets, routes = _tickets(spark), _routes(spark)
    rolled = revenue_outputs_from_cube(revenue_cube(tickets), routes)
    assert sorted(rolled["revenue_by_route"].collect(), key=str) == sorted(revenue_by_route(tickets, routes).collect(), key=str)
    assert sorted(rolled["revenue_by_month"].collect(), key=str) == sorted(revenue_by_month(tickets).collect(), key=str)
    assert sorted(rolled["revenue_by_class"].collect(), key=str) == sorted(revenue_by_class(tickets).collect(), key=str)


def test_top_categories_tie_break(spark):
    df = spark.createDataFrame([(c,) for c in ["b", "a", "b", "a", None, None, "c"]], "class string")
    rows = top_categories(df, "class", 2).collect()
    assert [(r["class"], r.n_rows) for r in rows] == [(None, 2), ("a", 2)]


def test_numeric_summary(spark):
    df = spark.createDataFrame(
        [("x", 1.0), ("x", 2.0), ("x", 3.0), ("x", 4.0), ("y", None), (None, 10.0)], "class string, price double"
    )
    rows = numeric_summary_by_category(df, "class", "price", 10).collect()
    assert [r["class"] for r in rows] == ["y", None, "x"]
    x = rows[2]
    assert (x.n_rows, x.avg_price, x.median_price, x.min_price, x.max_price) == (4, 2.5, 2.5, 1.0, 4.0)
    assert rows[0].n_rows == 1 and rows[0].median_price is None


def test_revenue_cube_adds_up_to_the_outputs(spark, sf0001):
    cube = jobs.revenue_cube_job(spark, sf0001)
    by_class = {r["class"]: r for r in jobs.revenue_by_class_job(spark, sf0001).collect()}
    sums = cube.groupBy("class").agg(F.sum("n_tickets").alias("n"), F.sum("total_revenue").alias("r"), F.sum("total_price").alias("p"), F.sum("n_prices").alias("k")).collect()
    assert len(sums) == len(by_class)
    for r in sums:
        out = by_class[r["class"]]
        assert r.n == out.n_tickets and abs(r.r - out.total_revenue) < 0.01 and abs(r.p / r.k - out.avg_ticket_price) < 1e-6
