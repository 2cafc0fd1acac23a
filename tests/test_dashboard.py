from pyspark.sql import functions as F

from skyfold.functions.text import compact_number
from skyfold.operators.dashboard import (
    dashboard_view,
    filter_options,
    filter_selection,
    overview_kpis,
    top_continent,
    top_route,
    top_routes_by_flights,
    visible_route_revenue,
)


def _master(spark):
    return spark.createDataFrame(
        [
            ("R1", "MAD", "BCN", "Europe", "short", "Airbus", "A1", 500),
            ("R1", "MAD", "BCN", "Europe", "short", "Boeing", "B1", 500),
            ("R2", "MAD", None, "Europe", "long", "Airbus", None, 6000),
            (None, None, None, None, None, "Other", "A1", None),
        ],
        "route_code string, route_origin string, route_destination string, origin_continent string, "
        "route_distance_band string, airplane_model_family string, airplane string, route_distance bigint",
    ).withColumns({
        "route_flight_minutes": F.lit(60),
        "airplane_model": F.lit("A320"),
        "airplane_build_date": F.lit(None).cast("date"),
        "airplane_maintenance_flight_hours": F.lit(10),
        "airplane_total_flight_distance": F.lit(1000),
    })


def _revenue(spark):
    return spark.createDataFrame(
        [("R1", "MAD", "BCN", "short", 10, 1000.0, 100.0), ("R2", "MAD", None, "long", 5, 200.0, 40.0),
         ("R3", "X", "Y", "long", 7, 70.0, 10.0)],
        "route_code string, route_origin string, route_destination string, distance_band string, "
        "n_tickets bigint, total_revenue double, avg_ticket_price double",
    )


def test_noop_filters(spark):
    m = _master(spark)
    assert filter_selection(m, {"origin_continent": "All", "route_distance_band": "", "x": "y", "airplane": None}).count() == 4


def test_filter_options(spark):
    rows = filter_options(_master(spark), ["route_distance_band", "no_such"]).collect()
    assert [(r.column, r.value) for r in rows] == [("route_distance_band", "long"), ("route_distance_band", "short")]


def test_route_brings_all_its_revenue(spark):
    m = filter_selection(_master(spark), {"airplane_model_family": "Airbus"})
    rows = visible_route_revenue(_revenue(spark), m).collect()
    assert sorted(r.route_code for r in rows) == ["R1", "R2"]
    assert [r.total_revenue for r in rows if r.route_code == "R1"] == [1000.0]


def test_kpis_and_top_route(spark):
    m = filter_selection(_master(spark), {"origin_continent": "Europe"})
    k = overview_kpis(m, _revenue(spark)).first()
    assert (k.flights, k.total_revenue, k.tickets, k.aircraft_in_view, k.top_route) == (3, 1200.0, 15, 3, "MAD -> BCN")
    t = top_route(m).first()
    assert (t.route_code, t.n, t.route_detail) == ("R1", 2, "R1 (MAD -> BCN)")


def test_empty_selection(spark):
    m = filter_selection(_master(spark), {"origin_continent": "Mars"})
    k = overview_kpis(m, _revenue(spark)).first()
    assert (k.flights, k.total_revenue, k.tickets, k.aircraft_in_view, k.top_route) == (0, 0.0, 0, 0, "-")
    t = top_route(m).collect()
    assert len(t) == 1 and (t[0].route, t[0].route_detail, t[0].n) == ("-", "-", None)
    c = top_continent(m).collect()
    assert [(r.origin_continent, r.total_flights) for r in c] == [("-", 0)]


def test_route_labels(spark):
    rows = top_routes_by_flights(_master(spark), 10).collect()
    labels = {r.route_code: r.route for r in rows}
    assert labels["R1"] == "MAD -> BCN" and labels["R2"] is None
    t = top_route(filter_selection(_master(spark), {"route_code": "R2"})).first()
    assert t.route == "MAD -> None" and t.route_detail == "R2 (MAD -> None)"


def test_compact_labels(spark):
    df = spark.createDataFrame([(v,) for v in [1758638.0, 999999.0, 999.6, 2345678.0, 1.125e9, -1500.0, 12.0]], "v double")
    labels = [r[0] for r in df.select(compact_number(df.v, "$")).collect()]
    assert labels == ["$1.76M", "$1000.0K", "$1,000", "$2.35M", "$1.12B", "$-1.5K", "$12"]


def test_dashboard_view_sections(spark):
    m, rev = _master(spark), _revenue(spark)
    view = dashboard_view(m, rev, spark.createDataFrame([(2024, 1, 3, 9.0)], "year int, month int, n_tickets bigint, total_revenue double"),
                          rev.select("n_tickets"), {"airplane_model_family": "Airbus"})
    assert not view.no_flights() and not view.no_revenue()
    assert view.kpis.first().flights == 2
    assert view.revenue_trend.first().period.isoformat() == "2024-01-01"


def test_checkpointed_selection_gives_same_sections(spark):
    m, rev = _master(spark), _revenue(spark)
    month = spark.createDataFrame([(2024, 1, 3, 9.0)], "year int, month int, n_tickets bigint, total_revenue double")
    args = (m, rev, month, rev.select("n_tickets"), {"airplane_model_family": "Airbus"})
    plain = dashboard_view(*args).sections()
    stored = dashboard_view(*args, checkpoint_selection=True).sections()
    for name in plain:
        assert sorted(plain[name].collect(), key=str) == sorted(stored[name].collect(), key=str), name
