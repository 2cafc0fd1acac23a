"""Jobs whose result SQL cannot state exactly, checked against brute force,
round trips and their stated laws."""

import bisect

from pyspark.sql import functions as F

from skyfold import jobs


def _rank_ok(values, estimate, tolerance=0.01):
    """The estimate is a value whose rank is within ``tolerance * n`` of the median's rank."""
    v = sorted(values)
    n = len(v)
    if n == 0:
        return estimate is None
    lo, hi = bisect.bisect_left(v, estimate), bisect.bisect_right(v, estimate)
    target = (n - 1) / 2
    return estimate in v and (lo - tolerance * n) <= target <= (hi - 1 + tolerance * n)


def test_approx_category_medians_have_near_ranks(spark, sf001):
    approx = {r["class"]: r for r in jobs.numeric_summary_by_category_approx_job(spark, sf001).collect()}
    exact = {r["class"]: r for r in jobs.numeric_summary_by_category_job(spark, sf001).collect()}
    assert set(approx) == set(exact)
    tickets = jobs.tickets_clean(spark, sf001).select("class", F.col("price").cast("double").alias("p")).where("p IS NOT NULL")
    prices = {}
    for row in tickets.collect():
        prices.setdefault(row["class"], []).append(row.p)
    for cls, r in approx.items():
        e = exact[cls]
        assert (r.n_rows, r.avg_price, r.min_price, r.max_price) == (e.n_rows, e.avg_price, e.min_price, e.max_price)
        assert _rank_ok(prices.get(cls, []), r.median_price), cls


def test_dashboard_view_sections_agree(spark, sf001):
    view = {r.section: r.rows for r in jobs.dashboard_view_job(spark, sf001).collect()}
    assert view["kpis"] == view["top_route"] == view["top_continent"] == 1
    assert view["top_routes_by_flights"] == jobs.top_routes_by_flights_job(spark, sf001).count()
    assert view["detail_revenue_table"] == jobs.detail_revenue_table_job(spark, sf001).count()
    assert view["revenue_trend"] == jobs.revenue_by_month_job(spark, sf001).count()


def test_raw_profile_report_sections(spark, sf0001):
    report = jobs.raw_profile_report_job(spark, sf0001)
    sections = {r.section for r in report.select("section").distinct().collect()}
    assert sections == {"health", "raw_shape", "missing", "summary", "clean_shape"}
    health = {r.table: r.metric for r in report.where("section = 'health'").collect()}
    assert set(health.values()) == {"ok"} and len(health) == 6


def test_preview_rows_are_table_rows(spark, sf001):
    preview = jobs.preview_columns_job(spark, sf001)
    rows = preview.collect()
    assert preview.columns == ["aircraft_registration", "model", "build_date"] and len(rows) == 10
    raw = jobs.raw(spark, sf001, "airplanes").select(*preview.columns)
    assert raw.join(preview, [raw[c].eqNullSafe(preview[c]) for c in preview.columns], "left_semi").count() >= 10
