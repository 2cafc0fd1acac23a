"""Plan shape: column pruning at the scan, no Python in the plan, broadcast
dimension lookups, and results independent of the partition count."""

from pyspark.sql import functions as F

from skyfold import jobs
from skyfold.operators.dashboard import filter_selection
from skyfold.sources import parquet


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_revenue_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(jobs.revenue_by_class_job(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "tickets" in line][0]
    schema = scan[scan.index("ReadSchema: ") :]
    assert "class" in schema and "price" in schema and "total_amount" in schema
    for unused in ("seat", "passenger_id", "flight_id", "local_tax"):
        assert unused not in schema


def test_no_python_evaluation_in_any_job(spark, sf0001):
    for name in ("flight_master", "revenue_by_route", "summary_statistics", "overview_kpis", "display_labels", "profile_columns"):
        plan = plan_text(getattr(jobs, f"{name}_job")(spark, sf0001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_master_lookups_are_broadcast(spark, sf001):
    plan = plan_text(jobs.flight_master_job(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 4 and "SortMergeJoin" not in plan


def test_filters_reach_the_scan_of_a_stored_master(spark, sf0001, tmp_path):
    parquet.write_table(jobs.master(spark, sf0001), str(tmp_path), "master")
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    try:
        plan = plan_text(filter_selection(parquet.read_table(spark, str(tmp_path), "master"), jobs.SELECTION))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(origin_continent,Europe)" in plan and "EqualTo(airplane_model_family,Airbus)" in plan


def test_filter_lists_read_the_flights_once(spark, sf0001):
    df = jobs.filter_options_job(spark, sf0001)
    df.collect()
    final = plan_text(df).split("== Initial Plan ==")[0]
    assert len([line for line in final.splitlines() if "FileScan parquet" in line and "flights.parquet" in line]) == 1


def test_result_independent_of_partitions(spark, sf001):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(jobs.revenue_by_route_job(spark, sf001).collect(), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(jobs.revenue_by_route_job(spark, sf001).collect(), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def test_revenue_totals_reconcile(spark, sf001):
    sums = (F.sum("n_tickets"), F.sum("total_revenue"))
    month = jobs.revenue_by_month_job(spark, sf001).agg(*sums).first()
    klass = jobs.revenue_by_class_job(spark, sf001).agg(*sums).first()
    raw = jobs.raw(spark, sf001, "tickets").count()
    assert month[0] == klass[0] == raw
    assert abs(month[1] - klass[1]) < 1e-6 * abs(month[1])


def test_revenue_aggregates_before_joining_routes(spark, sf001):
    plan = plan_text(jobs.revenue_by_route_job(spark, sf001))
    join = plan.index("BroadcastHashJoin")
    # The fact side reaches the join only after its final aggregation.
    assert "HashAggregate(keys=[route_code" in plan[join:]
    assert "SortMergeJoin" not in plan


def test_selection_is_reduced_to_routes_before_the_semi_join(spark, sf001):
    plan = plan_text(jobs.visible_route_revenue_job(spark, sf001))
    semi = [i for i, line in enumerate(plan.splitlines()) if "LeftSemi" in line]
    assert semi
    below = "\n".join(plan.splitlines()[semi[0]:])
    assert "HashAggregate(keys=[route_code" in below


def test_percentile_state_is_broadcast(spark):
    from pyspark.sql import functions as F

    from skyfold.operators.quantiles import _counted, _with_state

    data = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").cast("double").alias("_v"))
    state = spark.createDataFrame([(0, 0, 1, 1, 0.0, 0.0, 10.0)], "g long, _p int, _r1 long, _r2 long, _frac double, _lo double, _hi double")
    assert "BroadcastHashJoin" in plan_text(_with_state(data, state, ["g"]))
    assert "BroadcastHashJoin" in plan_text(_counted(data, state, ["g"]))


def test_kpis_read_the_flights_once(spark, sf001):
    df = jobs.overview_kpis_job(spark, sf001)
    df.collect()
    final = plan_text(df).split("== Initial Plan ==")[0]
    scans = [line for line in final.splitlines() if "FileScan parquet [flight_id" in line]
    assert len(scans) == 1
