import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from skyfold.operators import quantiles
from skyfold.operators.quantiles import column_percentiles, exact_percentiles, percentile_summary


def brute(values, p):
    v = sorted(x for x in values if x is not None)
    if not v:
        return None
    return float(np.percentile(np.array(v, dtype=float), p * 100, method="linear"))


def test_median_even_count_interpolates(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4]], "v double")
    assert percentile_summary(df, [], "v", {"m": 0.5}).first().m == 2.5


def test_grouped_with_ties_nulls_and_hot_group(spark):
    rows = [("hot", float(i % 7)) for i in range(3000)] + [("a", 1.0), ("a", None), (None, 5.0), (None, 9.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    # Tiny sketches and brackets force the refine and widen rounds.
    out = exact_percentiles(df, ["g"], "v", [0.25, 0.5, 0.75], k=8, max_bracket=5)
    got = {(r.g, r._p): r._q for r in out.collect()}
    for g in ("hot", "a", None):
        vals = [v for k, v in rows if k == g]
        for i, p in enumerate([0.25, 0.5, 0.75]):
            assert got[(g, i)] == pytest.approx(brute(vals, p))
    assert not any(k[0] == "b" for k in got)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=200), st.sampled_from([0.0, 0.1, 0.5, 0.9, 1.0]))
def test_matches_brute_force(spark, values, p):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    # The smallest sketch and bracket limit exercise every round of the search.
    got = exact_percentiles(df, [], "v", [p], k=8, max_bracket=2).first()._q
    assert got == pytest.approx(brute(values, p))


def test_approximate_option(spark):
    df = spark.createDataFrame([(float(x),) for x in range(1001)], "v double")
    est = percentile_summary(df, [], "v", {"m": 0.5}, exact=False).first().m
    assert abs(est - 500) <= 10


def test_extra_aggregates_and_empty_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None)], "g string, v double")
    rows = {r.g: r for r in percentile_summary(df, ["g"], "v", {"med": 0.5}, extra={"rows": F.count(F.lit(1))}).collect()}
    assert (rows["a"].rows, rows["a"].med) == (2, 2.0)
    assert (rows["b"].rows, rows["b"].med) == (1, None)


def test_repeats_of_one_value_never_widen_other_brackets(spark, monkeypatch):
    """A constant column is finished at once; a column of unique values beside it is narrowed, not ranked whole."""
    ranked = []
    counted = quantiles._counted

    def recorded(data, state, keys):
        out = counted(data, state, keys)
        ranked.append({r["c"]: r["n"] for r in out.where("_s = 0").groupBy("c").agg(F.count("*").alias("n")).collect()})
        return out

    monkeypatch.setattr(quantiles, "_counted", recorded)
    rows = spark.range(60_000).select(F.explode(F.array(
        F.struct(F.lit("same").alias("c"), F.lit(7.0).alias("v")), F.struct(F.lit("unique").alias("c"), F.col("id").cast("double").alias("v"))
    )).alias("x")).select("x.*")
    found = quantiles.percentile_summary(rows, ["c"], "v", {"q": 0.5}, k=200, max_bracket=500)
    assert {r.c: r.q for r in found.collect()} == {"same": 7.0, "unique": 29_999.5}
    assert all(counts["same"] == 1 and counts["unique"] <= 1000 for counts in ranked)


def test_nan_ranks_above_every_number(spark):
    nan, inf = float("nan"), float("inf")
    rows = [("a", v) for v in (1.0, 2.0, 3.0, nan, nan)] + [("b", v) for v in (1.0, nan, nan)] + [("c", v) for v in (inf, -inf, 0.5)] + [("d", None), ("e", nan)]
    found = quantiles.percentile_summary(spark.createDataFrame(rows, "c string, v double"), ["c"], "v", {"q": 0.5})
    got = {r.c: r.q for r in found.collect()}
    assert (got["a"], got["c"], got["d"]) == (3.0, 0.5, None) and got["b"] != got["b"] and got["e"] != got["e"]


def test_percentiles_of_columns_equal_brute_force(spark):
    nan = float("nan")
    rows = [(i * 7919 % 3001, 5.0 if i % 3 else i / 8, nan if i % 2 else float(i), None) for i in range(3001)]
    tables = {"a": spark.createDataFrame(rows, "`x.y` long, most double, odd double, none double").repartition(4), "b": spark.range(4)}
    probs = {"low": 0.0, "q": 0.3, "mid": 0.5, "high": 1.0}
    # Tiny sketches and brackets force the rounds that narrow and widen.
    found = column_percentiles(tables, probs, extra={"n": F.count}, k=8, salts=2, max_bracket=20).collect()
    values = {("a", c): [r[i] for r in rows if r[i] is not None] for i, c in enumerate(("x.y", "most", "odd", "none"))} | {("b", "id"): range(4)}
    assert {(r.table, r.column): r.n for r in found} == {key: len(v) for key, v in values.items()}
    for r in found:
        v = sorted(values[r.table, r.column], key=lambda x: (x != x, x))
        for name, p in probs.items():
            h = (len(v) - 1) * p
            expected = (v[int(h)] + (h % 1 * (v[int(h) + 1] - v[int(h)]) if h % 1 else 0)) if v else None
            assert r[name] == pytest.approx(expected, nan_ok=True)
