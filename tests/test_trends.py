import datetime as dt
import math
import random
from decimal import Decimal
from itertools import combinations

from skyfold.operators.trends import best_cuts, revenue_breaks


def tried_out(values):
    """The best of all ways to cut a series."""
    n = len(values)
    price = 3 * math.log(n) * sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2 if n > 1 else 0
    options = []
    for size in range(n):
        for cuts in combinations(range(1, n), size):
            parts = [values[a:b] for a, b in zip([0, *cuts], [*cuts, n])]
            cost = price * size + sum((v - sum(p) / len(p)) ** 2 for p in parts for v in p)
            options.append((round(cost, 6), size, list(cuts)))
    return min(options)[2]


def test_cuts_equal_exhaustive_search():
    rng = random.Random(3)
    series = [[5.0], [1.0, 1.0], [2.0] * 9, [0.0, 0.0, 0.0, 9.0, 9.0, 9.0], [1.0, 2.0, 1.0, 2.0, 1.0]]
    series += [[rng.choice([0, 0, 50]) + rng.randrange(4) + level for level in [0, 100, 300][:rng.randrange(1, 4)] for _ in range(rng.randrange(1, 5))] for _ in range(150)]
    assert [best_cuts(s) for s in series] == [tried_out(s) for s in series]
    assert any(best_cuts(s) for s in series)
    assert best_cuts([1000 * v for v in series[3]]) == best_cuts(series[3]) == [3]


def test_segments_cover_the_months(spark):
    months = [dt.datetime(2024, m, 3, 4) for m in (1, 2, 3, 5, 6, 7)]
    rows = [("R", at, Decimal(value)) for at, value in zip(months, [10, 10, 10, 90, 90, 45])] + [("R", months[5], Decimal(45)), ("S", months[0], None), (None, months[0], None), ("S", None, None)]
    found = revenue_breaks(spark.createDataFrame(rows, "route_code string, departure timestamp_ntz, total_amount decimal(12,2)")).collect()
    day = lambda m: dt.date(2024, m, 1)
    assert sorted(map(tuple, found)) == [("R", 1, day(1), day(3), 3, 10.0), ("R", 2, day(5), day(7), 3, 90.0), ("S", 1, day(1), day(1), 1, 0.0)]
