"""When a series moves to a new level."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Costs that differ by less than this share of the series' squares are equal.
TOLERANCE = 1e-12


def best_cuts(values: Sequence[float]) -> list[int]:
    """Where a series is cut into segments of one level each, at the least cost.

    The cost is the squared deviation of all values from their segment's mean,
    plus for each cut 3 ln(n) times half the mean squared difference of
    neighbours.  Ties go to fewer, then to earlier cuts.
    """
    n = len(values)
    steps = [(b - a) ** 2 for a, b in zip(values, values[1:])]
    price = 3 * math.log(n) * sum(steps) / len(steps) / 2 if steps else 0.0
    # Around the mean, so that sums of squares lose no digits.
    middle = math.fsum(values) / n
    sums, squares = [0.0], [0.0]
    for value in values:
        sums.append(sums[-1] + value - middle)
        squares.append(squares[-1] + (value - middle) ** 2)
    close = TOLERANCE * squares[-1]
    best: list[tuple[float, list[int]]] = [(-price, [])]
    for end in range(1, n + 1):
        found = None
        for start in range(end):
            deviation = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            cost, cuts = best[start][0] + price + max(deviation, 0.0), best[start][1] + [start] * (start > 0)
            if found is None or cost < found[0] - close or cost <= found[0] + close and (len(cuts), cuts) < (len(found[1]), found[1]):
                found = cost, cuts
        best.append(found)
    return best[n][1]


def revenue_breaks(tickets: DataFrame) -> DataFrame:
    """The levels of every route's monthly revenue: route_code, segment, first_month, last_month, n_months, mean_revenue.

    Tickets are added up by month first, so a route's series has one row for each
    month with tickets, however many those are.  Tickets without a route or a
    departure are left out.
    """
    month = F.trunc(F.to_date("departure"), "month").alias("month")
    series = tickets.where("route_code is not null and departure is not null").groupBy("route_code", month).agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("revenue")
    )

    def levels(route: pd.DataFrame) -> pd.DataFrame:
        route = route.sort_values("month", ignore_index=True)
        cuts = best_cuts(route["revenue"].tolist())
        parts = [route.iloc[a:b] for a, b in zip([0, *cuts], [*cuts, len(route)])]
        return pd.DataFrame({
            "route_code": route["route_code"][0], "segment": range(1, len(parts) + 1), "first_month": [p["month"].iloc[0] for p in parts],
            "last_month": [p["month"].iloc[-1] for p in parts], "n_months": [len(p) for p in parts], "mean_revenue": [math.fsum(p["revenue"]) / len(p) for p in parts],
        })

    return series.groupBy("route_code").applyInPandas(levels, "route_code string, segment int, first_month date, last_month date, n_months long, mean_revenue double")
