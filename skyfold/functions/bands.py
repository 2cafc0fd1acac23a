"""Banding: map a numeric value onto labelled half-open ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(value: Column, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """``labels[i]`` for the first ``value < bounds[i]``; the last label otherwise.

    A null value matches no bound and so takes the last label, as the business
    rules define it.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("a band needs exactly one more label than bounds")
    expr = None
    for bound, label in zip(bounds, labels):
        cond = value < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1])) if expr is not None else F.lit(labels[-1])
