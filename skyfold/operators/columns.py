"""Helpers for referring to columns whatever their names look like."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def qcol(name: str) -> Column:
    """Column by exact name; back-ticks make spaces, dots and case safe."""
    return F.col("`" + name.replace("`", "``") + "`")


def dtype_of(df: DataFrame, name: str) -> T.DataType | None:
    """Type of column ``name`` (exact match), or None when it is absent."""
    for field in df.schema.fields:
        if field.name == name:
            return field.dataType
    return None


def has(df: DataFrame, *names: str) -> bool:
    """True when every name is a column of ``df``."""
    present = set(df.columns)
    return all(n in present for n in names)


def is_timestamp(dtype: T.DataType | None) -> bool:
    return isinstance(dtype, (T.TimestampType, T.TimestampNTZType))


def is_numeric(dtype: T.DataType | None) -> bool:
    """Integer, decimal and floating types; booleans and temporal types are not numeric."""
    return isinstance(dtype, T.NumericType)


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: list[str] | tuple[str, ...],
    how: str = "inner",
    *,
    broadcast_right: bool = False,
) -> DataFrame:
    """Equi-join on ``keys`` in which null keys match each other (a null group is a group).

    The right-hand keys are renamed first, so frames derived from the same source
    join without ambiguity; the result carries the keys once, from the left side
    (or from the right side for right-only rows of an outer join).
    ``broadcast_right`` is for callers that have a proven bound on the right size.
    """
    renamed = right.toDF(*[(f"_rk{keys.index(c)}" if c in keys else c) for c in right.columns])
    cond = None
    for i, k in enumerate(keys):
        c = qcol(k).eqNullSafe(F.col(f"_rk{i}"))
        cond = c if cond is None else cond & c
    if broadcast_right:
        renamed = F.broadcast(renamed)
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    key_cols = [
        (F.coalesce(qcol(k), F.col(f"_rk{i}")) if how in ("right", "full", "full_outer", "outer") else qcol(k)).alias(k)
        for i, k in enumerate(keys)
    ]
    rest = [qcol(c) for c in joined.columns if c not in keys and not c.startswith("_rk")]
    return joined.select(*key_cols, *rest)
