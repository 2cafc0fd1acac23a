"""Which sets of columns identify the rows of a table, and which determine other columns."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.operators.columns import qcol
from skyfold.session import checkpoint


def distinct_counts(df: DataFrame, sets: list[tuple[str, ...]]) -> dict[tuple[str, ...], int]:
    """How many different combinations of values each set of columns has, all counted in one pass.

    Combinations are told apart by 128 bits of hash; nulls equal each other.
    """
    def digest(columns: tuple[str, ...]):
        values = [part for c in columns for part in (qcol(c), qcol(c).isNull())]
        return F.xxhash64(*values).alias("a"), F.xxhash64(F.lit("again"), *values).alias("b")

    if not sets:
        return {}
    found = df.select(F.explode(F.array(*(F.struct(F.lit(i).alias("set"), *digest(columns)) for i, columns in enumerate(sets)))).alias("of")).select("of.*")
    # One row for each set.
    counts = {row.set: row["count"] for row in found.distinct().groupBy("set").count().collect()}
    return {columns: counts.get(i, 0) for i, columns in enumerate(sets)}


def table_keys(df: DataFrame) -> DataFrame:
    """The minimal keys of a table and the minimal sets of columns that determine another: kind, columns, determines.

    A set determines a column outside it when rows alike in the set are alike in
    the column, which is when adding the column makes no more combinations.  Sets
    are searched level by level.  What contains a key, or a column that the rest of
    the set determines, needs no counting.  Repeated rows count once.
    """
    columns = sorted(df.columns)
    rows = checkpoint(df.distinct())
    number = rows.count()
    counts: dict[tuple[str, ...], int] = {(): min(number, 1)}
    keys: list[set[str]] = [] if number > 1 else [set()]
    determined: list[tuple[set[str], str]] = []
    for size in range(1, len(columns) + 1):
        open_sets = [s for s in combinations(columns, size) if not any(key <= set(s) for key in keys)]
        if not open_sets:
            break
        # A column that others in the set determine adds no combinations.
        known = {s: counts[tuple(c for c in s if c != right)] for s in open_sets for left, right in determined if right in s and left <= set(s)}
        counts |= known | distinct_counts(rows, [s for s in open_sets if s not in known])
        for s in open_sets:
            for right in s:
                left = tuple(c for c in s if c != right)
                if counts[left] == counts[s] and not any(r == right and l <= set(left) for l, r in determined):
                    determined.append((set(left), right))
        keys += [set(s) for s in open_sets if counts[s] == number]
    # A key determines every other column, unless a part of it does.
    for key in keys:
        determined += [(key, c) for c in columns if c not in key and not any(r == c and l <= key for l, r in determined)]
    found = [("key", sorted(key), None) for key in keys] + [("dependency", sorted(left), right) for left, right in determined]
    return df.sparkSession.createDataFrame(found, "kind string, columns array<string>, determines string")
