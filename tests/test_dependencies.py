import random
from itertools import combinations

import pytest

from skyfold.operators.dependencies import table_keys


def plain(columns, rows):
    """Every set of columns tried on all rows."""
    rows = set(rows)
    count = lambda s: len({tuple(row[columns.index(c)] for c in s) for row in rows})
    found, keys, left_of = set(), [], {c: [] for c in columns}
    for size in range(len(columns) + 1):
        for s in combinations(sorted(columns), size):
            if count(s) == len(rows) and not any(set(k) <= set(s) for k in keys):
                keys.append(s)
                found.add(("key", s, None))
            for c in set(columns) - set(s):
                if count((*s, c)) == count(s) and not any(set(l) <= set(s) for l in left_of[c]):
                    left_of[c].append(s)
                    found.add(("dependency", s, c))
    return found


@pytest.mark.parametrize("seed", range(4))
def test_equals_trying_every_set(spark, seed):
    rng, columns = random.Random(seed), ["b", "a", "d", "c", "e e"]
    rows = [(rng.choice([None, 1, 2]), rng.choice([1, 2, 3, 4]), n % 7, rng.choice([0, 1]) if seed else 5, n % 7 // 2) for n in range([6, 14, 30, 60][seed])]
    frame = spark.createDataFrame(rows * 2, "b int, a int, d int, c int, `e e` int")
    assert {(r.kind, tuple(r.columns), r.determines) for r in table_keys(frame).collect()} == plain(columns, rows)


def test_small_tables(spark):
    frame = spark.createDataFrame([(1, None)] * 3, "x int, y int")
    for table in (frame, frame.limit(0)):
        assert sorted(map(str, map(tuple, table_keys(table).collect()))) == ["('dependency', [], 'x')", "('dependency', [], 'y')", "('key', [], None)"]
