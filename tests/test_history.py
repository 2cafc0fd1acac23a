import datetime as dt
import random
import shutil

import pytest

from skyfold.sources.history import add_extract, extract_of, read_history

SCHEMA = "id long, name string, city string"


def day(n):
    return dt.date(2025, 1, n)


def test_every_extract_can_be_restored(spark, tmp_path):
    rng, path = random.Random(2), str(tmp_path)
    extracts = {day(n): [(i, rng.choice(["a", None]), rng.choice(["a", "", None])) for i in range(40) if rng.random() < 0.7] for n in (1, 2, 5, 9)}
    extracts[day(10)] = []
    for date, rows in extracts.items():
        add_extract(spark.createDataFrame(rows, SCHEMA), "id", date, path)
        add_extract(spark.createDataFrame([], SCHEMA), "id", date, path)
    for date, rows in extracts.items():
        assert sorted(map(tuple, extract_of(spark, path, "id", date).collect())) == rows
    # A version is a longest run of extracts that hold the same row.
    dates, expected = list(extracts), []
    for i in range(40):
        before = None
        for n, date in enumerate([*dates, None]):
            row = next((r for r in extracts.get(date, []) if r[0] == i), None)
            if row != before:
                if before:
                    expected[-1] += (date,)
                if row:
                    expected.append((*row, date))
            before = row
    assert sorted(map(tuple, read_history(spark, path, "id").collect()), key=str) == sorted(expected, key=str)


def test_unfinished_and_late_extracts(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_history(spark, path, "id")
    add_extract(spark.createDataFrame([(1, "a", None)], SCHEMA), "id", day(1), path)
    add_extract(spark.createDataFrame([(1, "b", None)], SCHEMA), "id", day(3), path)
    shutil.rmtree(tmp_path / "2025-01-03/state")
    assert [tuple(r) for r in read_history(spark, path, "id").collect()] == [(1, "a", None, day(1), None)]
    add_extract(spark.createDataFrame([(1, "c", None)], SCHEMA), "id", day(3), path)
    assert sorted(map(tuple, read_history(spark, path, "id").collect())) == [(1, "a", None, day(1), day(3)), (1, "c", None, day(3), None)]
    with pytest.raises(ValueError, match="later"):
        add_extract(spark.createDataFrame([], SCHEMA), "id", day(2), path)
