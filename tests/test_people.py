"""All names here are made up for the test."""
import datetime as dt
import random

from skyfold.operators.people import match_people, near_names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_people_equal_comparing_all_pairs(spark):
    rng, names = random.Random(9), ["Ann", "Bo", "Éva", "Émile", "Lee-Anne", "", "A"]
    rows = []
    for i in range(250):
        first, last = rng.choice(names), rng.choice(["Olsen", "Ó", "de la Cruz", "Li", ""])
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(last) + 1)
            last = last[:at] + rng.choice(["", "x", "É"]) + last[at + rng.randrange(2):]
        rows.append((f"a{i}", rng.choice([first, first.upper()]), last, dt.date(1990, 1, rng.choice([1, 2, 3]))))
    rows += [("n1", None, "Li", rows[0][3]), ("n2", "Bo", None, rows[0][3]), ("n3", "Bo", "Li", None), ("n4", "Bo", "Li", None)]
    person = {r[0]: r[0] for r in rows}
    full = [r for r in rows if None not in r]
    pairs = [(a[0], b[0]) for i, a in enumerate(full) for b in full[:i] if a[3] == b[3] and edits(f"{a[1]} {a[2]}".lower(), f"{b[1]} {b[2]}".lower()) <= 2]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            least = min(person[a], person[b])
            changed |= person[a] != person[b]
            person[a] = person[b] = least
    members = list(person.values())
    found = match_people(spark.createDataFrame(rows, "listing string, firstnme string, lastname string, birth_date date").repartition(4)).collect()
    assert sorted(map(tuple, found)) == sorted((a, p, members.count(p)) for a, p in person.items())
    assert 20 < len(set(members)) < 200


def test_pieces_of_names_are_not_collected_on_the_driver(spark):
    nodes = spark.range(1000).selectExpr("cast(id as string) as node", "date'1990-01-01' as birth_date", "concat('name ', id * 7919) as name")
    assert "Broadcast" not in near_names(nodes)._jdf.queryExecution().executedPlan().toString()
