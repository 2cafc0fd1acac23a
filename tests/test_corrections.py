import random
from decimal import Decimal

from skyfold.streaming import corrections
from skyfold.streaming.corrections import read_corrected_revenue, start_corrected_revenue

SCHEMA = "ticket_id long, version int, cancelled boolean, departure string, total_amount decimal(12,2)"
# Made-up tickets: corrected, cancelled, corrected before they arrive, repeated, with values in different rows.
ROWS = [
    (1, 1, False, "2024-01-31 10:00:00", Decimal("10.10")), (1, 3, None, " 2024-12-01 00:00:00", Decimal("7.00")), (1, 2, True, None, None),
    (2, 1, False, "2024-01-05 10:00:00", Decimal("5.05")), (2, 1, False, "2024-01-05 10:00:00", Decimal("5.05")),
    (3, 1, False, "2024-01-05 10:00:00", Decimal("9.00")), (3, 2, True, "2024-01-05 10:00:00", Decimal("9.00")),
    (4, 1, False, "TBA", None), (5, 1, False, None, Decimal("2.00")), (5, 1, False, "2024-02-05 10:00:00", None), (5, 1, False, "2024-03-05 10:00:00", Decimal("3.00")),
]
EXPECTED = {(2024, 12): (1, 7.0), (2024, 1): (1, 5.05), (None, None): (1, 0.0), (2024, 2): (1, 2.0)}


def test_totals_whatever_the_order_and_the_stops(spark, tmp_path):
    for seed in range(2):
        rows, root = ROWS * 2, tmp_path / str(seed)
        random.Random(seed).shuffle(rows)
        for part in range(3):
            some = spark.createDataFrame(rows[part::3], SCHEMA)
            some.coalesce(1).write.mode("append").parquet(str(root / "in"))
            start_corrected_revenue(spark, str(root / "in"), some.schema, str(root / "out"), str(root / "progress")).awaitTermination()
        found = read_corrected_revenue(spark, str(root / "out")).collect()
        assert {(r.year, r.month): (r.n_tickets, r.total_revenue) for r in found} == EXPECTED and len(found) == len(EXPECTED)


def test_stored_tickets_are_merged_now_and_then(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corrections, "MERGED_EVERY", 2)
    for part in range(5):
        spark.createDataFrame(ROWS[part::5], SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    schema = spark.createDataFrame([], SCHEMA).schema
    start_corrected_revenue(spark, str(tmp_path / "in"), schema, str(tmp_path / "out"), str(tmp_path / "progress"), 1).awaitTermination()
    found = read_corrected_revenue(spark, str(tmp_path / "out")).collect()
    assert {(r.year, r.month): (r.n_tickets, r.total_revenue) for r in found} == EXPECTED
    # Those that the last batch needs, should it run again.
    assert {path.name for path in (tmp_path / "out" / "_tickets").iterdir()} == {"2", "3", "4"}


def test_many_tickets_take_seconds(spark, tmp_path):
    tickets = spark.range(300_000).selectExpr("id ticket_id", "1 version", "false cancelled", "'2024-01-05 10:00:00' departure", "cast(1 as decimal(12,2)) total_amount")
    tickets.write.parquet(str(tmp_path / "in"))
    query = start_corrected_revenue(spark, str(tmp_path / "in"), tickets.schema, str(tmp_path / "out"), str(tmp_path / "progress"))
    ended = query.awaitTermination(60)
    query.stop()
    assert ended and [tuple(r) for r in read_corrected_revenue(spark, str(tmp_path / "out")).collect()] == [(2024, 1, 300_000, 300_000.0)]
