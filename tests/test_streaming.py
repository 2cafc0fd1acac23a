from decimal import Decimal

from skyfold.operators.metrics import revenue_by_class, revenue_by_month
from skyfold.operators.clean import clean_table
from skyfold.sources import fs
from skyfold.streaming.revenue import read_result, start_revenue_stream

SCHEMA = "ticket_id bigint, route_code string, departure string, class string, price decimal(10,2), total_amount decimal(12,2)"

# Made-up ticket files for the test; the second file holds a late row departing before rows already seen.
FILES = [
    [(1, "R1", "2024-03-01 08:00:00", "economy", Decimal("10.00"), Decimal("11.00")),
     (2, "R1", " 2024-03-02 09:00:00\t", " Premium ", Decimal("20.00"), Decimal("22.00"))],
    [(3, "R2", "2024-01-15 07:00:00", "economy", None, Decimal("5.00")),
     (3, "R2", "2024-01-15 07:00:00", "economy", None, Decimal("5.00"))],
    [(4, None, "TBA", "N/A", Decimal("1.00"), None)],
]


def _run(spark, kind, tmp_path):
    work = str(tmp_path)
    incoming, out, ckpt = fs.join(work, "in"), fs.join(work, "out"), fs.join(work, "ckpt")
    schema = spark.createDataFrame([], SCHEMA).schema
    for i, rows in enumerate(FILES):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(fs.join(work, f"stage{i}"))
    def feed(i):
        stage = fs.join(work, f"stage{i}")
        name = [n for n in fs.list_names(spark, stage) if n.endswith(".parquet")][0]
        fs.copy_file(spark, fs.join(stage, name), fs.join(incoming, f"part{i}.parquet"))
    fs.write_bytes(spark, fs.join(incoming, ".keep"), b"")
    q = start_revenue_stream(spark, kind, incoming, schema, out, ckpt)
    feed(0); q.processAllAvailable()
    early = read_result(spark, out)
    feed(1); q.processAllAvailable(); q.stop()
    assert early.count() > 0  # a result stays readable while the stream goes on
    # Restart from the checkpoint: nothing is read twice, the new file is added.
    q = start_revenue_stream(spark, kind, incoming, schema, out, ckpt)
    q.processAllAvailable(); feed(2); q.processAllAvailable(); q.stop()
    batch = clean_table(spark.createDataFrame([r for f in FILES for r in f], SCHEMA), datetime_columns=["departure"], drop_duplicates=False)
    return read_result(spark, out), batch


def test_monthly_stream_equals_batch(spark, tmp_path):
    streamed, batch = _run(spark, "revenue_by_month", tmp_path)
    assert sorted(streamed.collect(), key=str) == sorted(revenue_by_month(batch).collect(), key=str)


def test_class_stream_equals_batch(spark, tmp_path):
    streamed, batch = _run(spark, "revenue_by_class", tmp_path)
    rows = sorted(streamed.collect(), key=str)
    assert rows == sorted(revenue_by_class(batch).collect(), key=str)
    assert {r["class"]: r.n_tickets for r in rows}["economy"] == 3


def test_catch_up_run_then_resume(spark, tmp_path):
    work = str(tmp_path)
    incoming, out, ckpt = fs.join(work, "in"), fs.join(work, "out"), fs.join(work, "ckpt")
    schema = spark.createDataFrame([], SCHEMA).schema
    for i, rows in enumerate(FILES):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(incoming)
        if i == 0:
            start_revenue_stream(spark, "revenue_by_class", incoming, schema, out, ckpt, available_now=True).awaitTermination()
    start_revenue_stream(spark, "revenue_by_class", incoming, schema, out, ckpt, available_now=True).awaitTermination()
    batch = clean_table(spark.createDataFrame([r for f in FILES for r in f], SCHEMA), datetime_columns=["departure"], drop_duplicates=False)
    assert sorted(read_result(spark, out).collect(), key=str) == sorted(revenue_by_class(batch).collect(), key=str)
