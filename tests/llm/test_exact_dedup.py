import hashlib
import re

import pyarrow as pa
from pyspark.sql import functions as F

from skyfold.llm.exact_dedup import buckets, content, copy_groups, distinct_texts, drop_copies

ROWS = [
    (5, "a b c", "x"), (2, "abc", "y"), (9, "a\tb\x0b\x0cc\r\n", "z"), (1, "A B C", None), (3, None, None), (4, "", "q"),
    (7, " \n", "r"), (8, "a b c", "s"), (6, "é", "t"), (10, "é", "u"), (11, "abc", "v"), (12, "long " * 50_000, "w"),
]


def brute_force(rows):
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    return sorted(
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1], hashlib.sha256(key.encode()).hexdigest())
        for key, group in groups.items() for _, doc_id in group
    )


def test_every_row_is_reported_with_its_group(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, digest string").repartition(3)
    assert sorted(map(tuple, copy_groups(docs).collect())) == brute_force(ROWS)


def test_one_row_of_each_text_stays_with_its_columns(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, copies string").repartition(4)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    stay = {row[0] for row in brute_force(ROWS) if row[3]}
    assert sorted(map(tuple, kept.collect())) == sorted(row for row in ROWS if row[0] in stay)
    assert distinct_texts(docs).columns == ["doc_id", "text", "copies", "digest", "copies_"]


def test_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    assert drop_copies(docs).orderBy("text").collect() == [(1, "a"), (None, "b")]
    assert [row.kept for row in copy_groups(docs).orderBy(F.desc("doc_id"), "text_sha256").collect()].count(True) == 3


def test_ids_may_be_text(spark):
    docs = spark.createDataFrame([("b", "one"), ("", "one"), (None, "one")], "doc_id string, text string").coalesce(1)
    assert drop_copies(docs).collect() == [("", "one")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert copy_groups(docs).collect() == [] and drop_copies(docs).collect() == []


def test_spilled_buckets_give_the_same_rows():
    digest = lambda t: hashlib.sha256(content(t.encode())).digest()
    texts = [f"text number {i % 700} " * 20 for i in range(3000)] + ["hot"] * 5000
    rows = pa.table({
        "id": pa.array(range(len(texts)), pa.int64()), "text": texts,
        "digest": pa.array([digest(t) for t in texts], pa.binary()), "copies": pa.array([1] * len(texts), pa.int64()),
    })
    found = pa.concat_tables(buckets(rows.to_batches(max_chunksize=100), "text", "id", 20_000))
    assert found.num_rows == 701
    assert {t: n for t, n in zip(found["text"].to_pylist(), found["copies"].to_pylist())} == {t: texts.count(t) for t in set(texts)}
    assert sorted(found["id"].to_pylist()) == sorted(texts.index(t) for t in set(texts))


def test_a_task_spills_while_more_batches_come(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat(concat('text number ', id % 700), 20) as text")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "50")
    try:
        found = distinct_texts(docs, memory=20_000).select("doc_id", "copies").collect()
    finally:
        spark.conf.set(key, before)
    assert sorted(map(tuple, found)) == [(i, len(range(i, 3000, 700))) for i in range(700)]


def test_equal_digests_do_not_make_copies():
    rows = pa.table({"id": [1, 2], "text": ["one", "two"], "digest": pa.array([b"\0" * 32] * 2, pa.binary()), "copies": [1, 1]})
    assert sum(t.num_rows for t in buckets(rows.to_batches(), "text", "id", 1)) == 2
