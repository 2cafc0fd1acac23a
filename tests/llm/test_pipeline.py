import os

from pyspark.sql import functions as F

import corpus_pipeline
from skyfold.llm.secret_scan import secret_report
from skyfold.llm.tables import read_corpus, written


def test_stages_keep_their_promises(spark, sf0001):
    docs = read_corpus(spark, sf0001, "documents")
    labels = read_corpus(spark, sf0001, "labels")
    kept = {"input": docs}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, sf0001), name)
        assert docs.columns == kept["input"].columns, name
        kept[name] = docs
    counts = {name: d.count() for name, d in kept.items()}
    assert counts["input"] > counts["toxicity"] > 0.8 * counts["input"]
    assert counts["toxicity"] >= counts["exact_dedup"] >= counts["near_dedup"] == counts["secrets"]
    clean = labels.where("toxic = 0").join(kept["toxicity"], "doc_id", "left_semi").count()
    assert clean >= 0.98 * labels.where("toxic = 0").count()
    assert secret_report(docs).agg(F.sum(F.length("spans"))).first()[0] == 0
    packed = corpus_pipeline.pack_sequences(spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == counts["secrets"]


def test_run_over_odd_rows(spark, tmp_path):
    """Nulls in every column, repeated rows, an extra column and an empty table."""
    rows = [(1, None, None, None, None, 1), (2, "a b c d", "en", "s", 7, 1), (2, "a b c d", "en", "s", 7, 1), (3, "", "en", "s", 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, ids int")
    labels = spark.createDataFrame([(2, None), (3, 0)], "doc_id long, toxic long")
    for name, table in (("full", docs), ("empty", docs.limit(0))):
        folder = str(tmp_path / name)
        table.write.parquet(os.path.join(folder, "documents.parquet"))
        labels.write.parquet(os.path.join(folder, "labels.parquet"))
        found = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
        assert found == ({1, 2} if name == "full" else set())
