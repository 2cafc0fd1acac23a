"""From raw documents to training sequences.

Each stage works on all documents that the stage before it kept.  Its result is
written as Parquet and read again, so a stage that fails can be run again on its
own, and no later stage repeats the work of an earlier one.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/sequences")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfold.llm import exact_dedup, packing, secret_scan, simhash, toxicity
from skyfold.llm.jobs import WORD_TOKENIZER
from skyfold.llm.tables import read_corpus, written
from skyfold.llm.tokens import tokenizer_file


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a classifier fitted on the table ``labels`` finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit_chain(docs, read_corpus(spark, folder, "labels")))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return exact_dedup.drop_copies(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: three-word shingles, at most three differing bits."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_bits=3)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep every document, with its secrets cut out of the text."""
    return secret_scan.redact(docs, length_col="n_chars" if "n_chars" in docs.columns else None)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents into training sequences; one row for every piece of a document."""
    return packing.pack(docs, tokenizer_file(WORD_TOKENIZER))


#: The stages in their order; each takes (spark, documents, folder of tables).
STAGES = [
    ("toxicity", keep_clean),
    ("exact_dedup", keep_distinct),
    ("near_dedup", keep_dissimilar),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``folder``."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
