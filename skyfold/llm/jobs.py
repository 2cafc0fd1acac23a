"""The corpus operators applied to whole tables: each job takes (spark, folder of tables).

Tokenizers are files in the folder that the environment variable TOKENIZER_DIR
names.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from skyfold.llm import bpe, decontaminate, exact_dedup, licenses, packing, phrases, secret_scan, simhash, toxicity, warc
from skyfold.llm.tables import read_corpus
from skyfold.llm.tokens import tokenizer_file
from skyfold.session import new_work_dir

BYTE_TOKENIZER, WORD_TOKENIZER = "byte_bpe_50k.json", "word_bpe_49k.json"


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive ``pages`` as WARC files in the shared folder and report what the archives hold of each page."""
    path = new_work_dir(spark, "archives")
    warc.write_pages(read_corpus(spark, folder, "pages"), path, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return warc.page_report(warc.read_records(spark, path))


def exact_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which of ``documents`` are copies of which, white space aside."""
    return exact_dedup.copy_groups(read_corpus(spark, folder, "documents"))


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` packed into training sequences in which the sources keep their shares."""
    return packing.pack(read_corpus(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER))


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in ``documents``, encoded ones included."""
    return secret_scan.secret_report(read_corpus(spark, folder, "documents"))


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among ``documents`` by their fingerprints."""
    return simhash.near_copy_groups(read_corpus(spark, folder, "documents"))


def toxicity_job(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """How toxic each of ``documents`` is, learned from the table ``labels``: doc_id, p_quality, p_toxic, toxic."""
    docs = read_corpus(spark, folder, "documents")
    chain = toxicity.fit_chain(docs, read_corpus(spark, folder, "labels"))
    scored = toxicity.score(docs.select("doc_id", "text"), chain).drop("text")
    return scored.withColumn("toxic", scored.p_toxic >= threshold)


def licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that ``documents`` name or quote."""
    return licenses.license_report(read_corpus(spark, folder, "documents"))


def token_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` encoded as byte-level BPE tokens and decoded again, as counts and digests."""
    return bpe.round_trip(read_corpus(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER))


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which of ``documents`` hold passages of the table ``benchmark``, and how many of their words."""
    return decontaminate.leak_report(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of ``documents`` whose words belong together most, for each language."""
    return phrases.collocations(read_corpus(spark, folder, "documents"))
