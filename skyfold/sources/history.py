"""The change history of a table over successive extracts.

Each extract is compared with the one before by key and a digest of the row, so
the rows themselves are written only where they are new or changed.  A history
is a folder with one folder per extract, named by its date:

- ``opened``: rows that are new or have changed since the extract before;
- ``closed``: key and first date of versions that this extract no longer holds;
- ``state``: key, digest and first date of every row of the extract, written
  last.  An extract without a committed state doesn't count and is loaded anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators.columns import qcol
from skyfold.sources import fs

FROM, TO = "valid_from", "valid_to"


def row_digest(columns: list[str]) -> Column:
    """128 bits that differ for rows that differ in any column; nulls equal each other only."""
    values = [part for c in columns for part in (qcol(c), qcol(c).isNull())]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit("again"), *values).alias("b"))


def loaded_extracts(spark: SparkSession, history_dir: str) -> list[str]:
    """Dates of the extracts in the history, in order."""
    return [name for name in fs.list_names(spark, history_dir) if fs.has_commit_marker(spark, fs.join(history_dir, name, "state"))]


def add_extract(extract: DataFrame, key: str, date: dt.date, history_dir: str) -> None:
    """Add an extract (one row for each value of ``key``, none null) to the history; one that is there already changes nothing."""
    spark, name = extract.sparkSession, date.isoformat()
    before = loaded_extracts(spark, history_dir)
    if name in before:
        return
    if before and name < before[-1]:
        raise ValueError(f"the history has a later extract than {name}: {before[-1]}")
    part = lambda kind, of=name: fs.join(history_dir, of, kind)
    rows = extract.select(qcol(key).alias("key"), row_digest(extract.columns).alias("digest"))
    if before:
        known = spark.read.parquet(part("state", before[-1]))
    else:
        known = rows.limit(0).withColumn(FROM, F.lit(date))
    known = known.toDF("key", "known", "since")
    same = F.col("digest").isNotNull() & (F.col("digest") == F.col("known"))
    compared = rows.join(known, "key", "full").withColumn(FROM, F.when(same, F.col("since")).when(F.col("digest").isNotNull(), F.lit(date)))

    fresh = compared.where(F.col(FROM) == F.lit(date)).select(F.col("key").alias(key))
    extract.join(fresh, key, "left_semi").select(*map(qcol, extract.columns)).withColumn(FROM, F.lit(date)).write.mode("overwrite").parquet(part("opened"))
    gone = compared.where(F.col("since").isNotNull() & ~F.coalesce(same, F.lit(False)))
    gone.select(F.col("key").alias(key), F.col("since").alias(FROM), F.lit(date).alias(TO)).write.mode("overwrite").parquet(part("closed"))
    compared.where(f"{FROM} is not null").select("key", "digest", FROM).write.mode("overwrite").parquet(part("state"))


def read_history(spark: SparkSession, history_dir: str, key: str) -> DataFrame:
    """Every version of every row: its columns, ``valid_from`` and ``valid_to`` (null while it is valid)."""
    dates = loaded_extracts(spark, history_dir)
    if not dates:
        raise FileNotFoundError(f"no extract in {history_dir}")
    read = lambda kind: spark.read.parquet(*(fs.join(history_dir, date, kind) for date in dates))
    return read("opened").join(read("closed"), [key, FROM], "left").select(*map(qcol, read("opened").columns), TO)


def extract_of(spark: SparkSession, history_dir: str, key: str, date: dt.date) -> DataFrame:
    """The table as it was in the last extract up to ``date``."""
    valid = (F.col(FROM) <= F.lit(date)) & (F.col(TO).isNull() | (F.col(TO) > F.lit(date)))
    return read_history(spark, history_dir, key).where(valid).drop(FROM, TO)
