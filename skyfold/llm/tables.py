"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfold.session import new_work_dir


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` (a Parquet file or folder) under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back.

    For results that several later steps read and that are costly to compute
    again: the files outlive the executors that wrote them, and later steps read
    only the columns they need.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
