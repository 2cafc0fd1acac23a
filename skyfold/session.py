"""Where jobs put the tables they write.

On a cluster the shared folder is ``spark.checkpoint.dir`` (every executor can
read it and it survives the loss of an executor).  A job reads that setting from
the session; where it is unset, a folder under the session's warehouse serves.
On a cluster that must not be a local folder, since every machine would then write
to its own disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from skyfold.sources import fs

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; one under its warehouse where none is set."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        return configured
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if not sc.master.startswith("local") and fs.is_local(spark, warehouse):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that all machines share; the warehouse {warehouse} is local to each")
    sc.setCheckpointDir(fs.join(warehouse, "_skyfold"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run's outputs."""
    return fs.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` to the shared folder (cuts its lineage).

    Used for small intermediates that several later steps read; the files
    survive the loss of the executors that computed them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
