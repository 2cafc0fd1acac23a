"""The incremental build over ticket files that come, change and go, compared with full builds."""
import os
import shutil

import pytest
from pyspark.sql import functions as F
from skyfold.plans.incremental import incremental_build
from skyfold.sources import parquet


@pytest.fixture()
def raw(spark, sf0001, tmp_path):
    """A raw folder whose tickets lie in files 0 to 3, and a function that makes one of them from a part of the tickets."""
    root = tmp_path / "raw"
    (root / "tickets.parquet").mkdir(parents=True)
    for name in ("airports", "airplanes", "routes", "flights", "passengers"):
        shutil.copy(f"{sf0001}/{name}.parquet", root)
    tickets = parquet.read_table(spark, sf0001, "tickets")

    def put(number, part):
        tickets.where(F.col("ticket_id") % 5 == part).coalesce(1).write.mode("overwrite").parquet(str(tmp_path / "one"))
        [file] = (tmp_path / "one").glob("*.parquet")
        shutil.move(file, root / f"tickets.parquet/no. {number} é.parquet")

    for number in range(4):
        put(number, number)
    return root, put


def recomputed(report):
    return {r.output for r in report.collect() if r.recomputed}


def test_a_missing_table_fails_before_anything_is_written(spark, raw, tmp_path):
    root, _ = raw
    (root / "routes.parquet").unlink()
    with pytest.raises(FileNotFoundError, match="routes"):
        incremental_build(spark, str(root), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
