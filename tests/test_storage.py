import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

import pytest

from skyfold.operators.clean import scan_clean_table
from skyfold.session import shared_dir
from skyfold.sources import fs, parquet


def test_save_and_load_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (3, "c")], "id bigint, val string")
    empty = spark.createDataFrame([], "col bigint")
    out = str(tmp_path / "new" / "folder")
    paths = parquet.save_tables({"FLIGHTS": df, "EMPTY": empty}, out)
    assert set(paths) == {"flights", "empty"}
    back = parquet.load_tables(spark, out, ["flights", "empty", "absent"])
    assert set(back) == {"flights", "empty"}
    assert sorted(back["flights"].collect()) == sorted(df.collect())
    assert back["empty"].count() == 0 and back["empty"].dtypes == [("col", "bigint")]


def test_sampled_load(spark, tmp_path):
    parquet.write_table(spark.range(3), str(tmp_path), "airplanes")
    assert parquet.load_tables(spark, str(tmp_path), ["airplanes"], sample_rows=2)["airplanes"].count() == 2


def test_load_fails_when_asked(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        parquet.load_tables(spark, str(tmp_path), ["absent"], skip_errors=False)


def test_table_health(spark, tmp_path):
    root = str(tmp_path)
    parquet.write_table(spark.createDataFrame([(1,), (2,)], "x bigint"), root, "airplanes")
    # Made-up corrupt file for the test.
    with open(os.path.join(root, "badtable.parquet"), "wb") as f:
        f.write(os.urandom(512))
    rows = {r.table: r for r in parquet.table_health(spark, root, ["airplanes", "tickets", "badtable"]).collect()}
    assert (rows["airplanes"].status, rows["airplanes"].rows, rows["airplanes"].columns) == ("ok", 2, 1)
    assert (rows["tickets"].status, rows["tickets"].issue) == ("missing", "file does not exist")
    assert rows["badtable"].status == "needs_repull" and rows["badtable"].issue


def test_commit_marker(spark, tmp_path):
    root = str(tmp_path)
    path = parquet.write_table(spark.range(2), root, "t")
    assert parquet.committed(spark, path)
    fs.delete(spark, fs.join(path, fs.COMMIT_MARKER))
    assert not parquet.committed(spark, path)


def test_nanosecond_timestamps_are_kept(spark, tmp_path):
    moments = [dt.datetime(2024, 3, 10, 2, 30, 1, 123456), None, dt.datetime(1950, 1, 1, 0, 0, 0, 1)]
    for unit in ("us", "ns"):
        (tmp_path / unit).mkdir()
        columns = {"departure": pa.array(moments, pa.timestamp(unit)), "seen": pa.array(moments, pa.timestamp(unit, "UTC")), "n": pa.array([1, 2, 3], pa.int64())}
        pq.write_table(pa.table(columns), tmp_path / unit / "flights.parquet")
    read = {unit: parquet.read_table(spark, str(tmp_path / unit), "flights") for unit in ("us", "ns")}
    assert read["ns"].dtypes == read["us"].dtypes and read["ns"].collect() == read["us"].collect()
    scanned = [scan_clean_table(spark, str(tmp_path / u / "flights.parquet"), datetime_columns=["departure"]).collect() for u in ("us", "ns")]
    assert scanned[0] == scanned[1] and scanned[1][0].departure == moments[0]


def test_a_cluster_needs_a_shared_folder(spark, monkeypatch):
    context = spark.sparkContext
    monkeypatch.setattr(context, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(context, "getConf", dict)
    monkeypatch.setattr(context, "master", "spark://somewhere:7077")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(spark)
