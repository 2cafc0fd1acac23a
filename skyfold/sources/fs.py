"""File-system checks through Hadoop's FileSystem, so paths may be local, HDFS or
object-store URIs alike."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

COMMIT_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_local(spark: SparkSession, path: str) -> bool:
    """True when ``path`` lies in the file system of the machine that looks there."""
    return str(_fs(spark, path)[0].getUri().getScheme()) == "file"


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, length and time of modification of a file, or of all data files in a folder and those below it."""
    fs, p = _fs(spark, path)
    found, files = fs.listFiles(p, True), []
    base = len(str(fs.getFileStatus(p).getPath().toString()))
    while found.hasNext():
        status = found.next()
        name = str(status.getPath().toString())
        if not any(part.startswith(("_", ".")) for part in name[base:].split("/")):
            files.append((name, int(status.getLen()), int(status.getModificationTime())))
    return sorted(files)


def metadata_path(spark: SparkSession, path: str) -> str:
    """``path`` as Spark spells it in ``_metadata.file_path``."""
    return re.sub("^file:/+", "file:/", str(_fs(spark, path)[1].toUri().toString()))


def has_commit_marker(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to ``folder`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, join(folder, COMMIT_MARKER))


def delete(spark: SparkSession, path: str) -> bool:
    """Recursively delete ``path``; callers only pass paths they created in this run."""
    fs, p = _fs(spark, path)
    return bool(fs.delete(p, True))


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Create (or replace) a file holding ``data``."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def copy_file(spark: SparkSession, src: str, dst: str) -> None:
    """Copy one file, making it appear at ``dst`` only once complete.

    The copy is written under a hidden name (ignored by Spark's file sources)
    and renamed into place, so a stream watching the folder never reads a
    partial file.
    """
    fs_src, p_src = _fs(spark, src)
    fs_dst, p_dst = _fs(spark, dst)
    jvm = spark.sparkContext._jvm
    hidden = jvm.org.apache.hadoop.fs.Path(p_dst.getParent(), "." + p_dst.getName() + ".tmp")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs_src, p_src, fs_dst, hidden, False, True, conf)
    fs_dst.rename(hidden, p_dst)


def join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])
