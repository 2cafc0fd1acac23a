"""Parquet tables under a root folder: one file or one folder per table.

A table ``name`` is found at ``<root>/<name>.parquet`` (file or folder) or at
``<root>/<name>`` (folder).  Writers produce folders named ``<name>.parquet``
through Spark's commit protocol, so a folder without ``_SUCCESS`` is an
unfinished write.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.sources import fs

SUFFIX = ".parquet"
# Lets Spark read nanosecond timestamps as longs rather than refuse them.
_NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"


def table_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Location of table ``name`` under ``root``, or None when there is none."""
    for candidate in (fs.join(root, name + SUFFIX), fs.join(root, name)):
        if fs.exists(spark, candidate):
            return candidate
    return None


def output_path(root: str, name: str) -> str:
    """Where ``write_table`` puts table ``name``."""
    return fs.join(root, name + SUFFIX)


def list_tables(spark: SparkSession, root: str) -> list[str]:
    """Names of the tables directly under ``root``, sorted: whatever ``table_path`` finds.

    These are the entries ``x.parquet``, and folders ``x`` that hold Parquet files.
    """
    found = set()
    for entry in fs.list_names(spark, root):
        if entry.endswith(SUFFIX):
            found.add(entry[: -len(SUFFIX)])
        elif not entry.startswith(("_", ".")) and any(n.endswith(SUFFIX) for n in fs.list_names(spark, fs.join(root, entry))):
            found.add(entry)
    return sorted(found)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``; FileNotFoundError when it has no file."""
    path = table_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(fs.join(root, name + SUFFIX))
    return read_path(spark, path)


def read_path(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder; nanosecond timestamps are cut to microseconds.

    Spark refuses nanosecond columns unless told to read them as longs.  That
    setting is made in a session of its own, so reads that run at the same time
    never see it.
    """
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "NANOS" not in str(exc).upper():
            raise
    apart = spark.newSession()
    apart.conf.set(_NANOS_AS_LONG, "true")
    rows = spark.read.schema(apart.read.parquet(path).schema).parquet(path)
    utc = _nanosecond_columns(spark, path)
    return rows.select(*[_from_nanoseconds(c, utc[c]).alias(c) if c in utc else F.col(f"`{c}`") for c in rows.columns])


def _nanosecond_columns(spark: SparkSession, path: str) -> dict[str, bool]:
    """Top-level nanosecond columns, with whether their values are instants (adjusted to UTC), from one file's footer."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    files = [n for n in fs.list_names(spark, path) if not n.startswith(("_", "."))] if fs.is_dir(spark, path) else []
    file = jvm.org.apache.hadoop.fs.Path(fs.join(path, files[0]) if files else path)
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(file, conf))
    try:
        fields = reader.getFooter().getFileMetaData().getSchema().getFields()
        kinds = {str(f.getName()): str(f.getLogicalTypeAnnotation()) for f in fields}
    finally:
        reader.close()
    return {name: kind.endswith("true)") for name, kind in kinds.items() if kind.startswith("TIMESTAMP(NANOS")}


def _from_nanoseconds(name: str, utc: bool) -> Column:
    column = F.col(f"`{name}`")
    micros = F.floor(column.cast("decimal(20,0)") / 1000).cast("bigint")
    if utc:
        return F.timestamp_micros(micros)
    seconds = (micros.cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as table ``name`` under ``root``, replacing an earlier output."""
    path = output_path(root, name)
    df.write.mode("overwrite").parquet(path)
    return path


def load_tables(
    spark: SparkSession,
    root: str,
    names: Sequence[str],
    sample_rows: int | None = None,
    *,
    skip_errors: bool = True,
) -> dict[str, DataFrame]:
    """Read the named tables; optionally only ``sample_rows`` rows of each.

    An absent or unreadable table is left out when ``skip_errors`` is true and
    raises otherwise.  Only the footer is read here; data is read lazily.
    """
    out = {}
    for name in names:
        try:
            df = read_table(spark, root, name)
        except Exception:
            if not skip_errors:
                raise
            continue
        out[name] = df.limit(sample_rows) if sample_rows is not None else df
    return out


def save_tables(tables: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Write each table under its lower-cased name; returns name -> path.

    Spark creates the folder; empty tables are written with their schema.
    """
    return {name.lower(): write_table(df, root, name.lower()) for name, df in tables.items()}


def committed(spark: SparkSession, path: str) -> bool:
    """True for a folder holding a commit marker or for a single readable file."""
    if fs.is_dir(spark, path):
        return fs.has_commit_marker(spark, path)
    if not fs.exists(spark, path):
        return False
    try:
        read_path(spark, path).schema
        return True
    except Exception:
        return False


def table_health(spark: SparkSession, root: str, names: Sequence[str]) -> DataFrame:
    """One row per expected table: status ok / missing / needs_repull, rows, columns, issue.

    A table is ok when its footer reads and its rows count; counting Parquet rows
    reads only row-group metadata.  The report has one row per name, so building
    it on the driver is bounded by the number of tables.
    """
    rows = []
    for name in names:
        path = table_path(spark, root, name)
        if path is None:
            rows.append((name, "missing", None, None, "file does not exist"))
            continue
        try:
            df = read_path(spark, path)
            rows.append((name, "ok", int(df.count()), len(df.columns), None))
        except Exception as exc:
            message = str(exc).strip().splitlines()[0] if str(exc).strip() else ""
            rows.append((name, "needs_repull", None, None, f"{type(exc).__name__}: {message}"))
    schema = "table string, status string, rows bigint, columns bigint, issue string"
    return spark.createDataFrame(rows, schema)
