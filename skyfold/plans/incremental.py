"""Keeping the published outputs up to date while raw files come, change and go.

The first build reads everything.  It also stores, beside the outputs, which raw
files it has read, the tickets' revenue cube, and what each ticket file added to
that cube.  A later build lists the raw files and compares them with that record:

- New and replaced ticket files are read and added to the cube; what removed and
  replaced files had added is taken out.  Unchanged ticket files are never read.
- An output is computed again only if a table it depends on has changed.

Every build with changes writes its record to a folder of its own, ``_builds/<n>``,
whose commit marker appears after all outputs are written.  A build that stops
before that leaves the last record valid, and the next one does its work again.
Older records aren't deleted.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators.enrich import enrich_routes
from skyfold.operators.joins import flight_master
from skyfold.operators.metrics import revenue_cube, revenue_outputs_from_cube
from skyfold.plans import build
from skyfold.plans.contracts import FLIGHT_OUTPUTS, OUTPUT_COLUMNS, REVENUE_OUTPUTS
from skyfold.rules import CORE_TABLES, DEFAULT_RULES, Rules
from skyfold.sources import fs, parquet

log = logging.getLogger(__name__)

BUILDS = "_builds"
# Listed like a table, so that outputs are computed again when the business rules change.
RULES = "rules"
DEPENDS_ON: dict[str, tuple[str, ...]] = {
    **{name: (*CORE_TABLES, RULES) for name in FLIGHT_OUTPUTS},
    "revenue_by_route": ("tickets", "routes", RULES),
    "revenue_by_month": ("tickets",),
    "revenue_by_class": ("tickets",),
}
CUBE_KEYS = ("route_code", "year", "month", "class")
CUBE_SUMS = ("n", "amount", "price_sum", "price_n")


class RawFile(NamedTuple):
    """A raw file as it was read; ``build`` is the build that read it."""

    table: str
    path: str
    length: int
    modified: int
    build: int


def raw_files(spark: SparkSession, raw_dir: str, rules: Rules, number: int) -> dict[str, RawFile]:
    """The files of all tables that outputs depend on, by path."""
    found = [RawFile(RULES, repr(rules), 0, 0, number)]
    for table in (*CORE_TABLES, "tickets"):
        path = parquet.table_path(spark, raw_dir, table)
        files = fs.list_files(spark, path) if path else []
        if not files:
            raise FileNotFoundError(f"no table {table} under {raw_dir}")
        found += [RawFile(table, *file, number) for file in files]
    return {file.path: file for file in found}


def last_build(spark: SparkSession, output_dir: str) -> tuple[int, dict[str, RawFile]]:
    """Number and files of the last build that was completed (0 and none at first)."""
    numbers = [int(name) for name in fs.list_names(spark, fs.join(output_dir, BUILDS)) if name.isdigit()]
    for number in sorted(numbers, reverse=True):
        files = fs.join(output_dir, BUILDS, str(number), "files")
        if fs.has_commit_marker(spark, files):
            # One row for each raw file, as in the listing it is compared with.
            return number, {row.path: RawFile(*row) for row in parquet.read_path(spark, files).collect()}
    return 0, {}


def ticket_parts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The revenue cube of each ticket file, with its ``path`` as Spark spells it."""
    tickets = spark.read.parquet(*paths).withColumn("_path", F.col("_metadata.file_path"))
    parts = revenue_cube(build.clean_named(tickets, "tickets", drop_duplicates=False), "_path")
    return parts.withColumnRenamed("_path", "path")


def changed_cube(cube: DataFrame | None, added: DataFrame | None, removed: DataFrame | None) -> DataFrame:
    """``cube`` with the parts in ``added`` and without those in ``removed``; groups without tickets are gone."""
    signed = [part.select(*CUBE_KEYS, *((F.coalesce(c, F.lit(0)) * sign).alias(c) for c in CUBE_SUMS)) for part, sign in ((cube, 1), (added, 1), (removed, -1)) if part is not None]
    rows = signed[0]
    for part in signed[1:]:
        rows = rows.unionByName(part)
    types = {field.name: field.dataType for field in (cube or added).schema}
    sums = rows.groupBy(*CUBE_KEYS).agg(*(F.sum(c).cast(types[c]).alias(c) for c in CUBE_SUMS)).where("n > 0")
    return sums.withColumn("price_sum", F.when(F.col("price_n") > 0, F.col("price_sum")))


def update_cube(spark: SparkSession, output_dir: str, number: int, last: int, before: Mapping[str, RawFile], now: Mapping[str, RawFile]) -> DataFrame:
    """Write and return the cube of all ticket files in ``now``, reading only those that aren't in ``before``."""
    folder = lambda build_number, name: fs.join(output_dir, BUILDS, str(build_number), name)
    read = lambda build_number, name: parquet.read_path(spark, folder(build_number, name))
    new = [file.path for file in now.values() if file.table == "tickets" and before.get(file.path) != file]
    gone = [file for file in before.values() if file.table == "tickets" and now.get(file.path) != file]
    added = removed = None
    if new:
        ticket_parts(spark, new).write.mode("overwrite").parquet(folder(number, "parts"))
        added = read(number, "parts")
    for build_number in {file.build for file in gone}:
        paths = spark.createDataFrame([(fs.metadata_path(spark, file.path),) for file in gone if file.build == build_number], "path string")
        part = read(build_number, "parts").join(paths, "path", "left_semi")
        removed = part if removed is None else removed.unionByName(part)
    changed_cube(read(last, "cube") if last else None, added, removed).write.mode("overwrite").parquet(folder(number, "cube"))
    log.info("read %d ticket files, took out %d", len(new), len(gone))
    return read(number, "cube")


def incremental_build(spark: SparkSession, raw_dir: str, output_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Bring the seven outputs under ``output_dir`` up to date with the raw files; one row per output.

    Columns: output, rows, total_count (flights or tickets), total_revenue, and
    whether it was ``recomputed``.  A file counts as replaced when its length or
    its time of modification differs.  Two builds into one folder must not run at
    the same time.
    """
    last, before = last_build(spark, output_dir)
    number = 1 + max([last, *(int(name) for name in fs.list_names(spark, fs.join(output_dir, BUILDS)) if name.isdigit())])
    now = raw_files(spark, raw_dir, rules, number)
    for path, file in now.items():
        if path in before and before[path][:-1] == file[:-1]:
            now[path] = before[path]
    changed = {file.table for file in set(before.values()) ^ set(now.values())}
    stale = {name for name, tables in DEPENDS_ON.items() if changed & set(tables)}

    cleaned = lambda table: build.clean_named(parquet.read_table(spark, raw_dir, table), table)
    if stale & set(FLIGHT_OUTPUTS):
        master = parquet.write_table(flight_master(*map(cleaned, CORE_TABLES), rules), output_dir, build.MASTER)
        build.flight_aggregates(spark, master, output_dir, rules)
    if "tickets" in changed:
        cube = update_cube(spark, output_dir, number, last, before, now)
    elif changed:
        cube = parquet.read_path(spark, fs.join(output_dir, BUILDS, str(last), "cube"))
        cube.write.parquet(fs.join(output_dir, BUILDS, str(number), "cube"))
    if stale & set(REVENUE_OUTPUTS):
        outputs = revenue_outputs_from_cube(cube, enrich_routes(cleaned("routes"), rules))
        for name in stale & set(REVENUE_OUTPUTS):
            build.publish(outputs[name].select(*OUTPUT_COLUMNS[name]), output_dir, name)
    if changed:
        record = spark.createDataFrame([tuple(file) for file in now.values()], "table string, path string, length long, modified long, build int")
        record.write.parquet(fs.join(output_dir, BUILDS, str(number), "files"))
    return output_totals(spark, output_dir).withColumn("recomputed", F.col("output").isin(*stale, ""))


def output_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rows, flights or tickets, and revenue of every published output."""
    total = None
    for name in OUTPUT_COLUMNS:
        rows = parquet.read_table(spark, output_dir, name)
        sums = [F.coalesce(F.sum(c), F.lit(0)) if c in rows.columns else F.lit(None) for c in ("total_flights" if name in FLIGHT_OUTPUTS else "n_tickets", "total_revenue")]
        part = rows.agg(F.count("*").alias("rows"), sums[0].cast("long").alias("total_count"), sums[1].cast("double").alias("total_revenue"))
        part = part.select(F.lit(name).alias("output"), "*")
        total = part if total is None else total.unionByName(part)
    return total
