"""Command line for the batch jobs.

    python -m skyfold build RAW_DIR OUTPUT_DIR     clean, enrich, join, audit and publish
    python -m skyfold validate OUTPUT_DIR          check the published outputs
    python -m skyfold profile RAW_DIR              health, shapes and missing values of the raw tables
    python -m skyfold extract URL SCHEMA RAW_DIR   copy missing source tables to Parquet

The session takes its settings (master, shared checkpoint folder, JDBC driver
jars) from the usual Spark configuration.
Database credentials are read from the ``--user`` option and a password file.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from skyfold.operators.profiling import missing_value_counts, table_shapes
from skyfold.plans.build import build_dashboard_data
from skyfold.plans.contracts import validate_outputs
from skyfold.rules import RAW_TABLES, Rules
from skyfold.sources import jdbc, parquet


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="skyfold", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="run the whole batch build")
    b.add_argument("raw_dir")
    b.add_argument("output_dir")
    b.add_argument("--reference-date", type=dt.date.fromisoformat, default=None,
                   help="date passenger ages are measured at (default: today)")
    v = sub.add_parser("validate", help="check the published outputs")
    v.add_argument("output_dir")
    p = sub.add_parser("profile", help="profile the raw tables")
    p.add_argument("raw_dir")
    e = sub.add_parser("extract", help="copy missing source tables to Parquet")
    e.add_argument("url")
    e.add_argument("schema")
    e.add_argument("raw_dir")
    e.add_argument("--user", default=None)
    e.add_argument("--password-file", default=None)
    e.add_argument("--driver", default=None, help="JDBC driver class")
    e.add_argument("--partitions", type=int, default=1, help="parallel readers for tickets")
    args = parser.parse_args(argv)

    # Batch runs need no web UI; keep it off so the job opens no extra port.
    spark = SparkSession.builder.appName(f"skyfold-{args.command}").config("spark.ui.enabled", "false").getOrCreate()
    if args.command == "build":
        build_dashboard_data(spark, args.raw_dir, args.output_dir, rules=Rules(reference_date=args.reference_date)).show(50, False)
    elif args.command == "validate":
        report = validate_outputs(spark, args.output_dir)
        report.show(50, False)
        return 0 if all(r.ok for r in report.collect()) else 1
    elif args.command == "profile":
        parquet.table_health(spark, args.raw_dir, RAW_TABLES).show(50, False)
        tables = parquet.load_tables(spark, args.raw_dir, RAW_TABLES)
        table_shapes(tables).show(50, False)
        missing_value_counts(tables).show(500, False)
    elif args.command == "extract":
        props = {}
        if args.user:
            props["user"] = args.user
        if args.password_file:
            with open(args.password_file) as f:
                props["password"] = f.read().strip()
        if args.driver:
            props["driver"] = args.driver
        source = jdbc.JdbcSource(url=args.url, schema=args.schema, properties=props)
        jdbc.extract_missing(
            spark, source, args.raw_dir, partition_columns={"TICKETS": "TICKET_ID"}, num_partitions=args.partitions
        ).show(50, False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
