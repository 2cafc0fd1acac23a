"""Revenue outputs kept current while raw ticket files keep arriving.

Raw ticket files land in a folder; a Structured Streaming file source picks up
each new file once (the file log in the checkpoint remembers what was read).
Every row is cleaned as it arrives, exactly as the batch outputs clean it, and
folded into a streaming aggregation whose state (one row per group: counts and
exact decimal sums) lives in the checkpoint's state store.

There is no watermark on purpose: a late ticket, departing before rows already
seen, still lands in its own month, and no row is ever dropped.  State is
bounded by the number of groups (months, classes or routes), not by rows.

Each micro-batch writes the complete current result via ``foreachBatch`` as a
new version ``<output>/batch_id=<n>``; readers take the newest committed
version, so they never see a half-written table.  Re-running a batch after a
failure rewrites the same version, so a restart from the checkpoint neither
loses nor double-counts a row.  A running query keeps its last ``KEPT_VERSIONS``
versions and removes older ones of its own, so a result that was read stays
readable for as many batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skyfold.operators.clean import clean_table
from skyfold.operators.metrics import label_route_revenue, ranked
from skyfold.rules import DATE_COLUMNS_BY_TABLE, DATETIME_COLUMNS_BY_TABLE
from skyfold.session import checkpoint
from skyfold.sources import fs, parquet

VERSION = "batch_id="
KEPT_VERSIONS = 20

KINDS = ("revenue_by_month", "revenue_by_class", "revenue_by_route")


def _keys(kind: str, tickets: DataFrame) -> list:
    dep = F.col("departure")
    if kind == "revenue_by_month":
        return [F.year(dep).alias("year"), F.month(dep).alias("month")]
    if kind == "revenue_by_class":
        return [F.col("class")]
    if kind == "revenue_by_route":
        return [F.col("route_code")]
    raise ValueError(f"unknown revenue stream {kind!r}; expected one of {KINDS}")


def running_state(tickets_stream: DataFrame, kind: str) -> DataFrame:
    """Streaming aggregation of cleaned tickets: exact per-group counters."""
    cleaned = clean_table(
        tickets_stream,
        date_columns=DATE_COLUMNS_BY_TABLE.get("tickets", ()),
        datetime_columns=DATETIME_COLUMNS_BY_TABLE.get("tickets", ()),
        drop_duplicates=False,
    )
    return cleaned.groupBy(*_keys(kind, cleaned)).agg(
        F.count(F.lit(1)).alias("n_tickets"),
        F.sum("total_amount").alias("amount"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_n"),
    )


def finish(state: DataFrame, kind: str, routes_enriched: DataFrame | None = None) -> DataFrame:
    """Turn the counters into the published columns of ``kind``."""
    revenue = F.coalesce(F.col("amount"), F.lit(0)).cast("double").alias("total_revenue")
    fare = (F.col("price_sum").cast("double") / F.col("price_n")).alias("avg_ticket_price")
    n = F.col("n_tickets").cast("bigint").alias("n_tickets")
    if kind == "revenue_by_month":
        return state.select("year", "month", n, revenue).orderBy(
            F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()
        )
    if kind == "revenue_by_class":
        return ranked(state.select("class", n, revenue, fare), "total_revenue", ["class"])
    if routes_enriched is None:
        raise ValueError("revenue_by_route needs the enriched routes table")
    return label_route_revenue(state.select("route_code", n, revenue, fare), routes_enriched)


def start_revenue_stream(
    spark: SparkSession,
    kind: str,
    source_dir: str,
    schema: T.StructType,
    output_path: str,
    checkpoint_dir: str,
    *,
    routes_enriched: DataFrame | None = None,
    files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the stream that keeps ``kind`` current at ``output_path``.

    ``schema`` is the raw ticket schema (file streams need it up front).  Routes
    are a fixed table read once and stored, because every batch joins it.
    With ``available_now`` the query processes every file present, in batches,
    and stops: a scheduled catch-up run with the same exactly-once progress.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    state = running_state(reader.parquet(source_dir), kind)
    routes = checkpoint(routes_enriched) if routes_enriched is not None else None

    written: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        path = fs.join(output_path, f"{VERSION}{batch_id}")
        finish(batch, kind, routes).write.mode("overwrite").parquet(path)
        if path not in written:
            written.append(path)
        while len(written) > KEPT_VERSIONS:
            fs.delete(spark, written.pop(0))

    writer = (
        state.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .queryName(f"{kind}_stream")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_version(spark: SparkSession, output_path: str, before: int | None = None) -> str | None:
    """Path of the newest committed result version under ``output_path``, of those from earlier batches than ``before`` if given."""
    versions = []
    for name in fs.list_names(spark, output_path):
        if name.startswith(VERSION) and name[len(VERSION):].isdigit():
            path = fs.join(output_path, name)
            earlier = before is None or int(name[len(VERSION):]) < before
            if earlier and fs.has_commit_marker(spark, path):
                versions.append((int(name[len(VERSION):]), path))
    return max(versions)[1] if versions else None


def read_result(spark: SparkSession, output_path: str) -> DataFrame:
    """The latest published result of a revenue stream."""
    path = latest_version(spark, output_path)
    if path is None:
        raise FileNotFoundError(f"no committed result under {output_path}")
    return parquet.read_path(spark, path)
