"""Monthly revenue that stays right while tickets and corrections of them arrive.

A ticket counts once, by its highest version, and not at all once that is
cancelled.  Beside the totals lies what counts of every ticket, so a correction
makes two changes: to the month it leaves and to the month it enters.  Order
doesn't matter, and repeats change nothing.

Each micro-batch joins its rows to those stored tickets with one grouping, stores
the tickets that it touched, adds its changes to the last published totals and
writes them as a new version, as ``skyfold.streaming.revenue`` does.  A batch that is
run again after a stop starts from the same tickets and totals, so nothing is lost or
counted twice.  Every ``MERGED_EVERY`` batches all tickets are stored together, and a
running query removes older ones of its own once no batch can need them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skyfold.operators.clean import clean_table
from skyfold.sources import fs, parquet
from skyfold.streaming.revenue import VERSION, latest_version

TICKETS = "_tickets"
MERGED_EVERY = 10


def ticket_versions(tickets: DataFrame) -> DataFrame:
    """ticket_id, version, cancelled, month (counted from year 0) and cents of cleaned tickets."""
    cleaned = clean_table(tickets, datetime_columns=("departure",), drop_duplicates=False)
    return cleaned.select(
        "ticket_id", F.col("version").cast("int").alias("version"), F.coalesce("cancelled", F.lit(False)).alias("cancelled"),
        (F.year("departure") * 12 + F.month("departure") - 1).alias("month"), (F.col("total_amount") * 100).cast("long").alias("cents"),
    )


def with_news(news: DataFrame, stored: DataFrame | None) -> DataFrame:
    """One row for each ticket: what counts of it, what counted before (``was_...``), and whether it is in the ``news``.

    Where rows of the highest version differ, month and cents each take their
    smallest value that isn't null, and one cancelled row cancels the ticket.
    """
    rows = news.withColumn("new", F.lit(True))
    if stored is not None:
        rows = rows.unionByName(stored.select(*news.columns, F.lit(False).alias("new")))
    # Nulls and false sort first, so the largest struct has the smallest value that isn't null.
    month, cents = (F.struct("version", "cancelled", (-F.col(c)).alias("value")) for c in ("month", "cents"))
    found = rows.groupBy("ticket_id").agg(
        F.max(month).alias("m"), F.max(cents).alias("c"), F.max("new").alias("new"),
        F.max(F.when(~F.col("new"), month)).alias("was_m"), F.max(F.when(~F.col("new"), cents)).alias("was_c"),
    )
    return found.select(
        "ticket_id", "m.version", "m.cancelled", (-F.col("m.value")).alias("month"), (-F.col("c.value")).alias("cents"),
        F.coalesce(~F.col("was_m.cancelled"), F.lit(False)).alias("was_counted"), (-F.col("was_m.value")).alias("was_month"), (-F.col("was_c.value")).alias("was_cents"), "new",
    )


def month_changes(tickets: DataFrame) -> DataFrame:
    """The changes to monthly totals (month, n, cents) that the rows of ``with_news`` make."""
    entered = tickets.where("not cancelled").select("month", F.lit(1).alias("n"), "cents")
    left = tickets.where("was_counted").select(F.col("was_month").alias("month"), F.lit(-1).alias("n"), (-F.col("was_cents")).alias("cents"))
    return entered.unionByName(left)


def start_corrected_revenue(
    spark: SparkSession, source_dir: str, schema: T.StructType, output_path: str, checkpoint_dir: str, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start a stream that reads all ticket files in ``source_dir`` not yet read, publishes the totals, and stops."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    folder = lambda batch_id: fs.join(output_path, TICKETS, str(batch_id))
    written: list[int] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        merged = max(batch_id - 1, 0) // MERGED_EVERY * MERGED_EVERY
        while written and written[0] < merged:
            fs.delete(spark, folder(written.pop(0)))
        stored = spark.read.parquet(*map(folder, range(merged, batch_id))) if batch_id else None
        tickets = with_news(batch, stored)
        if batch_id % MERGED_EVERY:
            tickets = tickets.where("new")
        tickets.drop("new").write.mode("overwrite").parquet(folder(batch_id))
        if batch_id not in written:
            written.append(batch_id)

        changes = month_changes(parquet.read_path(spark, folder(batch_id)))
        last = latest_version(spark, output_path, before=batch_id)
        if last:
            changes = changes.unionByName(parquet.read_path(spark, last))
        totals = changes.groupBy("month").agg(F.sum("n").alias("n"), F.coalesce(F.sum("cents"), F.lit(0)).alias("cents")).where("n != 0")
        totals.write.mode("overwrite").parquet(fs.join(output_path, f"{VERSION}{batch_id}"))

    writer = ticket_versions(reader.parquet(source_dir)).writeStream.option("checkpointLocation", checkpoint_dir)
    return writer.foreachBatch(publish).trigger(availableNow=True).start()


def read_corrected_revenue(spark: SparkSession, output_path: str) -> DataFrame:
    """Tickets and revenue by year and month of departure, as last published."""
    path = latest_version(spark, output_path)
    if path is None:
        raise FileNotFoundError(f"no committed result under {output_path}")
    return parquet.read_path(spark, path).select(
        F.floor(F.col("month") / 12).cast("int").alias("year"), (F.col("month") % 12 + 1).cast("int").alias("month"),
        F.col("n").alias("n_tickets"), (F.col("cents") / 100).cast("double").alias("total_revenue"),
    )
