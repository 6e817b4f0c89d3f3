"""Streaming jobs over a tables folder, each ``(spark, tables_dir) -> DataFrame``.

The folder's ``tickets.parquet`` (and ``subscriptions.parquet``) are read as
streams of Parquet files, processed to completion with an available-now
trigger, and the resulting tables are returned.  Checkpoints and tables go
to a fresh folder below the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.session import new_work_path
from encore.streaming import purchase_counts, tickets
from encore.tables import Tables


def ticket_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets ingested as a stream; the good rows as stored (bad rows are in the quarantine)."""
    root = new_work_path(spark, "ticket-ingest")
    source, files = purchase_counts.table_files(spark, tables_dir, "tickets")
    query = tickets.start_ticket_ingest(spark, source, f"{root}/tickets", f"{root}/quarantine",
                                        f"{root}/checkpoint", file_glob=files)
    query.awaitTermination()
    return tickets.read_tickets(spark, f"{root}/tickets")


def account_purchase_counts_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-patron subscription rows, ticket matches and purchase count, merged batch by batch."""
    root = new_work_path(spark, "purchase-counts")
    concerts = Tables(spark, tables_dir).concerts
    subscriptions, subscription_files = purchase_counts.table_files(spark, tables_dir, "subscriptions")
    tickets_source, ticket_files = purchase_counts.table_files(spark, tables_dir, "tickets")
    query = purchase_counts.start_purchase_count_merge(
        spark, subscriptions, tickets_source, concerts, f"{root}/counts", f"{root}/checkpoint",
        subscriptions_glob=subscription_files, tickets_glob=ticket_files)
    query.awaitTermination()
    counts = purchase_counts.read_counts(spark, f"{root}/counts")
    return spark.createDataFrame([], purchase_counts.COUNT_SCHEMA) if counts is None else counts
