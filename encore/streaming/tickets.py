"""Streaming ingest of ticket exports with a quarantine for rows that can never meet a programme.

A ticket row without an account, a season or a set cannot be matched to a
programme or a patron.  Such rows go to the quarantine table with their
reason; all other rows are appended unchanged to the ticket table.  Late rows
are kept like any other.  Each micro-batch is written to a ``batch_id``
partition of both tables, overwriting only that partition, so a batch replayed
after a failure or restart replaces its own earlier output: every input row
ends up exactly once in one of the two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from encore.functions.text import is_blank
from encore.tables import TICKETS

TICKET_COLUMNS = [f.name for f in TICKETS.fields]


def quarantine_reason():
    """Why a ticket row is quarantined, or null for a good row."""
    return (F.when(is_blank(F.col("account_id")), F.lit("missing account_id"))
             .when(F.col("season").isNull(), F.lit("missing season"))
             .when(F.col("set").isNull(), F.lit("missing set")))


def write_ticket_batch(batch: DataFrame, batch_id: int, table_path: str, quarantine_path: str) -> None:
    """Split one micro-batch into good rows and quarantined rows and write both, idempotently.

    The rows go straight to the batch's own folder, so tasks neither sort nor hold them.
    """
    tagged = batch.select(*TICKET_COLUMNS, quarantine_reason().alias("reason"))
    good, bad = tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())
    for rows, path in ((good, table_path), (bad, quarantine_path)):
        rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def start_ticket_ingest(spark: SparkSession, source: str, table_path: str, quarantine_path: str,
                        checkpoint_path: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream over the Parquet ticket exports arriving in ``source``."""
    reader = (spark.readStream.schema(TICKETS).option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = (stream.writeStream.foreachBatch(
                  lambda df, batch_id: write_ticket_batch(df, batch_id, table_path, quarantine_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_tickets(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested good rows, without the batch column."""
    schema = T.StructType(list(TICKETS.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(table_path).select(*TICKET_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The quarantined rows with their reason."""
    schema = T.StructType(list(TICKETS.fields) + [T.StructField("reason", T.StringType()),
                                                  T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(quarantine_path)
