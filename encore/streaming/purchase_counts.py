"""A per-patron purchase-count table kept current as subscription and ticket batches arrive.

Subscriptions and tickets are read as streams; tickets are matched to the
(fixed) programme table on season, set and venue, nulls matching nulls.  Each
micro-batch is reduced to per-account deltas and merged into the count table:
the previous version and the deltas are combined with a full outer join on
``account_id`` (existing accounts updated, new ones inserted) and written as
version ``v=<batch_id>``.  A version counts once its ``_SUCCESS`` marker
exists.  A replayed batch is merged again from the same previous version and
overwrites its own version, so replays and restarts change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.operators.common import null_safe_keys
from encore.tables import SUBSCRIPTIONS, TICKETS

COUNT_COLUMNS = ["account_id", "subscription_rows", "ticket_matches", "purchase_count"]
COUNT_SCHEMA = "account_id string, subscription_rows bigint, ticket_matches bigint, purchase_count bigint"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_files(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern of a table, which is one Parquet file or a folder of part files."""
    path = f"{tables_dir}/{name}.parquet"
    _, hpath, fs = _fs(spark, path)
    return (path, "*.parquet") if fs.getFileStatus(hpath).isDirectory() else (tables_dir, f"{name}.parquet")


def committed_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Version numbers of the count table whose write completed."""
    jvm, root, fs = _fs(spark, table_path)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(int(name[2:]))
    return sorted(versions)


def read_counts(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame | None:
    """The latest committed version (older than ``before`` if given), or None if there is none."""
    versions = [v for v in committed_versions(spark, table_path) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{table_path}/v={versions[-1]}").select(*COUNT_COLUMNS)


def batch_deltas(batch: DataFrame) -> DataFrame:
    """Per-account subscription rows and ticket matches in one batch of purchase events."""
    return batch.groupBy("account_id").agg(F.sum("sub").alias("d_sub"), F.sum("match").alias("d_match"))


def merge_batch(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Merge one batch of purchase events into the count table, as version ``batch_id``."""
    spark = batch.sparkSession
    deltas = batch_deltas(batch)
    previous = read_counts(spark, table_path, before=batch_id)
    if previous is None:
        merged = deltas.select("account_id", F.col("d_sub").alias("subscription_rows"),
                               F.col("d_match").alias("ticket_matches"))
    else:
        joined = previous.join(deltas, "account_id", "full_outer")
        merged = joined.select(
            "account_id",
            (F.coalesce("subscription_rows", F.lit(0)) + F.coalesce("d_sub", F.lit(0))).alias("subscription_rows"),
            (F.coalesce("ticket_matches", F.lit(0)) + F.coalesce("d_match", F.lit(0))).alias("ticket_matches"))
    out = merged.select("account_id", F.col("subscription_rows").cast("bigint"),
                        F.col("ticket_matches").cast("bigint"),
                        (F.col("subscription_rows") + F.col("ticket_matches")).cast("bigint").alias("purchase_count"))
    out.write.mode("overwrite").parquet(f"{table_path}/v={batch_id}")


def purchase_events(subscriptions: DataFrame, tickets: DataFrame, concerts: DataFrame) -> DataFrame:
    """One event per subscription row and per ticket-programme match (streaming or not)."""
    subs = subscriptions.select("account_id", F.lit(1).alias("sub"), F.lit(0).alias("match"))
    keys = ["season", "set", "location"]
    programme = concerts.select(*[F.col(k).alias(f"_c_{k}") for k in keys])
    matched = tickets.join(programme, null_safe_keys(tickets, programme, [(k, f"_c_{k}") for k in keys]), "inner")
    return subs.unionByName(matched.select("account_id", F.lit(0).alias("sub"), F.lit(1).alias("match")))


def start_purchase_count_merge(spark: SparkSession, subscriptions_source: str, tickets_source: str,
                               concerts: DataFrame, table_path: str, checkpoint_path: str,
                               subscriptions_glob: str = "*.parquet", tickets_glob: str = "*.parquet",
                               available_now: bool = True) -> StreamingQuery:
    """Start the merging stream over subscription and ticket exports arriving as Parquet files."""
    subs = spark.readStream.schema(SUBSCRIPTIONS).option("pathGlobFilter", subscriptions_glob).parquet(
        subscriptions_source)
    tickets = spark.readStream.schema(TICKETS).option("pathGlobFilter", tickets_glob).parquet(tickets_source)
    events = purchase_events(subs, tickets, concerts)
    writer = (events.writeStream.foreachBatch(lambda df, batch_id: merge_batch(df, batch_id, table_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
