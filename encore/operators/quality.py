"""Key checks on dimension tables before they multiply joined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Keys held by more than one row: row count and number of distinct full rows.

    Two aggregations: first per (key, full row), which map-side combines exact
    copies, then per key.  Grouping treats nulls as equal, so rows differing
    only in where their nulls are count as different rows.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(key).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("rows") > 1).select(
        F.lit(table).alias("table"), F.col(key).cast("string").alias("key"),
        F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"))
