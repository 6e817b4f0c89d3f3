"""Small tables written by tests to a folder laid out like a tables folder (invented rows)."""

from __future__ import annotations

import os

from encore.tables import SCHEMAS


def write_tables(spark, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write each table's rows with its schema as ``<folder>/<name>.parquet``; empty tables for the rest."""
    for name, schema in SCHEMAS.items():
        data = rows.get(name, [])
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
