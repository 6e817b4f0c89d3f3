"""Write-and-read-back jobs for the CSV and JSON sinks, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.session import new_work_path
from encore.sources.csv import read_csv_result, write_csv
from encore.sources.records import read_json_records, write_json_records
from encore.tables import CONCERTS, UPCOMING_CONCERTS, Tables


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past programmes written as CSV with a header and read back unchanged."""
    path = new_work_path(spark, "concerts-csv")
    write_csv(Tables(spark, tables_dir).concerts, path)
    return read_csv_result(spark, path, CONCERTS)


def json_sink_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next season's programme written as JSON records and read back with a fixed schema."""
    path = new_work_path(spark, "upcoming-json")
    write_json_records(Tables(spark, tables_dir).upcoming_concerts, path)
    return read_json_records(spark, path, UPCOMING_CONCERTS)
