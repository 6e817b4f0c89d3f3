"""Ingest of the nine raw CSV exports into typed Parquet tables.

Each export is bound to its table's schema by header name (the exports use
dotted names such as ``account.id``), missing-value tokens become nulls, the
patron export is decoded as Latin-1, and each table is written once.  Only
the programme exports hold quoted line breaks, so only they are read in
multi-line mode; the large exports stay splittable across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from encore.sources.csv import read_csv_export
from encore.tables import SCHEMAS


def _dotted(schema: T.StructType, keep: tuple[str, ...] = ()) -> dict[str, str]:
    return {f.name: f.name if f.name in keep else f.name.replace("_", ".") for f in schema.fields}


# Header names of each export, per table column.
EXPORT_HEADERS: dict[str, dict[str, str]] = {
    "accounts": _dotted(SCHEMAS["accounts"]),
    "zipcodes": {"zipcode": "Zipcode", "zip_code_type": "ZipCodeType", "city": "City", "state": "State",
                 "lat": "Lat", "long": "Long", "decommisioned": "Decommisioned",
                 "tax_returns_filed": "TaxReturnsFiled", "estimated_population": "EstimatedPopulation",
                 "total_wages": "TotalWages"},
    "concerts": _dotted(SCHEMAS["concerts"]),
    "upcoming_concerts": _dotted(SCHEMAS["upcoming_concerts"]),
    "subscriptions": _dotted(SCHEMAS["subscriptions"], keep=("subscription_tier",)),
    "tickets": _dotted(SCHEMAS["tickets"]),
    "train_accounts": {"account_id": "account.id", "label": "label"},
    "test_accounts": {"id": "ID"},
    "submission_template": {"id": "ID"},
}
EXPORT_ENCODING = {"accounts": "ISO-8859-1"}
MULTILINE_EXPORTS = {"concerts", "upcoming_concerts"}


def read_export(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read one raw export into its table schema."""
    if table not in EXPORT_HEADERS:
        raise ValueError(f"unknown export {table}")
    return read_csv_export(spark, path, SCHEMAS[table], EXPORT_HEADERS[table],
                           encoding=EXPORT_ENCODING.get(table, "UTF-8"),
                           multiline=table in MULTILINE_EXPORTS)


def ingest_exports(spark: SparkSession, exports: Mapping[str, str], out_dir: str) -> DataFrame:
    """Write each export as ``<out_dir>/<table>.parquet``; return (table, rows written)."""
    counts = []
    for table, path in exports.items():
        target = f"{out_dir.rstrip('/')}/{table}.parquet"
        read_export(spark, table, path).write.mode("overwrite").parquet(target)
        counts.append((table, spark.read.parquet(target).count()))
    return spark.createDataFrame(counts, "table string, rows bigint")
