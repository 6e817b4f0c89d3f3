"""Schemas of the patron tables and a reader for a folder of Parquet tables.

A tables folder holds one ``<name>.parquet`` per table.  Names are snake_case;
the raw CSV exports use dotted names, which ``sources.ingest`` maps to these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ACCOUNTS = _schema(("account_id", S), ("shipping_zip_code", S), ("billing_zip_code", S),
                   ("shipping_city", S), ("billing_city", S), ("relationship", S),
                   ("amount_donated_2013", D), ("amount_donated_lifetime", D),
                   ("no_donations_lifetime", L), ("first_donated", S))
ZIPCODES = _schema(("zipcode", L), ("zip_code_type", S), ("city", S), ("state", S),
                   ("lat", D), ("long", D), ("decommisioned", B), ("tax_returns_filed", D),
                   ("estimated_population", D), ("total_wages", D))
CONCERTS = _schema(("season", S), ("concert_name", S), ("set", I), ("who", S), ("what", S),
                   ("location", S))
UPCOMING_CONCERTS = _schema(("season", S), ("concert_name", S), ("set", I), ("who", S), ("what", S))
SUBSCRIPTIONS = _schema(("account_id", S), ("season", S), ("package", S), ("no_seats", D),
                        ("location", S), ("section", S), ("price_level", D),
                        ("subscription_tier", D), ("multiple_subs", S))
TICKETS = _schema(("account_id", S), ("price_level", S), ("no_seats", D), ("marketing_source", S),
                  ("season", S), ("location", S), ("set", I), ("multiple_tickets", S))
TRAIN_ACCOUNTS = _schema(("account_id", S), ("label", I))
TEST_ACCOUNTS = _schema(("id", S))
SUBMISSION_TEMPLATE = _schema(("id", S))
DOCUMENTS = _schema(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L))

SCHEMAS = {
    "accounts": ACCOUNTS,
    "zipcodes": ZIPCODES,
    "concerts": CONCERTS,
    "upcoming_concerts": UPCOMING_CONCERTS,
    "subscriptions": SUBSCRIPTIONS,
    "tickets": TICKETS,
    "train_accounts": TRAIN_ACCOUNTS,
    "test_accounts": TEST_ACCOUNTS,
    "submission_template": SUBMISSION_TEMPLATE,
    "documents": DOCUMENTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder, keeping the columns of its schema in order."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).tickets``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def replaced(self, **tables: DataFrame) -> Tables:
        """The same tables but for those given by name."""
        copy = Tables(self.spark, self.tables_dir)
        copy.__dict__.update(tables)
        return copy
