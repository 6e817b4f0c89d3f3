"""The 20-feature matrix: account and billing-zip attributes, the purchase profile, fills and codes.

The spine (train or test accounts) is joined to accounts and profiles on
``account_id``; both joins shuffle on that one key, so Spark lines up their
partitioning.  The postal-code reference is joined by size-checked broadcast,
which also keeps the hot zip 0 away from any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


ACCOUNT_FEATURES = ["amount_donated_2013", "amount_donated_lifetime", "no_donations_lifetime",
                    "first_donated", "lat_account", "long_account", "decommissioned",
                    "tax_returns_filed", "estimated_population", "total_wages"]
PROFILE_FEATURES = ["purchase_count", "package", "no_seats", "section", "multiple_subs",
                    "price_level", "subscription_tier", "lat_sub", "long_sub", "music_taste"]
FEATURES = ACCOUNT_FEATURES + PROFILE_FEATURES
CATEGORY_COLUMNS = ["package", "section", "multiple_subs"]

# Values given to features that a join left empty.
ACCOUNT_FILLS = {"amount_donated_2013": 0.0, "amount_donated_lifetime": 0.0, "no_donations_lifetime": 0,
                 "first_donated": 0, "lat_account": 0.0, "long_account": 0.0, "decommissioned": -1,
                 "tax_returns_filed": 0.0, "estimated_population": 0.0, "total_wages": 0.0}
PROFILE_FILLS = {"purchase_count": 0, "package": "None", "no_seats": -1.0, "section": "None",
                 "multiple_subs": "None", "price_level": -1.0, "subscription_tier": -1.0,
                 "lat_sub": 0.0, "long_sub": 0.0, "music_taste": 0}
FEATURE_TYPES = {"amount_donated_2013": "double", "amount_donated_lifetime": "double",
                 "no_donations_lifetime": "bigint", "first_donated": "bigint", "lat_account": "double",
                 "long_account": "double", "decommissioned": "int", "tax_returns_filed": "double",
                 "estimated_population": "double", "total_wages": "double", "purchase_count": "bigint",
                 "package": "string", "no_seats": "double", "section": "string", "multiple_subs": "string",
                 "price_level": "double", "subscription_tier": "double", "lat_sub": "double",
                 "long_sub": "double", "music_taste": "bigint"}


def _fill(columns: dict) -> list:
    return [F.coalesce(F.col(c), F.lit(v)).cast(FEATURE_TYPES[c]).alias(c) for c, v in columns.items()]


def test_spine(test_accounts: DataFrame) -> DataFrame:
    """Test accounts keyed like train accounts."""
    return test_accounts.select(F.col("id").alias("account_id"))


def account_features(spine: DataFrame, clean_accounts: DataFrame, clean_zips: DataFrame) -> DataFrame:
    """Features 0-9 for every spine row; repeated accounts or zip rows multiply rows."""
    zips = clean_zips.select(
        F.col("zipcode").alias("_zip"), F.col("lat").alias("lat_account"),
        F.col("long").alias("long_account"), "decommissioned", "tax_returns_filed",
        "estimated_population", "total_wages")
    joined = spine.join(clean_accounts.drop("billing_city"), "account_id", "left")
    joined = joined.join(zips, joined["billing_zip_code"] == zips["_zip"], "left")
    keep = [c for c in spine.columns]
    return joined.select(*keep, *_fill(ACCOUNT_FILLS))


def profile_features(spine: DataFrame, profile: DataFrame) -> DataFrame:
    """Features 10-19 for every spine row; accounts without purchases get the fills."""
    joined = spine.join(profile, "account_id", "left")
    return joined.select(*spine.columns, *_fill(PROFILE_FILLS))


def joined_features(spine: DataFrame, clean_accounts: DataFrame, clean_zips: DataFrame,
                    profile: DataFrame) -> DataFrame:
    """All 20 features for every spine row, text not yet encoded."""
    base = account_features(spine, clean_accounts, clean_zips)
    joined = base.join(profile, "account_id", "left")
    return joined.select(*spine.columns, *ACCOUNT_FEATURES, *_fill(PROFILE_FILLS))


def fit_category_codes(fitted_on: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Codes per (column, value): the rank of the value among the column's sorted distinct values.

    Sorting is by code point (upper case before lower case).  A column's
    vocabulary is the set of its categories, so each per-column ranking is small.
    """
    values = None
    for c in columns:
        part = fitted_on.select(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        values = part if values is None else values.unionByName(part)
    distinct = values.where(F.col("value").isNotNull()).distinct()
    order = Window.partitionBy("column").orderBy("value")
    return distinct.select("column", "value", (F.row_number().over(order) - 1).cast("int").alias("code"))


def apply_category_codes(df: DataFrame, codes: DataFrame, columns: list[str] = CATEGORY_COLUMNS,
                         suffix: str = "") -> DataFrame:
    """Replace each text column by its code; values not seen in fitting get the column's size ``n``."""
    sizes = {r["column"]: r["n"] for r in codes.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = df
    for c in columns:
        vocab = codes.where(F.col("column") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}"))
        out = out.join(vocab, out[c] == vocab[f"_v_{c}"], "left")
        out = out.withColumn(c + suffix, F.coalesce(F.col(f"_code_{c}"), F.lit(sizes.get(c, 0))).cast("int"))
        out = out.drop(f"_v_{c}", f"_code_{c}")
    return out


def feature_matrix(features: DataFrame, codes: DataFrame) -> DataFrame:
    """The encoded matrix: key (and label if present) then the 20 features in matrix order."""
    encoded = apply_category_codes(features, codes)
    head = [c for c in ("account_id", "label") if c in features.columns]
    return encoded.select(*head, *FEATURES)
