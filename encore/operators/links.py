"""What each join between the tables would silently lose or multiply."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.cleaning import billing_zip_number

PROGRAMME = ("season", "set", "location")


@dataclass(frozen=True)
class Link:
    """Rows of table ``source`` look up rows of table ``target`` by equal keys."""

    name: str
    source: str
    target: str
    source_keys: tuple[Column | str, ...]
    target_keys: tuple[Column | str, ...]
    nulls_match: bool = False


def table_links() -> list[Link]:
    """The links that the feature and scoring jobs join on."""
    account, venue = ("account_id",), ("season", "location")
    return [
        Link("ticket_programme", "tickets", "concerts", PROGRAMME, PROGRAMME, nulls_match=True),
        Link("subscription_programme", "subscriptions", "concerts", venue, venue, nulls_match=True),
        Link("ticket_account", "tickets", "accounts", account, account),
        Link("subscription_account", "subscriptions", "accounts", account, account),
        Link("train_account", "train_accounts", "accounts", account, account),
        Link("test_account", "test_accounts", "accounts", ("id",), account),
        Link("template_test", "submission_template", "test_accounts", ("id",), ("id",)),
        Link("account_zip", "accounts", "zipcodes", (billing_zip_number(F.col("billing_zip_code")),), ("zipcode",)),
    ]


def _column(key: Column | str) -> Column:
    return F.col(key) if isinstance(key, str) else key


def _partners(target: DataFrame, link: Link) -> DataFrame:
    """Rows of ``target`` per key; keys with a null are left out unless nulls match."""
    keys = [f"_t{i}" for i in range(len(link.target_keys))]
    found = target.select(*[_column(k).alias(name) for k, name in zip(link.target_keys, keys, strict=True)])
    return (found if link.nulls_match else found.dropna()).groupBy(*keys).agg(F.count(F.lit(1)).alias("_partners"))


def _same_keys(number: int) -> Column:
    """Nulls match here, as keys that may not match are no longer among the partners."""
    return reduce(and_, [F.col(f"_s{i}").eqNullSafe(F.col(f"_t{i}")) for i in range(number)])


def key_partners(source: DataFrame, target: DataFrame, link: Link) -> DataFrame:
    """Per key of ``source``: its rows, and its partners in ``target``.

    Rows are counted per key before they meet their partners, so a frequent key moves as one row.
    """
    keys = [_column(k).alias(f"_s{i}") for i, k in enumerate(link.source_keys)]
    held = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return held.join(_partners(target, link), _same_keys(len(keys)), "left").select(
        *[f"_s{i}" for i in range(len(keys))], "_rows", F.coalesce("_partners", F.lit(0)).alias("_partners"))


def unmatched_rows(source: DataFrame, lost_keys: DataFrame, link: Link) -> DataFrame:
    """The rows of ``source``, unchanged, whose key is among ``lost_keys``, those of ``key_partners`` without a partner."""
    keys = range(len(link.source_keys))
    keyed = source.select("*", *[_column(k).alias(f"_s{i}") for i, k in enumerate(link.source_keys)])
    lost = lost_keys.select(*[F.col(f"_s{i}").alias(f"_t{i}") for i in keys])
    return keyed.join(lost, _same_keys(len(keys)), "left_semi").select(*source.columns)


def link_counts(partners: DataFrame, link: Link) -> DataFrame:
    """One row from ``key_partners``: the rows, those with no partner or several, and all matching pairs."""
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
    return partners.agg(total(F.col("_rows")).alias("rows"),
                        total(F.when(F.col("_partners") == 0, F.col("_rows"))).alias("unmatched"),
                        total(F.when(F.col("_partners") > 1, F.col("_rows"))).alias("multiplied"),
                        total(F.col("_rows") * F.col("_partners")).alias("pairs")).select(F.lit(link.name).alias("link"), "*")
