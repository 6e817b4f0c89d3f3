"""Joins of tickets and subscriptions to past programmes, and per-row music taste.

Programme keys are compared null-safe: a null season, set or venue matches a
null, so rows with a gap in their key still meet the programme with the same
gap.  The concert table is a per-season programme list, so it is joined by
broadcast behind a size check; the fact tables are never shuffled for these
joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.common import null_safe_keys

SUBSCRIPTION_COLUMNS = ["account_id", "season", "package", "no_seats", "location", "section",
                        "price_level", "subscription_tier", "multiple_subs"]
TICKET_COLUMNS = ["account_id", "price_level", "no_seats", "marketing_source", "season",
                  "location", "set", "multiple_tickets"]
PURCHASE_COLUMNS = ["account_id", "season", "location", "package", "section", "multiple_subs",
                    "no_seats", "price_level", "subscription_tier", "music_taste"]
TASTE_KEYS = ["account_id", "season", "location"]


def _programme_side(concerts: DataFrame, keys: list[str], carry: list[str]) -> DataFrame:
    return concerts.select(*[F.col(k).alias(f"_c_{k}") for k in keys], *carry)


def join_ticket_concerts(tickets: DataFrame, concerts: DataFrame, carry: tuple[str, ...] = ("who",)) -> DataFrame:
    """Inner join of tickets to programmes on (season, set, location), nulls matching nulls."""
    keys = ["season", "set", "location"]
    side = _programme_side(concerts, keys, list(carry))
    cond = null_safe_keys(tickets, side, [(k, f"_c_{k}") for k in keys])
    return tickets.join(side, cond, "inner").select(*[tickets[c] for c in tickets.columns], *carry)


def join_subscription_concerts(subscriptions: DataFrame, concerts: DataFrame,
                               carry: tuple[str, ...] = ("who",)) -> DataFrame:
    """Left join of subscriptions to every programme of their (season, location), nulls matching."""
    keys = ["season", "location"]
    side = _programme_side(concerts, keys, list(carry))
    cond = null_safe_keys(subscriptions, side, [(k, f"_c_{k}") for k in keys])
    return (subscriptions.join(side, cond, "left")
                         .select(*[subscriptions[c] for c in subscriptions.columns], *carry))


def subscription_key_counts(subscriptions: DataFrame) -> DataFrame:
    """Subscription rows per (account_id, season, location), keys with a null part left out."""
    keyed = subscriptions.where(F.col("account_id").isNotNull() & F.col("season").isNotNull()
                                & F.col("location").isNotNull())
    return keyed.groupBy(*TASTE_KEYS).agg(F.count(F.lit(1)).alias("rows"))


def subscription_taste_sum(subscriptions: DataFrame, venue_taste: DataFrame) -> DataFrame:
    """Summed overlap of all concerts covered by a patron's subscriptions, per key.

    Each of the ``k`` subscription rows of a key expands to every concert of its
    season and venue, so the total is ``k * T`` with ``T`` the venue-season
    total; it is computed from the row count instead of expanding the rows.
    """
    counts = subscription_key_counts(subscriptions)
    totals = venue_taste.select("season", "location", "taste_total")
    return (counts.join(totals, ["season", "location"], "left")
                  .select(*TASTE_KEYS, "rows",
                          F.coalesce(F.col("taste_total"), F.lit(0)).alias("venue_total"),
                          (F.col("rows") * F.coalesce(F.col("taste_total"), F.lit(0))).alias("music_taste")))


def subscription_taste_rows(subscriptions: DataFrame, taste_sum: DataFrame) -> DataFrame:
    """Every subscription row with the taste total of its key; a null key part gives null.

    This is a shuffle join on the key; adaptive execution splits a hot key.
    """
    sums = taste_sum.select(*[F.col(k).alias(f"_t_{k}") for k in TASTE_KEYS], "music_taste")
    cond = ((subscriptions["account_id"] == sums["_t_account_id"])
            & (subscriptions["season"] == sums["_t_season"])
            & (subscriptions["location"] == sums["_t_location"]))
    return (subscriptions.join(sums, cond, "left")
                         .select(*[subscriptions[c] for c in SUBSCRIPTION_COLUMNS],
                                 F.col("music_taste").cast("bigint")))


def ticket_taste_rows(clean_tickets: DataFrame, scored_concerts: DataFrame) -> DataFrame:
    """Each ticket-programme match scored by the programme's overlap, shaped as a purchase row."""
    matches = join_ticket_concerts(clean_tickets, scored_concerts, carry=("overlap",))
    return matches.select(
        "account_id", "season", "location",
        F.lit("None").alias("package"), F.lit("None").alias("section"),
        F.col("multiple_tickets").alias("multiple_subs"),
        "no_seats", "price_level",
        F.lit(0.0).alias("subscription_tier"),
        F.col("overlap").cast("bigint").alias("music_taste"),
    )


def purchase_taste(subscription_rows: DataFrame, ticket_rows: DataFrame) -> DataFrame:
    """Scored subscription rows and scored ticket matches stacked by column name."""
    return (subscription_rows.select(*PURCHASE_COLUMNS)
                             .unionByName(ticket_rows.select(*PURCHASE_COLUMNS)))


def house_accounts(tickets: DataFrame, share: float = 0.05) -> list[str]:
    """Accounts holding more than ``share`` of all tickets, such as a box office: fewer than ``1 / share`` ids."""
    counts = tickets.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return sorted(r.account_id for r in counts.where(F.col("n") > share * total).collect())
