"""Roll purchases up to one profile row per patron.

All per-patron figures (row count, modes, means, coordinates and taste) come
from counts of equal purchases per patron, so the fact tables are shuffled
once, with map-side partial aggregation absorbing hot patrons such as the
box-office account.  The whole-table fill values (means and the most frequent
coordinates) are scalar aggregates computed first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.cleaning import recode_location
from encore.operators.common import scalar
from encore.operators.purchases import PURCHASE_COLUMNS, join_ticket_concerts

MODE_TEXT = ["package", "section", "multiple_subs"]
MEAN_COLUMNS = ["no_seats", "price_level", "subscription_tier"]
PROFILE_COLUMNS = ["account_id", "purchase_count", "package", "no_seats", "section", "multiple_subs",
                   "price_level", "subscription_tier", "lat_sub", "long_sub", "music_taste"]


@dataclass(frozen=True)
class FillValues:
    """Whole-table fill values for purchase rows."""

    no_seats: float | None
    price_level: float | None
    subscription_tier: float | None
    lat: float | None
    long: float | None


def geocode(purchases: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the recoded venue town and its centroid (``lat``, ``long``); no match leaves nulls."""
    towns = centroids.select(F.col("city").alias("_town"), "lat", "long")
    located = purchases.withColumn("location", recode_location(F.col("location")))
    return (located.join(towns, located["location"] == towns["_town"], "left").drop("_town"))


def _most_frequent(counts: DataFrame, value: str):
    """Most frequent non-null ``value`` by summed ``n``; ties go to the smaller value."""
    return scalar(counts.where(F.col(value).isNotNull())
                        .groupBy(value).agg(F.sum("n").alias("n"))
                        .orderBy(F.desc("n"), F.asc(value)).limit(1).select(value))


def venue_totals(purchases: DataFrame) -> DataFrame:
    """Rows, and sums and counts of seats, price and tier, by town: a table the size of the venue list."""
    return (purchases.groupBy(recode_location(F.col("location")).alias("location"))
                     .agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"s_{c}") for c in MEAN_COLUMNS],
                          *[F.count(c).alias(f"c_{c}") for c in MEAN_COLUMNS]))


def ticket_venue_totals(ticket_totals: DataFrame, concerts: DataFrame, price_mean: float | None) -> DataFrame:
    """``venue_totals`` of the ticket matches, from the totals of all tickets by programme."""
    gaps = F.lit(0) if price_mean is None else F.col("n") - F.col("c_price_level")
    matched = join_ticket_concerts(ticket_totals, concerts, carry=())
    return matched.select(
        recode_location(F.col("location")).alias("location"), "n", "s_no_seats",
        (F.coalesce("s_price_level", F.lit(0.0)) + gaps * (price_mean or 0.0)).alias("s_price_level"), F.lit(0.0).alias("s_subscription_tier"),
        "c_no_seats", (F.col("c_price_level") + gaps).alias("c_price_level"), F.col("n").alias("c_subscription_tier"))


def fill_values(venues: DataFrame, centroids: DataFrame) -> FillValues:
    """Means of seats, price and tier and the most frequent coordinates over all purchase rows, from ``venue_totals``."""
    towns = centroids.select(F.col("city").alias("_town"), "lat", "long")
    venues = venues.join(towns, venues["location"] == towns["_town"], "left").cache()
    try:
        means = venues.agg(*[F.try_divide(F.sum(f"s_{c}"), F.sum(f"c_{c}")).alias(c) for c in MEAN_COLUMNS]).first()
        return FillValues(means["no_seats"], means["price_level"], means["subscription_tier"],
                          _most_frequent(venues, "lat"), _most_frequent(venues, "long"))
    finally:
        venues.unpersist()


def purchase_counts(subscriptions: DataFrame, tickets: DataFrame, concerts: DataFrame) -> DataFrame:
    """Subscriptions and ticket-programme matches per account; only keys are read."""
    matches = join_ticket_concerts(tickets.select("account_id", "season", "set", "location"), concerts, carry=())
    return (subscriptions.select("account_id").unionByName(matches.select("account_id"))
                         .groupBy("account_id").agg(F.count(F.lit(1)).alias("purchase_count")))


def purchase_means(purchases: DataFrame, fills: FillValues) -> DataFrame:
    """Mean seats, price and tier per account, gaps filled first."""
    return purchases.groupBy("account_id").agg(
        *[F.avg(F.coalesce(F.col(c), F.lit(getattr(fills, c)).cast("double"))).alias(c) for c in MEAN_COLUMNS])


def purchase_modes(purchases: DataFrame, centroids: DataFrame, fills: FillValues) -> DataFrame:
    """Most frequent package, section, multiple flag and venue coordinates per account."""
    return geocode(purchases, centroids).groupBy("account_id").agg(
        *[F.mode(F.coalesce(F.col(c), F.lit("None")), deterministic=True).alias(c) for c in MODE_TEXT],
        *[F.mode(F.coalesce(F.col(c), F.lit(getattr(fills, c)).cast("double")), deterministic=True).alias(f"{c}_sub")
          for c in ("lat", "long")])


def purchase_coordinates(purchases: DataFrame, centroids: DataFrame, fills: FillValues | None = None) -> DataFrame:
    """Every purchase row with its recoded venue and coordinates, gaps filled by the modes."""
    fills = fills or fill_values(venue_totals(purchases), centroids)
    located = geocode(purchases, centroids)
    return located.select(
        "account_id", "location",
        F.coalesce(F.col("lat"), F.lit(fills.lat).cast("double")).alias("lat"),
        F.coalesce(F.col("long"), F.lit(fills.long).cast("double")).alias("long"),
    )


def taste_contributions(key_taste: DataFrame, ticket_rows: DataFrame, subscriptions: DataFrame,
                        linear: bool = False) -> DataFrame:
    """Per-account taste terms: ``k*k*T`` per subscription key (``k*T`` if linear) and ticket overlaps.

    Each subscription row of a key carries ``k*T``, so its ``k`` rows add up to
    ``k*k*T``.  Every subscribing account contributes a zero term so accounts
    whose rows all have a null key part still appear.
    """
    factor = F.lit(1) if linear else F.col("rows")
    return (key_taste.select("account_id", (factor * F.col("music_taste")).alias("taste"))
            .unionByName(ticket_rows.select("account_id", F.col("music_taste").alias("taste")))
            .unionByName(subscriptions.select("account_id", F.lit(0).cast("bigint").alias("taste"))))


def account_music_taste(contributions: DataFrame) -> DataFrame:
    """Per-account sum of taste terms, nulls ignored, 0 when all are null."""
    return (contributions.groupBy("account_id")
                         .agg(F.coalesce(F.sum("taste"), F.lit(0)).cast("bigint").alias("music_taste")))


def subscription_purchases(subscriptions: DataFrame) -> DataFrame:
    """Subscription rows in purchase shape, without a per-row taste."""
    return subscriptions.select(*[F.col(c) for c in PURCHASE_COLUMNS[:-1]],
                                F.lit(None).cast("bigint").alias("music_taste"))


def account_profile(subscriptions: DataFrame, ticket_rows: DataFrame, key_taste: DataFrame,
                    centroids: DataFrame, linear: bool = False,
                    fills: FillValues | None = None) -> DataFrame:
    """One row per account with the ten profile features.

    ``ticket_rows`` are the scored ticket matches and ``key_taste`` the
    subscription taste per (account, season, location); a key with ``k`` rows
    adds ``k*k*T`` (``k*T`` if linear).  Purchases of equal venue and texts are
    counted first, so that a patron's usual values are found among few counts
    and not among all purchases.
    """
    purchases = subscription_purchases(subscriptions).unionByName(ticket_rows.select(*PURCHASE_COLUMNS))
    fills = fills or fill_values(venue_totals(purchases), centroids)
    counts = purchases.select(
        "account_id", "location", *[F.coalesce(F.col(c), F.lit("None")).alias(c) for c in MODE_TEXT],
        *[F.coalesce(F.col(c), F.lit(getattr(fills, c)).cast("double")).alias(c) for c in MEAN_COLUMNS],
        "music_taste").groupBy("account_id", "location", *MODE_TEXT).agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in MEAN_COLUMNS], F.sum("music_taste").alias("taste"))
    factor = F.lit(1) if linear else F.col("rows")
    terms = key_taste.select("account_id", F.lit(0).cast("bigint").alias("n"), (factor * F.col("music_taste")).alias("taste"))
    stacked = geocode(counts, centroids).withColumns(
        {c: F.coalesce(F.col(c), F.lit(getattr(fills, c)).cast("double")) for c in ("lat", "long")}
    ).unionByName(terms, allowMissingColumns=True).repartition("account_id")

    # One row per usual value to find; the sums are added up from the first of them.
    text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
    values = [*[F.struct(F.col(c).alias("text"), number.alias("number")) for c in MODE_TEXT],
              *[F.struct(text.alias("text"), F.col(c).alias("number")) for c in ("lat", "long")]]
    sums = [*MEAN_COLUMNS, "taste"]
    votes = (stacked.select("account_id", "n", *sums, F.posexplode(F.array(*values)).alias("feature", "value"))
             .groupBy("account_id", "feature", F.col("value.text").alias("text"), F.col("value.number").alias("number"))
             .agg(F.sum("n").alias("n"), *[F.sum(F.when(F.col("feature") == 0, F.col(c))).alias(c) for c in sums]))

    def usual(feature: int, value: str):  # the most votes, ties to the smaller value
        mine = (F.col("feature") == feature) & F.col(value).isNotNull()
        return F.min(F.when(mine, F.struct((-F.col("n")).alias("order"), value)))[value]

    rows = F.sum(F.when(F.col("feature") == 0, F.col("n")))
    profile = votes.groupBy("account_id").agg(
        rows.alias("purchase_count"), *[usual(i, "text").alias(c) for i, c in enumerate(MODE_TEXT)],
        *[(F.sum(c) / rows).alias(c) for c in MEAN_COLUMNS],
        usual(3, "number").alias("lat_sub"), usual(4, "number").alias("long_sub"),
        F.coalesce(F.sum("taste"), F.lit(0)).cast("bigint").alias("music_taste"))
    return profile.select(*PROFILE_COLUMNS)
