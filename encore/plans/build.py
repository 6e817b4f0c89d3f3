"""Shared intermediate results of the feature jobs, built lazily from one tables folder.

The purchase profile feeds the train matrix, the test matrix and the category
codes.  It is written once to the shared work folder and read back, so the
fact tables are aggregated once per build rather than once per consumer, and
later stages restart from the written table if an executor is lost.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import cleaning, features, performers, profile, purchases
from encore.operators.common import scalar
from encore.session import new_work_path
from encore.tables import Tables


class FeatureBuild:
    """The steps from raw tables to feature matrices, each computed once per build.

    Attributes are lazy DataFrames; the whole-table fill values (ticket price
    mean, purchase means and modes) are scalars computed on first use.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, linear_taste: bool = False,
                 recode_categories: bool = False, tables: Tables | None = None):
        self.spark = spark
        self.tables = tables or Tables(spark, tables_dir)
        self.linear_taste = linear_taste
        self.recode_categories = recode_categories

    def _written(self, df: DataFrame, label: str) -> DataFrame:
        """``df`` written below the shared work folder and read back, which cuts its lineage."""
        path = new_work_path(self.spark, label)
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    # cleaned tables
    @cached_property
    def clean_accounts(self) -> DataFrame:
        return cleaning.clean_accounts(self.tables.accounts)

    @cached_property
    def clean_zipcodes(self) -> DataFrame:
        return cleaning.clean_zipcodes(self.tables.zipcodes)

    @cached_property
    def clean_tickets(self) -> DataFrame:
        return cleaning.clean_tickets(self.tables.tickets, self.ticket_price_mean)

    @cached_property
    def ticket_totals(self) -> DataFrame:
        """Tickets counted by programme, so that one pass over them gives every fill value."""
        return self._written(cleaning.ticket_totals(self.tables.tickets), "ticket-totals")

    @cached_property
    def ticket_price_mean(self) -> float | None:
        return scalar(self.ticket_totals.select(F.try_divide(F.sum("s_price_level"), F.sum("c_price_level"))))

    @cached_property
    def subscriptions(self) -> DataFrame:
        subs = self.tables.subscriptions
        return cleaning.recode_package_section(subs) if self.recode_categories else subs

    @cached_property
    def centroids(self) -> DataFrame:
        """Town coordinates, written once so that every reader gets the same means to the last bit."""
        return self._written(cleaning.city_centroid(self.clean_zipcodes), "centroids")

    # programmes and taste
    @cached_property
    def roster(self) -> DataFrame:
        return performers.distinct_roster(self.tables.upcoming_concerts)

    @cached_property
    def scored_concerts(self) -> DataFrame:
        """Past programmes with their overlap, written once: Spark then knows that they are few, and need not shuffle tickets to them."""
        scored = performers.scored_concerts(self.tables.concerts, self.roster)
        return self._written(scored, "scored-concerts")

    @cached_property
    def venue_taste(self) -> DataFrame:
        return performers.venue_season_taste(self.scored_concerts)

    @cached_property
    def key_taste(self) -> DataFrame:
        return purchases.subscription_taste_sum(self.subscriptions, self.venue_taste)

    @cached_property
    def ticket_rows(self) -> DataFrame:
        return purchases.ticket_taste_rows(self.clean_tickets, self.scored_concerts)

    @cached_property
    def subscription_rows(self) -> DataFrame:
        return purchases.subscription_taste_rows(self.subscriptions, self.key_taste)

    @cached_property
    def purchase_taste(self) -> DataFrame:
        return purchases.purchase_taste(self.subscription_rows, self.ticket_rows)

    @cached_property
    def purchase_rows(self) -> DataFrame:
        """Purchase rows without the per-row subscription taste (not needed for the profile)."""
        return profile.subscription_purchases(self.subscriptions).unionByName(
            self.ticket_rows.select(*purchases.PURCHASE_COLUMNS))

    @cached_property
    def venue_totals(self) -> DataFrame:
        tickets = profile.ticket_venue_totals(self.ticket_totals, self.tables.concerts, self.ticket_price_mean)
        return self._written(profile.venue_totals(self.subscriptions).unionByName(tickets), "venue-totals")

    @cached_property
    def venue_towns(self) -> DataFrame:
        """Coordinates of towns with a venue: so few that purchases are geocoded without being shuffled by town."""
        venues = self.venue_totals.select(F.col("location").alias("city"))
        return self._written(self.centroids.join(venues, "city", "left_semi"), "venue-towns")

    @cached_property
    def fills(self) -> profile.FillValues:
        return profile.fill_values(self.venue_totals, self.venue_towns)

    @cached_property
    def profile(self) -> DataFrame:
        return self._written(profile.account_profile(self.subscriptions, self.ticket_rows, self.key_taste,
                                                     self.venue_towns, linear=self.linear_taste, fills=self.fills),
                             "profile")

    # feature matrices
    @cached_property
    def train_spine(self) -> DataFrame:
        return self.tables.train_accounts.select("account_id", "label")

    @cached_property
    def test_spine(self) -> DataFrame:
        return features.test_spine(self.tables.test_accounts)

    @cached_property
    def train_features(self) -> DataFrame:
        return features.joined_features(self.train_spine, self.clean_accounts, self.clean_zipcodes, self.profile)

    @cached_property
    def test_features(self) -> DataFrame:
        return features.joined_features(self.test_spine, self.clean_accounts, self.clean_zipcodes, self.profile)

    @cached_property
    def category_codes(self) -> DataFrame:
        fitted_on = features.profile_features(self.train_spine, self.profile)
        return self._written(features.fit_category_codes(fitted_on), "category-codes")

    @cached_property
    def train_matrix(self) -> DataFrame:
        return features.feature_matrix(self.train_features, self.category_codes)

    @cached_property
    def test_matrix(self) -> DataFrame:
        return features.feature_matrix(self.test_features, self.category_codes)

    def donation_scores(self) -> DataFrame:
        """Train rows scored by the account's largest lifetime donation (0 if none)."""
        best = (self.tables.accounts.groupBy("account_id")
                    .agg(F.max("amount_donated_lifetime").alias("_best")))
        return (self.train_spine.join(best, "account_id", "left")
                    .select("account_id", "label", F.coalesce("_best", F.lit(0.0)).alias("score")))
