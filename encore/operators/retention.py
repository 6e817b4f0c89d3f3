"""How long new subscribers stay: the base rate behind every renewal score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def subscriber_retention(subscriptions: DataFrame) -> DataFrame:
    """Subscribers of each cohort in every season since its first, with those who lapsed or returned.

    A cohort is all accounts with the same first season.  Rows without a season are left out.
    Accounts are first reduced to the list of their seasons and equal lists are counted, so what
    is expanded by season depends on the number of different lists.
    """
    held = subscriptions.where(F.col("season").isNotNull()).select("account_id", "season")
    # One row per season, so a single task can number them.
    everything = Window.partitionBy(F.lit(0))
    seasons = held.select("season").distinct().select(
        "season", F.row_number().over(everything.orderBy("season")).alias("place"), F.count("*").over(everything).cast("int").alias("last"))
    lists = (held.join(seasons, "season").groupBy("account_id", "last").agg(F.sort_array(F.collect_set("place")).alias("places"))
                 .groupBy("last", "places").agg(F.count(F.lit(1)).alias("accounts")))
    since = lists.select("places", "accounts", F.get("places", F.lit(0)).alias("first"),
                         F.explode(F.sequence(F.get("places", F.lit(0)), "last")).alias("place"))
    now, before = F.array_contains("places", F.col("place")), F.array_contains("places", F.col("place") - 1)
    count = lambda which: F.sum(F.when(which, F.col("accounts")).otherwise(0))
    counts = since.groupBy("first", "place").agg(
        F.sum("accounts").alias("cohort_size"), count(now).alias("subscribers"), count(before & ~now).alias("lapsed"),
        count(now & ~before & (F.col("place") > F.col("first"))).alias("returned"))
    return (counts.join(seasons.select(F.col("place").alias("first"), F.col("season").alias("cohort")), "first")
                  .join(seasons.select("place", "season"), "place")
                  .select("cohort", "season", (F.col("place") - F.col("first")).alias("seasons_since"), "cohort_size",
                          "subscribers", "lapsed", "returned", (F.col("subscribers") / F.col("cohort_size")).alias("retention")))
