"""Who has heard which performers: the audience of upcoming concerts, and performers who share one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.common import scalar
from encore.operators.performers import concert_performers, text_names
from encore.operators.purchases import join_subscription_concerts, join_ticket_concerts
from encore.session import ensure_checkpoint_dir

PROGRAMME_KEYS = ["season", "set", "location"]
PATRONS_AT_ONCE = 2_048


def performers_again(concerts: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Past programmes with a performer of an upcoming concert.

    One row per (season, set, location); ``again`` lists each upcoming set with the names that both share.
    """
    coming = text_names(upcoming, "set", "who", normalize=False).select(F.col("set").alias("coming"), "name").distinct()
    shared = concert_performers(concerts).select("who", "name").join(coming, "name").select("who", "name", "coming").distinct()
    by_set = concerts.join(shared, "who").groupBy(*PROGRAMME_KEYS, "coming").agg(F.collect_set("name").alias("names"))
    return by_set.groupBy(*PROGRAMME_KEYS).agg(F.collect_list(F.struct("coming", "names")).alias("again"))


def upcoming_concert_audience(tickets: DataFrame, subscriptions: DataFrame, concerts: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Per patron and upcoming set: performers and programmes heard before, and the last season of these.

    A ticket counts for the programme that it names, a subscription for all programmes of its
    season and venue.  Every programme counts once per patron, however often it was bought.
    """
    again = performers_again(concerts, upcoming)
    by_ticket = join_ticket_concerts(tickets.select("account_id", *PROGRAMME_KEYS), again, carry=())
    # The set of a subscription is that of each programme it covers.
    covered = again.select("season", "location", F.col("set").alias("_set"), F.lit(True).alias("_covered"))
    by_subscription = join_subscription_concerts(subscriptions.select("account_id", "season", "location").distinct(), covered,
                                                 carry=("_set", "_covered")).where("_covered").drop("_covered")
    # Repeats go before the names come in, so tasks hold keys only.
    once = by_ticket.unionByName(by_subscription.withColumnRenamed("_set", "set")).dropDuplicates(["account_id", *PROGRAMME_KEYS])
    heard = join_ticket_concerts(once, again, carry=("again",))
    sets = heard.select("account_id", "season", F.explode("again").alias("a"))
    return sets.groupBy("account_id", F.col("a.coming").alias("set")).agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("a.names")))).cast("bigint").alias("performers_heard"),
        F.count(F.lit(1)).alias("programmes_heard"), F.max("season").alias("last_season"))


def performers_heard(tickets: DataFrame, subscriptions: DataFrame, concerts: DataFrame, names: list[str]) -> DataFrame:
    """Per patron, the places in ``names`` of all performers heard by ticket or subscription."""
    places = concerts.sparkSession.createDataFrame(list(enumerate(names)), "place int, name string")
    played = concerts.join(concert_performers(concerts).select("who", "name").distinct().join(places, "name"), "who")
    programmes = played.groupBy(*PROGRAMME_KEYS).agg(F.sort_array(F.collect_set("place")).alias("heard"))
    venues = played.groupBy("season", "location").agg(F.sort_array(F.collect_set("place")).alias("heard"))
    by_ticket = join_ticket_concerts(tickets.select("account_id", *PROGRAMME_KEYS).distinct(), programmes, carry=("heard",))
    by_subscription = join_subscription_concerts(subscriptions.select("account_id", "season", "location").distinct(), venues, carry=("heard",))
    heard = by_ticket.select("account_id", "heard").unionByName(by_subscription.select("account_id", "heard"))
    return heard.where(F.col("heard").isNotNull()).groupBy("account_id").agg(F.array_distinct(F.flatten(F.collect_set("heard"))).alias("heard"))


def common_patrons(heard: DataFrame, n_names: int) -> DataFrame:
    """Patrons who heard both performers ``a`` and ``b`` (places, ``a <= b``), as far as there are any.

    Tasks add up products of patron-by-performer matrices, so no pair is written per patron.  A
    task holds one count per pair of performers, like the result; their number is set by the programme.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((n_names, n_names), "i8")
        for batch in batches:
            for start in range(0, batch.num_rows, PATRONS_AT_ONCE):
                lists = batch.column(0).slice(start, PATRONS_AT_ONCE)
                seen = np.zeros((len(lists), n_names), "f4")
                seen[np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()] = 1
                both += (seen.T @ seen).astype("i8")
        a, b = np.nonzero(np.triu(both))
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(both[a, b])], names=["a", "b", "shared"])

    return heard.select("heard").mapInArrow(count, "a int, b int, shared long").groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def shared_audiences(tickets: DataFrame, subscriptions: DataFrame, concerts: DataFrame) -> DataFrame:
    """Pairs of performers whom the same patrons have heard, with how far that exceeds chance.

    ``lift`` is 1 where the two audiences overlap as if drawn independently from all patrons
    who heard anyone; ``played_together`` marks pairs that one programme lists.
    """
    spark = concerts.sparkSession
    ensure_checkpoint_dir(spark)
    performers = concert_performers(concerts).select("who", "name").distinct()
    # The programme's performers: a list that grows with concerts given, not with patrons.
    names = [r.name for r in performers.select("name").distinct().orderBy("name").collect()]
    heard = performers_heard(tickets, subscriptions, concerts, names).checkpoint()
    counts = common_patrons(heard, len(names)).checkpoint()
    patrons = scalar(heard.agg(F.count(F.lit(1))))
    alone = lambda place, count: counts.where("a = b").select(F.col("a").alias(place), F.col("shared").alias(count))
    name = lambda place: F.get(F.lit(names).cast("array<string>"), F.col(place))
    pairs = counts.where("a < b").join(alone("a", "patrons_a"), "a").join(alone("b", "patrons_b"), "b").select(
        name("a").alias("performer_a"), name("b").alias("performer_b"), "patrons_a", "patrons_b", "shared",
        (F.col("shared") * F.lit(float(patrons)) / (F.col("patrons_a") * F.col("patrons_b"))).alias("lift"))
    listed = performers.groupBy("who").agg(F.collect_set("name").alias("names"))
    together = performers.withColumnRenamed("name", "performer_a").join(listed, "who").select(
        "performer_a", F.explode("names").alias("performer_b")).where("performer_a < performer_b").distinct().withColumn("played_together", F.lit(True))
    return pairs.join(together, ["performer_a", "performer_b"], "left").withColumn("played_together", F.coalesce("played_together", F.lit(False)))
