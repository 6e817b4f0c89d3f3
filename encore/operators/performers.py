"""Performer names, next season's roster and the roster overlap of past programmes.

Each distinct programme text is scored once; joins then carry the score, so the
regular expression never runs per ticket or per subscription.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.names import extract_names, normalize_line_breaks


def text_names(df: DataFrame, key: str, text: str, normalize: bool) -> DataFrame:
    """One row per (key, match): ``position`` counts matches from 0, ``name`` is the match."""
    source = F.col(text)
    if normalize:
        source = normalize_line_breaks(source)
    return (df.where(F.col(text).isNotNull())
              .select(key, F.posexplode(extract_names(source)).alias("position", "name")))


def concert_performers(concerts: DataFrame) -> DataFrame:
    """Names of each distinct past programme text, line breaks read as separators."""
    whos = concerts.select("who").distinct()
    return text_names(whos, "who", "who", normalize=True)


def programme_names(concerts: DataFrame, normalize: bool = False) -> DataFrame:
    """Names of each distinct programme text, the text as stored."""
    whos = concerts.select("who").distinct()
    return text_names(whos, "who", "who", normalize=normalize)


def distinct_roster(upcoming: DataFrame) -> DataFrame:
    """Every distinct name in next season's programme (line breaks left as they are)."""
    return (upcoming.where(F.col("who").isNotNull())
                    .select(F.explode(extract_names(F.col("who"))).alias("name"))
                    .distinct())


def concert_roster_overlap(concerts: DataFrame, roster: DataFrame) -> DataFrame:
    """Per distinct programme text (null included): distinct names shared with the roster."""
    whos = concerts.select("who").distinct()
    names = concert_performers(concerts).select("who", "name").distinct()
    matched = (names.join(roster.select("name").distinct(), "name", "left_semi")
                    .groupBy("who").agg(F.count(F.lit(1)).cast("int").alias("overlap")))
    return (whos.join(matched, "who", "left")
                .select("who", F.coalesce("overlap", F.lit(0)).alias("overlap")))


def scored_concerts(concerts: DataFrame, roster: DataFrame) -> DataFrame:
    """Concert rows (season, set, location, who) with the overlap of their text; null text scores 0."""
    overlap = concert_roster_overlap(concerts, roster)
    rows = concerts.select("season", "set", "location", "who")
    return (rows.join(overlap, rows["who"].eqNullSafe(overlap["who"]), "left")
                .select("season", "set", "location", rows["who"],
                        F.coalesce(overlap["overlap"], F.lit(0)).cast("bigint").alias("overlap")))


def venue_season_taste(scored: DataFrame) -> DataFrame:
    """Per (season, location), both non-null: number of concert rows and their summed overlap."""
    return (scored.where(F.col("season").isNotNull() & F.col("location").isNotNull())
                  .groupBy("season", "location")
                  .agg(F.count(F.lit(1)).alias("concerts"), F.sum("overlap").alias("taste_total")))
