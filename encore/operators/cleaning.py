"""Cleaning of the raw patron, postal-code and ticket tables, and venue recodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.text import (
    digits_or_zero,
    flag_to_int,
    leading_year,
    price_level_number,
    recode,
    title_case,
    zip_prefix,
)
from encore.operators.common import scalar

# Venue names as sold, mapped to the town names used for geocoding.
LOCATION_TOWNS = {
    "Berkeley Saturday": "Berkeley",
    "Berkeley Sunday": "Berkeley",
    "Orange County": "Orange",
    "Contra Costa": "Costa",
}

# Subscription package families.
PACKAGE_FAMILIES = {
    "Quartet CC": "Quartet",
    "Quartet B": "Quartet",
    "Quartet A": "Quartet",
    "Trio A": "Trio",
    "Trio B": "Trio",
}

# Seating-section families ("Boxes House left" is spelled with a lower-case l).
SECTION_FAMILIES = {
    "Premium Orchestra": "Orchestra",
    "Orchestra Rear": "Orchestra",
    "Orchestra Front": "Orchestra",
    "Balcony Front": "Balcony",
    "Balcony Rear": "Balcony",
    "Boxes House Right": "Box",
    "Boxes House left": "Box",
}


def billing_zip_number(billing_zip: Column) -> Column:
    """A billing zip as an integer, cut at its first hyphen; 0 if null or not all ASCII digits."""
    return digits_or_zero(zip_prefix(F.coalesce(billing_zip, F.lit("0"))))


def clean_accounts(accounts: DataFrame) -> DataFrame:
    """Drop the shipping and relationship columns; billing zip to an integer, first donation to a year."""
    return accounts.select(
        "account_id",
        billing_zip_number(F.col("billing_zip_code")).alias("billing_zip_code"),
        "billing_city",
        "amount_donated_2013",
        "amount_donated_lifetime",
        "no_donations_lifetime",
        leading_year(F.col("first_donated")).alias("first_donated"),
    )


def clean_zipcodes(zipcodes: DataFrame) -> DataFrame:
    """Title-case town names and code the decommissioned flag 1, 0 or -1."""
    return zipcodes.select(
        "zipcode", "zip_code_type",
        title_case(F.col("city")).alias("city"),
        "state", "lat", "long",
        flag_to_int(F.col("decommisioned")).alias("decommissioned"),
        "tax_returns_filed", "estimated_population", "total_wages",
    )


def ticket_price_mean(tickets: DataFrame):
    """Mean of the readable price levels over the whole tickets table (None if none)."""
    return scalar(tickets.select(F.avg(price_level_number(F.col("price_level")))))


def ticket_totals(tickets: DataFrame) -> DataFrame:
    """Rows, seats and readable price levels by season, set and venue: all that fill values need from the tickets."""
    level = price_level_number(F.col("price_level"))
    return tickets.groupBy("season", "set", "location").agg(
        F.count(F.lit(1)).alias("n"), F.sum("no_seats").alias("s_no_seats"), F.count("no_seats").alias("c_no_seats"),
        F.sum(level).alias("s_price_level"), F.count(level).alias("c_price_level"))


def clean_tickets(tickets: DataFrame, price_mean: float | None = None) -> DataFrame:
    """Price-level text to a number, gaps filled with the mean over all tickets.

    The mean is one scalar aggregate over the ticket table (taken before any
    join), computed here unless the caller passes it.
    """
    if price_mean is None:
        price_mean = ticket_price_mean(tickets)
    level = price_level_number(F.col("price_level"))
    return tickets.select(
        "account_id",
        F.coalesce(level, F.lit(price_mean).cast("double")).alias("price_level"),
        "no_seats", "marketing_source", "season", "location", "set", "multiple_tickets",
    )


def recode_location(location):
    """Venue name to geocoding town; other values and nulls pass unchanged."""
    return recode(location, LOCATION_TOWNS)


def recode_package_section(subscriptions: DataFrame) -> DataFrame:
    """Collapse packages and sections into their families (exact, case-sensitive)."""
    return subscriptions.withColumns({
        "package": recode(F.col("package"), PACKAGE_FAMILIES),
        "section": recode(F.col("section"), SECTION_FAMILIES),
    })


def city_centroid(clean_zips: DataFrame) -> DataFrame:
    """Mean coordinates per town name over all postal codes, ignoring state."""
    return clean_zips.groupBy("city").agg(F.avg("lat").alias("lat"), F.avg("long").alias("long"))
