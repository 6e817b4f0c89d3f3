"""Joins that lose rows, subscribers who lapse and performers who share an audience, on small invented tables."""

import pytest
from pyspark.sql import functions as F

from encore.operators import links
from encore.plans import jobs
from encore.tables import Tables, table_path
from tests.compare import same_rows
from tests.tables import write_tables


def subscription(account, season, location="Berkeley Sunday"):
    return (account, season, None, None, location, None, None, None, None)


def ticket(account, season, number, location="Berkeley Sunday"):
    return (account, None, None, None, season, location, number, None)


ROWS = {
    "concerts": [("2001", "one", 1, "Ann Lee, piano\rBo Chan, cello", "w", "Berkeley Sunday"),
                 ("2001", "two", 2, "Cy Dunn, viola", "w", "Berkeley Sunday"),
                 ("2002", "three", 1, "Bo Chan, cello", "w", None)],
    "tickets": [ticket("a", "2001", 1), ticket("a", "2001", 1), ticket("b", "2001", 2), ticket("b", "2002", 1, None), ticket("c", "2009", 1)],
    "subscriptions": [subscription("a", "2001"), subscription("d", "2001"), subscription("d", "2003"), subscription("e", "2002"),
                      subscription("e", None)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("links")), ROWS)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("empty")), {})


def test_subscribers_who_lapse_and_return(spark, folder, empty):
    found = {(r.cohort, r.season): tuple(r)[2:] for r in jobs.subscriber_retention(spark, folder).collect()}
    assert found == {("2001", "2001"): (0, 2, 2, 0, 0, 1.0), ("2001", "2002"): (1, 2, 0, 2, 0, 0.0), ("2001", "2003"): (2, 2, 1, 0, 1, 0.5),
                     ("2002", "2002"): (0, 1, 1, 0, 0, 1.0), ("2002", "2003"): (1, 1, 0, 1, 0, 0.0)}
    assert jobs.subscriber_retention(spark, empty).count() == 0


def test_performers_heard_by_the_same_patrons(spark, folder, empty):
    found = {(r.performer_a, r.performer_b): tuple(r)[2:] for r in jobs.shared_audiences(spark, folder).collect()}
    # Patrons a and d heard all three by subscription, b heard Chan and Dunn by ticket.
    assert found == {("Ann Lee", "Bo Chan"): (2, 3, 2, 1.0, True), ("Ann Lee", "Cy Dunn"): (2, 3, 2, 1.0, False),
                     ("Bo Chan", "Cy Dunn"): (3, 3, 3, 1.0, False)}
    assert jobs.shared_audiences(spark, empty).count() == 0


def test_repeated_rows_change_no_audience(spark, folder, tmp_path):
    twice = write_tables(spark, str(tmp_path), {name: rows * 2 for name, rows in ROWS.items()})
    assert same_rows(jobs.shared_audiences(spark, twice).toPandas(), jobs.shared_audiences(spark, folder).toPandas()) is None


def test_lost_rows_are_kept_unchanged(spark, folder, empty, tmp_path):
    lost = str(tmp_path / "lost")
    counts = {r.link: r for r in jobs.link_coverage(spark, folder, lost).collect()}
    assert len(counts) == 8 and tuple(counts["ticket_programme"])[1:] == (5, 1, 0, 4)
    assert tuple(counts["subscription_programme"])[1:] == (5, 3, 2, 4) and tuple(counts["test_account"])[1:] == (0, 0, 0, 0)
    kept = spark.read.parquet(table_path(lost, "ticket_programme"))
    assert same_rows(kept.toPandas(), Tables(spark, folder).tickets.where(F.col("season") == "2009").toPandas()) is None
    for name, row in counts.items():
        assert spark.read.parquet(table_path(lost, name)).count() == row.unmatched
    assert all(tuple(r)[1:] == (0, 0, 0, 0) for r in jobs.link_coverage(spark, empty).collect())


def test_lost_rows_are_found_by_their_few_keys(spark, folder):
    """Rows with a null key have no partner where nulls do not match; repeats share one key."""
    link = links.Link("set_season", "subscriptions", "concerts", ("season",), ("season",))
    tables = Tables(spark, folder)
    partners = links.key_partners(tables.subscriptions, tables.concerts, link)
    assert {tuple(r) for r in partners.collect()} == {("2001", 2, 2), ("2002", 1, 1), ("2003", 1, 0), (None, 1, 0)}
    lost = links.unmatched_rows(tables.subscriptions, partners.where("_partners = 0"), link)
    assert sorted((r.account_id, r.season) for r in lost.collect()) == [("d", "2003"), ("e", None)]
