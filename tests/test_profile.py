"""The hand-worked account profile: invented patrons A-E, three concerts, three postal codes."""

import math

import pytest

from encore.plans import jobs
from encore.plans.build import FeatureBuild
from tests.tables import write_tables

S = "2013-2014"
ROWS = {
    "upcoming_concerts": [("2014-2015", "Opening", 1, "Ann Lee, conductor, Bo Kim, cello", "Music")],
    "concerts": [
        (S, "One", 1, "Ann Lee, conductor\rBo Kim, cello", "Music", "Berkeley Sunday"),
        (S, "Two", 2, "Ann Lee, conductor\rCy Fox, tenor", "Music", "Berkeley Sunday"),
        (S, "Three", 1, "Cy Fox, tenor", "Music", "Peninsula"),
    ],
    "zipcodes": [
        (94704, "STANDARD", "BERKELEY", "CA", 37.0, -122.0, False, 1.0, 2.0, 3.0),
        (94705, "STANDARD", "BERKELEY", "CA", 38.0, -123.0, None, 1.0, 2.0, 3.0),
        (92866, "STANDARD", "ORANGE", "CA", 33.0, -117.0, True, 1.0, 2.0, 3.0),
    ],
    "subscriptions": [
        ("A", S, "Quartet A", 2.0, "Berkeley Sunday", "Balcony Front", 2.0, 1.0, "yes"),
        ("A", S, "Quartet A", 2.0, "Berkeley Sunday", "Balcony Front", 4.0, 3.0, "yes"),
        ("B", S, "Full", None, "Orange County", None, None, None, "no"),
        ("C", S, "Trio A", 1.0, None, "Box", 4.0, 2.0, "no"),
    ],
    "tickets": [
        ("A", "1", 4.0, None, S, "Berkeley Sunday", 1, "no"),
        ("D", "GA", 2.0, None, S, "Peninsula", 1, "no"),
        ("D", "4", 6.0, None, S, "Peninsula", 9, "no"),
    ],
    "accounts": [(a, None, "94704-0000", None, "BERKELEY", None, 10.0, 20.0, 2, "1999/1/1 0:00")
                 for a in "ABCDE"],
    "train_accounts": [(a, i % 2) for i, a in enumerate("ABCDE")],
    "test_accounts": [("A",), ("E",), ("Z",)],
    "submission_template": [("A",), ("Q",)],
}

EXPECTED = {  # purchase_count, package, no_seats, section, multiple_subs, price, tier, lat, long, taste
    "A": (3, "Quartet A", 8 / 3, "Balcony Front", "yes", 7 / 3, 4 / 3, 37.5, -122.5, 14),
    "B": (1, "Full", 2.2, "None", "no", 2.7, 1.2, 33.0, -117.0, 0),
    "C": (1, "Trio A", 1.0, "Box", "no", 4.0, 2.0, 37.5, -122.5, 0),
    "D": (1, "None", 2.0, "None", "no", 2.5, 0.0, 37.5, -122.5, 0),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("profile")), ROWS)


def close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def test_profile_matches_hand_worked_values(spark, folder):
    rows = {r.account_id: tuple(r)[1:] for r in jobs.account_profile(spark, folder).collect()}
    assert set(rows) == set(EXPECTED)
    for account, expected in EXPECTED.items():
        assert all(close(a, b) for a, b in zip(rows[account], expected)), (account, rows[account])


def test_linear_taste_option(spark, folder):
    rows = {r.account_id: r.music_taste for r in jobs.account_music_taste_linear(spark, folder).collect()}
    assert rows == {"A": 8, "B": 0, "C": 0, "D": 0}
    squared = {r.account_id: r.music_taste for r in jobs.account_music_taste(spark, folder).collect()}
    assert squared == {"A": 14, "B": 0, "C": 0, "D": 0}


def test_recode_option_changes_families(spark, folder):
    build = FeatureBuild(spark, folder, recode_categories=True)
    rows = {r.account_id: (r.package, r.section) for r in build.profile.collect()}
    assert rows["A"] == ("Quartet", "Balcony") and rows["C"] == ("Trio", "Box")


def test_account_without_history_gets_fills_and_codes(spark, folder):
    spine = {r.account_id: tuple(r)[2:] for r in jobs.spine_profile_features(spark, folder).collect()}
    assert spine["E"] == (0, "None", -1.0, "None", "None", -1.0, -1.0, 0.0, 0.0, 0)
    codes = {(r.column, r.value): r.code for r in FeatureBuild(spark, folder).category_codes.collect()}
    assert [codes[("package", v)] for v in ["Full", "None", "Quartet A", "Trio A"]] == [0, 1, 2, 3]
    test_codes = {r.id: (r.package_code, r.section_code, r.multiple_subs_code)
                  for r in jobs.matrix_category_codes(spark, folder).collect()}
    assert set(test_codes) == {"A", "E", "Z"}
    assert test_codes["E"][0] == codes[("package", "None")]


def test_submission_ids_pair_by_key(spark, folder):
    assert [r.id for r in jobs.submission_rows(spark, folder).collect()] == ["A"]


def test_usual_values_count_over_all_venues_and_ties_go_to_the_smaller(spark, tmp_path):
    """One patron (made up) whose most frequent package is never the most frequent of one venue."""
    def bought(package, location, section):
        return ("A", S, package, 1.0, location, section, 1.0, 1.0, "yes")

    subscriptions = ([bought("Full", "Berkeley Sunday", "Box")] * 3 + [bought("Trio A", "Berkeley Sunday", "Box")] * 2
                     + [bought("Trio A", "Orange County", "Balcony")] * 2 + [bought("Duo", "Orange County", "Balcony")] * 3)
    build = FeatureBuild(spark, write_tables(spark, str(tmp_path), ROWS | {"subscriptions": subscriptions, "tickets": []}))
    row, = build.profile.collect()
    assert (row.purchase_count, row.package, row.section, row.lat_sub, row.long_sub) == (10, "Trio A", "Balcony", 33.0, -122.5)


def test_only_towns_with_a_venue_are_joined_to_purchases(spark, folder, tmp_path):
    elsewhere = [(10000 + i, "STANDARD", f"TOWN {i}", "NY", 1.0, 2.0, False, 1.0, 2.0, 3.0) for i in range(20)]
    build = FeatureBuild(spark, write_tables(spark, str(tmp_path), ROWS | {"zipcodes": ROWS["zipcodes"] + elsewhere}))
    assert {r.city for r in build.venue_towns.collect()} == {"Berkeley", "Orange"}
    assert build.profile.count() == FeatureBuild(spark, folder).profile.count()
