"""Hand-worked cases for the column functions."""

import pytest
from pyspark.sql import functions as F

from encore.functions import (
    digits_or_zero,
    extract_names,
    flag_to_int,
    leading_year,
    normalize_line_breaks,
    price_level_number,
    title_case,
    zip_prefix,
)
from encore.operators.cleaning import clean_tickets


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def apply(spark, values, fn, dtype="string"):
    return [r[0] for r in one_column(spark, values, dtype).select(fn(F.col("x"))).collect()]


@pytest.mark.parametrize("text, names", [
    ("Ann McKay, conductor, Bo Kim, cello", ["Ann McKay", "Bo Kim"]),
    ("Dr. Ann B. Lee", ["Dr. Ann B. Lee"]),
    ("Lee, Ann", ["Lee, Ann"]),
    ("Jean-Luc Roy", ["Luc Roy"]),
    ("North Bay Opera Center", ["North Bay Opera"]),
    ("José Ruiz", []),
    ("None", []),
    ("Ann Lee\rBo Kim", ["Ann Lee\rBo"]),
    ("Ann Lee", ["Ann Lee"]),
    ("ann lee, Bo KIM", []),
])
def test_extract_names(spark, text, names):
    assert apply(spark, [text], extract_names) == [names]


def test_line_breaks_keep_names_apart(spark):
    got = apply(spark, ["Ann Lee\rBo Kim"], lambda c: extract_names(normalize_line_breaks(c)))
    assert got == [["Ann Lee", "Bo Kim"]]
    assert apply(spark, ["a\rb\nc", None], normalize_line_breaks) == ["a, b\nc", None]


def test_zip_cleanup(spark):
    values = ["94704-1234", "02139", "K1A 0B1", "+12", None, " 94704", "94-", "-94"]
    assert apply(spark, values, zip_prefix) == ["94704", "02139", "K1A 0B1", "+12", None, " 94704", "94", ""]
    assert apply(spark, values, lambda c: digits_or_zero(zip_prefix(c))) == [94704, 2139, 0, 0, 0, 0, 94, 0]


def test_leading_year(spark):
    assert apply(spark, ["1998/6/15 00:00", "6/15/1998", None, "abc/1", "2001"], leading_year) == [1998, 6, None, None, 2001]


def test_title_case(spark):
    values = ["WINSTON-SALEM O'FALLON 29PALMS", "ÑORA VALE", "", None]
    got = apply(spark, values, title_case)
    assert got == ["Winston-Salem O'Fallon 29Palms", "Ñora Vale", "", None]
    assert apply(spark, got, title_case) == got


def test_flag_to_int(spark):
    assert apply(spark, [True, False, None], flag_to_int, "boolean") == [1, 0, -1]


def test_price_levels_and_ticket_mean(spark):
    values = ["1", "4.0", "10", "7", "GA", None, " 3", "A1", "", "5"]
    assert apply(spark, values, price_level_number) == [1.0, 4.0, 10.0, None, None, None, 3.0, None, None, None]
    tickets = spark.createDataFrame(
        [("a", v, 1.0, None, "s", "l", 1, "no") for v in ["1", "4.0", "10", "7", "GA", None]],
        "account_id string, price_level string, no_seats double, marketing_source string, season string, "
        "location string, set int, multiple_tickets string")
    got = [r.price_level for r in clean_tickets(tickets).collect()]
    assert got == [1.0, 4.0, 10.0, 5.0, 5.0, 5.0]
