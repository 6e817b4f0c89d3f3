"""Text cleanup expressions for postal codes, years, town names, flags and prices."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.names import WHITESPACE, WHITESPACE_CHARS

_ALL_DIGITS = r"\A[0-9]+\z"
_INTEGER = r"\A" + WHITESPACE + r"*[+-]?[0-9]+" + WHITESPACE + r"*\z"
_DECIMAL = (r"\A" + WHITESPACE + r"*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
            + WHITESPACE + r"*\z")
_EDGE_SPACE = r"\A" + WHITESPACE + r"+|" + WHITESPACE + r"+\z"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def is_blank(text: Column) -> Column:
    """True for null text and for text made only of white space."""
    return text.isNull() | ~text.rlike("[^" + WHITESPACE_CHARS + "]")


def zip_prefix(zip_text: Column) -> Column:
    """Text before the first hyphen, or all of it; ``94704-1234`` gives ``94704``."""
    return F.substring_index(zip_text, "-", 1)


def digits_or_zero(text: Column) -> Column:
    """Integer value of all-ASCII-digit text, leading zeros dropped; anything else 0."""
    return F.coalesce(F.when(text.rlike(_ALL_DIGITS), text.try_cast("bigint")), F.lit(0).cast("bigint"))


def leading_year(date_text: Column) -> Column:
    """The integer before the first slash (``1998/6/15 0:00`` gives 1998); no date parsing."""
    head = F.substring_index(date_text, "/", 1)
    return F.when(head.rlike(_INTEGER), strip_space(head).try_cast("bigint"))


def title_case(text: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Digits, hyphens, apostrophes and spaces end a run, so ``29PALMS`` gives
    ``29Palms`` and ``O'FALLON`` gives ``O'Fallon``.
    """
    runs = F.regexp_extract_all(text, F.lit(r"(\p{L}+|\P{L}+)"), 0)
    cased = F.transform(runs, lambda run: F.when(
        run.rlike(r"\A\p{L}"),
        F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30))),
    ).otherwise(run))
    return F.when(text.isNotNull(), F.array_join(cased, ""))


def flag_to_int(flag: Column) -> Column:
    """True 1, false 0, missing -1."""
    return F.coalesce(flag.cast("int"), F.lit(-1))


def price_level_number(price_text: Column) -> Column:
    """Price-level text that contains a digit 0-4, read as a number; otherwise null.

    The test is a substring test: ``10`` and ``A1`` pass it, ``5``, ``GA`` and
    the empty text do not.  Passing text that is not a decimal number (``A1``)
    also gives null.
    """
    readable = price_text.rlike(_DECIMAL)
    return F.when(price_text.rlike("[0-4]") & readable, strip_space(price_text).try_cast("double"))


def recode(value: Column, mapping: Mapping[str, str]) -> Column:
    """Exact-match replacement; values not in ``mapping`` (and nulls) pass unchanged."""
    expr = None
    for source, target in mapping.items():
        expr = (F.when(value == source, F.lit(target)) if expr is None
                else expr.when(value == source, F.lit(target)))
    return value if expr is None else expr.otherwise(value)
