"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def null_safe_keys(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    """Join condition where each left column equals its right column, null matching null."""
    cond = None
    for lcol, rcol in pairs:
        term = left[lcol].eqNullSafe(right[rcol])
        cond = term if cond is None else cond & term
    return cond


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate result."""
    row = df.first()
    return None if row is None else row[0]
