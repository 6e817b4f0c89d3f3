"""Compare a Spark result with a DuckDB result as multisets of rows, floats within a tolerance."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["accounts", "zipcodes", "concerts", "upcoming_concerts", "subscriptions", "tickets",
          "train_accounts", "test_accounts", "submission_template", "documents"]


def data_dir(name: str) -> str:
    """A folder below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_normal(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float)
                 else (1, float(v)) if isinstance(v, int) and not isinstance(v, bool) else (2, str(v))
                 for v in row)


def same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> str | None:
    """None when equal as multisets; otherwise a short description of the first difference."""
    if list(actual.columns) != list(expected.columns):
        return f"columns {list(actual.columns)} != {list(expected.columns)}"
    if len(actual) != len(expected):
        return f"row count {len(actual)} != {len(expected)}"
    a = sorted(_rows(actual), key=_sort_key)
    e = sorted(_rows(expected), key=_sort_key)
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if va is None or ve is None:
                if va is not ve:
                    return f"row {ra} != {re_}"
            elif isinstance(va, float) or isinstance(ve, float):
                if not math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol):
                    return f"row {ra} != {re_}"
            elif va != ve:
                return f"row {ra} != {re_}"
    return None
