"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd


def duck(base: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` with every ``*.parquet`` table of ``base`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(base):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base, name)}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (0, "")
        return (1, round(value, 6))
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None)
        if value.time() == dt.time(0):
            return (1, value.date().isoformat())
        return (1, value.isoformat())
    if isinstance(value, dt.date):
        return (1, value.isoformat())
    if value is pd.NaT:
        return (0, "")
    return (1, value)


def _alike(a: tuple, b: tuple) -> bool:
    """Equal rows; doubles on either side of a rounding boundary are equal too."""
    return all(x == y or (isinstance(x[1], float) and isinstance(y[1], float) and abs(x[1] - y[1]) < 1.5e-6)
               for x, y in zip(a, b))


def rows_of(frame: pd.DataFrame, columns) -> list:
    out = []
    for rec in frame[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (v is pd.NA or v is pd.NaT) else v) for v in rec))
    return sorted(out, key=repr)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False) -> None:
    """Equal as multisets (or as sequences) with doubles compared to 6 decimals."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in actual.itertuples(index=False, name=None)]
        e = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False, name=None)]
    else:
        a, e = rows_of(actual, cols), rows_of(expected, cols)
    diffs = [(x, y) for x, y in zip(a, e) if not _alike(x, y)]
    assert not diffs, diffs[:5]


def assert_matches_sql(df, base: str, sql: str, ordered: bool = False) -> None:
    assert_same_rows(df.toPandas(), duck(base, sql), ordered=ordered)
