"""Comparison helpers for tests."""

from __future__ import annotations

import math
from collections import Counter

import duckdb


def duck_views(folder: str, names=("consumptions", "firm_list", "users", "owner_changes", "reading_feed")):
    """A DuckDB connection with the tables of ``folder`` registered as views."""
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value, digits):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if digits is not None and value != 0 and math.isfinite(value):
            return round(value, digits - 1 - int(math.floor(math.log10(abs(value)))))
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def multiset(rows, digits=None) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_rows, expected_rows, limit: int = 5, digits: int | None = None):
    """Rows equal as multisets; ``digits`` rounds doubles to that many significant digits,
    for sums whose last bits depend on the order of addition."""
    got, want = multiset(spark_rows, digits), multiset(expected_rows, digits)
    if got != want:
        extra = list((got - want).items())[:limit]
        missing = list((want - got).items())[:limit]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {missing}"
        )


def assert_close_rows(spark_rows, expected_rows, rel_tol: float = 1e-9):
    """Rows equal when paired on their non-double fields, doubles within ``rel_tol``."""

    def split(row):
        key = tuple("<float>" if isinstance(v, float) else _norm(v, None) for v in row)
        return key, [v for v in row if isinstance(v, float)]

    got = sorted((split(r) for r in spark_rows), key=lambda kv: repr(kv[0]))
    want = sorted((split(r) for r in expected_rows), key=lambda kv: repr(kv[0]))
    assert [k for k, _ in got] == [k for k, _ in want], "rows differ outside their doubles"
    for (key, a), (_, b) in zip(got, want):
        for x, y in zip(a, b):
            assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9), f"{key}: {x} != {y}"
