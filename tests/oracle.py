"""Compare a Spark result with specification SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from vaultflow.schemas import TABLES


def duck(sf_dir: str, extra_tables: tuple[str, ...] = ()) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in (*TABLES, "transfer_legs", *extra_tables):
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    return tuple(
        (0, round(v, 3)) if isinstance(v, float) else (1, "") if v is None else (2, str(v)) for v in row
    )


def _tolerant_equal(got: Counter, want: Counter) -> bool:
    """Row multisets equal when floats may differ in their last digits."""
    a = sorted(got.elements(), key=_sort_key)
    b = sorted(want.elements(), key=_sort_key)
    return len(a) == len(b) and all(
        len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y)) for x, y in zip(a, b)
    )


def assert_same(df, con, sql: str, columns: list[str] | None = None) -> None:
    if columns is not None:
        assert df.columns == columns, (df.columns, columns)
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    only_got = got - want
    only_want = want - got
    if (only_got or only_want) and _tolerant_equal(got, want):
        return
    assert not only_got and not only_want, (
        f"{sum(got.values())} rows vs {sum(want.values())} expected; "
        f"extra {list(only_got.items())[:3]}; missing {list(only_want.items())[:3]}"
    )
