"""Reusable data-quality rules.

Filters drop failing rows silently; rewrites replace a column in place and keep
column order. Each function is a plain ``DataFrame -> DataFrame`` step built
from built-in expressions, so a chain of rules collapses into one projection
and one filter under Catalyst.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "Unknown"


def _all(conds: Sequence[Column]) -> Column:
    return reduce(and_, conds)


def _replace(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Replace columns in place with one projection (order preserved)."""
    if not exprs:
        return df
    return df.withColumns(dict(exprs))


def _types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


# ---------------------------------------------------------------- filters


def filter_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop a row if any listed column is NULL (or NaN for floating columns)."""
    if not columns:
        return df
    types = _types(df)
    conds = []
    for c in columns:
        cond = F.col(c).isNotNull()
        if isinstance(types[c], (T.FloatType, T.DoubleType)):
            cond = cond & ~F.isnan(F.col(c))
        conds.append(cond)
    return df.where(_all(conds))


def filter_non_negative(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column is >= 0; zero passes, NULL fails."""
    if not columns:
        return df
    return df.where(_all([F.col(c) >= 0 for c in columns]))


def filter_not_future(
    df: DataFrame, column: str, as_of: dt.date, allow_null: bool = False
) -> DataFrame:
    """Keep dates up to and including ``as_of``; NULL fails unless ``allow_null``.

    A timestamp compares with ``as_of`` at midnight, so 09:00 on ``as_of`` fails.
    """
    cond = F.col(column) <= F.lit(as_of)
    if allow_null:
        cond = F.col(column).isNull() | cond
    return df.where(cond)


def filter_valid_boolean(df: DataFrame, column: str) -> DataFrame:
    """Keep true and false; the column must be BOOLEAN."""
    dtype = _types(df)[column]
    if not isinstance(dtype, T.BooleanType):
        raise ValueError(f"column {column!r} must be boolean, found {dtype.simpleString()}")
    return df.where(F.col(column).isNotNull())


def filter_date_order_open(df: DataFrame, start: str, end: str) -> DataFrame:
    """Start is required; end is NULL or not before start."""
    s, e = F.col(start), F.col(end)
    return df.where(s.isNotNull() & (e.isNull() | (e >= s)))


def filter_date_order_closed(df: DataFrame, start: str, end: str) -> DataFrame:
    """Both dates are required and end is not before start."""
    return df.where(F.col(end) >= F.col(start))


def filter_in_range(
    df: DataFrame, column: str, low, high, unless_null: str | None = None
) -> DataFrame:
    """Keep values from ``low`` to ``high`` inclusive; NULL fails.

    With ``unless_null`` the check is skipped for rows where that column is NULL.
    """
    cond = F.col(column).between(low, high)
    if unless_null is not None:
        cond = F.col(unless_null).isNull() | cond
    return df.where(cond)


def filter_equals(df: DataFrame, column: str, value: str, ignore_case: bool = True) -> DataFrame:
    """Keep rows whose column equals ``value`` (case-insensitively by default)."""
    if ignore_case:
        return df.where(F.upper(F.col(column)) == F.lit(value.upper()))
    return df.where(F.col(column) == F.lit(value))


# ---------------------------------------------------------------- rewrites


def trim_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip outer U+0020 spaces; tabs and no-break spaces stay; a blank becomes ''."""
    return _replace(df, {c: F.trim(F.col(c)) for c in columns})


def change_case(df: DataFrame, columns: Sequence[str], mode: str) -> DataFrame:
    """Upper- or lower-case the listed columns (``mode`` is 'upper' or 'lower', any case)."""
    mode_l = mode.lower() if isinstance(mode, str) else ""
    if mode_l == "upper":
        fn = F.upper
    elif mode_l == "lower":
        fn = F.lower
    else:
        raise ValueError(f"case mode must be 'upper' or 'lower', not {mode!r}")
    return _replace(df, {c: fn(F.col(c)) for c in columns})


def upper_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return change_case(df, columns, "upper")


def lower_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return change_case(df, columns, "lower")


def fill_nulls(df: DataFrame, value, columns: Sequence[str]) -> DataFrame:
    """Replace NULL with a constant in the listed columns of a matching type.

    Like ``DataFrame.na.fill``: a string constant only touches string columns,
    a number only numeric ones; '' is not NULL and stays.
    """
    types = _types(df)
    exprs = {}
    for c in columns:
        dtype = types[c]
        if isinstance(value, str) and isinstance(dtype, T.StringType):
            exprs[c] = F.coalesce(F.col(c), F.lit(value))
        elif isinstance(value, bool) and isinstance(dtype, T.BooleanType):
            exprs[c] = F.coalesce(F.col(c), F.lit(value))
        elif (
            isinstance(value, (int, float))
            and not isinstance(value, bool)
            and isinstance(dtype, T.NumericType)
        ):
            exprs[c] = F.coalesce(F.col(c), F.lit(value).cast(dtype))
    return _replace(df, exprs)


def cast_timestamp(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast to TIMESTAMP without a format; a date becomes midnight, bad text NULL."""
    return _replace(df, {c: F.col(c).try_cast("timestamp") for c in columns})


def null_out_of_range(df: DataFrame, column: str, low, high) -> DataFrame:
    """A value outside ``low``..``high`` inclusive becomes NULL; the row stays."""
    c = F.col(column)
    return _replace(df, {column: F.when(c.between(low, high), c)})


def map_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Exact (case-sensitive) value mapping; anything unmapped becomes NULL."""
    c = F.col(column)
    expr = None
    for src, dst in mapping.items():
        expr = F.when(c == F.lit(src), F.lit(dst)) if expr is None else expr.when(c == F.lit(src), F.lit(dst))
    if expr is None:
        expr = F.lit(None).cast("string")
    return _replace(df, {column: expr})


def add_audit_column(df: DataFrame, name: str, run_ts: dt.datetime) -> DataFrame:
    """Append one run timestamp (a naive value is read as UTC), the same for every row."""
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    return df.withColumn(name, F.lit(run_ts).cast("timestamp"))
