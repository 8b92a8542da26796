"""Current rows of the raw tables: the newest version of each id.

Reports read the raw layer directly and take, per id, the row with the latest
``updated_at`` (ties to the smallest remaining columns, NULLs last), dropping
NULL ids. This is one exchange on the id; ids are near-unique, so no window
group is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultflow.operators.dedup import latest_rows
from vaultflow.schemas import KEYS, RAW_SCHEMAS
from vaultflow.sources.raw import read_raw_table


def current_rows(df: DataFrame, table: str) -> DataFrame:
    return latest_rows(df, KEYS[table])


def read_current(spark: SparkSession, raw_root: str, table: str) -> DataFrame:
    """Current rows of ``table``: from a published snapshot (``catalog:{database}``) or the raw layer."""
    from vaultflow.plans.snapshot import is_snapshot, read_snapshot

    if is_snapshot(raw_root):
        return read_snapshot(spark, raw_root, table)
    return current_rows(read_raw_table(spark, raw_root, table), table)


def _current_sql(table: str, newest: bool = True) -> str:
    key = KEYS[table]
    others = ", ".join(
        f"{f.name} ASC NULLS LAST" for f in RAW_SCHEMAS[table].fields if f.name != key
    )
    direction = "DESC" if newest else "ASC"
    return (
        f"SELECT * FROM {table} WHERE {key} IS NOT NULL QUALIFY row_number() OVER "
        f"(PARTITION BY {key} ORDER BY updated_at {direction} NULLS LAST, {others}) = 1"
    )


# Specification SQL (DuckDB dialect) for the current (newest) rows of each raw table.
CURRENT_ROWS_SQL: dict[str, str] = {t: _current_sql(t) for t in RAW_SCHEMAS}

# Specification SQL (DuckDB dialect) for the first-arrived (oldest) rows of each raw table.
FIRST_ROWS_SQL: dict[str, str] = {t: _current_sql(t, newest=False) for t in RAW_SCHEMAS}

# DuckDB spelling of ``norm``: outer spaces, tabs and no-break spaces removed, upper-cased.
NORM_SQL = "upper(trim({0}, ' ' || chr(9) || chr(160)))"


def norm_sql(expr: str) -> str:
    return NORM_SQL.format(expr)


def with_current(*tables: str) -> str:
    """A WITH clause naming each table's current rows ``{table}_c``."""
    return "WITH " + ",\n".join(f"{t}_c AS ({CURRENT_ROWS_SQL[t]})" for t in tables)
