"""Layer jobs: copy the source into the raw layer, rebuild silver, publish gold.

Tables do not depend on one another, so the multi-table jobs submit one Spark
job per table from a small thread pool inside one shared session: the cluster
runs the copies concurrently, and a table that fails is reported without
stopping or undoing the others.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vaultflow.plans import gold as gold_plans
from vaultflow.plans import silver as silver_plans
from vaultflow.plans.parallel import run_per_table
from vaultflow.schemas import TABLES
from vaultflow.session import resolve_as_of, resolve_run_ts, work_dir
from vaultflow.sources.raw import (
    JdbcSource,
    ParquetSource,
    append_parquet,
    read_parquet_layer,
    write_parquet_batch,
)

log = logging.getLogger(__name__)

Source = ParquetSource | JdbcSource | str


def _source(source: Source):
    return ParquetSource(source) if isinstance(source, str) else source


def _raw_root(spark: SparkSession, raw_root: str | None) -> str:
    return raw_root if raw_root is not None else work_dir(spark, "raw")


def ingest_table(
    spark: SparkSession,
    source: Source,
    table: str = "transactions",
    raw_root: str | None = None,
) -> DataFrame:
    """Copy one whole source table into ``{raw_root}/bronze/{table}``, appending.

    Rows, column names, order and types pass unchanged and no column is added;
    a second run adds a second copy. Returns everything the folder holds after
    the write. Without ``raw_root`` a fresh folder under the shared checkpoint
    root is used.
    """
    root = _raw_root(spark, raw_root)
    _copy_table(spark, _source(source), table, root)
    return read_parquet_layer(spark, root, table)


def _copy_table(spark: SparkSession, source, table: str, root: str) -> int:
    return append_parquet(source.read_table(spark, table), root, table)


def _run_per_table(
    spark: SparkSession, tables: tuple[str, ...], fn: Callable[[str], int], parallelism: int
) -> list[tuple[str, int | None]]:
    return run_per_table(tables, fn, parallelism)


def ingest_all(
    spark: SparkSession,
    source: Source,
    raw_root: str | None = None,
    tables: tuple[str, ...] = TABLES,
    parallelism: int = 4,
) -> DataFrame:
    """Copy every source table into the raw layer; one row per table.

    ``rows_copied`` is the number of rows copied, or NULL for a table whose
    copy failed (the other tables still complete).
    """
    root = _raw_root(spark, raw_root)
    src = _source(source)
    results = _run_per_table(spark, tables, lambda t: _copy_table(spark, src, t, root), parallelism)
    schema = T.StructType(
        [T.StructField("table_name", T.StringType()), T.StructField("rows_copied", T.LongType())]
    )
    return spark.createDataFrame(results, schema)


def ingest_all_resume(
    spark: SparkSession,
    source: Source,
    batch_id: str = "batch-0001",
    raw_root: str | None = None,
    tables: tuple[str, ...] = TABLES,
    parallelism: int = 4,
) -> DataFrame:
    """Copy every table into batch ``batch_id`` of the raw layer, replacing that batch.

    Each table lands in ``{raw_root}/bronze/{table}/batch_id={B}``; rerunning
    after a stop at any point rewrites the batch whole, so no table ever holds
    two copies of it, and other batches stay untouched.
    """
    root = _raw_root(spark, raw_root)
    src = _source(source)

    def copy(table: str) -> int:
        return write_parquet_batch(src.read_table(spark, table), root, table, batch_id)

    results = _run_per_table(spark, tables, copy, parallelism)
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("batch_id", T.StringType()),
            T.StructField("rows", T.LongType()),
        ]
    )
    return spark.createDataFrame([(t, batch_id, n) for t, n in results], schema)


def refresh_silver_all(
    spark: SparkSession,
    raw_root: str,
    as_of: dt.date | str | None = None,
    run_ts: dt.datetime | str | None = None,
    tables: tuple[str, ...] = TABLES,
    parallelism: int = 4,
) -> DataFrame:
    """Rebuild all silver tables with one as_of and one run timestamp.

    Returns ``table_name`` and the rebuilt table's ``row_count``; NULL marks a
    table whose rebuild failed (the others are still rebuilt).
    """
    day = resolve_as_of(as_of)
    ts = resolve_run_ts(run_ts, day)

    def rebuild(table: str) -> int:
        return silver_plans.refresh_silver_table(spark, raw_root, table, as_of=day, run_ts=ts).count()

    results = _run_per_table(spark, tables, rebuild, parallelism)
    schema = T.StructType(
        [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
    )
    return spark.createDataFrame(results, schema)


def raw_to_gold_refresh(
    spark: SparkSession,
    source: Source,
    raw_root: str | None = None,
    as_of: dt.date | str | None = None,
    run_ts: dt.datetime | str | None = None,
) -> DataFrame:
    """Ingest every table, rebuild silver over the whole raw layer, then publish gold.

    Gold starts only after all silver rebuilds have finished; if one of its
    three inputs failed, gold is not published and the error is raised.
    """
    root = _raw_root(spark, raw_root)
    day = resolve_as_of(as_of)
    ts = resolve_run_ts(run_ts, day)
    copied = dict(ingest_all(spark, source, root).collect())
    failed = [t for t, n in copied.items() if n is None]
    if failed:
        log.warning("ingest failed for %s", failed)
    rebuilt = dict(refresh_silver_all(spark, root, as_of=day, run_ts=ts).collect())
    missing = [t for t in ("customers", "accounts", "transactions") if rebuilt.get(t) is None]
    if missing:
        raise RuntimeError(f"silver rebuild failed for gold inputs: {missing}")
    return gold_plans.publish_customer_summary(spark, run_ts=ts, as_of=day)


def overlapping_refresh(
    spark: SparkSession,
    raw_root: str,
    runs: int = 3,
    as_of: dt.date | str | None = "2024-12-31",
    run_ts: dt.datetime | str | None = None,
) -> DataFrame:
    """Rebuild silver and gold from several runs at once, as separate applications per table would.

    Returns, per run and table, the rows read from the table once that run had
    published it. Tables are published as whole versions, so each run sees a
    complete one, whichever run wrote it. The newest row of each id is kept.
    """
    day = resolve_as_of(as_of)
    ts = resolve_run_ts(run_ts, day)

    def rebuild(table: str) -> int:
        return silver_plans.refresh_silver_table(spark, raw_root, table, as_of=day, run_ts=ts, newest_wins=True).count()

    def run(run_no: int) -> list[tuple[int, str, int | None]]:
        counts = run_per_table(TABLES, rebuild)
        failed = [table for table, rows in counts if rows is None]
        if failed:
            raise RuntimeError(f"run {run_no}: silver rebuild failed for {failed}")
        summary = gold_plans.publish_customer_summary(spark, run_ts=ts, as_of=day)
        return [(run_no, *c) for c in [*counts, (gold_plans.GOLD_SUMMARY_TABLE, summary.count())]]

    with ThreadPoolExecutor(max_workers=runs) as pool:
        rows = [row for counts in pool.map(run, range(1, runs + 1)) for row in counts]
    return spark.createDataFrame(rows, "run_no int, table_name string, row_count long")


# ---------------------------------------------------------------------------
# Specification SQL (DuckDB dialect), for a run against a Parquet export of the
# source into a fresh raw root, as of today.

INGEST_TABLE_SQL = """
SELECT transaction_id, account_id, CAST(txn_date AS TIMESTAMP) AS txn_date, txn_type, amount, channel,
       merchant_category, CAST(updated_at AS TIMESTAMP) AS updated_at
FROM transactions
"""

INGEST_ALL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_copied FROM {t}" for t in TABLES
)

INGEST_ALL_RESUME_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'batch-0001' AS batch_id, CAST(count(*) AS BIGINT) AS rows FROM {t}"
    for t in TABLES
)

REFRESH_SILVER_ALL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM ({getattr(silver_plans, 'SILVER_' + t.upper() + '_SQL')})"
    for t in TABLES
)

RAW_TO_GOLD_REFRESH_SQL = gold_plans.GOLD_CUSTOMER_SUMMARY_SQL
