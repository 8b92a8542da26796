"""The nightly run: take what changed in the source, and bring raw layer, silver and customer summary up to date.

Each table has its own watermark, kept by its silver merge (``plans.incremental``).
A night first appends the source rows above it to the raw layer, as a batch named
after the watermark, then merges that batch into silver, which also moves the
watermark. A run that stopped is repeated from the last watermark and overwrites
its own batch, so no row is lost or held twice.

The summary remembers up to which watermarks it was updated. The next run looks
up what changed since, finds every customer that any version of those rows
belonged to, and recomputes only these.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.operators.rules import add_audit_column
from vaultflow.plans.gold import GOLD_SUMMARY_TABLE, customer_transaction_summary
from vaultflow.plans.incremental import current_watermark, merge_increment, read_changes
from vaultflow.schemas import GOLD_AUDIT, GOLD_SCHEMAS, KEYS
from vaultflow.session import resolve_as_of, resolve_run_ts, work_dir
from vaultflow.sources.catalog import overwrite_table
from vaultflow.sources.raw import JdbcSource, ParquetSource, parquet_layer_path, write_parquet_batch

Source = ParquetSource | JdbcSource
TABLES = ("customers", "accounts", "transactions")
SUMMARY = f"gold.{GOLD_SUMMARY_TABLE}"
MARK = "vaultflow.merge.watermarks"


def _state(root: str, table: str) -> str:
    return f"{root}/merges/{table}"


def take_changes(
    spark: SparkSession, source: Source, table: str, root: str, until: dt.datetime | None, as_of: dt.date, run_ts: dt.datetime
) -> None:
    """Append the source rows that are newer than the table's watermark to the raw layer, and merge them into silver."""
    known = current_watermark(spark, _state(root, table))
    rows = source.read_table(spark, table)
    if known is not None:
        rows = rows.where(F.col("updated_at") > F.lit(known))
    if until is not None:
        rows = rows.where(F.col("updated_at") <= F.lit(until))
    batch = known.strftime("%Y%m%dT%H%M%S%f") if known else "initial"
    write_parquet_batch(rows, root, table, batch)
    added = spark.read.schema(rows.schema).parquet(f"{parquet_layer_path(root, table)}/batch_id={batch}")
    merge_increment(spark, added, table, _state(root, table), as_of, run_ts)


def affected_customers(spark: SparkSession, root: str, since: dict[str, int | None]) -> DataFrame:
    """Customers that own, or once owned, a row that changed after the given watermarks (in microseconds)."""
    changes = {table: read_changes(spark, table, _state(root, table)) for table in TABLES}

    def changed(table: str) -> DataFrame:
        log = changes[table].select(KEYS[table], "updated_at")
        mark = since.get(table)
        return (log.where(F.col("updated_at") > F.timestamp_micros(F.lit(mark))) if mark else log).select(KEYS[table]).distinct()

    # Every logged version of a changed row names an owner, also one that it has left.
    by_posting = changes["transactions"].join(changed("transactions"), "transaction_id", "left_semi").select("account_id")
    accounts = by_posting.where("account_id IS NOT NULL").union(changed("accounts")).distinct()
    owners = changes["accounts"].join(accounts, "account_id", "left_semi").select("customer_id")
    return owners.where("customer_id IS NOT NULL").union(changed("customers")).distinct()


def update_summary(spark: SparkSession, root: str, run_ts: dt.datetime) -> DataFrame:
    """Recompute the summary rows of affected customers and publish the table."""
    watermarks = {t: current_watermark(spark, _state(root, t)) for t in TABLES}
    reached = {t: round(w.timestamp() * 1_000_000) if w else None for t, w in watermarks.items()}
    properties = {}
    if spark.catalog.tableExists(SUMMARY):
        properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {SUMMARY}").collect()}
    mark = json.loads(properties.get(MARK, "{}"))
    schema = GOLD_SCHEMAS[GOLD_SUMMARY_TABLE]
    customers, accounts, transactions = (spark.table(f"silver.{t}") for t in TABLES)
    if mark.get("root") != root:
        summary = add_audit_column(customer_transaction_summary(customers, accounts, transactions), GOLD_AUDIT, run_ts)
    elif mark["reached"] == reached:
        return spark.table(SUMMARY)
    else:
        ids = affected_customers(spark, root, mark["reached"]).checkpoint()
        accounts = accounts.join(ids, "customer_id", "left_semi")
        transactions = transactions.join(accounts.select("account_id"), "account_id", "left_semi")
        fresh = customer_transaction_summary(customers.join(ids, "customer_id", "left_semi"), accounts, transactions)
        kept = spark.table(SUMMARY).join(ids, "customer_id", "left_anti")
        summary = kept.unionByName(add_audit_column(fresh, GOLD_AUDIT, run_ts))
    overwrite_table(spark, summary, SUMMARY, schema)
    value = json.dumps({"root": root, "reached": reached})
    spark.sql(f"ALTER TABLE {SUMMARY} SET TBLPROPERTIES ('{MARK}' = '{value}')")
    return spark.table(SUMMARY)


def nightly_incremental_refresh(
    spark: SparkSession,
    source: Source | str,
    root: str | None = None,
    nights: Sequence[dt.datetime | None] = (dt.datetime(2024, 6, 30), None),
    as_of: dt.date | str | None = "2024-12-31",
    run_ts: dt.datetime | str | None = None,
) -> DataFrame:
    """Run one or more nights and return the customer summary.

    ``nights`` are the times up to which each night sees the source (None: all of
    it); a production run passes ``(None,)`` and the same ``root`` every night.
    Any series of nights gives the rows that one run over everything gives.
    """
    source = ParquetSource(source) if isinstance(source, str) else source
    folder, day = root or work_dir(spark, "nightly"), resolve_as_of(as_of)
    ts = resolve_run_ts(run_ts, day)

    for until in nights:
        for table in TABLES:
            take_changes(spark, source, table, folder, until, day, ts)
        update_summary(spark, folder, ts)
    return spark.table(SUMMARY)
