"""Keep the raw layer small, and erase customers from all layers.

Both jobs rewrite files of the raw layer while others read and append
(``sources.live_files``). A raw export that is kept elsewhere can be attached to a
raw layer, which leaves the export as it is.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vaultflow.functions.text import norm
from vaultflow.plans.current import norm_sql, read_current, with_current
from vaultflow.plans.incremental import retire_change_log
from vaultflow.plans.parallel import run_per_table
from vaultflow.schemas import GOLD_SCHEMAS, KEYS, SILVER_SCHEMAS, TABLES
from vaultflow.session import WorkTables, path_exists, work_dir
from vaultflow.sources.catalog import overwrite_table
from vaultflow.sources.evolution import read_merged
from vaultflow.sources.live_files import attach_files, read_changes, read_files, rewrite_files
from vaultflow.sources.raw import parquet_layer_path, read_raw_table

FILE_BYTES = 256 * 1024 * 1024
# Rows are compared and sorted in parts of this size, as they take many times as much memory as in their files.
PART_BYTES = 32 * 1024 * 1024


def attach_export(spark: SparkSession, export_root: str, tables: Sequence[str]) -> str:
    """A new raw layer that consists of the exported tables ``{export_root}/{table}.parquet``."""
    root = work_dir(spark, "raw")
    for table in tables:
        attach_files(spark, parquet_layer_path(root, table), f"{export_root.rstrip('/')}/{table}.parquet")
    return root


def _all_done(results: list[tuple]) -> list:
    failed = [table for table, result in results if result is None]
    if failed:
        raise RuntimeError(f"failed for {', '.join(failed)}; run the job again to complete it")
    return [result for _, result in results]


def compact_table(spark: SparkSession, root: str, table: str) -> dict:
    """Replace all files of a raw table by few that hold each distinct row once, in stretches ordered by ``updated_at``.

    Equal rows meet in a small part of the table, a range of ``updated_at`` and the id. The sorted
    parts are written first and then copied into large files, which takes no memory for their rows.
    """
    parts = WorkTables(spark, f"compact-{table}")

    def choose(files: list[str]) -> tuple:
        after = Observation()
        rows = read_merged(spark, files)
        before = rows.count()
        size = int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        ranges = rows.repartitionByRange(math.ceil(size / PART_BYTES) or 1, "updated_at", KEYS[table])
        distinct = ranges.distinct().observe(after, F.count(F.lit(1)).alias("n")).sortWithinPartitions("updated_at")
        kept = parts.save(distinct, uuid.uuid4().hex).coalesce(math.ceil(size / FILE_BYTES) or 1)
        return files, kept, lambda: {"rows_before": before, "rows_after": after.get["n"]}

    note = rewrite_files(spark, parquet_layer_path(root, table), "compact", choose)
    parts.drop_all()
    return note


def compact_raw_layer(spark: SparkSession, root: str, tables: Sequence[str] = TABLES) -> DataFrame:
    """Shrink every raw table under ``root`` to one copy of each distinct row: table_name, rows_before, rows_after.

    Every ingest adds a full copy of the source, and most rows in it are not new. Rows are the same
    only if all columns are equal, so each version of a changed row stays. Rows that arrive while the
    job runs stay, too; the next run compacts them. Batches lose their ids, so repeating the ingest
    of a batch afterwards adds another copy of it.
    """
    done = _all_done(run_per_table(tables, lambda table: (table, compact_table(spark, root, table))))
    rows = [(table, note["rows_before"], note["rows_after"]) for table, note in done]
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long")


def compact_exported_tables(spark: SparkSession, export_root: str) -> DataFrame:
    """Compact a raw layer that starts with the exported tables, which stay as they are."""
    return compact_raw_layer(spark, attach_export(spark, export_root, TABLES))


# The column that names each row's owner, and the table whose ids it holds, parents first.
OWNERS = {
    "accounts": ("customer_id", "customers"),
    "cards": ("customer_id", "customers"),
    "loans": ("customer_id", "customers"),
    "support_tickets": ("customer_id", "customers"),
    "transactions": ("account_id", "accounts"),
    "card_transactions": ("card_id", "cards"),
    "loan_payments": ("loan_id", "loans"),
}
ERASED_TABLES = ("customers", *OWNERS)


def departed_customers(accounts: DataFrame, loans: DataFrame) -> DataFrame:
    """customer_id of everyone whose current accounts are all closed and who has no active loan."""
    closed = F.coalesce(norm("status") == "CLOSED", F.lit(False))
    left = accounts.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.min(closed).alias("all_closed")).where("all_closed")
    return left.join(loans.where(norm("status") == "ACTIVE"), "customer_id", "left_anti").select("customer_id")


def plan_erasure(spark: SparkSession, root: str, journal: str, customers: DataFrame | None) -> dict[str, DataFrame]:
    """The erased ids of every table, written down before anything is deleted.

    A run that stopped left its ids behind, and the next one continues with them.
    """

    def saved(table: str, ids: DataFrame) -> DataFrame:
        path = f"{journal}/{table}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            ids.where("id IS NOT NULL").distinct().write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    if customers is None:
        customers = departed_customers(read_current(spark, root, "accounts"), read_current(spark, root, "loans"))
    ids = {"customers": saved("customers", customers.select(F.col("customer_id").cast("long").alias("id")))}
    for table, (owner, parent) in OWNERS.items():
        rows = read_raw_table(spark, root, table).select(F.col(KEYS[table]).alias("id"), F.col(owner).alias("owner"))
        ids[table] = saved(table, rows.join(ids[parent].select(F.col("id").alias("owner")), "owner", "left_semi").select("id"))
    return ids


def _matches(table: str, ids: dict[str, DataFrame]) -> tuple[list, DataFrame]:
    """Columns of a row, and a table of their erased values.

    Rows of an erased owner have an erased id, so the owner only decides about rows without an id.
    """
    key = F.col(KEYS[table])
    erased = ids[table].select(F.col("id").alias("__erased"), F.lit(False).alias("__by_owner"))
    if table not in OWNERS:
        return [key.alias("__erased"), F.lit(False).alias("__by_owner")], erased
    owner, parent = OWNERS[table]
    by_owner = ids[parent].select(F.col("id").alias("__erased"), F.lit(True).alias("__by_owner"))
    return [F.coalesce(key, F.col(owner)).alias("__erased"), key.isNull().alias("__by_owner")], erased.union(by_owner)


def without_erased(rows: DataFrame, table: str, ids: dict[str, DataFrame]) -> DataFrame:
    columns, erased = _matches(table, ids)
    return rows.select("*", *columns).join(erased, ["__erased", "__by_owner"], "left_anti").select(*rows.columns)


def erase_from_raw(spark: SparkSession, root: str, table: str, ids: dict[str, DataFrame], job: str) -> dict:
    """Rewrite the files of a raw table that hold erased rows; returns rows_before and rows_deleted."""
    for change in read_changes(spark, parquet_layer_path(root, table)):
        if change.job == job:
            return change.note

    def choose(files: list[str]) -> tuple:
        columns, erased = _matches(table, ids)
        keys = read_files(spark, files).select(*columns, F.input_file_name().alias("file"))
        marked = keys.join(erased.withColumn("hit", F.lit(1)), ["__erased", "__by_owner"], "left")
        # One row per file.
        found = marked.groupBy("file").agg(F.count(F.lit(1)).alias("n"), F.count("hit").alias("deleted")).collect()
        note = {"rows_before": sum(r["n"] for r in found), "rows_deleted": sum(r["deleted"] for r in found)}
        hit = [r["file"] for r in found if r["deleted"]]
        return hit, without_erased(read_merged(spark, hit), table, ids) if hit else None, lambda: note

    return rewrite_files(spark, parquet_layer_path(root, table), job, choose)


def erase_from_catalog(spark: SparkSession, ids: dict[str, DataFrame]) -> None:
    """Publish the silver tables and the customer summary without the erased rows."""
    for table in ERASED_TABLES:
        name = f"silver.{table}"
        if spark.catalog.tableExists(name):
            retire_change_log(spark, name)
            kept = without_erased(spark.table(name), table, ids)
            if table in OWNERS:  # The table may hold rows that the raw layer doesn't, so their ids weren't found.
                owner, parent = OWNERS[table]
                kept = kept.join(ids[parent].select(F.col("id").alias(owner)), owner, "left_anti")
            overwrite_table(spark, kept, name, SILVER_SCHEMAS[table])
    summary = "gold.customer_transaction_summary"
    if spark.catalog.tableExists(summary):
        kept = without_erased(spark.table(summary), "customers", ids)
        overwrite_table(spark, kept, summary, GOLD_SCHEMAS["customer_transaction_summary"])


def erase_customers(
    spark: SparkSession, root: str, customers: DataFrame | None = None, request: str = "departed"
) -> DataFrame:
    """Erase customers, with everything that hangs on them, from the raw, silver and gold layers.

    ``customers`` has their customer_id; by default it is everyone whose accounts are all closed and
    who has no active loan. Of an erased id, all versions and copies go. The ids are written to
    ``{root}/erasures/{request}`` first, so after a stop the same request completes the same erasure.
    Returns table_name, rows_before and rows_deleted per raw table.

    Three things are left to the storage's owner: remove the replaced files (``replaced_files``), older
    versions of the silver and gold tables, and the request's folder. Change logs of merges hold
    erased rows, too, so merges refuse to continue them; start them anew.
    """
    ids = plan_erasure(spark, root, f"{root}/erasures/{request}", customers)

    def erase(table: str) -> tuple[str, dict]:
        return table, erase_from_raw(spark, root, table, ids, f"erase {request}")

    done = _all_done(run_per_table(ERASED_TABLES, erase))
    erase_from_catalog(spark, ids)
    rows = [(table, note["rows_before"], note["rows_deleted"]) for table, note in done]
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_deleted long")


def erase_departed_customers(spark: SparkSession, export_root: str) -> DataFrame:
    """Erase departed customers from a raw layer that starts with the exported tables, which stay as they are."""
    return erase_customers(spark, attach_export(spark, export_root, ERASED_TABLES))


# ---------------------------------------------------------------------------
# Specification SQL (DuckDB dialect), for exported tables.

COMPACT_RAW_LAYER_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_before, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_after"
    for t in TABLES
)


def _erased_sql(table: str) -> str:
    owner, parent = OWNERS[table]
    return f"{table}_e AS (SELECT DISTINCT {KEYS[table]} AS id FROM {table} WHERE {owner} IN (SELECT id FROM {parent}_e))"


def _deleted_sql(table: str) -> str:
    by_owner = f" OR {OWNERS[table][0]} IN (SELECT id FROM {OWNERS[table][1]}_e)" if table in OWNERS else ""
    hit = f"{KEYS[table]} IN (SELECT id FROM {table}_e WHERE id IS NOT NULL){by_owner}"
    return f"SELECT '{table}' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE {hit}) AS rows_deleted FROM {table}"


ERASE_CUSTOMERS_SQL = f"""
{with_current("accounts", "loans")},
customers_e AS (
  SELECT customer_id AS id FROM accounts_c WHERE customer_id IS NOT NULL GROUP BY 1
  HAVING count(*) = count(*) FILTER (WHERE {norm_sql("status")} = 'CLOSED')
  EXCEPT SELECT customer_id FROM loans_c WHERE {norm_sql("status")} = 'ACTIVE'
),
{", ".join(_erased_sql(t) for t in OWNERS)}
{" UNION ALL ".join(_deleted_sql(t) for t in ERASED_TABLES)}
"""
