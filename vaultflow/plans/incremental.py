"""Incremental silver loads: merge only raw rows that arrived since the last run.

Parquet tables have no MERGE, so each merge keeps a durable change log beside
the table and materialises the table from it:

``{state_root}/changes``  one partition per run (``run_id``), holding the
                          newest raw version of every id the run saw, cleaned,
                          or a deletion marker when that version fails the
                          cleaning rules;
``{state_root}/runs``     one row per committed run with its watermark.

The watermark W (greatest ``updated_at`` read, also of rows without an id) is the largest watermark in
``runs``. A run reads raw rows with ``updated_at > W`` (pushed down to the
Parquet scan), names itself after W, and overwrites only its own partitions,
so a run restarted after a stop rewrites exactly what it wrote before: nothing
is lost or repeated. Normally the table is then updated with this run's ids
only; the
table carries the id of the run it reflects, and whenever that does not match
the log the table is rebuilt from the whole log (newest change per id wins).
Either way any series of runs equals one run over all rows.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultflow.operators.dedup import keep_one_per_key, latest_rows
from vaultflow.plans import silver as silver_plans
from vaultflow.schemas import KEYS, SILVER_AUDIT, SILVER_SCHEMAS
from vaultflow.session import checkpoint_root, path_exists, resolve_as_of, resolve_run_ts, work_dir
from vaultflow.sources.catalog import overwrite_table
from vaultflow.sources.raw import read_raw_table

INITIAL_RUN = "initial"
RETIRED = "vaultflow.merge.retired"


def _utc(ts: dt.datetime) -> dt.datetime:
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts


def current_watermark(spark: SparkSession, state_root: str):
    """The greatest ``updated_at`` merged so far, or None before the first run."""
    runs = f"{state_root}/runs"
    if not path_exists(spark, runs):
        return None
    row = spark.read.parquet(runs).agg(F.max("watermark").alias("w")).first()
    return row["w"] if row else None


def clean_current(df: DataFrame, table: str, as_of: dt.date, run_ts: dt.datetime) -> DataFrame:
    """The cleaning rules of a silver table on rows that have each id once."""
    ctx = silver_plans.RunContext(as_of, run_ts)
    for step in silver_plans.SPECS[table].steps:
        df = step(df, ctx)
    return df


def merge_increment(
    spark: SparkSession,
    raw: DataFrame,
    table: str,
    state_root: str,
    as_of: dt.date | str | None = None,
    run_ts: dt.datetime | str | None = None,
    until: dt.datetime | None = None,
) -> DataFrame:
    """Merge raw rows newer than the watermark into ``silver.{table}``; returns the table.

    ``until`` caps the rows a run takes (``updated_at <= until``), which lets a
    backlog be merged in several runs.

    A run (1) writes its changes to the log, (2) updates the table, (3) marks
    the table with the run id and (4) commits the run's watermark. When the
    table's mark names the last committed run, step 2 only touches this run's
    ids: the table minus those ids plus their new rows. Otherwise (first run,
    a stop between steps 2 and 4, a whole rebuild in between, a new session
    without a persistent catalog) the table is rebuilt from the whole log.
    """
    key = KEYS[table]
    name = f"silver.{table}"
    day = resolve_as_of(as_of)
    ts = resolve_run_ts(run_ts, day)
    checkpoint_root(spark)
    if state_root in retired_change_logs(spark, name):
        raise ValueError(f"{state_root} holds rows that were erased from {name}; start a new change log")
    w = current_watermark(spark, state_root)
    delta = raw
    if w is not None:
        delta = delta.where(F.col("updated_at") > F.lit(w))
    if until is not None:
        delta = delta.where(F.col("updated_at") <= F.lit(_utc(until)))
    run_id = INITIAL_RUN if w is None else w.strftime("%Y%m%dT%H%M%S%f")
    up_to_date = table_mark(spark, name, state_root) == (last_run(spark, state_root) or "")

    newest = latest_rows(delta, key).checkpoint(eager=True)
    high = delta.agg(F.max("updated_at").alias("h")).first()["h"]
    if high is not None:
        kept = clean_current(newest, table, day, ts)
        schema = SILVER_SCHEMAS[table]
        data_cols = [f.name for f in schema.fields if f.name != SILVER_AUDIT]
        upserts = kept.select(
            *data_cols,
            F.lit(_utc(ts)).cast("timestamp").alias(SILVER_AUDIT),
            F.lit(False).alias("deleted"),
        )
        deletes = newest.join(kept.select(key), key, "left_anti").select(
            *[
                F.col(f.name) if f.name in (key, "updated_at") else F.lit(None).cast(f.dataType).alias(f.name)
                for f in schema.fields
                if f.name != SILVER_AUDIT
            ],
            F.lit(_utc(ts)).cast("timestamp").alias(SILVER_AUDIT),
            F.lit(True).alias("deleted"),
        )
        (
            upserts.unionByName(deletes)
            .withColumn("run_id", F.lit(run_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id")
            .parquet(f"{state_root}/changes")
        )
        if up_to_date and spark.catalog.tableExists(name) and w is not None:
            _apply_run(spark, table, state_root, run_id)
        else:
            materialize(spark, table, state_root)
        mark_table(spark, name, state_root, run_id)
        (
            spark.createDataFrame([(run_id, high, _utc(ts))], "run_id string, watermark timestamp, run_ts timestamp")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id")
            .parquet(f"{state_root}/runs")
        )
    elif not up_to_date or not spark.catalog.tableExists(name):
        materialize(spark, table, state_root)
        mark_table(spark, name, state_root, last_run(spark, state_root))
    watermark = current_watermark(spark, state_root)
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ("
        f"'vaultflow.merge.watermark' = '{watermark.isoformat() if watermark else ''}')"
    )
    return spark.table(name)


def read_changes(spark: SparkSession, table: str, state_root: str) -> DataFrame:
    """The change log; runs that met only rows without an id leave no files in it."""
    schema = T.StructType(SILVER_SCHEMAS[table].fields + [T.StructField("deleted", T.BooleanType()), T.StructField("run_id", T.StringType())])
    return spark.read.schema(schema).parquet(f"{state_root}/changes")


def _apply_run(spark: SparkSession, table: str, state_root: str, run_id: str) -> None:
    """Table minus the run's ids, plus the run's surviving rows, as a new version."""
    key = KEYS[table]
    schema = SILVER_SCHEMAS[table]
    name = f"silver.{table}"
    run = read_changes(spark, table, state_root).where(F.col("run_id") == run_id)
    kept = spark.table(name).join(run.select(key).distinct(), key, "left_anti")
    updated = kept.unionByName(run.where(~F.col("deleted")).select([f.name for f in schema.fields]))
    overwrite_table(spark, updated, name, schema)


def materialize(spark: SparkSession, table: str, state_root: str) -> DataFrame:
    """Rebuild ``silver.{table}`` from the whole change log: newest change per id, deletions dropped."""
    key = KEYS[table]
    schema = SILVER_SCHEMAS[table]
    changes_path = f"{state_root}/changes"
    if not path_exists(spark, changes_path):
        overwrite_table(spark, spark.createDataFrame([], schema), f"silver.{table}", schema)
        return spark.table(f"silver.{table}")
    changes = read_changes(spark, table, state_root)
    latest = keep_one_per_key(
        changes, [key], [F.col("updated_at").desc_nulls_last(), F.col("run_id").desc()]
    ).where(~F.col("deleted"))
    overwrite_table(spark, latest, f"silver.{table}", schema)
    return spark.table(f"silver.{table}")


def last_run(spark: SparkSession, state_root: str) -> str | None:
    runs = f"{state_root}/runs"
    if not path_exists(spark, runs):
        return None
    # A run without newer rows keeps the watermark. Runs are named after the one they start from, so
    # of runs with equal watermarks the latest name is the last run.
    latest = [F.col("watermark").desc(), F.col("run_id") == INITIAL_RUN, F.col("run_id").desc()]
    row = spark.read.parquet(runs).orderBy(*latest).select("run_id").first()
    return row["run_id"] if row else None


def table_mark(spark: SparkSession, name: str, state_root: str) -> str | None:
    """The run the table reflects, when the table was last written by this change log."""
    if not spark.catalog.tableExists(name):
        return "absent"
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    if props.get("vaultflow.merge.change_log") != state_root:
        return "unknown"
    return props.get("vaultflow.merge.run", "unknown")


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def retired_change_logs(spark: SparkSession, name: str) -> list[str]:
    """Change logs that a table must not be merged from any more."""
    return json.loads(_properties(spark, name).get(RETIRED, "[]")) if spark.catalog.tableExists(name) else []


def retire_change_log(spark: SparkSession, name: str) -> None:
    """Stop merges into a table from continuing its present change log, as before rows are erased from the table."""
    log = _properties(spark, name).get("vaultflow.merge.change_log")
    if log:
        retired = json.dumps(sorted({*retired_change_logs(spark, name), log}))
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{RETIRED}' = '{retired}')")


def mark_table(spark: SparkSession, name: str, state_root: str, run_id: str | None) -> None:
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ("
        f"'vaultflow.merge.change_log' = '{state_root}', 'vaultflow.merge.run' = '{run_id or ''}')"
    )


def incremental_silver_transactions(
    spark: SparkSession,
    raw_root: str,
    state_root: str | None = None,
    run_ts: dt.datetime | str | None = None,
    as_of: dt.date | str | None = None,
    until: dt.datetime | None = None,
) -> DataFrame:
    """Merge raw transactions that arrived since the last run into silver.transactions.

    The newest version of each transaction wins; a newest version that fails
    the cleaning rules removes the stored row. Without ``state_root`` the run
    starts a fresh change log under the shared checkpoint folder.
    """
    root = state_root or work_dir(spark, "merge-transactions")
    raw = read_raw_table(spark, raw_root, "transactions")
    return merge_increment(spark, raw, "transactions", root, as_of, run_ts, until)


def upsert_silver_customers(
    spark: SparkSession,
    raw_root: str,
    state_root: str | None = None,
    run_ts: dt.datetime | str | None = None,
    as_of: dt.date | str | None = None,
    until: dt.datetime | None = None,
) -> DataFrame:
    """Insert or replace the newest version of each changed customer in silver.customers."""
    root = state_root or work_dir(spark, "merge-customers")
    raw = read_raw_table(spark, raw_root, "customers")
    return merge_increment(spark, raw, "customers", root, as_of, run_ts, until)


# ---------------------------------------------------------------------------
# Specification SQL (DuckDB dialect): one run over all rows, as of today.


def _newest_sql(table: str) -> str:
    from vaultflow.plans.current import CURRENT_ROWS_SQL

    return CURRENT_ROWS_SQL[table]


INCREMENTAL_SILVER_TRANSACTIONS_SQL = f"""
SELECT transaction_id, account_id,
       CAST(txn_date AS TIMESTAMP) AS txn_date,
       upper(trim(txn_type, ' ')) AS txn_type,
       amount,
       upper(trim(channel, ' ')) AS channel,
       coalesce(upper(trim(merchant_category, ' ')), 'Unknown') AS merchant_category,
       CAST(updated_at AS TIMESTAMP) AS updated_at,
       CAST(current_date AS TIMESTAMP) AS silver_ingestion_time
FROM ({_newest_sql("transactions")})
WHERE amount >= 0
"""

UPSERT_SILVER_CUSTOMERS_SQL = f"""
SELECT customer_id,
       coalesce(trim(name, ' '), 'Unknown') AS name,
       CASE trim(gender, ' ') WHEN 'male' THEN 'M' WHEN 'female' THEN 'F' END AS gender,
       date_of_birth,
       coalesce(trim(city, ' '), 'Unknown') AS city,
       coalesce(trim(state, ' '), 'Unknown') AS state,
       coalesce(phone, 'Unknown') AS phone,
       coalesce(trim(email, ' '), 'Unknown') AS email,
       coalesce(trim(occupation, ' '), 'Unknown') AS occupation,
       annual_income, join_date,
       CASE WHEN credit_score BETWEEN 300 AND 900 THEN credit_score END AS credit_score,
       CAST(updated_at AS TIMESTAMP) AS updated_at,
       CAST(current_date AS TIMESTAMP) AS silver_ingestion_time
FROM ({_newest_sql("customers")})
"""
