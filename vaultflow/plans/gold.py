"""Gold: the per-customer transaction summary and the per-branch daily summary.

One row per silver customer with transaction count, volume, average, extremes,
credit and debit figures, first and last posting and the number of active
accounts.

Plan (each input read once, two joins, the largest table reduced first):

1. transactions grouped by ``account_id`` — partial aggregation runs before
   the shuffle, so even the payroll account that carries a tenth of all
   postings leaves each map task as a single row;
2. accounts left-joined to those per-account figures and grouped by
   ``customer_id``, counting active accounts in the same pass;
3. customers left-joined to the per-customer figures, with the empty values
   restored for customers without postings or active accounts.

The average is the exact sum divided by the exact count, rounded half up to 6
places, never an average of averages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.functions.categories import (
    CREDIT_TYPES,
    CREDIT_TYPES_AS_SPELLED,
    DEBIT_TYPES,
    DEBIT_TYPES_AS_SPELLED,
)
from vaultflow.plans.silver import (
    SILVER_ACCOUNTS_SQL,
    SILVER_BRANCHES_SQL,
    SILVER_CUSTOMERS_SQL,
    SILVER_TRANSACTIONS_SQL,
)
from vaultflow.schemas import MONEY_AVG, MONEY_SUM
from vaultflow.session import resolve_as_of, resolve_run_ts
from vaultflow.sources.catalog import write_gold_table

GOLD_SUMMARY_TABLE = "customer_transaction_summary"


def _money_zero():
    return F.lit(0).cast(MONEY_SUM)


def customer_transaction_summary(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    match_case: bool = False,
) -> DataFrame:
    """Per-customer summary over silver customers, accounts and transactions.

    ``match_case=False`` compares posting types and account status ignoring
    case. ``match_case=True`` compares them with the source's mixed-case
    spellings; since silver upper-cases both, credit and debit figures are then
    0 and ``active_account_count`` NULL for everyone.
    """
    if match_case:
        txn_type = F.col("txn_type")
        credit_set, debit_set, active = CREDIT_TYPES_AS_SPELLED, DEBIT_TYPES_AS_SPELLED, "Active"
        status = F.col("status")
    else:
        txn_type = F.upper(F.col("txn_type"))
        credit_set, debit_set, active = CREDIT_TYPES, DEBIT_TYPES, "ACTIVE"
        status = F.upper(F.col("status"))

    is_credit = F.coalesce(txn_type.isin(*credit_set), F.lit(False))
    is_debit = F.coalesce(txn_type.isin(*debit_set), F.lit(False))
    amount = F.col("amount")

    per_account = (
        transactions.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count("transaction_id").alias("a_txn"),
            F.count(amount).alias("a_amt_n"),
            F.sum(amount).alias("a_sum"),
            F.min(amount).alias("a_min"),
            F.max(amount).alias("a_max"),
            F.count_if(is_credit).alias("a_cr_n"),
            F.count_if(is_debit).alias("a_db_n"),
            F.sum(F.when(is_credit, amount)).alias("a_cr_sum"),
            F.sum(F.when(is_debit, amount)).alias("a_db_sum"),
            F.min("txn_date").alias("a_first"),
            F.max("txn_date").alias("a_last"),
        )
    )

    acct = accounts.select(
        "customer_id", "account_id", (status == F.lit(active)).alias("is_active")
    )
    per_customer = (
        acct.join(per_account, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            F.sum("a_txn").alias("c_txn"),
            F.sum("a_amt_n").alias("c_amt_n"),
            F.sum("a_sum").alias("c_sum"),
            F.min("a_min").alias("c_min"),
            F.max("a_max").alias("c_max"),
            F.sum("a_cr_n").alias("c_cr_n"),
            F.sum("a_db_n").alias("c_db_n"),
            F.sum("a_cr_sum").alias("c_cr_sum"),
            F.sum("a_db_sum").alias("c_db_sum"),
            F.min("a_first").alias("c_first"),
            F.max("a_last").alias("c_last"),
            F.count_if(F.coalesce(F.col("is_active"), F.lit(False))).alias("c_active"),
        )
    )

    cust = customers.select("customer_id", F.col("name").alias("customer_name"))
    joined = cust.join(per_customer, "customer_id", "left")
    total = F.col("c_sum").cast(MONEY_SUM)
    return joined.select(
        "customer_id",
        "customer_name",
        F.coalesce(F.col("c_txn"), F.lit(0)).cast("bigint").alias("total_transactions"),
        total.alias("total_transaction_amount"),
        F.try_divide(total, F.col("c_amt_n").cast("decimal(20,0)")).cast(MONEY_AVG)
        .alias("average_transaction_amount"),
        F.col("c_min").alias("min_transaction_amount"),
        F.col("c_max").alias("max_transaction_amount"),
        F.coalesce(F.col("c_cr_n"), F.lit(0)).cast("bigint").alias("credit_transaction_count"),
        F.coalesce(F.col("c_db_n"), F.lit(0)).cast("bigint").alias("debit_transaction_count"),
        F.coalesce(F.col("c_cr_sum").cast(MONEY_SUM), _money_zero()).alias("credit_amount"),
        F.coalesce(F.col("c_db_sum").cast(MONEY_SUM), _money_zero()).alias("debit_amount"),
        F.col("c_first").cast("timestamp").alias("first_transaction_date"),
        F.col("c_last").cast("timestamp").alias("last_transaction_date"),
        F.when(F.col("c_active") > 0, F.col("c_active")).cast("bigint").alias("active_account_count"),
    )


def customer_transaction_summary_from_frames(
    customers_df: DataFrame, accounts_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """The summary with the keyword inputs the generic gold job passes."""
    return customer_transaction_summary(customers_df, accounts_df, transactions_df)


def refresh_gold_table(
    spark: SparkSession,
    table: str,
    transform,
    required_tables: tuple[str, ...],
    run_ts: dt.datetime | str | None = None,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Read the listed silver tables, pass each as ``{table}_df`` and publish the result."""
    ts = resolve_run_ts(run_ts, resolve_as_of(as_of))
    frames = {f"{t}_df": spark.table(f"silver.{t}") for t in required_tables}
    return write_gold_table(spark, transform(**frames), table, ts)


def publish_customer_summary(
    spark: SparkSession,
    run_ts: dt.datetime | str | None = None,
    as_of: dt.date | str | None = None,
    match_case: bool = False,
) -> DataFrame:
    """Publish gold.customer_transaction_summary from the current silver tables."""

    def summary(customers_df, accounts_df, transactions_df):
        return customer_transaction_summary(customers_df, accounts_df, transactions_df, match_case)

    return refresh_gold_table(
        spark,
        GOLD_SUMMARY_TABLE,
        summary,
        ("customers", "accounts", "transactions"),
        run_ts=run_ts,
        as_of=as_of,
    )


def gold_customer_summary(
    spark: SparkSession,
    raw_root: str,
    as_of: dt.date | str | None = None,
    run_ts: dt.datetime | str | None = None,
    match_case: bool = False,
) -> DataFrame:
    """Rebuild the summary's three silver inputs from ``raw_root`` concurrently, then publish gold.

    Gold starts only once all three inputs are rebuilt; a failed input stops it.
    """
    from vaultflow.plans.parallel import run_per_table
    from vaultflow.plans.silver import refresh_silver_table

    day = resolve_as_of(as_of)
    ts = resolve_run_ts(run_ts, day)
    inputs = ("customers", "accounts", "transactions")
    done = run_per_table(
        inputs, lambda t: refresh_silver_table(spark, raw_root, t, as_of=day, run_ts=ts) is not None, 3
    )
    failed = [t for t, ok in done if not ok]
    if failed:
        raise RuntimeError(f"silver rebuild failed for gold inputs: {failed}")
    return publish_customer_summary(spark, run_ts=ts, as_of=day, match_case=match_case)


def gold_customer_summary_as_written(
    spark: SparkSession,
    raw_root: str,
    as_of: dt.date | str | None = None,
    run_ts: dt.datetime | str | None = None,
) -> DataFrame:
    """The summary with case-sensitive type and status matching (credit, debit, active empty)."""
    return gold_customer_summary(spark, raw_root, as_of, run_ts, match_case=True)


def branch_daily_summary(branches: DataFrame, accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per silver branch and business day: postings, credits, debits, net flow and new accounts.

    Postings are reduced per (account, day) before they meet accounts, so the
    payroll account contributes one row per day; days with new accounts but
    no postings (or the reverse) appear with zeros on the other side.
    """
    ttype = F.upper(F.col("txn_type"))
    credit = F.coalesce(ttype.isin(*CREDIT_TYPES), F.lit(False))
    debit = F.coalesce(ttype.isin(*DEBIT_TYPES), F.lit(False))
    per_account_day = (
        transactions.where(F.col("account_id").isNotNull() & F.col("txn_date").isNotNull())
        .groupBy("account_id", F.to_date("txn_date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(credit, F.col("amount"))).alias("cr"),
            F.sum(F.when(debit, F.col("amount"))).alias("db"),
        )
    )
    postings = (
        per_account_day.join(accounts.select("account_id", "branch_id"), "account_id")
        .groupBy("branch_id", "day")
        .agg(F.sum("n").alias("n"), F.sum("cr").alias("cr"), F.sum("db").alias("db"))
    )
    opened = (
        accounts.where(F.col("open_date").isNotNull())
        .groupBy("branch_id", F.col("open_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("new_accounts"))
    )
    known = branches.select("branch_id")
    both = postings.join(opened, ["branch_id", "day"], "full").join(known, "branch_id")
    credit_amount = F.coalesce(F.col("cr").cast(MONEY_SUM), _money_zero())
    debit_amount = F.coalesce(F.col("db").cast(MONEY_SUM), _money_zero())
    return both.select(
        "branch_id",
        "day",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("txn_count"),
        credit_amount.alias("credit_amount"),
        debit_amount.alias("debit_amount"),
        (credit_amount - debit_amount).cast(MONEY_SUM).alias("net_amount"),
        F.coalesce(F.col("new_accounts"), F.lit(0)).cast("bigint").alias("new_accounts"),
    )


def gold_branch_daily_summary(
    spark: SparkSession,
    raw_root: str,
    as_of: dt.date | str | None = None,
    run_ts: dt.datetime | str | None = None,
) -> DataFrame:
    """Rebuild silver branches, accounts and transactions, then publish gold.branch_daily_summary."""
    from vaultflow.plans.parallel import run_per_table
    from vaultflow.plans.silver import refresh_silver_table

    day = resolve_as_of(as_of)
    ts = resolve_run_ts(run_ts, day)
    inputs = ("branches", "accounts", "transactions")
    done = run_per_table(
        inputs, lambda t: refresh_silver_table(spark, raw_root, t, as_of=day, run_ts=ts) is not None, 3
    )
    failed = [t for t, ok in done if not ok]
    if failed:
        raise RuntimeError(f"silver rebuild failed for gold inputs: {failed}")

    def summary(branches_df, accounts_df, transactions_df):
        return branch_daily_summary(branches_df, accounts_df, transactions_df)

    return refresh_gold_table(spark, "branch_daily_summary", summary, inputs, run_ts=ts, as_of=day)


# ---------------------------------------------------------------------------
# Specification SQL (DuckDB dialect): the summary computed join-first, as stated,
# over the silver rows. The average is the exact mean rounded half up to six
# places, computed in integer cents (amounts in silver are never negative).

def _summary_sql(credit: str, debit: str, active: str, type_expr: str, status_expr: str) -> str:
    return f"""
WITH c AS ({SILVER_CUSTOMERS_SQL}),
a AS ({SILVER_ACCOUNTS_SQL}),
t AS ({SILVER_TRANSACTIONS_SQL}),
ct AS (SELECT a.customer_id, t.* FROM a JOIN t ON t.account_id = a.account_id),
agg AS (
  SELECT customer_id,
         count(transaction_id) AS n, count(amount) AS na, sum(amount) AS s,
         min(amount) AS mn, max(amount) AS mx,
         count(*) FILTER (WHERE {type_expr} IN ({credit})) AS crn,
         count(*) FILTER (WHERE {type_expr} IN ({debit})) AS dbn,
         sum(amount) FILTER (WHERE {type_expr} IN ({credit})) AS crs,
         sum(amount) FILTER (WHERE {type_expr} IN ({debit})) AS dbs,
         min(txn_date) AS f, max(txn_date) AS l
  FROM ct GROUP BY customer_id
),
act AS (SELECT customer_id, count(account_id) AS k FROM a WHERE {status_expr} = '{active}' GROUP BY customer_id)
SELECT c.customer_id,
       c.name AS customer_name,
       CAST(coalesce(agg.n, 0) AS BIGINT) AS total_transactions,
       CAST(agg.s AS DECIMAL(28,2)) AS total_transaction_amount,
       CAST(CAST((CAST(agg.s * 100 AS HUGEINT) * 20000 + agg.na) // (2 * nullif(agg.na, 0)) AS DOUBLE) / 1e6
            AS DECIMAL(22,6)) AS average_transaction_amount,
       agg.mn AS min_transaction_amount,
       agg.mx AS max_transaction_amount,
       CAST(coalesce(agg.crn, 0) AS BIGINT) AS credit_transaction_count,
       CAST(coalesce(agg.dbn, 0) AS BIGINT) AS debit_transaction_count,
       CAST(coalesce(agg.crs, 0) AS DECIMAL(28,2)) AS credit_amount,
       CAST(coalesce(agg.dbs, 0) AS DECIMAL(28,2)) AS debit_amount,
       agg.f AS first_transaction_date,
       agg.l AS last_transaction_date,
       CAST(act.k AS BIGINT) AS active_account_count,
       CAST(current_date AS TIMESTAMP) AS gold_ingestion_time
FROM c LEFT JOIN agg ON agg.customer_id = c.customer_id
LEFT JOIN act ON act.customer_id = c.customer_id
"""


GOLD_CUSTOMER_SUMMARY_SQL = _summary_sql(
    "'DEPOSIT', 'INTEREST CREDIT', 'TRANSFER IN'",
    "'WITHDRAWAL', 'FEE DEBIT', 'TRANSFER OUT'",
    "ACTIVE",
    "upper(txn_type)",
    "upper(status)",
)

GOLD_CUSTOMER_SUMMARY_AS_WRITTEN_SQL = _summary_sql(
    "'Deposit', 'Interest Credit', 'Transfer In'",
    "'Withdrawal', 'Fee Debit', 'Transfer Out'",
    "Active",
    "txn_type",
    "status",
)

GOLD_BRANCH_DAILY_SUMMARY_SQL = f"""
WITH b AS ({SILVER_BRANCHES_SQL}),
a AS ({SILVER_ACCOUNTS_SQL}),
t AS ({SILVER_TRANSACTIONS_SQL}),
p AS (
  SELECT a.branch_id, CAST(t.txn_date AS DATE) AS day, count(*) AS n,
         sum(t.amount) FILTER (WHERE upper(t.txn_type) IN ('DEPOSIT', 'INTEREST CREDIT', 'TRANSFER IN')) AS cr,
         sum(t.amount) FILTER (WHERE upper(t.txn_type) IN ('WITHDRAWAL', 'FEE DEBIT', 'TRANSFER OUT')) AS db
  FROM t JOIN a ON a.account_id = t.account_id WHERE t.txn_date IS NOT NULL GROUP BY 1, 2
),
o AS (SELECT branch_id, open_date AS day, count(*) AS k FROM a WHERE open_date IS NOT NULL GROUP BY 1, 2),
j AS (
  SELECT coalesce(p.branch_id, o.branch_id) AS branch_id, coalesce(p.day, o.day) AS day, p.n, p.cr, p.db, o.k
  FROM p FULL JOIN o ON o.branch_id = p.branch_id AND o.day = p.day
)
SELECT j.branch_id, j.day,
       CAST(coalesce(j.n, 0) AS BIGINT) AS txn_count,
       CAST(coalesce(j.cr, 0) AS DECIMAL(28,2)) AS credit_amount,
       CAST(coalesce(j.db, 0) AS DECIMAL(28,2)) AS debit_amount,
       CAST(coalesce(j.cr, 0) - coalesce(j.db, 0) AS DECIMAL(28,2)) AS net_amount,
       CAST(coalesce(j.k, 0) AS BIGINT) AS new_accounts,
       CAST(current_date AS TIMESTAMP) AS gold_ingestion_time
FROM j JOIN b ON b.branch_id = j.branch_id
"""
