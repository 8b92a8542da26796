"""Single pipeline steps run on their own over a raw table.

Each function applies one source, sink, rule, join or aggregate of the
pipeline to whole raw tables, so that the step can be run, inspected and
checked in isolation. The silver-backed steps clean their inputs in memory
with the silver specifications (no catalog writes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.functions.categories import direction
from vaultflow.operators import rules as R
from vaultflow.operators.dedup import dedup_by_key as _dedup
from vaultflow.operators.joins import salted_join, sampled_hot_keys
from vaultflow.plans import gold as gold_plans
from vaultflow.plans.silver import (
    SILVER_ACCOUNTS_SQL,
    SILVER_BRANCHES_SQL,
    SILVER_CUSTOMERS_SQL,
    SILVER_TRANSACTIONS_SQL,
    clean_table,
    refresh_silver_table,
)
from vaultflow.schemas import SILVER_SCHEMAS
from vaultflow.session import resolve_as_of, resolve_run_ts, work_dir
from vaultflow.sources.catalog import overwrite_table, read_table
from vaultflow.sources.raw import append_parquet, read_parquet_layer, read_raw_table


def _raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    return read_raw_table(spark, root, table)


# ---------------------------------------------------------------- sources and sinks


def scan_parquet_layer(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every raw transactions row, all snapshots."""
    return _raw(spark, raw_root, "transactions")


def scan_catalog_table(spark: SparkSession, raw_root: str) -> DataFrame:
    """silver.branches read back through the catalog after a rebuild."""
    refresh_silver_table(spark, raw_root, "branches")
    return read_table(spark, "silver.branches")


def sink_parquet_append(spark: SparkSession, raw_root: str, out_root: str | None = None) -> DataFrame:
    """Append raw branches twice to a raw-layer folder: the folder then holds two copies."""
    root = out_root or work_dir(spark, "append")
    branches = _raw(spark, raw_root, "branches")
    append_parquet(branches, root, "branches")
    append_parquet(branches, root, "branches")
    return read_parquet_layer(spark, root, "branches")


def sink_table_overwrite(spark: SparkSession, raw_root: str, run_ts=None) -> DataFrame:
    """Overwrite silver.branches twice with the raw rows plus the audit column: one copy remains."""
    ts = resolve_run_ts(run_ts, resolve_as_of(None))
    rows = R.add_audit_column(_raw(spark, raw_root, "branches"), "silver_ingestion_time", ts)
    overwrite_table(spark, rows, "silver.branches", SILVER_SCHEMAS["branches"])
    overwrite_table(spark, rows, "silver.branches", SILVER_SCHEMAS["branches"])
    return spark.table("silver.branches")


# ---------------------------------------------------------------- filters


def filter_required(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw accounts with account, customer and branch ids all present."""
    return R.filter_required(_raw(spark, raw_root, "accounts"), ["account_id", "customer_id", "branch_id"])


def filter_non_negative(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw loans whose amount, rate and term are all zero or more."""
    return R.filter_non_negative(_raw(spark, raw_root, "loans"), ["loan_amount", "interest_rate", "term_months"])


def filter_not_future(spark: SparkSession, raw_root: str, as_of=None) -> DataFrame:
    """Raw cards issued on or before as_of."""
    return R.filter_not_future(_raw(spark, raw_root, "cards"), "issue_date", resolve_as_of(as_of))


def filter_valid_boolean(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw card purchases with a fraud label."""
    return R.filter_valid_boolean(_raw(spark, raw_root, "card_transactions"), "is_fraud")


def filter_date_order_open(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw tickets with an opening date and no resolution before it."""
    return R.filter_date_order_open(_raw(spark, raw_root, "support_tickets"), "date_opened", "date_resolved")


def filter_date_order_closed(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw cards with both dates and expiry not before issue."""
    return R.filter_date_order_closed(_raw(spark, raw_root, "cards"), "issue_date", "expiry_date")


def filter_in_range(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw tickets rated 1 to 5."""
    return R.filter_in_range(_raw(spark, raw_root, "support_tickets"), "satisfaction_score", 1, 5)


def filter_equals(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw accounts whose status is Active in any letter case."""
    return R.filter_equals(_raw(spark, raw_root, "accounts"), "status", "Active")


# ---------------------------------------------------------------- rewrites


def trim_strings(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw branches with outer spaces trimmed from name, city and routing code."""
    return R.trim_strings(_raw(spark, raw_root, "branches"), ["branch_name", "city", "ifsc_code"])


def upper_strings(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw branches with state and routing code upper-cased."""
    return R.upper_strings(_raw(spark, raw_root, "branches"), ["state", "ifsc_code"])


def fill_nulls(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw branches with missing name, city and state set to 'Unknown'."""
    return R.fill_nulls(_raw(spark, raw_root, "branches"), R.UNKNOWN, ["branch_name", "city", "state"])


def cast_timestamp(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw card purchases with the purchase date as a timestamp (midnight)."""
    return R.cast_timestamp(_raw(spark, raw_root, "card_transactions"), ["txn_date"])


def null_out_of_range(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw customers with credit scores outside 300 to 900 set to NULL."""
    return R.null_out_of_range(_raw(spark, raw_root, "customers"), "credit_score", 300, 900)


def map_values(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw customers with gender 'male'/'female' coded M/F and anything else NULL."""
    return R.map_values(_raw(spark, raw_root, "customers"), "gender", {"male": "M", "female": "F"})


def classify_direction(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw transactions tagged credit, debit or other by posting type."""
    return _raw(spark, raw_root, "transactions").withColumn("direction", direction("txn_type"))


def audit_timestamp(spark: SparkSession, raw_root: str, run_ts=None) -> DataFrame:
    """Raw branches with the run's audit timestamp appended."""
    ts = resolve_run_ts(run_ts, resolve_as_of(None))
    return R.add_audit_column(_raw(spark, raw_root, "branches"), "silver_ingestion_time", ts)


def dedup_by_key(spark: SparkSession, raw_root: str) -> DataFrame:
    """One raw accounts row per account id (NULL ids form one group)."""
    return _dedup(_raw(spark, raw_root, "accounts"), ["account_id"])


# ---------------------------------------------------------------- joins and aggregates


def _silver(spark: SparkSession, raw_root: str, table: str) -> DataFrame:
    return clean_table(_raw(spark, raw_root, table), table)


def _saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared work folder, for plans that read it more than once."""
    folder = work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def join_customer_accounts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Silver customers with each of their silver accounts (customers without accounts kept).

    The join is at account grain on customer_id, so customers holding many
    accounts are salted; customers without accounts come from an anti-join
    against the distinct account holders. Cleaned inputs are written once,
    as both parts read them.
    """
    c = _saved(_silver(spark, raw_root, "customers").select("customer_id", "name"), "clean-customers")
    a = _saved(_silver(spark, raw_root, "accounts").select("customer_id", "account_id", "status"), "clean-accounts")
    hot = sampled_hot_keys(_raw(spark, raw_root, "accounts"), "customer_id", "customer_id")
    matched = salted_join(a.where(F.col("customer_id").isNotNull()), c, "customer_id", hot, "account_id")
    holders = a.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)))
    lonely = (
        c.join(holders.select("customer_id"), "customer_id", "left_anti")
        .withColumn("account_id", F.lit(None).cast("bigint"))
        .withColumn("status", F.lit(None).cast("string"))
    )
    return matched.unionByName(lonely).select("customer_id", "name", "account_id", "status")


def join_account_transactions(spark: SparkSession, raw_root: str) -> DataFrame:
    """Customer, account and transaction rows at transaction grain, with renamed columns.

    Customers and accounts are kept when they have no transaction. The join
    is at transaction grain on account_id, so the busiest accounts are
    salted; accounts without postings come from an anti-join against the
    distinct posting accounts (one row per account, however busy).
    """
    ca = _saved(join_customer_accounts(spark, raw_root), "customer-accounts")
    postings = _silver(spark, raw_root, "transactions").select(
        "account_id", "transaction_id", "txn_date", "txn_type", "amount"
    )
    t = _saved(postings, "clean-transactions")
    hot = sampled_hot_keys(_raw(spark, raw_root, "transactions"), "account_id", "account_id")
    matched = salted_join(t, ca.where(F.col("account_id").isNotNull()), "account_id", hot, "transaction_id")
    posting_accounts = t.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(F.count(F.lit(1)))
    idle = ca.join(posting_accounts.select("account_id"), "account_id", "left_anti")
    for c, dtype in (("transaction_id", "bigint"), ("txn_date", "timestamp"), ("txn_type", "string"),
                     ("amount", "decimal(18,2)")):
        idle = idle.withColumn(c, F.lit(None).cast(dtype))
    return matched.unionByName(idle).select(
        "customer_id",
        F.col("name").alias("customer_name"),
        "account_id",
        F.col("status").alias("account_status"),
        "transaction_id",
        "txn_date",
        "txn_type",
        "amount",
    )


def _summary(spark: SparkSession, raw_root: str) -> DataFrame:
    return gold_plans.customer_transaction_summary(
        _silver(spark, raw_root, "customers"),
        _silver(spark, raw_root, "accounts"),
        _silver(spark, raw_root, "transactions"),
    )


def join_aggregates(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per-customer transaction totals joined with active-account counts."""
    return _summary(spark, raw_root).select(
        "customer_id", "total_transactions", "total_transaction_amount", "active_account_count"
    )


def agg_count(spark: SparkSession, raw_root: str) -> DataFrame:
    """Transactions per customer (0 when none)."""
    return _summary(spark, raw_root).select("customer_id", "total_transactions")


def agg_sum(spark: SparkSession, raw_root: str) -> DataFrame:
    """Gross transaction volume per customer (NULL when none)."""
    return _summary(spark, raw_root).select("customer_id", "total_transaction_amount")


def agg_avg(spark: SparkSession, raw_root: str) -> DataFrame:
    """Mean transaction amount per customer, exact, rounded half up to 6 places."""
    return _summary(spark, raw_root).select("customer_id", "average_transaction_amount")


def agg_min_max(spark: SparkSession, raw_root: str) -> DataFrame:
    """Smallest and largest transaction amount per customer."""
    return _summary(spark, raw_root).select("customer_id", "min_transaction_amount", "max_transaction_amount")


def agg_conditional_count(spark: SparkSession, raw_root: str) -> DataFrame:
    """Credit and debit posting counts per customer."""
    return _summary(spark, raw_root).select("customer_id", "credit_transaction_count", "debit_transaction_count")


def agg_conditional_sum(spark: SparkSession, raw_root: str) -> DataFrame:
    """Credit and debit amounts per customer (debits positive)."""
    return _summary(spark, raw_root).select("customer_id", "credit_amount", "debit_amount")


def agg_first_last_date(spark: SparkSession, raw_root: str) -> DataFrame:
    """First and last posting time per customer."""
    return _summary(spark, raw_root).select("customer_id", "first_transaction_date", "last_transaction_date")


def agg_active_accounts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Active silver accounts per customer (customers without one have no row)."""
    accounts = R.filter_equals(_silver(spark, raw_root, "accounts"), "status", "ACTIVE")
    return accounts.groupBy("customer_id").agg(F.count("account_id").alias("active_account_count"))


# ---------------------------------------------------------------- layer steps


def refresh_silver_table_with_function(spark: SparkSession, raw_root: str, as_of=None, run_ts=None) -> DataFrame:
    """Rebuild silver.branches from the raw layer with a caller-supplied cleaning function."""
    day = resolve_as_of(as_of)

    def clean(df: DataFrame) -> DataFrame:
        return clean_table(df, "branches", as_of=day)

    return refresh_silver_table(spark, raw_root, "branches", transform=clean, as_of=day, run_ts=run_ts)


def refresh_gold_table(spark: SparkSession, raw_root: str, as_of=None, run_ts=None) -> DataFrame:
    """Rebuild the three silver inputs, then publish gold through the generic gold job."""
    day = resolve_as_of(as_of)
    ts = resolve_run_ts(run_ts, day)
    for table in ("customers", "accounts", "transactions"):
        refresh_silver_table(spark, raw_root, table, as_of=day, run_ts=ts)
    return gold_plans.refresh_gold_table(
        spark,
        gold_plans.GOLD_SUMMARY_TABLE,
        gold_plans.customer_transaction_summary_from_frames,
        ("customers", "accounts", "transactions"),
        run_ts=ts,
        as_of=day,
    )


# ---------------------------------------------------------------------------
# Specification SQL (DuckDB dialect).

_TS = "CAST(updated_at AS TIMESTAMP) AS updated_at"
_RUN = "CAST(current_date AS TIMESTAMP) AS silver_ingestion_time"

SCAN_PARQUET_LAYER_SQL = f"""
SELECT transaction_id, account_id, CAST(txn_date AS TIMESTAMP) AS txn_date, txn_type, amount, channel,
       merchant_category, {_TS} FROM transactions
"""
SCAN_CATALOG_TABLE_SQL = SILVER_BRANCHES_SQL
_BRANCHES = f"branch_id, branch_name, city, state, opened_date, ifsc_code, {_TS}"
SINK_PARQUET_APPEND_SQL = f"SELECT {_BRANCHES} FROM branches UNION ALL SELECT {_BRANCHES} FROM branches"
SINK_TABLE_OVERWRITE_SQL = f"SELECT {_BRANCHES}, {_RUN} FROM branches"
AUDIT_TIMESTAMP_SQL = SINK_TABLE_OVERWRITE_SQL

_ACCOUNTS = f"account_id, customer_id, branch_id, account_type, balance, open_date, status, {_TS}"
FILTER_REQUIRED_SQL = (
    f"SELECT {_ACCOUNTS} FROM accounts "
    "WHERE account_id IS NOT NULL AND customer_id IS NOT NULL AND branch_id IS NOT NULL"
)
FILTER_NON_NEGATIVE_SQL = (
    "SELECT loan_id, customer_id, branch_id, loan_type, loan_amount, interest_rate, term_months, "
    f"start_date, status, {_TS} FROM loans "
    "WHERE loan_amount >= 0 AND interest_rate >= 0 AND term_months >= 0"
)
_CARDS = f"card_id, customer_id, account_id, card_type, issue_date, expiry_date, credit_limit, status, {_TS}"
FILTER_NOT_FUTURE_SQL = f"SELECT {_CARDS} FROM cards WHERE issue_date <= current_date"
FILTER_VALID_BOOLEAN_SQL = (
    "SELECT card_txn_id, card_id, txn_date, merchant_category, amount, is_fraud, "
    f"{_TS} FROM card_transactions WHERE is_fraud IS NOT NULL"
)
_TICKETS = (
    "ticket_id, customer_id, issue_type, date_opened, date_resolved, status, satisfaction_score, "
    + _TS
)
FILTER_DATE_ORDER_OPEN_SQL = (
    f"SELECT {_TICKETS} FROM support_tickets WHERE date_opened IS NOT NULL "
    "AND (date_resolved IS NULL OR date_resolved >= date_opened)"
)
FILTER_DATE_ORDER_CLOSED_SQL = f"SELECT {_CARDS} FROM cards WHERE expiry_date >= issue_date"
FILTER_IN_RANGE_SQL = f"SELECT {_TICKETS} FROM support_tickets WHERE satisfaction_score BETWEEN 1 AND 5"
FILTER_EQUALS_SQL = f"SELECT {_ACCOUNTS} FROM accounts WHERE upper(status) = 'ACTIVE'"

TRIM_STRINGS_SQL = (
    "SELECT branch_id, trim(branch_name, ' ') AS branch_name, trim(city, ' ') AS city, state, "
    f"opened_date, trim(ifsc_code, ' ') AS ifsc_code, {_TS} FROM branches"
)
UPPER_STRINGS_SQL = (
    "SELECT branch_id, branch_name, city, upper(state) AS state, opened_date, "
    f"upper(ifsc_code) AS ifsc_code, {_TS} FROM branches"
)
FILL_NULLS_SQL = (
    "SELECT branch_id, coalesce(branch_name, 'Unknown') AS branch_name, coalesce(city, 'Unknown') AS city, "
    f"coalesce(state, 'Unknown') AS state, opened_date, ifsc_code, {_TS} FROM branches"
)
CAST_TIMESTAMP_SQL = (
    "SELECT card_txn_id, card_id, CAST(txn_date AS TIMESTAMP) AS txn_date, merchant_category, amount, "
    f"is_fraud, {_TS} FROM card_transactions"
)
_CUSTOMER_HEAD = "customer_id, name"
_CUSTOMER_MID = "date_of_birth, city, state, phone, email, occupation, annual_income, join_date"
NULL_OUT_OF_RANGE_SQL = (
    f"SELECT {_CUSTOMER_HEAD}, gender, {_CUSTOMER_MID}, "
    "CASE WHEN credit_score BETWEEN 300 AND 900 THEN credit_score END AS credit_score, "
    f"{_TS} FROM customers"
)
MAP_VALUES_SQL = (
    f"SELECT {_CUSTOMER_HEAD}, CASE gender WHEN 'male' THEN 'M' WHEN 'female' THEN 'F' END AS gender, "
    f"{_CUSTOMER_MID}, credit_score, {_TS} FROM customers"
)
_NORM_TYPE = "upper(trim(txn_type, ' ' || chr(9) || chr(160)))"
CLASSIFY_DIRECTION_SQL = SCAN_PARQUET_LAYER_SQL.replace(
    "FROM transactions",
    f", CASE WHEN {_NORM_TYPE} IN ('DEPOSIT', 'INTEREST CREDIT', 'TRANSFER IN') THEN 'credit' "
    f"WHEN {_NORM_TYPE} IN ('WITHDRAWAL', 'FEE DEBIT', 'TRANSFER OUT') THEN 'debit' "
    "ELSE 'other' END AS direction FROM transactions",
)
DEDUP_BY_KEY_SQL = f"""
SELECT {_ACCOUNTS} FROM accounts
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY customer_id ASC NULLS LAST,
  branch_id ASC NULLS LAST, account_type ASC NULLS LAST, balance ASC NULLS LAST,
  open_date ASC NULLS LAST, status ASC NULLS LAST, updated_at ASC NULLS LAST) = 1
"""

JOIN_CUSTOMER_ACCOUNTS_SQL = f"""
WITH c AS ({SILVER_CUSTOMERS_SQL}), a AS ({SILVER_ACCOUNTS_SQL})
SELECT c.customer_id, c.name, a.account_id, a.status FROM c LEFT JOIN a ON a.customer_id = c.customer_id
"""
JOIN_ACCOUNT_TRANSACTIONS_SQL = f"""
WITH c AS ({SILVER_CUSTOMERS_SQL}), a AS ({SILVER_ACCOUNTS_SQL}), t AS ({SILVER_TRANSACTIONS_SQL})
SELECT c.customer_id, c.name AS customer_name, a.account_id, a.status AS account_status,
       t.transaction_id, t.txn_date, t.txn_type, t.amount
FROM c LEFT JOIN a ON a.customer_id = c.customer_id LEFT JOIN t ON t.account_id = a.account_id
"""


def _gold_columns(*cols: str) -> str:
    return f"SELECT customer_id, {', '.join(cols)} FROM ({gold_plans.GOLD_CUSTOMER_SUMMARY_SQL})"


JOIN_AGGREGATES_SQL = _gold_columns("total_transactions", "total_transaction_amount", "active_account_count")
AGG_COUNT_SQL = _gold_columns("total_transactions")
AGG_SUM_SQL = _gold_columns("total_transaction_amount")
AGG_AVG_SQL = _gold_columns("average_transaction_amount")
AGG_MIN_MAX_SQL = _gold_columns("min_transaction_amount", "max_transaction_amount")
AGG_CONDITIONAL_COUNT_SQL = _gold_columns("credit_transaction_count", "debit_transaction_count")
AGG_CONDITIONAL_SUM_SQL = _gold_columns("credit_amount", "debit_amount")
AGG_FIRST_LAST_DATE_SQL = _gold_columns("first_transaction_date", "last_transaction_date")
AGG_ACTIVE_ACCOUNTS_SQL = f"""
SELECT customer_id, count(account_id) AS active_account_count FROM ({SILVER_ACCOUNTS_SQL})
WHERE upper(status) = 'ACTIVE' GROUP BY customer_id
"""
REFRESH_SILVER_TABLE_WITH_FUNCTION_SQL = SILVER_BRANCHES_SQL
REFRESH_GOLD_TABLE_SQL = gold_plans.GOLD_CUSTOMER_SUMMARY_SQL

