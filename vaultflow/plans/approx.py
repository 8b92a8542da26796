"""Approximate reports and samples over current raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.functions.dates import month_start
from vaultflow.functions.text import norm
from vaultflow.operators.sketches import heavy_hitters, stratified_sample
from vaultflow.plans.current import read_current

# Relative standard deviation asked of HyperLogLog++ (about 1%).
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_active_customers_by_branch_month_df(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    account_months = (
        transactions.where(F.col("txn_date").isNotNull() & F.col("account_id").isNotNull())
        .select("account_id", month_start("txn_date").alias("month"))
        .distinct()
    )
    owners = accounts.where(F.col("branch_id").isNotNull() & F.col("customer_id").isNotNull()).select(
        "account_id", "branch_id", "customer_id"
    )
    return (
        account_months.join(owners, "account_id")
        .groupBy("branch_id", "month")
        .agg(F.approx_count_distinct("customer_id", rsd=DISTINCT_RSD).cast("bigint").alias("approx_customers"))
    )


def approx_active_customers_by_branch_month(spark: SparkSession, raw_root: str) -> DataFrame:
    """Approximate distinct transacting customers per branch and month."""
    return approx_active_customers_by_branch_month_df(
        read_current(spark, raw_root, "accounts"), read_current(spark, raw_root, "transactions")
    )


def approx_amount_quantiles_by_type_df(transactions: DataFrame) -> DataFrame:
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        transactions.where(F.col("amount").isNotNull())
        .groupBy(norm("txn_type").alias("txn_type"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "txn_type",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_amount_quantiles_by_type(spark: SparkSession, raw_root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per transaction type."""
    return approx_amount_quantiles_by_type_df(read_current(spark, raw_root, "transactions"))


def approx_heavy_accounts(spark: SparkSession, raw_root: str, threshold: float = 0.01) -> DataFrame:
    """Accounts that each carry at least ``threshold`` of all current transactions."""
    return heavy_hitters(read_current(spark, raw_root, "transactions"), "account_id", threshold)


def sample_transactions_by_type(
    spark: SparkSession, raw_root: str, seed: int = 42, per_stratum: int = 1000
) -> DataFrame:
    """A stratified sample of current transactions, about ``per_stratum`` per posting type."""
    txns = read_current(spark, raw_root, "transactions")
    return stratified_sample(txns, "transaction_id", norm("txn_type"), per_stratum, seed)
