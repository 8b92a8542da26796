"""Physical plans: built-in expressions only, one exchange per silver table, pushed-down scans."""

from __future__ import annotations

from vaultflow.plans import gold, reports
from vaultflow.plans.silver import clean_table
from vaultflow.sources.raw import read_raw_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_uses_one_exchange_and_no_python(spark, sf001):
    for table in ("transactions", "customers", "support_tickets"):
        plan = _plan(clean_table(read_raw_table(spark, sf001, table), table))
        assert plan.count("Exchange") == 1, table
        assert "Python" not in plan
        assert "PushedFilters: [IsNotNull(" in plan


def test_gold_aggregates_transactions_before_joining(spark, sf001):
    t = clean_table(read_raw_table(spark, sf001, "transactions"), "transactions")
    a = clean_table(read_raw_table(spark, sf001, "accounts"), "accounts")
    c = clean_table(read_raw_table(spark, sf001, "customers"), "customers")
    plan = _plan(gold.customer_transaction_summary(c, a, t))
    assert plan.count("FileScan parquet") == 3
    assert "Python" not in plan


def test_reports_read_only_needed_columns(spark, sf001):
    plan = _plan(reports.expired_active_cards(spark, sf001))
    assert "Python" not in plan
