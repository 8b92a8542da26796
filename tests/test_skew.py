"""Skewed input: one account holds a third of all postings and many ids are NULL.

The input is derived from the sf0.01 tables by the test itself (made-up skew).
"""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.oracle import assert_same, duck
from vaultflow.plans import approx, gold, quality, reports
from vaultflow.schemas import TABLES

HOT_ACCOUNT = 2000000000001


@pytest.fixture(scope="module")
def skewed(sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("skewed"))
    for table in TABLES:
        if table != "transactions":
            shutil.copy(os.path.join(sf001, f"{table}.parquet"), os.path.join(root, f"{table}.parquet"))
    txns = pq.read_table(os.path.join(sf001, "transactions.parquet"))
    n = txns.num_rows
    idx = pa.array(range(n))
    hot = pc.equal(pc.bit_wise_and(idx, pa.scalar(3)), pa.scalar(0))  # every 3rd-ish row
    hot = pc.or_(hot, pc.equal(pc.bit_wise_and(idx, pa.scalar(7)), pa.scalar(5)))
    accounts = pc.if_else(hot, pa.scalar(HOT_ACCOUNT, pa.int64()), txns["account_id"])
    null_id = pc.equal(pc.bit_wise_and(idx, pa.scalar(31)), pa.scalar(7))
    ids = pc.if_else(null_id, pa.scalar(None, pa.int64()), txns["transaction_id"])
    txns = txns.set_column(txns.schema.get_field_index("account_id"), "account_id", accounts)
    txns = txns.set_column(txns.schema.get_field_index("transaction_id"), "transaction_id", ids)
    pq.write_table(txns, os.path.join(root, "transactions.parquet"))
    return root


def test_input_is_skewed(skewed):
    share = duck(skewed).execute(
        f"SELECT avg(CASE WHEN account_id = {HOT_ACCOUNT} THEN 1 ELSE 0 END) FROM transactions"
    ).fetchall()[0][0]
    assert share > 0.3


@pytest.mark.parametrize(
    "name",
    [
        "account_running_balance",
        "customer_monthly_activity",
        "account_balance_reconciliation",
        "transaction_amount_outliers",
        "top_customers_by_volume",
        "large_cash_transaction_report",
        "branch_txn_volume_rollup",
    ],
)
def test_reports_on_skewed_input(spark, skewed, name):
    assert_same(getattr(reports, name)(spark, skewed), duck(skewed), getattr(reports, name.upper() + "_SQL"))


def test_steps_and_samples_on_skewed_input(spark, skewed):
    from vaultflow.plans import steps

    con = duck(skewed)
    assert_same(steps.join_account_transactions(spark, skewed), con, steps.JOIN_ACCOUNT_TRANSACTIONS_SQL)
    sample = approx.sample_transactions_by_type(spark, skewed, seed=3, per_stratum=200)
    assert sample.count() > 0


def test_gold_and_quality_on_skewed_input(spark, skewed):
    con = duck(skewed)
    assert_same(gold.gold_customer_summary(spark, skewed), con, gold.GOLD_CUSTOMER_SUMMARY_SQL)
    assert_same(quality.quarantine_transactions(spark, skewed), con, quality.QUARANTINE_TRANSACTIONS_SQL)
    assert_same(quality.referential_orphans(spark, skewed), con, quality.REFERENTIAL_ORPHANS_SQL)
    heavy = {r[0]: r[1] for r in approx.approx_heavy_accounts(spark, skewed).collect()}
    exact = dict(con.execute(
        "WITH t AS (SELECT * FROM transactions WHERE transaction_id IS NOT NULL QUALIFY row_number() OVER "
        "(PARTITION BY transaction_id ORDER BY updated_at DESC, account_id, txn_date, txn_type, amount, channel, "
        "merchant_category) = 1) SELECT account_id, count(*) FROM t WHERE account_id IS NOT NULL GROUP BY 1"
    ).fetchall())
    n = sum(exact.values())
    assert heavy[HOT_ACCOUNT] >= exact[HOT_ACCOUNT] - 0.001 * n
