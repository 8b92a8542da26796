"""Approximate answers stay within their stated error; samples follow their laws."""

from __future__ import annotations

import math

import pytest

from tests.oracle import duck
from vaultflow.plans import approx
from vaultflow.plans.current import CURRENT_ROWS_SQL, norm_sql


def test_distinct_customers_within_error(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in approx.approx_active_customers_by_branch_month(spark, sf001).collect()}
    exact = {
        (r[0], r[1]): r[2]
        for r in duck(sf001)
        .execute(
            f"""WITH t AS ({CURRENT_ROWS_SQL['transactions']}), a AS ({CURRENT_ROWS_SQL['accounts']})
            SELECT a.branch_id, CAST(date_trunc('month', t.txn_date) AS DATE), count(DISTINCT a.customer_id)
            FROM t JOIN a USING (account_id)
            WHERE t.txn_date IS NOT NULL AND a.branch_id IS NOT NULL AND a.customer_id IS NOT NULL
            GROUP BY 1, 2"""
        )
        .fetchall()
    }
    assert set(got) == set(exact)
    for key, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(got[key] - n) <= allowed, (key, got[key], n)


def test_quantiles_within_rank_error(spark, sf001):
    con = duck(sf001)
    rows = approx.approx_amount_quantiles_by_type(spark, sf001).collect()
    assert rows
    for r in rows:
        cond = f"{norm_sql('txn_type')} = ?" if r["txn_type"] is not None else "txn_type IS NULL"
        params = [r["txn_type"]] if r["txn_type"] is not None else []
        values = [
            v[0]
            for v in con.execute(
                f"WITH t AS ({CURRENT_ROWS_SQL['transactions']}) SELECT amount FROM t "
                f"WHERE amount IS NOT NULL AND {cond} ORDER BY amount",
                params,
            ).fetchall()
        ]
        n = len(values)
        assert n == r["n"]
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert any(abs(k - math.ceil(q * n)) <= 0.01 * n for k in ranks), (r["txn_type"], name)


@pytest.mark.parametrize("seed", [1, 42])
def test_sample_is_repeatable_and_balanced(spark, sf001, seed):
    first = approx.sample_transactions_by_type(spark, sf001, seed=seed, per_stratum=300)
    again = approx.sample_transactions_by_type(spark, sf001, seed=seed, per_stratum=300)
    ids = sorted(r[0] for r in first.select("transaction_id").collect())
    assert ids == sorted(r[0] for r in again.select("transaction_id").collect())
    sizes = {
        r[0]: r[1]
        for r in duck(sf001)
        .execute(
            f"WITH t AS ({CURRENT_ROWS_SQL['transactions']}) "
            f"SELECT {norm_sql('txn_type')}, count(*) FROM t GROUP BY 1"
        )
        .fetchall()
    }
    drawn = {r[0]: r[1] for r in first.groupBy("stratum").count().collect()}
    for stratum, size in sizes.items():
        expected = min(size, 300)
        assert abs(drawn.get(stratum, 0) - expected) <= 4 * math.sqrt(expected) + 1, stratum


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_accounts_within_bounds(spark, folder):
    import os

    sf = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r[0]: r[1] for r in approx.approx_heavy_accounts(spark, sf).collect()}
    exact = dict(
        duck(sf)
        .execute(
            f"WITH t AS ({CURRENT_ROWS_SQL['transactions']}) "
            "SELECT account_id, count(*) FROM t WHERE account_id IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    n = sum(exact.values())
    assert {a for a, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[a] >= 0.009 * n for a in got)
    assert all(abs(got[a] - exact[a]) <= 0.001 * n for a in got)
