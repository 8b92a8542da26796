"""Properties: unique non-NULL silver keys, partition-independent results, brute-force agreement.

Generated rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vaultflow.operators.dedup import keep_one_per_key
from vaultflow.plans import gold, reports
from vaultflow.plans.silver import clean_table
from vaultflow.schemas import KEYS, TABLES
from vaultflow.sources.raw import read_raw_table

AS_OF = dt.date(2025, 6, 30)


def test_silver_keys_unique_and_present(spark, sf001):
    for table in TABLES:
        df = clean_table(read_raw_table(spark, sf001, table), table, as_of=AS_OF)
        key = KEYS[table]
        stats = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key).alias("d"), F.count(key).alias("k")).first()
        assert stats["n"] == stats["d"] == stats["k"], table


def test_silver_ignores_input_order_and_partitioning(spark, sf001):
    raw = read_raw_table(spark, sf001, "transactions")
    shuffled = raw.repartition(13, F.rand(3)).sortWithinPartitions(F.rand(5))
    a = clean_table(raw, "transactions", as_of=AS_OF)
    b = clean_table(shuffled, "transactions", as_of=AS_OF)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_gold_invariants(spark, sf001):
    c = clean_table(read_raw_table(spark, sf001, "customers"), "customers", as_of=AS_OF)
    a = clean_table(read_raw_table(spark, sf001, "accounts"), "accounts", as_of=AS_OF)
    t = clean_table(read_raw_table(spark, sf001, "transactions"), "transactions", as_of=AS_OF)
    summary = gold.customer_transaction_summary(c, a, t)
    assert summary.count() == c.count() == summary.select("customer_id").distinct().count()
    bad = summary.where(
        F.col("credit_transaction_count") + F.col("debit_transaction_count") > F.col("total_transactions")
    )
    assert bad.count() == 0


rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 4)),
        st.one_of(st.none(), st.integers(-3, 3)),
        st.one_of(st.none(), st.sampled_from(["a", "b", " a", "A"])),
    ),
    max_size=30,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_keep_one_per_key_is_first_by_remaining_columns(spark, data):
    df = spark.createDataFrame(data, "k int, v int, s string")
    got = sorted(keep_one_per_key(df, ["k"]).collect(), key=lambda r: (r.k is None, r.k))

    def order(r):
        return ((r[1] is None, r[1] if r[1] is not None else 0), (r[2] is None, r[2] or ""))

    expected = {}
    for r in data:
        if r[0] not in expected or order(r) < order(expected[r[0]]):
            expected[r[0]] = r
    assert [tuple(r) for r in got] == sorted(expected.values(), key=lambda r: (r[0] is None, r[0]))


txn = st.tuples(
    st.integers(1, 3),
    st.integers(0, 40),
    st.integers(0, 23),
    st.sampled_from(["Deposit", "withdrawal ", "Fee Debit", "Reversal", None]),
    st.integers(0, 500),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(txn, min_size=1, max_size=40))
def test_running_balance_matches_brute_force(spark, data):
    base = dt.datetime(2024, 1, 1)
    records = [
        (i, acct, base + dt.timedelta(days=d, hours=h), ttype, Decimal(a), "atm", None, base)
        for i, (acct, d, h, ttype, a) in enumerate(data)
    ]
    df = spark.createDataFrame(
        records,
        "transaction_id long, account_id long, txn_date timestamp, txn_type string, amount decimal(18,2), "
        "channel string, merchant_category string, updated_at timestamp",
    )
    got = {r.transaction_id: r.running_net for r in reports.account_running_balance_df(df).collect()}

    def signed(t, a):
        k = (t or "").strip().upper()
        return a if k in ("DEPOSIT", "INTEREST CREDIT", "TRANSFER IN") else -a if k in (
            "WITHDRAWAL", "FEE DEBIT", "TRANSFER OUT") else Decimal(0)

    for r in records:
        prior = [x for x in records if x[1] == r[1] and (x[2], x[0]) <= (r[2], r[0])]
        assert got[r[0]] == sum((signed(x[3], x[4]) for x in prior), Decimal(0))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 2), st.integers(0, 90), st.integers(0, 100)), min_size=1, max_size=40))
def test_rolling_30d_matches_brute_force(spark, data):
    base = dt.date(2024, 1, 1)
    records = [(i, card, base + dt.timedelta(days=d), Decimal(a)) for i, (card, d, a) in enumerate(data)]
    df = spark.createDataFrame(records, "card_txn_id long, card_id long, txn_date date, amount decimal(18,2)")
    got = {r.card_txn_id: (r.spend_30d, r.txn_count_30d) for r in reports.rolling_30d_card_spend_df(df).collect()}
    for r in records:
        window = [x for x in records if x[1] == r[1] and r[2] - dt.timedelta(days=29) <= x[2] <= r[2]]
        assert got[r[0]] == (sum((x[3] for x in window), Decimal(0)), len(window))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 300), st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))),
        max_size=40,
    )
)
def test_version_history_matches_brute_force(spark, data):
    from vaultflow.operators.history import version_history

    base = dt.datetime(2024, 1, 1)
    rows = sorted({(k, base + dt.timedelta(minutes=m), v) for k, m, v in data}, key=repr)
    df = spark.createDataFrame(rows, "id long, updated_at timestamp, s string")
    got = sorted(
        (r.id, r.version, r.s, r.valid_from, r.valid_to, r.is_current)
        for r in version_history(df, "id", ["s"]).collect()
    )
    expected = []
    for key in sorted({k for k, _, _ in rows}):
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2] is None, r[2] or ""))
        starts = [r for i, r in enumerate(ordered) if i == 0 or ordered[i - 1][2] != r[2]]
        for n, r in enumerate(starts):
            nxt = starts[n + 1][1] if n + 1 < len(starts) else None
            expected.append((key, n + 1, r[2], r[1], nxt, nxt is None))
    assert got == sorted(expected)
