"""Edge cases of the quality rules, de-duplication and the gold summary.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from vaultflow.operators import rules as R
from vaultflow.operators.dedup import dedup_by_key, latest_rows
from vaultflow.plans.gold import customer_transaction_summary
from vaultflow.plans.silver import clean_table
from vaultflow.schemas import RAW_SCHEMAS

AS_OF = dt.date(2024, 1, 25)
D = dt.date(2024, 1, 10)


def _rows(spark, table, records):
    """Build raw rows of ``table`` from dicts, missing columns NULL."""
    names = [f.name for f in RAW_SCHEMAS[table].fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], RAW_SCHEMAS[table])


def _values(df, col):
    return [r[col] for r in df.collect()]


def test_non_negative(spark):
    df = spark.createDataFrame([(Decimal("-0.01"),), (Decimal("0"),), (None,)], "a decimal(18,2)")
    assert _values(R.filter_non_negative(df, ["a"]), "a") == [Decimal("0.00")]
    assert R.filter_non_negative(df, []).count() == 3


def test_not_future(spark):
    df = spark.createDataFrame([(AS_OF,), (AS_OF + dt.timedelta(days=1),), (None,)], "d date")
    assert _values(R.filter_not_future(df, "d", AS_OF), "d") == [AS_OF]
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 25, 9, 0),)], "t timestamp")
    assert R.filter_not_future(ts, "t", AS_OF).count() == 0


def test_valid_boolean(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "b boolean")
    assert sorted(_values(R.filter_valid_boolean(df, "b"), "b")) == [False, True]
    with pytest.raises(ValueError):
        R.filter_valid_boolean(spark.createDataFrame([(1,)], "b int"), "b")


def test_date_order_open_and_closed(spark):
    rows = [(D, None), (D, D), (D, D - dt.timedelta(days=1)), (None, D)]
    df = spark.createDataFrame(rows, "s date, e date")
    assert R.filter_date_order_open(df, "s", "e").count() == 2
    assert [tuple(r) for r in R.filter_date_order_closed(df, "s", "e").collect()] == [(D, D)]


def test_in_range(spark):
    df = spark.createDataFrame([(0,), (1,), (5,), (6,), (None,)], "x int")
    assert sorted(_values(R.filter_in_range(df, "x", 1, 5), "x")) == [1, 5]


def test_trim_and_fill(spark):
    df = spark.createDataFrame([(" a ",), ("  ",), ("\ta",), (None,)], "s string")
    out = _values(R.fill_nulls(R.trim_strings(df, ["s"]), "Unknown", ["s"]), "s")
    assert out == ["a", "", "\ta", "Unknown"]


def test_fill_skips_other_types(spark):
    df = spark.createDataFrame([(None, None)], "s string, n int")
    row = R.fill_nulls(df, "Unknown", ["s", "n"]).first()
    assert row["s"] == "Unknown" and row["n"] is None


def test_null_out_of_range_keeps_rows(spark):
    df = spark.createDataFrame([(299,), (300,), (900,), (901,), (None,)], "c int")
    assert _values(R.null_out_of_range(df, "c", 300, 900), "c") == [None, 300, 900, None, None]


def test_case_mode(spark):
    df = spark.createDataFrame([("aB",)], "s string")
    assert R.change_case(df, ["s"], "UPPER").first()["s"] == "AB"
    assert R.change_case(df, ["s"], "lower").first()["s"] == "ab"
    with pytest.raises(ValueError):
        R.change_case(df, ["s"], "title")
    twice = R.lower_strings(R.lower_strings(df, ["s"]), ["s"]).first()["s"]
    assert twice == R.lower_strings(df, ["s"]).first()["s"]


def test_gender_mapping_is_case_sensitive(spark):
    raw = _rows(
        spark,
        "customers",
        [
            dict(customer_id=i, name="x", gender=g, updated_at=dt.datetime(2024, 1, 1))
            for i, g in enumerate(["male", " female ", "Male", "M"])
        ],
    )
    out = {r["customer_id"]: r["gender"] for r in clean_table(raw, "customers", as_of=AS_OF).collect()}
    assert out == {0: "M", 1: "F", 2: None, 3: None}


def test_dedup_collapses_null_keys_and_survivor_can_fail(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), (7, 1)], "k long, v int")
    assert dedup_by_key(df, ["k"]).count() == 2
    base = dict(account_id=1, txn_date=None, txn_type="Deposit", channel="atm", merchant_category=None,
                updated_at=dt.datetime(2024, 1, 1))
    raw = _rows(
        spark,
        "transactions",
        [dict(transaction_id=5, amount=Decimal("-1.00"), **base), dict(transaction_id=5, amount=Decimal("5.00"), **base)],
    )
    assert clean_table(raw, "transactions", as_of=AS_OF).count() == 0


def test_latest_rows_prefers_newest(spark):
    df = spark.createDataFrame(
        [(1, "old", dt.datetime(2024, 1, 1)), (1, "new", dt.datetime(2024, 2, 1)), (None, "x", dt.datetime(2024, 3, 1))],
        "id long, v string, updated_at timestamp",
    )
    assert [tuple(r)[:2] for r in latest_rows(df, "id").collect()] == [(1, "new")]


def test_tickets_open_dropped_unless_kept(spark):
    raw = _rows(
        spark,
        "support_tickets",
        [dict(ticket_id=1, customer_id=1, issue_type="x", date_opened=D, status="Open", updated_at=dt.datetime(2024, 1, 1))],
    )
    assert clean_table(raw, "support_tickets", as_of=AS_OF).count() == 0
    assert clean_table(raw, "support_tickets", as_of=AS_OF, keep_open=True).count() == 1


def ts(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day)


def test_gold_example(spark):
    customers = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "customer_id long, name string")
    accounts = spark.createDataFrame(
        [(10, 1, "ACTIVE"), (11, 1, "CLOSED"), (20, 2, "ACTIVE"), (90, 9, "ACTIVE")],
        "account_id long, customer_id long, status string",
    )
    transactions = spark.createDataFrame(
        [
            (1, 10, ts(1), "DEPOSIT", Decimal("100.00")),
            (2, 10, ts(3), "FEE DEBIT", Decimal("0.50")),
            (3, 11, ts(2), "REVERSAL", Decimal("9.50")),
            (4, 99, ts(4), "DEPOSIT", Decimal("7.00")),
        ],
        "transaction_id long, account_id long, txn_date timestamp, txn_type string, amount decimal(18,2)",
    )
    out = {r["customer_id"]: r for r in customer_transaction_summary(customers, accounts, transactions).collect()}
    one = out[1]
    assert (one.total_transactions, one.total_transaction_amount) == (3, Decimal("110.00"))
    assert one.average_transaction_amount == Decimal("36.666667")
    assert (one.credit_transaction_count, one.debit_transaction_count) == (1, 1)
    assert (one.credit_amount, one.debit_amount) == (Decimal("100.00"), Decimal("0.50"))
    assert (one.first_transaction_date, one.last_transaction_date) == (ts(1), ts(3))
    assert one.active_account_count == 1
    two, three = out[2], out[3]
    assert two.total_transactions == 0 and two.total_transaction_amount is None and two.active_account_count == 1
    assert three.credit_amount == Decimal("0.00") and three.active_account_count is None
    as_written = customer_transaction_summary(customers, accounts, transactions, match_case=True).collect()
    assert all(r.credit_transaction_count == 0 and r.active_account_count is None for r in as_written)


def test_quarantine_with_a_hot_id(spark):
    from vaultflow.plans.quality import quarantine_transactions_df

    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    # made-up postings: id 1 repeated 300 times (copies of an old and a new version), plus others
    records = [dict(transaction_id=1, amount=Decimal("5.00"), updated_at=old) for _ in range(150)]
    records += [dict(transaction_id=1, amount=Decimal("7.00"), updated_at=new) for _ in range(150)]
    records += [dict(transaction_id=i, amount=Decimal("-1.00"), updated_at=old) for i in range(2, 6)]
    records += [dict(transaction_id=None, amount=Decimal("1.00"), updated_at=old)]
    tagged = quarantine_transactions_df(_rows(spark, "transactions", records)).collect()
    hot = [r for r in tagged if r.transaction_id == 1]
    assert len(hot) == 300
    accepted = [r for r in hot if r.rule is None]
    assert len(accepted) == 1 and accepted[0].amount == Decimal("7.00")
    assert sum(r.rule == "bad_amount" for r in tagged) == 4
    assert sum(r.rule == "null_key" for r in tagged) == 1


def test_delinquency_bucket_boundaries(spark):
    from vaultflow.plans.reports import loan_delinquency_buckets_df

    as_of = dt.date(2024, 7, 15)
    expected = {0: "CURRENT", 30: "1_30", 31: "31_60", 60: "31_60", 61: "61_90", 90: "61_90", 91: "OVER_90"}
    # made-up loans without payments: the first instalment, due one month after the start, is the
    # oldest missed one; starts are chosen so it falls exactly `days` before as_of
    loans = []
    for i, days in enumerate(expected):
        due = as_of - dt.timedelta(days=days)
        start = due.replace(month=due.month - 1)
        loans.append(dict(loan_id=i, loan_amount=Decimal("1200.00"), interest_rate=Decimal("0.00"),
                          term_months=12, start_date=start, updated_at=dt.datetime(2024, 1, 1)))
    loans.append(dict(loan_id=99, loan_amount=Decimal("1200.00"), interest_rate=Decimal("0.00"), term_months=12,
                      start_date=dt.date(2024, 7, 1), updated_at=dt.datetime(2024, 1, 1)))
    out = loan_delinquency_buckets_df(_rows(spark, "loans", loans), _rows(spark, "loan_payments", []), as_of)
    got = {r.loan_id: (r.days_past_due, r.bucket) for r in out.collect()}
    for i, (days, bucket) in enumerate(expected.items()):
        assert got[i] == (days, bucket)
    assert got[99] == (None, "CURRENT")


def test_delinquency_of_loans_that_paid(spark):
    from vaultflow.plans.reports import loan_delinquency_buckets_df

    # made-up loans started on 2024-01-31: five instalments are due by 2024-07-15, on month ends
    terms = dict(loan_amount=Decimal("1200.00"), interest_rate=Decimal("5.00"), term_months=12,
                 start_date=dt.date(2024, 1, 31), updated_at=dt.datetime(2024, 1, 1))
    loans = [dict(terms, loan_id=1), dict(terms, loan_id=2), dict(terms, loan_id=3, status=" closed"), dict(terms, loan_id=4)]
    late = dt.date(2024, 7, 10)
    paid = [(1, late)] * 5 + [(2, late)] * 3 + [(4, late)] * 4 + [(4, dt.date(2024, 7, 16))]
    payments = [dict(payment_id=i, loan_id=loan, payment_date=day) for i, (loan, day) in enumerate(paid)]
    out = loan_delinquency_buckets_df(
        _rows(spark, "loans", loans), _rows(spark, "loan_payments", payments), dt.date(2024, 7, 15)
    )
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, None, None, "CURRENT", 0),
        (2, dt.date(2024, 5, 31), 45, "31_60", 2),
        (3, None, None, "CLOSED", 0),
        (4, dt.date(2024, 6, 30), 15, "1_30", 1),
    ]
