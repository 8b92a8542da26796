"""Analysts' copies can be joined, and name nobody."""

from __future__ import annotations

import pytest

from tests.oracle import duck
from vaultflow.plans.current import with_current
from vaultflow.plans.pseudonyms import pseudonymised_copy

KEY = b"made up for this test"


def test_tokens_join_like_ids_and_depend_on_the_key(spark, sf0001):
    first = pseudonymised_copy(spark, sf0001, KEY, "copy_a").collect()
    assert sorted(first, key=str) == sorted(pseudonymised_copy(spark, sf0001, KEY, "copy_b").collect(), key=str)
    other = {r.transaction_token for r in pseudonymised_copy(spark, sf0001, database="copy_c").collect()}
    assert len(other) == len(first) and other.isdisjoint(r.transaction_token for r in first)

    sql = with_current("accounts", "transactions") + """
    SELECT count(*), count(DISTINCT t.account_id), count(DISTINCT a.customer_id), count(a.customer_id)
    FROM transactions_c t LEFT JOIN accounts_c a USING (account_id)"""
    owned = [r.customer_token for r in first if r.customer_token]
    found = (len(first), len({r.account_token for r in first} - {None}), len(set(owned)), len(owned))
    assert found == duck(sf0001).execute(sql).fetchone()
    customers, accounts = spark.table("copy_a.customers"), spark.table("copy_a.accounts")
    assert set(owned) <= {r.customer_token for r in accounts.collect()}
    assert accounts.join(customers, "customer_token").count() > 0
    assert not {"customer_id", "name", "phone", "email", "date_of_birth"} & set(customers.columns)
    with pytest.raises(ValueError, match="guessed"):
        pseudonymised_copy(spark, sf0001, b"short")
