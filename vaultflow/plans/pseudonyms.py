"""A copy of customers, accounts and transactions for analysts that can be joined but names nobody.

Every id is replaced by a token: a keyed hash (HMAC-SHA-256) of the kind of id and
the id. With one key, equal ids get equal tokens in every table and run. Without the
key, trying all ids doesn't help to find the one behind a token. The key is handed to
the tasks inside a function, so that it shows up in no query plan, log or table.
"""

from __future__ import annotations

import hmac
import secrets
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.operators.joins import salted_join, sampled_hot_keys
from vaultflow.plans.current import read_current
from vaultflow.sources.catalog import overwrite_table
from vaultflow.sources.raw import read_raw_table

TABLES = ("customers", "accounts", "transactions")


def tokens(key: bytes) -> Callable[[str, str], Column]:
    """A function of (kind, column) that gives the tokens of a column of ids; NULL stays NULL."""
    if len(key) < 16:
        raise ValueError("a key needs at least 16 bytes, or it could be guessed")

    def token(kind: str, column: str) -> Column:
        def of_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            start = hmac.new(key, f"{kind}:".encode(), "sha256")
            for ids in batches:
                found = []
                for i in ids:
                    own = start.copy()
                    own.update(i.encode() if i is not None else b"")
                    found.append(None if i is None else own.hexdigest())
                yield pd.Series(found, dtype=object)

        return F.pandas_udf(of_ids, "string")(F.col(column).cast("string"))

    return token


def pseudonymise(tables: dict[str, DataFrame], busy_accounts: DataFrame, key: bytes) -> dict[str, DataFrame]:
    """The three tables with tokens for ids, and customers without name, phone, email and exact date of birth."""
    token = tokens(key)
    customers, accounts, transactions = (tables[t] for t in TABLES)
    people = customers.select(token("customer", "customer_id").alias("customer_token"), "*", F.year("date_of_birth").alias("year_of_birth"))
    held = accounts.select(token("account", "account_id").alias("account_token"), token("customer", "customer_id").alias("customer_token"), "*")
    owners = held.select("account_id", "customer_token")
    postings = salted_join(transactions, owners, "account_id", busy_accounts, spread_by="transaction_id", how="left").select(
        token("transaction", "transaction_id").alias("transaction_token"), token("account", "account_id").alias("account_token"),
        "customer_token", "txn_date", "txn_type", "amount", "channel", "merchant_category",
    )
    return {
        "customers": people.drop("customer_id", "name", "phone", "email", "date_of_birth"),
        "accounts": held.drop("account_id", "customer_id"),
        "transactions": postings,
    }


def pseudonymised_copy(spark: SparkSession, raw_root: str, key: bytes | None = None, database: str = "analysts") -> DataFrame:
    """Publish the current rows of the three tables under tokens in ``database``; returns the transactions.

    Keep the ``key`` to get the same tokens next time. Without one, a new key is made and forgotten.
    """
    current = {table: read_current(spark, raw_root, table) for table in TABLES}
    busy = sampled_hot_keys(read_raw_table(spark, raw_root, "transactions"), "account_id", "account_id")
    for table, rows in pseudonymise(current, busy, key or secrets.token_bytes(32)).items():
        overwrite_table(spark, rows, f"{database}.{table}", rows.schema)
    return spark.table(f"{database}.transactions")
