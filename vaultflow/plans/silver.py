"""Silver cleaning: one declarative specification per raw table.

A specification is a key and an ordered list of rule steps. ``clean`` applies
the steps in order; ``refresh_silver_table`` reads every raw snapshot, cleans it
and replaces ``silver.{table}``.

The first step de-duplicates on the key *before* any check, so a key whose
surviving row fails a later rule disappears: the cleaning keeps one row per
key, never a second-best row. The survivor is the first row by ``order_by``
(none by default) and then by the other columns ascending, NULLs last, in
schema order, which makes reruns repeatable.

Plan: rows with a NULL key are dropped before the de-duplication shuffle (the
NULL group's survivor would be dropped by the required-key rule anyway, and it
would otherwise be one large window group); then one exchange on the key and
one fused filter/projection stage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.operators import rules as R
from vaultflow.operators.dedup import keep_one_per_key, keep_one_per_rare_key
from vaultflow.schemas import KEYS, TABLES
from vaultflow.session import resolve_as_of, resolve_run_ts
from vaultflow.sources.catalog import write_silver_table
from vaultflow.sources.raw import read_raw_table, with_batch


@dataclass(frozen=True)
class RunContext:
    as_of: dt.date
    run_ts: dt.datetime


Step = Callable[[DataFrame, RunContext], DataFrame]

# The ingest batch that a raw row came with.
BATCH_COLUMN = "batch_id"

GENDER_CODES = {"male": "M", "female": "F"}


def required(*cols: str) -> Step:
    def step(df, ctx):
        return R.filter_required(df, cols)

    step.required = cols
    return step


def non_negative(*cols: str) -> Step:
    return lambda df, ctx: R.filter_non_negative(df, cols)


def not_future(col: str, allow_null: bool = False) -> Step:
    return lambda df, ctx: R.filter_not_future(df, col, ctx.as_of, allow_null)


def valid_boolean(col: str) -> Step:
    return lambda df, ctx: R.filter_valid_boolean(df, col)


def date_order_open(start: str, end: str) -> Step:
    return lambda df, ctx: R.filter_date_order_open(df, start, end)


def date_order_closed(start: str, end: str) -> Step:
    return lambda df, ctx: R.filter_date_order_closed(df, start, end)


def in_range(col: str, low, high, unless_null: str | None = None) -> Step:
    return lambda df, ctx: R.filter_in_range(df, col, low, high, unless_null)


def trim(*cols: str) -> Step:
    return lambda df, ctx: R.trim_strings(df, cols)


def upper(*cols: str) -> Step:
    return lambda df, ctx: R.upper_strings(df, cols)


def fill_unknown(*cols: str) -> Step:
    return lambda df, ctx: R.fill_nulls(df, R.UNKNOWN, cols)


def to_timestamp(*cols: str) -> Step:
    return lambda df, ctx: R.cast_timestamp(df, cols)


def null_outside(col: str, low, high) -> Step:
    return lambda df, ctx: R.null_out_of_range(df, col, low, high)


def map_values(col: str, mapping: dict) -> Step:
    return lambda df, ctx: R.map_values(df, col, mapping)


@dataclass(frozen=True)
class TableSpec:
    """How one raw table becomes its silver table."""

    table: str
    key: tuple[str, ...]
    steps: tuple[Step, ...]
    order_by: tuple[Column, ...] = field(default=())

    def with_order(self, *order_by: Column) -> "TableSpec":
        return TableSpec(self.table, self.key, self.steps, tuple(order_by))

    def with_steps(self, *steps: Step) -> "TableSpec":
        return TableSpec(self.table, self.key, tuple(steps), self.order_by)

    def _drops_null_keys(self) -> bool:
        first = self.steps[0] if self.steps else None
        return bool(first is not None and set(self.key) <= set(getattr(first, "required", ())))

    def clean(self, raw: DataFrame, ctx: RunContext, stored: bool = False) -> DataFrame:
        """The silver rows of ``raw``; if it is ``stored`` in files, it may be read several times to shuffle less."""
        df, keep = raw, keep_one_per_key
        if self._drops_null_keys():
            for k in self.key:
                df = df.where(F.col(k).isNotNull())
            if stored and len(self.key) == 1:
                keep = keep_one_per_rare_key
        order = self.order_by
        if BATCH_COLUMN in df.columns:
            # A raw layer kept per ingest batch: the newest batch wins, then the
            # specification's own order. Batch ids compare as text.
            order = (F.col(BATCH_COLUMN).desc_nulls_last(), *order)
        df = keep(df, self.key, order)
        if BATCH_COLUMN in df.columns:
            df = df.drop(BATCH_COLUMN)
        for step in self.steps:
            df = step(df, ctx)
        return df


def _spec(table: str, *steps: Step) -> TableSpec:
    return TableSpec(table, (KEYS[table],), tuple(steps))


SPECS: dict[str, TableSpec] = {
    "branches": _spec(
        "branches",
        required("branch_id", "ifsc_code"),
        trim("branch_name", "city", "ifsc_code"),
        upper("state", "ifsc_code"),
        not_future("opened_date"),
        fill_unknown("branch_name", "city", "state"),
    ),
    "employees": _spec(
        "employees",
        required("employee_id", "branch_id"),
        trim("name", "role"),
        upper("role"),
        non_negative("salary"),
        not_future("hire_date"),
        fill_unknown("name", "role"),
    ),
    "customers": _spec(
        "customers",
        required("customer_id"),
        trim("name", "gender", "city", "state", "email", "occupation"),
        null_outside("credit_score", 300, 900),
        map_values("gender", GENDER_CODES),
        fill_unknown("name", "city", "state", "phone", "email", "occupation"),
    ),
    "accounts": _spec(
        "accounts",
        required("account_id", "customer_id", "branch_id"),
        trim("account_type", "status"),
        upper("account_type", "status"),
        not_future("open_date"),
        fill_unknown("status"),
    ),
    "transactions": _spec(
        "transactions",
        required("transaction_id"),
        trim("txn_type", "channel", "merchant_category"),
        upper("txn_type", "channel", "merchant_category"),
        to_timestamp("txn_date"),
        non_negative("amount"),
        fill_unknown("merchant_category"),
    ),
    "cards": _spec(
        "cards",
        required("card_id", "customer_id", "account_id"),
        trim("card_type", "status"),
        upper("card_type", "status"),
        non_negative("credit_limit"),
        not_future("issue_date"),
        date_order_closed("issue_date", "expiry_date"),
        fill_unknown("card_type", "status"),
    ),
    "card_transactions": _spec(
        "card_transactions",
        required("card_txn_id", "card_id", "txn_date", "amount", "is_fraud"),
        trim("merchant_category"),
        upper("merchant_category"),
        non_negative("amount"),
        not_future("txn_date"),
        valid_boolean("is_fraud"),
        fill_unknown("merchant_category"),
    ),
    "loans": _spec(
        "loans",
        required("loan_id", "customer_id", "branch_id"),
        trim("loan_type", "status"),
        upper("loan_type", "status"),
        non_negative("loan_amount", "interest_rate", "term_months"),
        not_future("start_date"),
        fill_unknown("loan_type", "status"),
    ),
    "loan_payments": _spec(
        "loan_payments",
        required("payment_id", "loan_id", "payment_date", "amount_paid", "late_payment_flag"),
        non_negative("amount_paid", "principal_component", "interest_component"),
        not_future("payment_date"),
        valid_boolean("late_payment_flag"),
    ),
    "support_tickets": _spec(
        "support_tickets",
        required("ticket_id", "customer_id"),
        trim("issue_type", "status"),
        upper("status"),
        not_future("date_opened"),
        not_future("date_resolved"),
        date_order_open("date_opened", "date_resolved"),
        in_range("satisfaction_score", 1, 5),
        fill_unknown("status"),
    ),
}

# Support tickets, keeping unresolved tickets (rated or not): a NULL resolution
# date passes the not-future check and exempts the row from the score check.
SUPPORT_TICKETS_KEEP_OPEN = _spec(
    "support_tickets",
    required("ticket_id", "customer_id"),
    trim("issue_type", "status"),
    upper("status"),
    not_future("date_opened"),
    not_future("date_resolved", allow_null=True),
    date_order_open("date_opened", "date_resolved"),
    in_range("satisfaction_score", 1, 5, unless_null="date_resolved"),
    fill_unknown("status"),
)


def newest_first() -> tuple[Column, ...]:
    """Survivor order that lets the newest version of a row win."""
    return (F.col("updated_at").desc_nulls_last(),)


def spec_for(table: str, keep_open: bool = False, newest_wins: bool = False) -> TableSpec:
    if table not in SPECS:
        raise KeyError(f"no silver specification for table {table!r}; known: {', '.join(TABLES)}")
    spec = SUPPORT_TICKETS_KEEP_OPEN if (keep_open and table == "support_tickets") else SPECS[table]
    return spec.with_order(*newest_first()) if newest_wins else spec


def clean_table(
    raw: DataFrame,
    table: str,
    as_of: dt.date | str | None = None,
    run_ts: dt.datetime | str | None = None,
    keep_open: bool = False,
    newest_wins: bool = False,
) -> DataFrame:
    """Pure transform: raw rows of ``table`` to its silver rows (without the audit column)."""
    day = resolve_as_of(as_of)
    ctx = RunContext(day, resolve_run_ts(run_ts, day))
    return spec_for(table, keep_open, newest_wins).clean(raw, ctx)


def refresh_silver_table(
    spark: SparkSession,
    raw_root: str,
    table: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    as_of: dt.date | str | None = None,
    run_ts: dt.datetime | str | None = None,
    keep_open: bool = False,
    newest_wins: bool = False,
) -> DataFrame:
    """Rebuild ``silver.{table}`` from every raw snapshot and return the table.

    ``transform`` replaces the built-in specification with a caller's function.
    """
    day = resolve_as_of(as_of)
    ts = resolve_run_ts(run_ts, day)
    raw = with_batch(read_raw_table(spark, raw_root, table))
    if transform is not None:
        cleaned = raw.drop(BATCH_COLUMN).transform(transform)
    else:
        cleaned = spec_for(table, keep_open, newest_wins).clean(raw, RunContext(day, ts), stored=True)
    return write_silver_table(spark, cleaned, table, ts)


def _job(table: str, name: str, doc: str, **options) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, raw_root: str, as_of=None, run_ts=None) -> DataFrame:
        return refresh_silver_table(spark, raw_root, table, as_of=as_of, run_ts=run_ts, **options)

    job.__name__ = job.__qualname__ = name
    job.__doc__ = doc
    return job


silver_branches = _job("branches", "silver_branches", "Rebuild silver.branches: one row per branch id.")
silver_employees = _job("employees", "silver_employees", "Rebuild silver.employees: one row per employee id.")
silver_customers = _job("customers", "silver_customers", "Rebuild silver.customers: one row per customer id.")
silver_accounts = _job("accounts", "silver_accounts", "Rebuild silver.accounts: one row per account id.")
silver_transactions = _job(
    "transactions", "silver_transactions", "Rebuild silver.transactions: one row per transaction id."
)
silver_cards = _job("cards", "silver_cards", "Rebuild silver.cards: one row per card id.")
silver_card_transactions = _job(
    "card_transactions", "silver_card_transactions", "Rebuild silver.card_transactions: one row per purchase id."
)
silver_loans = _job("loans", "silver_loans", "Rebuild silver.loans: one row per loan id.")
silver_loan_payments = _job(
    "loan_payments", "silver_loan_payments", "Rebuild silver.loan_payments: one row per payment id."
)
silver_support_tickets = _job(
    "support_tickets",
    "silver_support_tickets",
    "Rebuild silver.support_tickets: resolved, rated tickets only, one row per ticket id.",
)
silver_support_tickets_keep_open = _job(
    "support_tickets",
    "silver_support_tickets_keep_open",
    "Rebuild silver.support_tickets keeping unresolved tickets, rated or not.",
    keep_open=True,
)
silver_accounts_latest = _job(
    "accounts",
    "silver_accounts_latest",
    "Rebuild silver.accounts letting the newest version of each account win the de-duplication.",
    newest_wins=True,
)


# ---------------------------------------------------------------------------
# Specification SQL (DuckDB dialect) stating what each silver job returns, over
# views named like the raw tables; tests compare the jobs with it. The run is
# for today, so run_ts is today's midnight (UTC).

SILVER_BRANCHES_SQL = """
WITH s AS (
  SELECT * FROM branches WHERE branch_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY branch_id ORDER BY
    branch_name ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST,
    opened_date ASC NULLS LAST, ifsc_code ASC NULLS LAST, updated_at ASC NULLS LAST) = 1
)
SELECT branch_id,
       coalesce(trim(branch_name, ' '), 'Unknown') AS branch_name,
       coalesce(trim(city, ' '), 'Unknown') AS city,
       coalesce(upper(state), 'Unknown') AS state,
       opened_date,
       upper(trim(ifsc_code, ' ')) AS ifsc_code,
       CAST(updated_at AS TIMESTAMP) AS updated_at,
       CAST(current_date AS TIMESTAMP) AS silver_ingestion_time
FROM s
WHERE ifsc_code IS NOT NULL AND opened_date <= current_date
"""

SILVER_EMPLOYEES_SQL = """
WITH s AS (
  SELECT * FROM employees WHERE employee_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY
    name ASC NULLS LAST, branch_id ASC NULLS LAST, role ASC NULLS LAST,
    hire_date ASC NULLS LAST, salary ASC NULLS LAST, updated_at ASC NULLS LAST) = 1
)
SELECT employee_id,
       coalesce(trim(name, ' '), 'Unknown') AS name,
       branch_id,
       coalesce(upper(trim(role, ' ')), 'Unknown') AS role,
       hire_date, salary,
       CAST(updated_at AS TIMESTAMP) AS updated_at,
       CAST(current_date AS TIMESTAMP) AS silver_ingestion_time
FROM s
WHERE branch_id IS NOT NULL AND salary >= 0 AND hire_date <= current_date
"""

SILVER_CUSTOMERS_SQL = """
WITH s AS (
  SELECT * FROM customers WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY
    name ASC NULLS LAST, gender ASC NULLS LAST, date_of_birth ASC NULLS LAST,
    city ASC NULLS LAST, state ASC NULLS LAST, phone ASC NULLS LAST,
    email ASC NULLS LAST, occupation ASC NULLS LAST, annual_income ASC NULLS LAST,
    join_date ASC NULLS LAST, credit_score ASC NULLS LAST, updated_at ASC NULLS LAST) = 1
)
SELECT customer_id,
       coalesce(trim(name, ' '), 'Unknown') AS name,
       CASE trim(gender, ' ') WHEN 'male' THEN 'M' WHEN 'female' THEN 'F' END AS gender,
       date_of_birth,
       coalesce(trim(city, ' '), 'Unknown') AS city,
       coalesce(trim(state, ' '), 'Unknown') AS state,
       coalesce(phone, 'Unknown') AS phone,
       coalesce(trim(email, ' '), 'Unknown') AS email,
       coalesce(trim(occupation, ' '), 'Unknown') AS occupation,
       annual_income, join_date,
       CASE WHEN credit_score BETWEEN 300 AND 900 THEN credit_score END AS credit_score,
       CAST(updated_at AS TIMESTAMP) AS updated_at,
       CAST(current_date AS TIMESTAMP) AS silver_ingestion_time
FROM s
"""

_ACCOUNTS_BODY = """
SELECT account_id, customer_id, branch_id,
       upper(trim(account_type, ' ')) AS account_type,
       balance, open_date,
       coalesce(upper(trim(status, ' ')), 'Unknown') AS status,
       CAST(updated_at AS TIMESTAMP) AS updated_at,
       CAST(current_date AS TIMESTAMP) AS silver_ingestion_time
FROM s
WHERE customer_id IS NOT NULL AND branch_id IS NOT NULL AND open_date <= current_date
"""

SILVER_ACCOUNTS_SQL = """
WITH s AS (
  SELECT * FROM accounts WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY
    customer_id ASC NULLS LAST, branch_id ASC NULLS LAST, account_type ASC NULLS LAST,
    balance ASC NULLS LAST, open_date ASC NULLS LAST, status ASC NULLS LAST,
    updated_at ASC NULLS LAST) = 1
)
""" + _ACCOUNTS_BODY

SILVER_ACCOUNTS_LATEST_SQL = """
WITH s AS (
  SELECT * FROM accounts WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST,
    customer_id ASC NULLS LAST, branch_id ASC NULLS LAST, account_type ASC NULLS LAST,
    balance ASC NULLS LAST, open_date ASC NULLS LAST, status ASC NULLS LAST,
    updated_at ASC NULLS LAST) = 1
)
""" + _ACCOUNTS_BODY

SILVER_TRANSACTIONS_SQL = """
WITH s AS (
  SELECT * FROM transactions WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY
    account_id ASC NULLS LAST, txn_date ASC NULLS LAST, txn_type ASC NULLS LAST,
    amount ASC NULLS LAST, channel ASC NULLS LAST, merchant_category ASC NULLS LAST,
    updated_at ASC NULLS LAST) = 1
)
SELECT transaction_id, account_id,
       CAST(txn_date AS TIMESTAMP) AS txn_date,
       upper(trim(txn_type, ' ')) AS txn_type,
       amount,
       upper(trim(channel, ' ')) AS channel,
       coalesce(upper(trim(merchant_category, ' ')), 'Unknown') AS merchant_category,
       CAST(updated_at AS TIMESTAMP) AS updated_at,
       CAST(current_date AS TIMESTAMP) AS silver_ingestion_time
FROM s
WHERE amount >= 0
"""

SILVER_CARDS_SQL = """
WITH s AS (
  SELECT * FROM cards WHERE card_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY
    customer_id ASC NULLS LAST, account_id ASC NULLS LAST, card_type ASC NULLS LAST,
    issue_date ASC NULLS LAST, expiry_date ASC NULLS LAST, credit_limit ASC NULLS LAST,
    status ASC NULLS LAST, updated_at ASC NULLS LAST) = 1
)
SELECT card_id, customer_id, account_id,
       coalesce(upper(trim(card_type, ' ')), 'Unknown') AS card_type,
       issue_date, expiry_date, credit_limit,
       coalesce(upper(trim(status, ' ')), 'Unknown') AS status,
       CAST(updated_at AS TIMESTAMP) AS updated_at,
       CAST(current_date AS TIMESTAMP) AS silver_ingestion_time
FROM s
WHERE customer_id IS NOT NULL AND account_id IS NOT NULL AND credit_limit >= 0
  AND issue_date <= current_date AND expiry_date >= issue_date
"""

SILVER_CARD_TRANSACTIONS_SQL = """
WITH s AS (
  SELECT * FROM card_transactions WHERE card_txn_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY card_txn_id ORDER BY
    card_id ASC NULLS LAST, txn_date ASC NULLS LAST, merchant_category ASC NULLS LAST,
    amount ASC NULLS LAST, is_fraud ASC NULLS LAST, updated_at ASC NULLS LAST) = 1
)
SELECT card_txn_id, card_id, txn_date,
       coalesce(upper(trim(merchant_category, ' ')), 'Unknown') AS merchant_category,
       amount, is_fraud,
       CAST(updated_at AS TIMESTAMP) AS updated_at,
       CAST(current_date AS TIMESTAMP) AS silver_ingestion_time
FROM s
WHERE card_id IS NOT NULL AND txn_date IS NOT NULL AND is_fraud IS NOT NULL
  AND amount >= 0 AND txn_date <= current_date
"""

SILVER_LOANS_SQL = """
WITH s AS (
  SELECT * FROM loans WHERE loan_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY
    customer_id ASC NULLS LAST, branch_id ASC NULLS LAST, loan_type ASC NULLS LAST,
    loan_amount ASC NULLS LAST, interest_rate ASC NULLS LAST, term_months ASC NULLS LAST,
    start_date ASC NULLS LAST, status ASC NULLS LAST, updated_at ASC NULLS LAST) = 1
)
SELECT loan_id, customer_id, branch_id,
       coalesce(upper(trim(loan_type, ' ')), 'Unknown') AS loan_type,
       loan_amount, interest_rate, term_months, start_date,
       coalesce(upper(trim(status, ' ')), 'Unknown') AS status,
       CAST(updated_at AS TIMESTAMP) AS updated_at,
       CAST(current_date AS TIMESTAMP) AS silver_ingestion_time
FROM s
WHERE customer_id IS NOT NULL AND branch_id IS NOT NULL
  AND loan_amount >= 0 AND interest_rate >= 0 AND term_months >= 0
  AND start_date <= current_date
"""

SILVER_LOAN_PAYMENTS_SQL = """
WITH s AS (
  SELECT * FROM loan_payments WHERE payment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY
    loan_id ASC NULLS LAST, payment_date ASC NULLS LAST, amount_paid ASC NULLS LAST,
    principal_component ASC NULLS LAST, interest_component ASC NULLS LAST,
    late_payment_flag ASC NULLS LAST, updated_at ASC NULLS LAST) = 1
)
SELECT payment_id, loan_id, payment_date, amount_paid, principal_component,
       interest_component, late_payment_flag,
       CAST(updated_at AS TIMESTAMP) AS updated_at,
       CAST(current_date AS TIMESTAMP) AS silver_ingestion_time
FROM s
WHERE loan_id IS NOT NULL AND payment_date IS NOT NULL AND late_payment_flag IS NOT NULL
  AND amount_paid >= 0 AND principal_component >= 0 AND interest_component >= 0
  AND payment_date <= current_date
"""

_TICKETS_DEDUP = """
WITH s AS (
  SELECT * FROM support_tickets WHERE ticket_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY
    customer_id ASC NULLS LAST, issue_type ASC NULLS LAST, date_opened ASC NULLS LAST,
    date_resolved ASC NULLS LAST, status ASC NULLS LAST, satisfaction_score ASC NULLS LAST,
    updated_at ASC NULLS LAST) = 1
)
SELECT ticket_id, customer_id,
       trim(issue_type, ' ') AS issue_type,
       date_opened, date_resolved,
       coalesce(upper(trim(status, ' ')), 'Unknown') AS status,
       satisfaction_score,
       CAST(updated_at AS TIMESTAMP) AS updated_at,
       CAST(current_date AS TIMESTAMP) AS silver_ingestion_time
FROM s
"""

SILVER_SUPPORT_TICKETS_SQL = _TICKETS_DEDUP + """
WHERE customer_id IS NOT NULL AND date_opened <= current_date AND date_resolved <= current_date
  AND date_resolved >= date_opened AND satisfaction_score BETWEEN 1 AND 5
"""

SILVER_SUPPORT_TICKETS_KEEP_OPEN_SQL = _TICKETS_DEDUP + """
WHERE customer_id IS NOT NULL AND date_opened <= current_date
  AND (date_resolved IS NULL
       OR (date_resolved <= current_date AND date_resolved >= date_opened
           AND satisfaction_score BETWEEN 1 AND 5))
"""
