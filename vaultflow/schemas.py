"""Typed schemas of the raw, silver and gold tables, and their keys."""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()
TS = T.TimestampType()
MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(5, 2)
MONEY_SUM = T.DecimalType(28, 2)
MONEY_AVG = T.DecimalType(22, 6)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw tables as the nightly copy lands them: every column nullable, nothing checked.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "branches": _struct(
        ("branch_id", LONG), ("branch_name", STR), ("city", STR), ("state", STR),
        ("opened_date", DATE), ("ifsc_code", STR), ("updated_at", TS),
    ),
    "employees": _struct(
        ("employee_id", LONG), ("name", STR), ("branch_id", LONG), ("role", STR),
        ("hire_date", DATE), ("salary", MONEY), ("updated_at", TS),
    ),
    "customers": _struct(
        ("customer_id", LONG), ("name", STR), ("gender", STR), ("date_of_birth", DATE),
        ("city", STR), ("state", STR), ("phone", STR), ("email", STR),
        ("occupation", STR), ("annual_income", MONEY), ("join_date", DATE),
        ("credit_score", INT), ("updated_at", TS),
    ),
    "accounts": _struct(
        ("account_id", LONG), ("customer_id", LONG), ("branch_id", LONG),
        ("account_type", STR), ("balance", MONEY), ("open_date", DATE),
        ("status", STR), ("updated_at", TS),
    ),
    "transactions": _struct(
        ("transaction_id", LONG), ("account_id", LONG), ("txn_date", TS),
        ("txn_type", STR), ("amount", MONEY), ("channel", STR),
        ("merchant_category", STR), ("updated_at", TS),
    ),
    "cards": _struct(
        ("card_id", LONG), ("customer_id", LONG), ("account_id", LONG),
        ("card_type", STR), ("issue_date", DATE), ("expiry_date", DATE),
        ("credit_limit", MONEY), ("status", STR), ("updated_at", TS),
    ),
    "card_transactions": _struct(
        ("card_txn_id", LONG), ("card_id", LONG), ("txn_date", DATE),
        ("merchant_category", STR), ("amount", MONEY), ("is_fraud", BOOL),
        ("updated_at", TS),
    ),
    "loans": _struct(
        ("loan_id", LONG), ("customer_id", LONG), ("branch_id", LONG),
        ("loan_type", STR), ("loan_amount", MONEY), ("interest_rate", RATE),
        ("term_months", INT), ("start_date", DATE), ("status", STR), ("updated_at", TS),
    ),
    "loan_payments": _struct(
        ("payment_id", LONG), ("loan_id", LONG), ("payment_date", DATE),
        ("amount_paid", MONEY), ("principal_component", MONEY),
        ("interest_component", MONEY), ("late_payment_flag", BOOL), ("updated_at", TS),
    ),
    "support_tickets": _struct(
        ("ticket_id", LONG), ("customer_id", LONG), ("issue_type", STR),
        ("date_opened", DATE), ("date_resolved", DATE), ("status", STR),
        ("satisfaction_score", INT), ("updated_at", TS),
    ),
}

TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# The id column of each table (its first column).
KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in RAW_SCHEMAS.items()}

SILVER_AUDIT = "silver_ingestion_time"
GOLD_AUDIT = "gold_ingestion_time"

# Silver keeps the raw columns and appends the audit column.
SILVER_SCHEMAS: dict[str, T.StructType] = {
    name: T.StructType(list(schema.fields) + [T.StructField(SILVER_AUDIT, TS, True)])
    for name, schema in RAW_SCHEMAS.items()
}

GOLD_CUSTOMER_SUMMARY = _struct(
    ("customer_id", LONG),
    ("customer_name", STR),
    ("total_transactions", LONG),
    ("total_transaction_amount", MONEY_SUM),
    ("average_transaction_amount", MONEY_AVG),
    ("min_transaction_amount", MONEY),
    ("max_transaction_amount", MONEY),
    ("credit_transaction_count", LONG),
    ("debit_transaction_count", LONG),
    ("credit_amount", MONEY_SUM),
    ("debit_amount", MONEY_SUM),
    ("first_transaction_date", TS),
    ("last_transaction_date", TS),
    ("active_account_count", LONG),
    (GOLD_AUDIT, TS),
)

GOLD_BRANCH_DAILY_SUMMARY = _struct(
    ("branch_id", LONG),
    ("day", DATE),
    ("txn_count", LONG),
    ("credit_amount", MONEY_SUM),
    ("debit_amount", MONEY_SUM),
    ("net_amount", MONEY_SUM),
    ("new_accounts", LONG),
    (GOLD_AUDIT, TS),
)

GOLD_SCHEMAS: dict[str, T.StructType] = {
    "customer_transaction_summary": GOLD_CUSTOMER_SUMMARY,
    "branch_daily_summary": GOLD_BRANCH_DAILY_SUMMARY,
}

# Foreign keys: (child table, child column, parent table). Never enforced by
# the source, so every report treats them as plain values.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("accounts", "customer_id", "customers"),
    ("cards", "customer_id", "customers"),
    ("loans", "customer_id", "customers"),
    ("support_tickets", "customer_id", "customers"),
    ("transactions", "account_id", "accounts"),
    ("cards", "account_id", "accounts"),
    ("card_transactions", "card_id", "cards"),
    ("loan_payments", "loan_id", "loans"),
    ("employees", "branch_id", "branches"),
    ("accounts", "branch_id", "branches"),
    ("loans", "branch_id", "branches"),
)
