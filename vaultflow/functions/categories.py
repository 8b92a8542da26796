"""Transaction direction: which posting types move money in and which move it out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaultflow.functions.text import norm

# Posting types that credit an account, and those that debit it (upper case).
CREDIT_TYPES = ("DEPOSIT", "INTEREST CREDIT", "TRANSFER IN")
DEBIT_TYPES = ("WITHDRAWAL", "FEE DEBIT", "TRANSFER OUT")

# The same types as the source spells them, for case-sensitive matching.
CREDIT_TYPES_AS_SPELLED = ("Deposit", "Interest Credit", "Transfer In")
DEBIT_TYPES_AS_SPELLED = ("Withdrawal", "Fee Debit", "Transfer Out")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_credit(txn_type: Column | str, normalise: bool = True) -> Column:
    t = norm(txn_type) if normalise else _c(txn_type)
    return F.coalesce(t.isin(*CREDIT_TYPES), F.lit(False))


def is_debit(txn_type: Column | str, normalise: bool = True) -> Column:
    t = norm(txn_type) if normalise else _c(txn_type)
    return F.coalesce(t.isin(*DEBIT_TYPES), F.lit(False))


def direction(txn_type: Column | str) -> Column:
    """'credit', 'debit' or 'other' for a raw posting type."""
    return (
        F.when(is_credit(txn_type), F.lit("credit"))
        .when(is_debit(txn_type), F.lit("debit"))
        .otherwise(F.lit("other"))
    )


def signed_amount(txn_type: Column | str, amount: Column | str) -> Column:
    """amount for a credit, -amount for a debit, 0 otherwise (same decimal type)."""
    a = _c(amount)
    return (
        F.when(is_credit(txn_type), a)
        .when(is_debit(txn_type), -a)
        .otherwise(F.lit(0).cast("decimal(18,2)"))
    )
