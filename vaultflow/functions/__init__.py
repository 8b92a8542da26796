"""Column expressions: text normalisation, categories and dates.

Every helper returns a built-in Spark ``Column`` so expressions stay inside
whole-stage code generation; nothing here evaluates Python per row.
"""

from vaultflow.functions.categories import (
    CREDIT_TYPES,
    DEBIT_TYPES,
    direction,
    is_credit,
    is_debit,
    signed_amount,
)
from vaultflow.functions.dates import month_start
from vaultflow.functions.text import lower_text, norm, trim_spaces, upper_text

__all__ = [
    "CREDIT_TYPES",
    "DEBIT_TYPES",
    "direction",
    "is_credit",
    "is_debit",
    "signed_amount",
    "month_start",
    "lower_text",
    "norm",
    "trim_spaces",
    "upper_text",
]
