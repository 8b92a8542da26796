"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp, as a DATE."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(col.cast("date"), "month")
