"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends by ``norm``: space, tab and no-break space.
OUTER_BLANKS = " \t\u00a0"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove outer U+0020 spaces only; tabs and no-break spaces stay, '' stays ''."""
    return F.trim(_c(c))


def upper_text(c: Column | str) -> Column:
    """Unicode upper-casing, independent of locale."""
    return F.upper(_c(c))


def lower_text(c: Column | str) -> Column:
    """Unicode lower-casing, independent of locale."""
    return F.lower(_c(c))


def norm(c: Column | str) -> Column:
    """Category normal form: outer spaces, tabs and no-break spaces removed, upper-cased."""
    return F.upper(F.btrim(_c(c), F.lit(OUTER_BLANKS)))
