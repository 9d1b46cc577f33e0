"""Numbers written as text with a decimal comma.

The source writes weights and durations like ``1234,56``.  A comma is always the
decimal mark and never a thousands separator, so ``1,5`` is 1.50 and never 15;
anything that is not an optional '-', digits and at most two decimals is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_COMMA_PATTERN = r"^-?\d+(,\d{1,2})?\z"
DIGITS_PATTERN = r"^\d+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_comma(c: Column | str, type_name: str = "decimal(18,2)") -> Column:
    """Decimal-comma text to a decimal; malformed or out-of-range text gives NULL."""
    s = _col(c)
    return F.when(
        s.rlike(DECIMAL_COMMA_PATTERN),
        F.regexp_replace(s, ",", ".").try_cast(type_name),
    )


def parse_digits(c: Column | str) -> Column:
    """Digits-only text to bigint; anything else (or too large) gives NULL."""
    s = _col(c)
    return F.when(s.rlike(DIGITS_PATTERN), s.try_cast("bigint"))
