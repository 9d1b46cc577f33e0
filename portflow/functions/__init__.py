"""Column expressions shared by the operators; all run inside the JVM unless noted."""

from portflow.functions.dates import parse_day_first, hours_between, padded_month
from portflow.functions.numbers import parse_decimal_comma, parse_digits
from portflow.functions.text import (
    OUTLIER_MARKER,
    is_marker,
    is_near_marker,
    sentinel_to_null,
    split_tokens,
)

__all__ = [
    "OUTLIER_MARKER",
    "hours_between",
    "is_marker",
    "is_near_marker",
    "padded_month",
    "parse_day_first",
    "parse_decimal_comma",
    "parse_digits",
    "sentinel_to_null",
    "split_tokens",
]
