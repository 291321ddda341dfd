"""Column expressions used by the operators. All are built-in Spark SQL functions (no Python UDFs)."""

from orderlens.functions.dates import month_label_day, parse_day_first_of, parse_iso_day, parse_order_day, year_month
from orderlens.functions.numbers import (
    money_partial,
    money_sum,
    money_total,
    parse_loose_number,
    parse_strict_number,
    round_half_even,
)
from orderlens.functions.status import normalize_status
from orderlens.functions.text import (
    MISSING_TOKENS,
    fill_blank,
    is_valid_email,
    null_if_token,
    strip_space,
    tokens_to_null,
)

__all__ = [
    "MISSING_TOKENS",
    "fill_blank",
    "is_valid_email",
    "money_partial",
    "money_sum",
    "money_total",
    "month_label_day",
    "normalize_status",
    "null_if_token",
    "parse_day_first_of",
    "parse_iso_day",
    "parse_loose_number",
    "parse_order_day",
    "parse_strict_number",
    "round_half_even",
    "strip_space",
    "tokens_to_null",
    "year_month",
]
