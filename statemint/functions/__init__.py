"""Column functions for statement text, numbers and dates."""

from .dates import (
    candidate_cycle_start,
    day_month_in_year,
    parse_due_date,
    resolve_year_by_cycle,
    resolve_year_by_due_date,
    resolve_year_by_file,
    snap_to_cycle_day,
    statement_month,
    statement_month_end,
)
from .numbers import is_bad_amount, parse_count, parse_money, signed_amount
from .text import (
    MONTH_ABBREVIATIONS,
    card_type_from_name,
    first_digit_run,
    merchant_key,
    month_name_to_number,
    normalize_label,
    normalize_separator,
    product_from_name,
    strip_text,
)

__all__ = [
    "MONTH_ABBREVIATIONS",
    "candidate_cycle_start",
    "card_type_from_name",
    "day_month_in_year",
    "first_digit_run",
    "is_bad_amount",
    "merchant_key",
    "month_name_to_number",
    "normalize_label",
    "normalize_separator",
    "parse_count",
    "parse_due_date",
    "parse_money",
    "product_from_name",
    "resolve_year_by_cycle",
    "resolve_year_by_due_date",
    "resolve_year_by_file",
    "signed_amount",
    "snap_to_cycle_day",
    "statement_month",
    "statement_month_end",
    "strip_text",
]
