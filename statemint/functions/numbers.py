"""Numeric parsing of statement cell text.

Statements print money as text. A *plain number* is an optional sign, ASCII
digits and an optional decimal point with at most two digits; anything else
(thousands separators, currency words, dashes) is not a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_text

MONEY = "decimal(18,2)"
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]{0,2})?\z"
WHOLE_NUMBER = r"^[0-9]+(\.0+)?\z"


def is_plain_number(c: Column) -> Column:
    return c.rlike(PLAIN_NUMBER)


def parse_money(c: Column) -> Column:
    """Trimmed text as DECIMAL(18,2) when it is a plain number, else NULL."""
    t = strip_text(c)
    return F.when(is_plain_number(t), t.try_cast(MONEY))


def parse_count(c: Column) -> Column:
    """Trimmed text as INT when it is a whole number ('6' or '6.0'), else NULL."""
    t = strip_text(c)
    return F.when(t.rlike(WHOLE_NUMBER), F.regexp_extract(t, r"^([0-9]+)", 1).try_cast("int"))


def amount_number_part(c: Column) -> Column:
    """The stripped amount text up to its first space."""
    return F.substring_index(strip_text(c), " ", 1)


def amount_has_suffix(c: Column) -> Column:
    """True when the stripped amount text has anything after a space (' CR', ' DR', ...)."""
    return F.instr(strip_text(c), " ") > 0


def amount_suffix(c: Column) -> Column:
    """Text after the first space of the stripped amount, NULL without one."""
    t = strip_text(c)
    return F.when(F.instr(t, " ") > 0, F.substring(t, F.instr(t, " ") + 1, 1 << 30))


def is_bad_amount(c: Column) -> Column:
    """True when the number part of an amount is not a plain number."""
    return ~is_plain_number(amount_number_part(c))


def signed_amount(c: Column) -> Column:
    """Statement sign rule.

    An amount printed with any suffix keeps the number as written; an amount
    without one is a charge and is negated. So '12.50' is -12.50, '12.50 CR'
    and '12.50 DR' are 12.50, and '-5' is 5.00. NULL when the number part is
    not a plain number.
    """
    number_part = amount_number_part(c)
    value = F.when(is_plain_number(number_part), number_part.try_cast(MONEY))
    return F.when(amount_has_suffix(c), value).otherwise(-value).cast(MONEY)
