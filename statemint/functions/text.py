"""Text helpers used by the statement extractors and reports.

Every function maps Columns to a Column and stays inside Spark's built-in
expressions, so whole-stage code generation covers them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space: Java's (?U) flag makes \s match every code point
# with the Unicode White_Space property (tabs, no-break spaces, ...), which the
# plain `trim` function leaves in place.
_LEADING_OR_TRAILING_SPACE = r"(?U)^\s+|\s+\z"
# The same white space spelled out, which is matched several times faster.
_SPACE_RUN = r"[\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"

# English month abbreviations in calendar order; position + 1 is the month.
MONTH_ABBREVIATIONS = (
    "Jan", "Feb", "Mar", "Apr", "May", "Jun",
    "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
)


def strip_text(c: Column) -> Column:
    """Remove surrounding Unicode white space."""
    return F.regexp_replace(c, _LEADING_OR_TRAILING_SPACE, "")


def normalize_label(c: Column) -> Column:
    """Turn every space of a sheet label into an underscore (no trim, no case change)."""
    return F.translate(c, " ", "_")


def normalize_separator(c: Column) -> Column:
    """Write day-month text with '-' instead of '/'."""
    return F.translate(c, "/", "-")


def month_name_to_number(c: Column) -> Column:
    """Replace an English month abbreviation with its two-digit number.

    The first abbreviation, in calendar order, that occurs in the text ignoring
    case is chosen; then every occurrence spelled exactly as listed ('Jan', not
    'JAN') is replaced. So '05-Jan' becomes '05-01' and '05-JAN' stays as it is.
    """
    lowered = F.lower(c)
    out = None
    for number, abbreviation in enumerate(MONTH_ABBREVIATIONS, start=1):
        hit = lowered.contains(abbreviation.lower())
        replaced = F.replace(c, F.lit(abbreviation), F.lit(f"{number:02d}"))
        out = F.when(hit, replaced) if out is None else out.when(hit, replaced)
    return out.otherwise(c)


def merchant_key(c: Column) -> Column:
    """Grouping key for merchant text: trimmed, inner white space collapsed, lowercased.

    Empty results become NULL so they never form a merchant of their own.
    """
    return F.nullif(F.lower(F.trim(F.regexp_replace(c, _SPACE_RUN, " "))), F.lit(""))


def first_digit_run(c: Column) -> Column:
    """First run of ASCII digits, NULL when there is none."""
    return F.regexp_substr(c, F.lit("[0-9]+"))


def card_type_from_name(file_name: Column) -> Column:
    """Product name from a statement file name: its first run of two or more ASCII letters."""
    return F.regexp_substr(file_name, F.lit("[A-Za-z]{2,}"))


def product_from_name(file_name: Column) -> Column:
    """Lowercased product name from a statement file name."""
    return F.lower(card_type_from_name(file_name))
