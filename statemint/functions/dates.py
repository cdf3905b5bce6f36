"""Date rules of card statements.

Statement lines print only day and month; the year has to be restored from the
statement's billing cycle, its due date or its file name. All functions return
Columns built from Spark built-ins and never raise under ANSI mode: an
impossible date (such as 29 February of a non-leap year) is NULL.

They name each input as few times as they can: Spark repeats an expression
wherever it is named, and the JVM only interprets generated methods beyond 8000
bytes. Parse texts in one `select` and place the parsed days in a later one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MONTH = r"^([0-9]{1,2})-([0-9]{1,2})\z"
SLASH_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})(?![0-9])"
# The first run of digits, if it has six.
STATEMENT_MONTH = r"^[^0-9]*([0-9]{4})([0-9]{2})(?![0-9])"
ISO_DATE_PREFIX = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
# Two-digit years below this pivot are read as 20xx, the others as 19xx.
TWO_DIGIT_YEAR_PIVOT = 70
LEAP_YEAR = 2000


def parse_due_date(c: Column) -> Column:
    """Payment due date text to DATE.

    Text holding two '/' reads day/month/year, a two-digit year 00-69 as 20xx
    and 70-99 as 19xx, four digits as written. Otherwise text holding two '-'
    reads a leading yyyy-MM-dd and ignores the rest (' 00:00:00'). Anything
    else, or an impossible date, is NULL.
    """
    day, month, year = (F.regexp_extract(c, SLASH_DATE, i) for i in (1, 2, 3))
    century = F.when(F.length(year) == 4, "").when(year < str(TWO_DIGIT_YEAR_PIVOT), "20").otherwise("19")
    return (F.when(c.like("%/%/%"), F.concat(century, year, F.lit("-"), month, F.lit("-"), day))
            .when(c.like("%-%-%"), F.regexp_extract(c, ISO_DATE_PREFIX, 0))).try_cast("date")


def day_month(c: Column) -> Column:
    """Day-month text ('d-M', one or two digits each) as that day of a leap year; NULL for any other form or no real day."""
    month, day = F.substring_index(c, "-", -1), F.substring_index(c, "-", 1)
    return F.when(c.rlike(DAY_MONTH), F.concat(F.lit(f"{LEAP_YEAR}-"), month, F.lit("-"), day)).try_cast("date")


def _moved(day: Column, year: Column) -> tuple[Column, Column]:
    """A day of the leap year moved to another year, and whether that year has it (29 February moves to the 28th)."""
    moved = F.add_months(day, (year - LEAP_YEAR) * 12)
    return moved, F.dayofmonth(moved) == F.dayofmonth(day)


def day_in_year(day: Column, year: Column) -> Column:
    """A `day_month` placed in a year; NULL if not a real date."""
    moved, real = _moved(day, year)
    return F.when(real, moved)


def day_month_in_year(c: Column, year: Column) -> Column:
    """Day-month text ('d-M', one or two digits each) placed in a year; NULL if not a real date."""
    return day_in_year(day_month(c), year)


def in_range(d: Column, lo: Column, hi: Column) -> Column:
    return d.between(lo, hi)


def resolve_year_by_cycle(c: Column, start: Column, due: Column, prev_start: Column, prev_due: Column) -> Column:
    """Restore the year of day-month text from a billing cycle and the one before it.

    Tries the years of `start` and then of `due` inside [start, due]; then the
    years of `prev_start` and then `prev_due` inside [prev_start, prev_due].
    The first candidate that is a real date within its range wins; NULL if none.
    """
    return resolve_day_by_cycle(day_month(c), start, due, prev_start, prev_due)


def resolve_day_by_cycle(day: Column, start: Column, due: Column, prev_start: Column, prev_due: Column) -> Column:
    """`resolve_year_by_cycle` for an already parsed `day_month`."""
    tries = []
    for year_of, lo, hi in ((start, start, due), (due, start, due),
                            (prev_start, prev_start, prev_due), (prev_due, prev_start, prev_due)):
        moved, real = _moved(day, F.year(year_of))
        tries.append(F.when(in_range(moved, lo, hi) & real, moved))
    return F.coalesce(*tries)


def candidate_cycle_start(due: Column, days_before_due: int = 55) -> Column:
    return F.date_sub(due, days_before_due)


def snap_to_cycle_day(p: Column, modal_day: Column, near_days: int = 5, wrap_days: int = 25,
                      wrap: str = "forward") -> Column:
    """Snap a candidate cycle start to the card's usual start day.

    With x = day(p) - modal_day: if |x| < near_days the start is p - x days; if
    x > wrap_days it is modal_day days after the end of p's month. For
    x < -wrap_days the default `wrap='forward'` does the same (so 2 March with
    day 31 lands on 1 May), while `wrap='nearest'` takes day
    min(modal_day, month length) of the month before p's month. Otherwise NULL.
    """
    x = F.dayofmonth(p) - modal_day
    forward = F.date_add(F.last_day(p), modal_day)
    if wrap == "forward":
        backward = forward
    elif wrap == "nearest":
        prev_month = F.add_months(F.trunc(p, "month"), -1)
        backward = F.date_add(prev_month, F.least(modal_day, F.dayofmonth(F.last_day(prev_month))) - 1)
    else:
        raise ValueError(f"unknown wrap mode: {wrap!r}")
    return (F.when(F.abs(x) < near_days, F.date_sub(p, x))
            .when(x > wrap_days, forward)
            .when(x < -wrap_days, backward))


def statement_month(file_name: Column) -> Column:
    """First day of the month that a file name's first digit run names as yyyyMM; NULL otherwise."""
    year, month = (F.regexp_extract(file_name, STATEMENT_MONTH, i) for i in (1, 2))
    return F.concat(year, F.lit("-"), month).try_cast("date")


def statement_month_end(file_name: Column) -> Column:
    """Last day of the statement month named by the file name."""
    return F.last_day(statement_month(file_name))


def resolve_day_by_due_date(checked: Column, due: Column, early: Column | None = None, days_before_due: int = 55) -> Column:
    """Restore the year of a parsed `day_month` from the due date alone.

    With d = due - days_before_due: when `checked` in the year of d lies
    within [d, due], the result is `early` (default: the checked day) in
    the year of d; otherwise it is `checked` in the year of `due`, not
    compared with it. A NULL due date gives NULL.
    """
    d = F.date_sub(due, days_before_due)
    moved, real = _moved(checked, F.year(d))
    is_early = in_range(moved, d, due) & real
    return F.when(is_early, day_in_year(checked if early is None else early, F.year(d))).otherwise(day_in_year(checked, F.year(due)))


def resolve_year_by_due_date(checked_text: Column, due: Column, early_text: Column | None = None,
                             days_before_due: int = 55) -> Column:
    """`resolve_day_by_due_date` for day-month texts."""
    early = None if early_text is None else day_month(early_text)
    return resolve_day_by_due_date(day_month(checked_text), due, early, days_before_due)


def resolve_year_by_file(c: Column, file_name: Column) -> Column:
    """Day-month text placed in the year of the file's statement month."""
    return day_month_in_year(c, F.year(statement_month(file_name)))
