"""Dated ledgers: statement lines with the missing year restored.

Three ways to place a day-month text in a year are offered, in order of how
much they know about the statement:

* `all_transactions`: from the statement's inferred billing cycle and the
  card's previous cycle (the most reliable);
* `transactions_by_due_date`: from the statement's due date alone;
* `transactions_by_file_year`: from the year in the file name alone.

All joins are equi-joins on the statement key (account_id, file_name), a fine
grained key; a statement loaded many times is split by AQE's skew-join
handling rather than by hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import (
    card_type_from_name,
    month_name_to_number,
    normalize_separator,
    parse_due_date,
    statement_month,
)
from ..functions.dates import day_in_year, day_month, resolve_day_by_cycle, resolve_day_by_due_date
from .cycles import billing_cycles, cycles_with_previous

STATEMENT_KEY = ["account_id", "file_name"]
LEDGER_COLUMNS = ["account_id", "file_name", "transaction_date", "value_date", "description", "signed_amount"]


def normalize_day_month(c):
    """Read 'dd/MM' and 'dd-Mon' texts like 'dd-MM' ('05-JAN' stays unreadable)."""
    return month_name_to_number(normalize_separator(c))


def date_lines(txns: DataFrame, cycles_prev: DataFrame, normalize_dates: bool = False,
               bucket: Column | None = None) -> DataFrame:
    """Join lines to their statement's cycle rows and resolve both dates.

    Day and month are parsed once per line, before the join; each of the four
    candidate years is then plain date arithmetic. Spark picks the join from
    measured sizes.

    `bucket`, worked out from account_id, adds a column of that name. As the first
    join key it matches no other rows, but a sorting join then gives rows in the
    order in which they are written by bucket, without a second sort.
    """
    buckets = {} if bucket is None else {"bucket": bucket}
    t_text, v_text = F.col("transaction_date"), F.col("value_date")
    if normalize_dates:
        t_text, v_text = normalize_day_month(t_text), normalize_day_month(v_text)
    parsed = txns.select("account_id", "file_name", "description", "signed_amount",
                         day_month(t_text).alias("_t"), day_month(v_text).alias("_v"))
    bounds = [F.col("cycle_start"), F.col("payment_due_date"), F.col("prev_cycle_start"),
              F.col("prev_payment_due_date")]
    cyc = cycles_prev.select(*STATEMENT_KEY, "cycle_start", "payment_due_date", "prev_cycle_start",
                             "prev_payment_due_date")
    return parsed.withColumns(buckets).join(cyc.withColumns(buckets), [*buckets, *STATEMENT_KEY]).select(
        "account_id", "file_name",
        resolve_day_by_cycle(F.col("_t"), *bounds).alias("transaction_date"),
        resolve_day_by_cycle(F.col("_v"), *bounds).alias("value_date"),
        "description", "signed_amount", *buckets,
    )


def all_transactions(txns: DataFrame, summaries: DataFrame, normalize_dates: bool = False,
                     bucket: Column | None = None, **cycle_options) -> DataFrame:
    """Every staged line with transaction and value dates placed by billing cycle.

    Lines of statements with no cycle row are dropped; lines of statements with
    several cycle rows (tied modal days, repeated summaries) repeat. A date that
    fits neither cycle is NULL and its line stays. `normalize_dates=True`
    also reads 'dd/MM' and 'dd-Mon' texts; for `bucket` see `date_lines`.
    """
    cycles_prev = cycles_with_previous(billing_cycles(summaries, **cycle_options), materialize=True)
    return date_lines(txns, cycles_prev, normalize_dates, bucket)


def transactions_by_due_date(txns: DataFrame, summaries: DataFrame, fix_transaction_date: bool = False) -> DataFrame:
    """Lines dated from their statement's due date alone; lines without a summary keep NULL dates.

    By default the transaction date column returns the *value* date's day and
    month whenever the transaction date falls in the due-date window, which
    keeps long-standing due-date reports comparable; `fix_transaction_date=True`
    returns the transaction's own date there.
    """
    s = summaries.select(*STATEMENT_KEY, "card_type", parse_due_date(F.col("payment_due_date")).alias("_due"))
    lines = txns.withColumns({"_t": day_month(F.col("transaction_date")), "_v": day_month(F.col("value_date"))})
    t, v, due = F.col("_t"), F.col("_v"), F.col("_due")
    updated_tx = resolve_day_by_due_date(t, due, early=None if fix_transaction_date else v)
    return lines.join(s, STATEMENT_KEY, "left").select(
        "account_id", "file_name",
        resolve_day_by_due_date(v, due).alias("updated_value_date"),
        updated_tx.alias("updated_transaction_date"),
        "description", "signed_amount", "card_type",
    )


def transactions_by_file_year(txns: DataFrame) -> DataFrame:
    """Lines enriched from the file name alone: statement month, card type and dates in that year.

    Narrow projections: no join and no shuffle. Texts are parsed in the first one.
    """
    parsed = txns.withColumns({"_t": day_month(F.col("transaction_date")), "_v": day_month(F.col("value_date")),
                               "statement_date": statement_month(F.col("file_name"))})
    year = F.year("statement_date")
    return parsed.select(
        "account_id", "file_name",
        day_in_year(F.col("_t"), year).alias("updated_transaction_date"),
        day_in_year(F.col("_v"), year).alias("updated_value_date"),
        "description", "signed_amount", "statement_date",
        card_type_from_name(F.col("file_name")).alias("card_type"),
    )
