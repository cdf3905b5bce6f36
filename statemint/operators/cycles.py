"""Billing-cycle inference.

A statement's cycle start is not printed. It is inferred from the due date:
the candidate p = due - 55 days is snapped to the day of month on which that
card's cycles usually start (its modal day). The card key is
(account_id, lowercased card_type).

Scale notes
-----------
* Modal days come from a grouped count whose output is at most 32 rows per
  card key (31 days plus NULL), so the window that picks the top count runs on
  tiny, bounded partitions even for a hot card key.
* The "previous cycle" columns are lags in a per-card order. A plain window
  would put every statement of a hot card key (a corporate account with many
  cards) into one task. `previous_in_order` instead works on the distinct
  ordering values of a key, which are dates and so bounded by the calendar, and
  joins the result back on a key that includes the value itself.
  `_written_cycles_with_previous` does the same with the pairs of dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import candidate_cycle_start, parse_due_date, snap_to_cycle_day
from ..session import materialize as checkpointed

CARD_KEY = ("account_id", "card_key")
CYCLE_COLUMNS = ("account_id", "file_name", "card_type", "cycle_start", "payment_due_date")


def candidate_starts(summaries: DataFrame, days_before_due: int = 55) -> DataFrame:
    """Per summary row: card key, parsed due date and candidate start p."""
    return summaries.select(
        "account_id", "file_name", "card_type",
        F.lower("card_type").alias("card_key"),
        parse_due_date(F.col("payment_due_date")).alias("due"),
    ).withColumn("p", candidate_cycle_start(F.col("due"), days_before_due))


def modal_days(candidates: DataFrame, ties: str = "all") -> DataFrame:
    """Most frequent day of month of p per card key.

    Returns (account_id, card_key, day_of_month, statement_count). NULL is a
    day of its own. With `ties='all'` every day with the top count is kept;
    with `ties='min'` only the smallest non-null one (or NULL if only NULL has
    the top count).
    """
    counts = (candidates
              .groupBy(*CARD_KEY, F.dayofmonth("p").alias("day_of_month"))
              .agg(F.count(F.lit(1)).alias("statement_count")))
    per_key = Window.partitionBy(*CARD_KEY)
    top = counts.withColumn("_top", F.max("statement_count").over(per_key)).where(
        F.col("statement_count") == F.col("_top"))
    if ties == "all":
        return top.drop("_top")
    if ties == "min":
        first = Window.partitionBy(*CARD_KEY).orderBy(F.col("day_of_month").asc_nulls_last())
        return top.withColumn("_rn", F.row_number().over(first)).where("_rn = 1").drop("_top", "_rn")
    raise ValueError(f"unknown ties mode: {ties!r}")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def billing_cycles(summaries: DataFrame, *, ties: str = "all", wrap: str = "forward",
                   distinct_rows: bool = False, days_before_due: int = 55) -> DataFrame:
    """Infer the cycle start of each statement.

    Every summary row with a card type and every modal day of its card key
    gives a start; each start pairs with every summary row of the same
    (account_id, file_name), taking that row's card type and due date. Repeated
    summary rows therefore multiply, and tied modal days add rows.
    Returns (account_id, file_name, card_type, cycle_start, payment_due_date).
    """
    if distinct_rows:
        summaries = summaries.distinct()
    cand = candidate_starts(summaries, days_before_due)
    modes = modal_days(cand, ties)
    starts = (cand.where(F.col("card_type").isNotNull())
              .join(modes.select(*CARD_KEY, "day_of_month"), list(CARD_KEY))
              .select("account_id", "file_name",
                      snap_to_cycle_day(F.col("p"), F.col("day_of_month"), wrap=wrap).alias("cycle_start")))
    statements = cand.select("account_id", "file_name", "card_type", F.col("due").alias("payment_due_date"))
    return starts.join(statements, ["account_id", "file_name"]).select(*CYCLE_COLUMNS)


def unsnapped_cycles(summaries: DataFrame, days_before_due: int = 55) -> DataFrame:
    """Candidate starts that did not snap to a modal day (cycle start NULL), distinct."""
    cand = candidate_starts(summaries, days_before_due)
    modes = modal_days(cand)
    return (cand.where(F.col("card_type").isNotNull())
            .join(modes.select(*CARD_KEY, F.col("day_of_month").alias("modal_day")), list(CARD_KEY))
            .where(snap_to_cycle_day(F.col("p"), F.col("modal_day")).isNull())
            .select("account_id", "file_name", F.col("due").alias("payment_due_date"),
                    F.col("p").alias("candidate_start"), F.col("modal_day").cast("int"),
                    (F.dayofmonth("p") - F.col("modal_day")).cast("int").alias("day_distance"))
            .distinct())


def modal_cycle_days(summaries: DataFrame, days_before_due: int = 55) -> DataFrame:
    """Modal candidate start days per card key, with all ties and the NULL card key."""
    return (modal_days(candidate_starts(summaries, days_before_due))
            .select("account_id", "card_key", F.col("day_of_month").cast("int"), "statement_count"))


def previous_in_order(df: DataFrame, keys: Sequence[str], value: str, tiebreak: Sequence[str],
                      out: str, copy_rank: str | None = None) -> DataFrame:
    """Add `out`: the `value` of the preceding row within `keys`.

    Rows are ordered by `value` (NULL first) and then by `tiebreak` (NULL
    first); the first row of a key takes its own value. Equivalent to
    `lag(value, 1, value)` over that window, computed without sending a whole
    key to one task:

    * every row but the first of its (key, value) group is preceded by a row
      with the same value, so its result is `value`;
    * the first row of a group takes the previous distinct value of the key.

    Distinct values per key are few (dates), so the ordered window runs over a
    small table. A window over exact copies of the ordering columns picks one
    copy; pass `copy_rank` (1 for the chosen copy) to share that choice between
    several orders.
    """
    keys = list(keys)
    order = F.struct(*[F.col(c) for c in tiebreak])
    groups = df.groupBy(*keys, value).agg(F.min(order).alias("_first"))
    by_value = Window.partitionBy(*keys).orderBy(F.col(value).asc_nulls_first())
    groups = groups.select(
        *keys, value, "_first",
        F.when(F.row_number().over(by_value) == 1, F.col(value))
        .otherwise(F.lag(value).over(by_value)).alias("_group_prev"))
    joined = _null_safe_join(df, groups, keys + [value])
    if copy_rank is None:
        copies = Window.partitionBy(*keys, value, *tiebreak).orderBy(*[F.col(c) for c in tiebreak])
        chosen = F.row_number().over(copies) == 1
    else:
        chosen = F.col(copy_rank) == 1
    is_first = order.eqNullSafe(F.col("_first")) & chosen
    return joined.withColumn(out, F.when(is_first, F.col("_group_prev")).otherwise(F.col(value))).drop(
        "_first", "_group_prev")


def cycles_with_previous(cycles: DataFrame, materialize: bool = False) -> DataFrame:
    """Attach each card's previous cycle start and previous due date.

    The two orders are independent: by cycle_start (ties by file_name, due date,
    card type) and by payment_due_date (ties by file_name, cycle start, card
    type), both ascending with NULL first. The first row of a card takes its own
    values; a NULL predecessor stays NULL.

    The cycles are joined with an aggregate of themselves. With
    `materialize=True` they are written to the shared checkpoint folder (see
    `_written_cycles_with_previous`), so the cycle inference runs once instead
    of once per join side, and both orders share one aggregate. Without it
    (lazy SQL views) a window over exact copies picks the first copy.
    """
    # Exact copies of a cycle row (a statement loaded twice) are interchangeable;
    # the same copy is taken as first in both orders, as one row order would.
    if materialize:
        return _written_cycles_with_previous(cycles)
    keyed = cycles.withColumn("card_key", F.lower("card_type"))
    copies = Window.partitionBy(*CARD_KEY, *CYCLE_COLUMNS[1:]).orderBy("file_name")
    keyed = keyed.withColumn("_copy", F.row_number().over(copies))
    keyed = previous_in_order(keyed, CARD_KEY, "cycle_start", ["file_name", "payment_due_date", "card_type"],
                              "prev_cycle_start", copy_rank="_copy")
    keyed = previous_in_order(keyed, CARD_KEY, "payment_due_date", ["file_name", "cycle_start", "card_type"],
                              "prev_payment_due_date", copy_rank="_copy")
    return keyed.select(*CYCLE_COLUMNS, "prev_cycle_start", "prev_payment_due_date")


def _written_cycles_with_previous(cycles: DataFrame) -> DataFrame:
    """`cycles_with_previous` on a table of the cycles that is written when this is called.

    Of a card's cycles that agree in both dates, all but the first follow a
    cycle with their own dates in either order, so their previous dates are
    their own. Only the first ones go into the ordered windows, which thus stay
    small however many statements or copies a card has; both orders use the same
    shuffle. The previous dates go back to their cycles by row id, which spreads
    evenly. Row ids are written with the cycles, so they are stable and also
    tell exact copies apart.
    """
    keyed = checkpointed(cycles.withColumn("card_key", F.lower("card_type"))
                         .withColumn("_rid", F.monotonically_increasing_id()))
    firsts = (keyed.groupBy(*CARD_KEY, "cycle_start", "payment_due_date")
              .agg(F.min(F.struct("file_name", "card_type", "_rid")).alias("_first"))
              .select(*CARD_KEY, "cycle_start", "payment_due_date", "_first.file_name", "_first._rid"))
    card = Window.partitionBy(*CARD_KEY)
    by_start = card.orderBy("cycle_start", "file_name", "payment_due_date")
    by_due = card.orderBy("payment_due_date", "file_name", "cycle_start")
    previous = firsts.select(
        "_rid", F.lit(True).alias("_is_first"),
        F.expr("lag(cycle_start, 1, cycle_start)").over(by_start).alias("_start_before"),
        F.expr("lag(payment_due_date, 1, payment_due_date)").over(by_due).alias("_due_before"))
    return keyed.join(previous, "_rid", "left").select(
        *CYCLE_COLUMNS,
        F.when(F.col("_is_first"), F.col("_start_before")).otherwise(F.col("cycle_start")).alias("prev_cycle_start"),
        F.when(F.col("_is_first"), F.col("_due_before")).otherwise(F.col("payment_due_date"))
        .alias("prev_payment_due_date"))
