"""Reports over staged statements and dated ledgers.

Month-over-month windows run per account over at most one row per month, so
even the largest account is a small window partition; the portfolio series
has one row per month in total and is the only global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import (
    merchant_key,
    month_name_to_number,
    parse_due_date,
    product_from_name,
    statement_month,
    statement_month_end,
)

TOTAL = "decimal(38,2)"
CREDIT_COLUMNS = ("total_credit_limit", "available_credit_limit", "total_amount_due")
PREVIOUS_NAMES = {
    "total_credit_limit": "prev_month_total_credit_limit",
    "available_credit_limit": "prev_month_available_credit",
    "total_amount_due": "prev_month_total_amount_due",
}
REPORT_ORDER = ["statement_date", "total_credit_limit", "prev_month_total_credit_limit", "available_credit_limit",
                "prev_month_available_credit", "total_amount_due", "prev_month_total_amount_due"]


def monthly_credit_totals(summaries: DataFrame, by_account: bool = True, distinct_limits: bool = True) -> DataFrame:
    """Sum limits, available credit and amount due per statement month (the month's last day).

    With `distinct_limits` equal limits (and equal available credit) within a
    group count once (cards sharing one limit); amount due always sums every
    value. A group without any value sums to NULL.
    """
    keys = (["account_id"] if by_account else []) + [statement_month_end(F.col("file_name")).alias("statement_date")]
    limit_sum = F.sum_distinct if distinct_limits else F.sum
    return summaries.groupBy(*keys).agg(
        limit_sum("card_limit").cast(TOTAL).alias("total_credit_limit"),
        limit_sum("available_credit_limit").cast(TOTAL).alias("available_credit_limit"),
        F.sum("total_amount_due").cast(TOTAL).alias("total_amount_due"),
    )


def with_previous_month(totals: DataFrame, by_account: bool = True) -> DataFrame:
    """Attach the previous row's totals (0 on the first row, NULL carried as NULL); gaps are not filled."""
    w = Window.orderBy(F.col("statement_date").asc_nulls_first())
    if by_account:
        w = Window.partitionBy("account_id").orderBy(F.col("statement_date").asc_nulls_first())
    prev = {PREVIOUS_NAMES[c]: F.lag(c, 1, 0).over(w).cast(TOTAL) for c in CREDIT_COLUMNS}
    cols = (["account_id"] if by_account else []) + REPORT_ORDER
    return totals.withColumns(prev).select(*cols)


def monthly_credit_summary(summaries: DataFrame, distinct_limits: bool = True) -> DataFrame:
    """Per account and month: limits, available credit and amount due beside the previous month's."""
    return with_previous_month(monthly_credit_totals(summaries, True, distinct_limits), True)


def portfolio_credit_summary(summaries: DataFrame) -> DataFrame:
    """One monthly series over all accounts, ordered by month, NULL month first."""
    series = with_previous_month(monthly_credit_totals(summaries, False, True), False)
    return series.orderBy(F.col("statement_date").asc_nulls_first())


def credit_utilization_by_month(summaries: DataFrame) -> DataFrame:
    """Share of the credit limit in use per account and month (may fall outside 0..1)."""
    m = monthly_credit_summary(summaries)
    limit, avail = F.col("total_credit_limit"), F.col("available_credit_limit")
    used = (limit - avail).cast("double") / limit.cast("double")
    return m.select("account_id", "statement_date", F.when(limit != 0, used).alias("utilization"))


def statement_months(txns: DataFrame) -> DataFrame:
    """Distinct statement months with at least one line that has a transaction date."""
    return (txns.where(F.col("transaction_date").isNotNull())
            .select(statement_month(F.col("file_name")).alias("statement_date")).distinct())


def value_date_spellings(txns: DataFrame) -> DataFrame:
    """Distinct raw value dates beside their form with a month abbreviation turned into its number."""
    return (txns.select("value_date").distinct()
            .select("value_date", month_name_to_number(F.col("value_date")).alias("updated_value_date")))


def _debits_credits(amount):
    return (F.coalesce(F.sum(F.when(amount < 0, -amount)), F.lit(0)).cast(TOTAL).alias("debit_total"),
            F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0)).cast(TOTAL).alias("credit_total"))


def monthly_spend_by_account(ledger: DataFrame) -> DataFrame:
    """Per account and calendar month of the dated ledger: charges, credits and line count."""
    amount = F.col("signed_amount")
    return (ledger.groupBy("account_id", F.trunc("transaction_date", "month").alias("month"))
            .agg(*_debits_credits(amount), F.count(F.lit(1)).alias("line_count")))


def monthly_spend_by_product(ledger: DataFrame) -> DataFrame:
    """Per card product and calendar month of the dated ledger: charges, credits and line count.

    The product is the lowercased first run of letters of the file name; both
    it and the month may be NULL, each a group of its own.
    """
    amount = F.col("signed_amount")
    return (ledger.groupBy(product_from_name(F.col("file_name")).alias("product"),
                           F.trunc("transaction_date", "month").alias("month"))
            .agg(*_debits_credits(amount), F.count(F.lit(1)).alias("line_count")))


def spend_rollup(ledger: DataFrame) -> DataFrame:
    """Charges, credits and line counts by account, product and month, with every subtotal up to the grand total.

    `by_account`, `by_product` and `by_month` tell which columns a row splits by.
    Lines are summed at the finest level first; the subtotals then come from those sums.
    """
    keys = ("account_id", "product", "month")
    finest = (ledger.groupBy("account_id", product_from_name(F.col("file_name")).alias("product"), F.trunc("transaction_date", "month").alias("month"))
              .agg(*_debits_credits(F.col("signed_amount")), F.count(F.lit(1)).alias("line_count")))
    levels = finest.cube(*keys).agg(
        *((F.grouping(key) == 0).alias(f"by_{key.removesuffix('_id')}") for key in keys),
        *(F.sum(total).cast(kind).alias(total) for total, kind in (("debit_total", TOTAL), ("credit_total", TOTAL), ("line_count", "bigint"))))
    return levels.select("by_account", "by_product", "by_month", *keys, "debit_total", "credit_total", "line_count")


def rolling_spend_peak(ledger: DataFrame, days: int = 90) -> DataFrame:
    """Each account's highest spend within `days` days in a row, and the earliest last day of such a stretch.

    Charges are summed by day first, so the moving sum sees at most one row for each day.
    It is the difference of two running sums, which take each day once; a moving frame
    would be added up anew for every day. Lines without a date are left out after
    the daily sums, by a count: a filter on the date itself would work it out twice.
    """
    daily = (ledger.where(F.col("signed_amount") < 0)
             .select("account_id", F.unix_date("transaction_date").alias("day"), (-F.col("signed_amount")).alias("_charge"))
             .groupBy("account_id", "day").agg(F.sum("_charge").alias("spend"), F.count("day").alias("_dated"))
             .where("_dated > 0").drop("_dated"))
    by_day = Window.partitionBy("account_id").orderBy("day")
    until_now = F.sum("spend").over(by_day.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    before_span = F.sum("spend").over(by_day.rangeBetween(Window.unboundedPreceding, -days))
    peak = F.max(F.struct("spend", -F.col("day")))
    return (daily.withColumn("spend", (until_now - F.coalesce(before_span, F.lit(0))).cast(TOTAL)).groupBy("account_id").agg(peak.alias("peak"))
            .select("account_id", F.col("peak.spend").alias("peak_spend"), F.date_from_unix_date(-F.col("peak.col2")).alias("last_day")))


def statement_level_totals(txns: DataFrame) -> DataFrame:
    """Per staged statement: line count, charges, credits and net amount."""
    amount = F.col("signed_amount")
    return (txns.groupBy("account_id", "file_name")
            .agg(F.count(F.lit(1)).alias("line_count"), *_debits_credits(amount),
                 F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL).alias("net_total")))


def top_merchants_by_month(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k merchants with the highest spend in each month, ties at the boundary kept.

    The rank filter lets Spark insert a partial per-month top-k before the
    shuffle (WindowGroupLimit), so only a few rows per month and map task move.
    Lines without a merchant are left out after the sums, by a count: a filter on
    the key itself would clean up every description once more.
    """
    spend = (ledger.where(F.col("transaction_date").isNotNull() & (F.col("signed_amount") < 0))
             .select(F.trunc("transaction_date", "month").alias("month"),
                     merchant_key(F.col("description")).alias("merchant_key"),
                     (-F.col("signed_amount")).alias("_charge"))
             .groupBy("month", "merchant_key")
             .agg(F.sum("_charge").cast(TOTAL).alias("spend"), F.count("merchant_key").alias("_named"))
             .where("_named > 0").drop("_named"))
    w = Window.partitionBy("month").orderBy(F.col("spend").desc())
    return spend.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)


def approx_distinct_merchants_by_month(txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct merchants per statement month (relative std. error `rsd`)."""
    return (txns.groupBy(statement_month(F.col("file_name")).alias("statement_month"))
            .agg(F.approx_count_distinct(merchant_key(F.col("description")), rsd).cast("double")
                 .alias("distinct_merchants")))


def approx_charge_quantiles_by_product(txns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile charge per card product (rank error about 1/accuracy)."""
    q = F.percentile_approx(-F.col("signed_amount"), [0.5, 0.9, 0.99], accuracy)
    return (txns.where(F.col("signed_amount") < 0)
            .groupBy(product_from_name(F.col("file_name")).alias("product"))
            .agg(q.alias("_q"))
            .select("product", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]))


def payment_due_schedule(summaries: DataFrame) -> DataFrame:
    """Each distinct staged statement summary's parsed due date and amount due."""
    return (summaries.select("account_id", "file_name", "card_type", "payment_due_date", "total_amount_due")
            .distinct()
            .select("account_id", "file_name", "card_type",
                    parse_due_date(F.col("payment_due_date")).alias("payment_due_date"), "total_amount_due"))
