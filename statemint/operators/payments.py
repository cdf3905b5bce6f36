"""Reports on what is paid, what recurs and what adds up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import is_bad_amount, merchant_key, parse_due_date, signed_amount
from ..layout import DEFAULT_LAYOUT, SheetLayout
from .extract import cell_value, markers

TOTAL = "decimal(38,2)"


def recurring_charges(ledger: DataFrame, min_months: int = 3) -> DataFrame:
    """Merchants that charged an account in at least `min_months` calendar months in a row, one row per unbroken run.

    Charges are summed by month before the run is looked for, so the ordered
    window sees one row for each month of an account and merchant. Lines without
    a merchant are left out by a count, since a filter on the key itself would
    clean up every description once more.
    """
    monthly = (ledger.where(F.col("transaction_date").isNotNull() & (F.col("signed_amount") < 0))
               .select("account_id", merchant_key(F.col("description")).alias("merchant_key"),
                       F.trunc("transaction_date", "month").alias("month"), "signed_amount")
               .groupBy("account_id", "merchant_key", "month")
               .agg(F.sum(-F.col("signed_amount")).alias("charged"), F.count("merchant_key").alias("named"))
               .where("named > 0"))
    in_order = Window.partitionBy("account_id", "merchant_key").orderBy("month")
    number = F.year("month") * 12 + F.month("month")
    runs = monthly.withColumn("run", number - F.row_number().over(in_order))
    return (runs.groupBy("account_id", "merchant_key", "run")
            .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                 F.count(F.lit(1)).cast("int").alias("months"), F.sum("charged").cast(TOTAL).alias("total_charged"))
            .where(F.col("months") >= min_months).drop("run"))


def card_name(file_name: Column) -> Column:
    """A statement's file name without its month (the first run of digits), which all statements of a card share."""
    return F.regexp_replace(file_name, r"^([^0-9]*)[0-9]+", "$1")


def statement_payment_status(ledger: DataFrame, summaries: DataFrame, days: int = 25) -> DataFrame:
    """How much of each statement's amount due was paid within the `days` days that end with its due date.

    Payments are the distinct positive ledger lines of the same card, whatever
    statement they stand on. They are summed by card and day first; a statement
    then meets the two stretches of `days` days that its own span can touch.
    """
    bills = summaries.select("account_id", "file_name", parse_due_date(F.col("payment_due_date")).alias("payment_due_date"),
                             "total_amount_due").dropna().distinct()
    paid = (ledger.where(F.col("transaction_date").isNotNull() & (F.col("signed_amount") > 0))
            .select("account_id", "file_name", "transaction_date", "description", "signed_amount").distinct()
            .groupBy("account_id", card_name(F.col("file_name")).alias("card"), "transaction_date")
            .agg(F.sum("signed_amount").alias("paid")))

    def stretch(day: Column) -> Column:
        return F.floor(F.unix_date(day) / days)

    due = F.col("payment_due_date")
    spans = bills.select("*", card_name(F.col("file_name")).alias("card"),
                         F.explode(F.sequence(stretch(F.date_sub(due, days - 1)), stretch(due))).alias("stretch"))
    key = ["account_id", "file_name", "payment_due_date", "total_amount_due"]
    met = (spans.join(paid.withColumn("stretch", stretch(F.col("transaction_date"))), ["account_id", "card", "stretch"], "left")
           .withColumn("paid", F.when(F.col("transaction_date").between(F.date_sub(due, days - 1), due), F.col("paid"))))
    sums = met.groupBy(*key).agg(F.coalesce(F.sum("paid"), F.lit(0)).cast(TOTAL).alias("paid_amount"))
    return sums.withColumn("missing_amount", F.greatest(F.col("total_amount_due") - F.col("paid_amount"), F.lit(0)).cast(TOTAL))


def statement_balance_check(grid: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Opening balance, closing balance and sum of the lines between them, for every sheet with both markers and no bad amount.

    Only rows with an amount are joined with the markers and summed by file.
    """
    amount = F.col("amount_text")
    rows = grid.select("source_path", "row_idx", cell_value(layout.transaction.amount, layout).alias("amount_text")).where(amount.isNotNull())
    marks = markers(grid, layout).where(F.col("_close").isNotNull())
    row, between = F.col("row_idx"), (F.col("row_idx") > F.col("_open")) & (F.col("row_idx") < F.col("_close"))
    signed = signed_amount(amount)
    files = (marks.join(rows, "source_path", "left").groupBy("source_path").agg(
        F.max(F.when(row == F.col("_open"), signed)).alias("opening_balance"),
        F.max(F.when(row == F.col("_close"), signed)).alias("closing_balance"),
        F.coalesce(F.sum(F.when(between, signed)), F.lit(0)).cast(TOTAL).alias("line_total"),
        F.count_if(between & is_bad_amount(amount)).alias("_bad")))
    return files.where("_bad = 0").drop("_bad").withColumn(
        "difference", (F.col("closing_balance") - F.col("opening_balance") - F.col("line_total")).cast(TOTAL))
