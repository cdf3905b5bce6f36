"""Data-quality checks and catalogs over the staged statement tables.

These explain why rows multiply, vanish or get NULL dates in the dated views:
repeated loads, statements without summaries, unreadable due dates, cycle
candidates that do not snap, and years that disagree with the file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import parse_due_date, product_from_name, statement_month

STATEMENT_KEY = ["account_id", "file_name"]


def duplicate_statement_loads(summaries: DataFrame) -> DataFrame:
    """Statements with two or more summary rows."""
    return (summaries.groupBy(*STATEMENT_KEY).agg(F.count(F.lit(1)).alias("summary_rows"))
            .where(F.col("summary_rows") >= 2))


def transactions_without_summary(txns: DataFrame, summaries: DataFrame) -> DataFrame:
    """Statements with staged lines but no summary row."""
    counts = txns.groupBy(*STATEMENT_KEY).agg(F.count(F.lit(1)).alias("txn_rows"))
    return counts.join(summaries.select(*STATEMENT_KEY), STATEMENT_KEY, "left_anti")


def unparsed_due_dates(summaries: DataFrame) -> DataFrame:
    """Distinct summary rows whose due-date text is NULL or unreadable."""
    return (summaries.where(parse_due_date(F.col("payment_due_date")).isNull())
            .select("account_id", "file_name", "payment_due_date").distinct())


def unknown_summary_labels(summaries: DataFrame) -> DataFrame:
    """Per label outside the known fields: summary rows carrying it and distinct accounts."""
    labels = summaries.select(
        "account_id", F.explode(F.array_distinct(F.transform("other_labels", lambda x: x["label"]))).alias("label"))
    return labels.groupBy("label").agg(F.count(F.lit(1)).alias("summary_rows"),
                                       F.count_distinct("account_id").alias("accounts"))


def statement_keys(txns: DataFrame, summaries: DataFrame, lines: DataFrame) -> DataFrame:
    """Per statement found in any staged table, its row count in each (0 if absent).

    One union and one aggregation: a single shuffle with map-side partial sums.
    """
    def tagged(df, t, s, i):
        return df.select(*STATEMENT_KEY, F.lit(t).alias("t"), F.lit(s).alias("s"), F.lit(i).alias("i"))

    both = tagged(txns, 1, 0, 0).unionByName(tagged(summaries, 0, 1, 0)).unionByName(tagged(lines, 0, 0, 1))
    return both.groupBy(*STATEMENT_KEY).agg(F.sum("t").cast("bigint").alias("txn_rows"),
                                           F.sum("s").cast("bigint").alias("summary_rows"),
                                           F.sum("i").cast("bigint").alias("installment_rows"))


def statement_catalog(txns: DataFrame, summaries: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per staged statement with its month, product and row counts per table."""
    fn = F.col("file_name")
    return statement_keys(txns, summaries, lines).select(
        *STATEMENT_KEY, statement_month(fn).alias("statement_month"), product_from_name(fn).alias("product"),
        "txn_rows", "summary_rows", "installment_rows")


def statement_coverage_gaps(txns: DataFrame, summaries: DataFrame, lines: DataFrame) -> DataFrame:
    """Months missing from each account and product's statement history between first and last month.

    The month sequence per (account, product) spans at most the statement
    history (a few dozen months), so the explode is bounded.
    """
    fn = F.col("file_name")
    known = (txns.select(*STATEMENT_KEY).unionByName(summaries.select(*STATEMENT_KEY))
             .unionByName(lines.select(*STATEMENT_KEY))
             .select("account_id", product_from_name(fn).alias("product"), statement_month(fn).alias("month"))
             .where(F.col("product").isNotNull() & F.col("month").isNotNull())
             .distinct())
    spans = known.groupBy("account_id", "product").agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    every = spans.select("account_id", "product",
                         F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 month"))).alias("missing_month"))
    return every.join(known.withColumnRenamed("month", "missing_month"),
                      ["account_id", "product", "missing_month"], "left_anti")


def unresolved_transaction_dates(ledger: DataFrame) -> DataFrame:
    """Per statement of the dated ledger: rows, and rows with NULL transaction or value date."""
    return ledger.groupBy(*STATEMENT_KEY).agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.count_if(F.col("transaction_date").isNull()).alias("null_transaction_dates"),
        F.count_if(F.col("value_date").isNull()).alias("null_value_dates"))


def year_resolution_disagreements(ledger: DataFrame) -> DataFrame:
    """Statements with dated lines in another year than the file name's year."""
    file_year = F.year(statement_month(F.col("file_name")))
    differs = F.coalesce(F.year("transaction_date") != file_year, F.lit(False))
    return (ledger.where(F.col("transaction_date").isNotNull())
            .groupBy(*STATEMENT_KEY)
            .agg(F.count(F.lit(1)).alias("dated_rows"), F.count_if(differs).alias("cross_year_rows"))
            .where(F.col("cross_year_rows") > 0))
