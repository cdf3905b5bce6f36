"""Expressions over every statement line must stay small enough for the JVM to compile."""

from __future__ import annotations

import pytest

from statemint.operators import ledger, merchants, payments, reports
from statemint.schemas import STATEMENT_SUMMARIES, STATEMENT_TXNS

# The JVM only interprets longer methods, which is many times slower.
LONGEST_COMPILED = 8000

LEDGER = "account_id long, file_name string, transaction_date date, value_date date, description string, signed_amount decimal(18,2)"


def longest_method(df) -> int:
    parts = df._jdf.queryExecution().debug().codegenToSeq()
    return max(parts.apply(i)._3().maxMethodCodeSize() for i in range(parts.size()))


@pytest.fixture()
def staged(spark, scratch_dir):
    """One staged line and its summary, read from files so that nothing is worked out beforehand."""
    rows = {"txns": ([(1, "Gold_202401.xls", "05-01", "06-01", "Shop", None)], STATEMENT_TXNS),
            "summaries": ([(1, "Gold_202401.xls", "Gold", "25/02/24", None, None, None, None)], STATEMENT_SUMMARIES)}
    for name, (row, schema) in rows.items():
        spark.createDataFrame(row, schema).write.parquet(f"{scratch_dir}/{name}")
    return [spark.read.schema(schema).parquet(f"{scratch_dir}/{name}") for name, (_, schema) in rows.items()]


def test_ledgers_are_compiled(spark, staged):
    txns, summaries = staged
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # adaptive plans generate code only as they run
    try:
        for df in (ledger.transactions_by_file_year(txns), ledger.transactions_by_due_date(txns, summaries), ledger.all_transactions(txns, summaries)):
            assert longest_method(df) <= LONGEST_COMPILED
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("report", [reports.top_merchants_by_month, payments.recurring_charges, merchants.refund_matches])
def test_merchant_names_are_cleaned_up_once(spark, scratch_dir, report):
    spark.createDataFrame([], LEDGER).write.parquet(f"{scratch_dir}/ledger")
    plan = report(spark.read.schema(LEDGER).parquet(f"{scratch_dir}/ledger"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 1
