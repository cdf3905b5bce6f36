"""Plan checks: the queries stay inside Spark's built-in operators."""

from __future__ import annotations

import pytest

from statemint import jobs

READ_ONLY = [
    "billing_cycles", "cycles_with_previous", "all_transactions", "all_transactions_normalized_dates",
    "installment_anchors", "all_installments", "transactions_by_due_date", "transactions_by_file_year",
    "monthly_credit_summary", "portfolio_credit_summary", "top_merchants_by_month", "monthly_spend_by_account",
    "extract_transactions", "extract_summaries", "extract_installments", "statement_catalog",
    "statement_coverage_gaps", "approx_distinct_merchants_by_month", "approx_charge_quantiles_by_product",
    "unknown_summary_labels", "future_installment_obligations",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "FlatMapGroupsInPandas")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_cartesian_join_and_no_python(spark, sf_tiny, name):
    plan = physical_plan(getattr(jobs, name)(spark, sf_tiny))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plan contains {op}"


def test_top_merchants_limits_each_month_before_the_shuffle(spark, sf_tiny):
    df = jobs.top_merchants_by_month(spark, sf_tiny)
    df.collect()
    assert "WindowGroupLimit" in physical_plan(df)


def test_scans_read_only_the_needed_columns(spark, sf_tiny):
    plan = physical_plan(jobs.monthly_credit_summary(spark, sf_tiny))
    assert "other_labels" not in plan.split("ReadSchema")[1].split("\n")[0]
