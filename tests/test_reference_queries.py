"""Every query with reference SQL returns exactly the rows that SQL states."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from statemint import jobs
from statemint.operators import reference_sql

CHECKED = [
    "billing_cycles", "billing_cycles_min_tie", "billing_cycles_nearest_wrap", "billing_cycles_distinct_statements",
    "cycles_with_previous", "modal_cycle_days", "unsnapped_cycles",
    "all_transactions", "all_transactions_normalized_dates",
    "installment_anchors", "all_installments", "all_installments_with_orphans", "orphan_installments",
    "shared_plan_keys", "installment_plan_status", "monthly_installment_obligations",
    "transactions_by_due_date", "transactions_by_due_date_fixed", "transactions_by_file_year",
    "statement_months", "value_date_spellings",
    "monthly_credit_summary", "monthly_credit_summary_plain_sums", "portfolio_credit_summary",
    "credit_utilization_by_month", "monthly_spend_by_account", "monthly_spend_by_product", "top_merchants_by_month",
    "statement_level_totals", "payment_due_schedule", "duplicate_statement_loads", "transactions_without_summary",
    "unparsed_due_dates", "unknown_summary_labels", "statement_catalog", "statement_coverage_gaps",
    "unresolved_transaction_dates", "year_resolution_disagreements", "list_statement_files", "base_name_collisions",
    "extract_transactions", "extract_summaries", "extract_installments", "statement_section_bounds",
    "amount_sign_anomalies",
    "load_statement_directory", "replace_statement_tables", "incremental_statement_load", "quarantine_bad_statements",
    "stream_landing_catalog", "stream_statement_ingest", "stream_monthly_credit_summary", "stream_dated_ledger",
    "statements_to_dated_ledger", "statements_to_monthly_report", "load_single_statement", "merge_statement_loads", "materialize_report_tables", "export_ledger_by_month", "register_statement_views",
    "recurring_charges", "statement_payment_status", "statement_balance_check", "cycle_changes_after_load",
    "spend_rollup", "rolling_90_day_spend", "peak_open_installments", "refund_matches", "statement_load_differences",
    "stream_landing_volume",
]


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql(spark, sf_small, name):
    assert_same_rows(getattr(jobs, name)(spark, sf_small), sf_small, getattr(reference_sql, name.upper()))


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), odd_dir, getattr(reference_sql, name.upper()))
