"""Named jobs over a folder of statement tables.

Each job takes a SparkSession and the folder that holds the tables
(`<dir>/<table>.parquet`) and returns a DataFrame. Jobs are thin: they read
the tables they need with fixed schemas and call the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import cycles, extract, installments, ledger, merchants, payments, quality, reports
from .plans import pipelines, publish, repair
from .sinks.store import StatementStore, default_store_root
from .sources.landing import base_name_collisions as _base_name_collisions
from .sources.landing import list_statement_files as _list_statement_files
from .sources.staged import read_table
from .streaming import jobs as streams


def _txns(spark, d):
    return read_table(spark, d, "statement_txns")


def _summaries(spark, d):
    return read_table(spark, d, "statement_summaries")


def _lines(spark, d):
    return read_table(spark, d, "installment_lines")


def _sheets(spark, d):
    return read_table(spark, d, "sheet_rows")


# Billing cycles -------------------------------------------------------------

def billing_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each statement's inferred cycle start and parsed due date."""
    return cycles.billing_cycles(_summaries(spark, tables_dir))


def billing_cycles_min_tie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing cycles using only the smallest of tied modal days."""
    return cycles.billing_cycles(_summaries(spark, tables_dir), ties="min")


def billing_cycles_nearest_wrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing cycles whose far early candidates snap back to the previous month."""
    return cycles.billing_cycles(_summaries(spark, tables_dir), wrap="nearest")


def billing_cycles_distinct_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing cycles after collapsing summary rows repeated by reloads."""
    return cycles.billing_cycles(_summaries(spark, tables_dir), distinct_rows=True)


def cycles_with_previous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing cycles with each card's previous cycle start and due date."""
    return cycles.cycles_with_previous(cycles.billing_cycles(_summaries(spark, tables_dir)), materialize=True)


def modal_cycle_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's most frequent candidate start days, ties included."""
    return cycles.modal_cycle_days(_summaries(spark, tables_dir))


def unsnapped_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cycle candidates that failed to snap to the card's modal day."""
    return cycles.unsnapped_cycles(_summaries(spark, tables_dir))


# Ledgers --------------------------------------------------------------------

def all_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dated ledger: staged lines with the year restored from billing cycles."""
    return ledger.all_transactions(_txns(spark, tables_dir), _summaries(spark, tables_dir))


def all_transactions_normalized_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated ledger that also reads 'dd/MM' and 'dd-Mon' day-month texts."""
    return ledger.all_transactions(_txns(spark, tables_dir), _summaries(spark, tables_dir), normalize_dates=True)


def transactions_by_due_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger dated from each statement's due date alone."""
    return ledger.transactions_by_due_date(_txns(spark, tables_dir), _summaries(spark, tables_dir))


def transactions_by_due_date_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Due-date ledger returning the transaction's own date."""
    return ledger.transactions_by_due_date(_txns(spark, tables_dir), _summaries(spark, tables_dir),
                                           fix_transaction_date=True)


def transactions_by_file_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger enriched from the file name alone."""
    return ledger.transactions_by_file_year(_txns(spark, tables_dir))


# Installments ---------------------------------------------------------------

def installment_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First installments dated from their statement's billing cycle."""
    return installments.installment_anchors(_lines(spark, tables_dir), _summaries(spark, tables_dir))


def all_installments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every installment row with its plan's enrollment date."""
    return installments.all_installments(_lines(spark, tables_dir), _summaries(spark, tables_dir))


def all_installments_with_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated installments keeping unanchored rows with a NULL date."""
    return installments.all_installments(_lines(spark, tables_dir), _summaries(spark, tables_dir),
                                         keep_orphans=True)


def orphan_installments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installment rows that no first installment anchors."""
    return installments.orphan_installments(_lines(spark, tables_dir), _summaries(spark, tables_dir))


def shared_plan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan keys claimed by several distinct first installments."""
    return installments.shared_plan_keys(_lines(spark, tables_dir))


def installment_plan_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Progress of each dated installment plan."""
    return installments.installment_plan_status(
        installments.all_installments(_lines(spark, tables_dir), _summaries(spark, tables_dir)))


def monthly_installment_obligations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installment amount billed per account and statement month."""
    return installments.monthly_installment_obligations(_lines(spark, tables_dir))


def future_installment_obligations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remaining installment amounts per account and future due month."""
    return installments.future_installment_obligations(
        installments.all_installments(_lines(spark, tables_dir), _summaries(spark, tables_dir)))


def peak_open_installments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most installment plans that each account had open at once."""
    return installments.peak_open_installments(installment_plan_status(spark, tables_dir))


# Reports --------------------------------------------------------------------

def monthly_credit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account monthly credit report with the previous reported month."""
    return reports.monthly_credit_summary(_summaries(spark, tables_dir))


def monthly_credit_summary_plain_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account monthly credit report with plain (not distinct) limit sums."""
    return reports.monthly_credit_summary(_summaries(spark, tables_dir), distinct_limits=False)


def portfolio_credit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly credit series over all accounts."""
    return reports.portfolio_credit_summary(_summaries(spark, tables_dir))


def credit_utilization_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the credit limit in use per account and month."""
    return reports.credit_utilization_by_month(_summaries(spark, tables_dir))


def statement_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct statement months that have a dated line."""
    return reports.statement_months(_txns(spark, tables_dir))


def value_date_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw value dates beside their numeric-month form."""
    return reports.value_date_spellings(_txns(spark, tables_dir))


def monthly_spend_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges, credits and lines per account and calendar month of the dated ledger."""
    return reports.monthly_spend_by_account(
        ledger.all_transactions(_txns(spark, tables_dir), _summaries(spark, tables_dir)))


def monthly_spend_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges, credits and lines per card product and calendar month of the dated ledger."""
    return reports.monthly_spend_by_product(
        ledger.all_transactions(_txns(spark, tables_dir), _summaries(spark, tables_dir)))


def top_merchants_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten merchants with the highest spend per month."""
    return reports.top_merchants_by_month(
        ledger.all_transactions(_txns(spark, tables_dir), _summaries(spark, tables_dir)))


def statement_level_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line count and totals per staged statement."""
    return reports.statement_level_totals(_txns(spark, tables_dir))


def approx_distinct_merchants_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct merchants per statement month."""
    return reports.approx_distinct_merchants_by_month(_txns(spark, tables_dir))


def approx_charge_quantiles_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate charge percentiles per card product."""
    return reports.approx_charge_quantiles_by_product(_txns(spark, tables_dir))


def payment_due_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed due dates and amounts due of the staged statements."""
    return reports.payment_due_schedule(_summaries(spark, tables_dir))


def recurring_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants that charged an account at least three months in a row."""
    return payments.recurring_charges(ledger.all_transactions(_txns(spark, tables_dir), _summaries(spark, tables_dir)))


def spend_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend by account, product and month with every subtotal."""
    return reports.spend_rollup(all_transactions(spark, tables_dir))


def rolling_90_day_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's highest spend within 90 days in a row."""
    return reports.rolling_spend_peak(all_transactions(spark, tables_dir))


def refund_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credits beside the earlier charges that they give back."""
    return merchants.refund_matches(all_transactions(spark, tables_dir))


def merchant_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of merchant spellings that may split one merchant's spend."""
    return merchants.merchant_name_variants(_txns(spark, tables_dir))


def merchant_reach(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Estimated distinct merchants over any span of months.

    Adds the monthly summaries of the staged lines to those kept below `root` and
    answers from what is kept; adding a month's lines again changes nothing.
    """
    kept = f"{root or default_store_root(spark, 'merchant-reach')}/merchant_sketches"
    merchants.merchant_sketches(_txns(spark, tables_dir)).write.mode("append").parquet(kept)
    return merchants.merchant_reach(spark.read.schema("month date, merchants binary").parquet(kept))


def statement_payment_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was paid of each statement's amount due by its due date, and what was missing."""
    summaries = _summaries(spark, tables_dir)
    return payments.statement_payment_status(ledger.all_transactions(_txns(spark, tables_dir), summaries), summaries)


# Data quality ---------------------------------------------------------------

def duplicate_statement_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements whose summary was loaded more than once."""
    return quality.duplicate_statement_loads(_summaries(spark, tables_dir))


def transactions_without_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements with lines but no summary."""
    return quality.transactions_without_summary(_txns(spark, tables_dir), _summaries(spark, tables_dir))


def unparsed_due_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows with unreadable due dates."""
    return quality.unparsed_due_dates(_summaries(spark, tables_dir))


def unknown_summary_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory of sheet labels outside the known summary fields."""
    return quality.unknown_summary_labels(_summaries(spark, tables_dir))


def statement_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per staged statement with month, product and row counts."""
    return quality.statement_catalog(_txns(spark, tables_dir), _summaries(spark, tables_dir),
                                     _lines(spark, tables_dir))


def statement_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing months in each account and product's statement history."""
    return quality.statement_coverage_gaps(_txns(spark, tables_dir), _summaries(spark, tables_dir),
                                           _lines(spark, tables_dir))


def unresolved_transaction_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per statement, dated-ledger rows lacking a transaction or value date."""
    return quality.unresolved_transaction_dates(
        ledger.all_transactions(_txns(spark, tables_dir), _summaries(spark, tables_dir)))


def year_resolution_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements whose dated lines fall outside the file name's year."""
    return quality.year_resolution_disagreements(
        ledger.all_transactions(_txns(spark, tables_dir), _summaries(spark, tables_dir)))


# Sheet extraction -----------------------------------------------------------

def extract_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed transaction lines from each decoded sheet's transaction block."""
    return extract.extract_transactions(_sheets(spark, tables_dir))


def extract_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide summary row per decoded sheet."""
    return extract.extract_summaries(_sheets(spark, tables_dir))


def extract_installments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed installment lines from each decoded sheet."""
    return extract.extract_installments(_sheets(spark, tables_dir))


def statement_section_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction block markers of each decoded sheet."""
    return extract.statement_section_bounds(_sheets(spark, tables_dir))


def amount_sign_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted amounts whose printed form the sign rule treats surprisingly."""
    return extract.amount_sign_anomalies(_sheets(spark, tables_dir))


def statement_balance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each sheet's opening balance and lines add up to its closing balance."""
    return payments.statement_balance_check(_sheets(spark, tables_dir))


# Landing area ---------------------------------------------------------------

def list_statement_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate statement files of the landing listing."""
    return _list_statement_files(read_table(spark, tables_dir, "landing_files"))


def base_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files of one account sharing a base name across folders."""
    return _base_name_collisions(read_table(spark, tables_dir, "landing_files"))


# Loading --------------------------------------------------------------------
#
# Loading jobs write through a StatementStore whose base is the tables folder
# (read-only) and whose own folder defaults to a new folder under the
# session's checkpoint folder; pass `store_root` to keep loading into one.

def _store(spark, tables_dir, job, store_root, base=True) -> StatementStore:
    return StatementStore(spark, store_root or default_store_root(spark, job), tables_dir if base else None)


def _landing(spark, d):
    return read_table(spark, d, "landing_files"), _sheets(spark, d)


def load_statement_directory(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load every landing file into the staged tables; one status row per file."""
    return pipelines.load_statement_directory(_store(spark, tables_dir, "load", store_root), *_landing(spark, tables_dir))


def load_single_statement(spark: SparkSession, tables_dir: str, source_path: str | None = None,
                          store_root: str | None = None) -> DataFrame:
    """Load one landing file (by default the first candidate statement file by path)."""
    listing, grid = _landing(spark, tables_dir)
    if source_path is None:
        source_path = _list_statement_files(listing).agg(F.min("source_path")).first()[0]
    return pipelines.load_single_statement(_store(spark, tables_dir, "load-one", store_root), listing, grid,
                                           source_path)


def replace_statement_tables(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Rebuild the staged tables from the landing area alone."""
    return pipelines.replace_statement_tables(_store(spark, tables_dir, "replace", store_root),
                                              *_landing(spark, tables_dir))


def incremental_statement_load(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load only landing files that the store has not loaded yet."""
    return pipelines.incremental_statement_load(_store(spark, tables_dir, "incremental", store_root),
                                                *_landing(spark, tables_dir))


def merge_statement_loads(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Upsert landing statements into the staged tables by statement key."""
    return pipelines.merge_statement_loads(_store(spark, tables_dir, "merge", store_root),
                                           *_landing(spark, tables_dir))


def quarantine_bad_statements(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Landing files that cannot be loaded, with the reason."""
    return pipelines.quarantine_bad_statements(_store(spark, tables_dir, "quarantine", store_root),
                                               *_landing(spark, tables_dir))


def statements_to_dated_ledger(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load new landing statements, then the dated ledger over all statements."""
    return pipelines.statements_to_dated_ledger(_store(spark, tables_dir, "to-ledger", store_root),
                                                *_landing(spark, tables_dir))


def statements_to_monthly_report(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load new landing statements, then the monthly credit report over all statements."""
    return pipelines.statements_to_monthly_report(_store(spark, tables_dir, "to-report", store_root),
                                                  *_landing(spark, tables_dir))


def decode_statement_files(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Sheet rows of the exported statement files; files that can't be decoded are listed in the store's quarantine."""
    return pipelines.decode_statement_files(_store(spark, tables_dir, "decode", store_root, base=False),
                                            read_table(spark, tables_dir, "sheet_exports"))


def repair_repeated_loads(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Take out the extra copies of statements that were loaded more than once."""
    return repair.repair_repeated_loads(_store(spark, tables_dir, "repair", store_root))


def cycle_changes_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged statements whose billing cycles change once the landing files are loaded."""
    return repair.cycle_changes_after_load(_summaries(spark, tables_dir), *_landing(spark, tables_dir))


def statement_load_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction lines that differ between landed copies of one statement."""
    return repair.statement_load_differences(*_landing(spark, tables_dir))


# Publishing -----------------------------------------------------------------

def register_statement_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the cycle, ledger and installment SQL views over the staged tables."""
    return publish.register_statement_views(spark, tables_dir)


def publish_dashboard_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the staged tables and report views under names that outlive the session."""
    return publish.publish_dashboard_catalog(spark, tables_dir)


def materialize_report_tables(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the dated ledger, dated installments and monthly report as dashboard tables."""
    return publish.materialize_report_tables(spark, _txns(spark, tables_dir), _summaries(spark, tables_dir),
                                             _lines(spark, tables_dir),
                                             out_root or default_store_root(spark, "reports"))


def export_ledger_by_month(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Export the dated ledger partitioned by transaction month."""
    return publish.export_ledger_by_month(spark, _txns(spark, tables_dir), _summaries(spark, tables_dir),
                                          out_root or default_store_root(spark, "ledger-export"))


# Streaming ------------------------------------------------------------------

def stream_landing_catalog(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Catalog of candidate statement files maintained from the listing as a stream."""
    return streams.stream_landing_catalog(spark, tables_dir, root or default_store_root(spark, "catalog-stream"))


def stream_landing_volume(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Files and bytes landed in each hour, kept from the listing as a stream."""
    return streams.stream_landing_volume(spark, tables_dir, root or default_store_root(spark, "volume-stream"))


def stream_statement_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Ingest landing files continuously; one status row per file."""
    return streams.stream_statement_ingest(spark, tables_dir, root or default_store_root(spark, "ingest-stream"))


def stream_monthly_credit_summary(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Monthly credit report maintained while summaries arrive as a stream."""
    return streams.stream_monthly_credit_summary(spark, tables_dir,
                                                 root or default_store_root(spark, "credit-stream"))


def stream_dated_ledger(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Dated ledger maintained while lines and summaries arrive as streams."""
    return streams.stream_dated_ledger(spark, tables_dir, root or default_store_root(spark, "ledger-stream"))
