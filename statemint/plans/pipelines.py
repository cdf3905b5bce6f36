"""Loading jobs: from a landing listing and its decoded sheets to staged tables.

Every job returns a DataFrame read back from what it committed, so the result
describes exactly what the store now holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..layout import DEFAULT_LAYOUT, SheetLayout
from ..operators.ledger import all_transactions
from ..operators.reports import monthly_credit_summary
from ..schemas import LOAD_STATUS
from ..sinks.store import STATEMENT_KEY, StatementStore
from ..sources.exports import decode_exports, undecodable_exports
from .loading import STAGED_TABLES, already_loaded_status, load_into, merge_winners, plan_load


def _status_of(store: StatementStore, load_id: str) -> DataFrame:
    return store.read_log("load_status", [load_id]).select(*LOAD_STATUS.fieldNames())


def load_statement_directory(store: StatementStore, listing: DataFrame, grid: DataFrame,
                             layout: SheetLayout = DEFAULT_LAYOUT, tables=STAGED_TABLES) -> DataFrame:
    """Load every listed file: append loaded files' rows, quarantine rejected ones, report each file."""
    load_id = load_into(store, plan_load(listing, grid, layout, tables))
    return _status_of(store, load_id)


def load_single_statement(store: StatementStore, listing: DataFrame, grid: DataFrame, source_path: str,
                          layout: SheetLayout = DEFAULT_LAYOUT, raise_on_reject: bool = False) -> DataFrame:
    """Load one listed file. Other files are neither read nor written.

    A path that isn't listed is an error. A rejected or ignored file gives its
    status row but writes nothing; with `raise_on_reject` the job fails instead.
    """
    one = listing.where(F.col("source_path") == source_path)
    sheet = grid.where(F.col("source_path") == source_path)
    plan = plan_load(one, sheet, layout)
    decided = plan.status.first()
    if decided is None:
        raise ValueError(f"{source_path} is not among the landing files")
    if decided.status != "loaded":
        if raise_on_reject:
            raise ValueError(f"{source_path} was not loaded: {decided.status} ({decided.reason})")
        return plan.status
    return _status_of(store, load_into(store, plan))


def replace_statement_tables(store: StatementStore, listing: DataFrame, grid: DataFrame,
                             layout: SheetLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Rebuild the staged tables from the landing area alone; earlier rows stop being visible."""
    load_id = load_into(store, plan_load(listing, grid, layout), kind="snapshot")
    return _status_of(store, load_id)


def incremental_statement_load(store: StatementStore, listing: DataFrame, grid: DataFrame,
                               layout: SheetLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Load only files the store has not recorded as loaded.

    Files recorded by an earlier committed load report 'already_loaded'. A
    run that stopped before its commit recorded nothing and left nothing
    visible, so the next run loads its files exactly once.
    """
    done = store.loaded_paths()
    pending = listing.join(done, "source_path", "left_anti")
    if store.commits():  # a first load has no sheets to leave out, so it needn't shuffle them all
        grid = grid.join(pending.select("source_path"), "source_path", "left_semi")
    plan = plan_load(pending, grid, layout)
    load_id = load_into(store, plan, extra_status=already_loaded_status(listing, done))
    return _status_of(store, load_id)


def merge_statement_loads(store: StatementStore, listing: DataFrame, grid: DataFrame,
                          layout: SheetLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Upsert loadable statements by (account_id, file_name).

    One winner per key (latest modified_at, then greatest source_path) replaces
    every earlier row of that key in all three tables; other keys keep their
    rows. Running it again replaces the keys with the same rows, so the tables
    end as after one run. Files that lose are logged as 'superseded'.
    """
    plan = plan_load(listing, grid, layout, choose=lambda decided: merge_winners(decided, listing))
    winners = merge_winners(plan.status, listing)
    held = None
    for table in STAGED_TABLES:
        keys = store.read(table).select(*STATEMENT_KEY)
        held = keys if held is None else held.unionByName(keys)
    held = held.distinct().withColumn("_held", F.lit(True))
    same_key = (winners["account_id"].eqNullSafe(held["account_id"])
                & winners["file_name"].eqNullSafe(held["file_name"]))
    actions = winners.join(held, same_key, "left").select(
        winners["account_id"], winners["file_name"], "source_path",
        F.when(F.col("_held"), "replaced").otherwise("inserted").alias("action"))
    won = winners.select("source_path", F.lit(True).alias("_won"))
    lost = (F.col("status") == "loaded") & F.col("_won").isNull()
    status = plan.status.join(won, "source_path", "left").select(
        "source_path", "account_id", F.when(lost, "superseded").otherwise(F.col("status")).alias("status"), "reason",
        *[F.when(lost, 0).otherwise(F.col(c)).cast("bigint").alias(c) for c in ("txn_rows", "summary_rows", "installment_rows")])
    load_id = store.write_load(plan.tables, {
        "load_status": status, "quarantine": plan.quarantine,
        "merge_keys": winners.select(*STATEMENT_KEY), "merge_actions": actions}, kind="merge")
    plan.release()
    return store.read_log("merge_actions", [load_id]).select("account_id", "file_name", "source_path", "action")


def quarantine_bad_statements(store: StatementStore, listing: DataFrame, grid: DataFrame,
                              layout: SheetLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Write the list of landing files that cannot be loaded, with the reason, and return it."""
    plan = plan_load(listing, grid, layout, tables=())
    load_id = store.write_load({}, {"quarantine": plan.quarantine})
    plan.release()
    return store.read_log("quarantine", [load_id]).select("source_path", "account_id", "reason")


def decode_statement_files(store: StatementStore, exports: DataFrame) -> DataFrame:
    """List the exports that can't be decoded in the store's quarantine, and return the sheet rows of all others."""
    broken = undecodable_exports(exports).withColumn("account_id", F.lit(None).cast("long"))
    store.write_load({}, {"quarantine": broken})
    return decode_exports(exports)


def statements_to_dated_ledger(store: StatementStore, listing: DataFrame, grid: DataFrame,
                               layout: SheetLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Load new statements, then date the ledger over new and staged statements together."""
    incremental_statement_load(store, listing, grid, layout)
    return all_transactions(store.read("statement_txns"), store.read("statement_summaries"))


def statements_to_monthly_report(store: StatementStore, listing: DataFrame, grid: DataFrame,
                                 layout: SheetLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Load new statements, then report credit per account and month over all of them."""
    incremental_statement_load(store, listing, grid, layout)
    return monthly_credit_summary(store.read("statement_summaries"))
