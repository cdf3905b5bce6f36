"""Loading landing statements into the staged tables.

`plan_load` decides every landing file's fate in one distributed pass:

* names starting with '~$', '.' or '_' are *ignored*;
* files without decoded sheet rows are *rejected* as 'undecodable';
* otherwise the first failing extraction check rejects them ('no opening
  marker', 'no closing marker', 'bad amount');
* all other files are *loaded*: their extracted transactions, summary and
  installments, tagged with the listing's account_id and file name.

The loaders then write those rows through a `StatementStore`, which makes a
load visible only as a whole. Per-file decisions are one aggregation by
source_path joined back to the listing; no per-file loop runs on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..layout import DEFAULT_LAYOUT, SheetLayout
from ..operators import extract
from ..schemas import INSTALLMENT_LINES, LOAD_STATUS, STATEMENT_SUMMARIES, STATEMENT_TXNS
from ..session import discard, materialize
from ..sinks.store import StatementStore
from ..sources.landing import is_ignored_name

STAGED_TABLES = ("statement_txns", "statement_summaries", "installment_lines")


@dataclass
class LoadPlan:
    """Per-file status rows and the rows loaded files add to each staged table."""

    status: DataFrame
    tables: dict[str, DataFrame]
    written: tuple[DataFrame, ...] = ()

    def release(self) -> None:
        """Delete the intermediates behind the plan once its load is written."""
        discard(*self.written)

    @property
    def quarantine(self) -> DataFrame:
        return (self.status.where(F.col("status") == "rejected")
                .select("source_path", "account_id", "reason"))

    @property
    def loaded(self) -> DataFrame:
        return self.status.where(F.col("status") == "loaded")


def decide_files(listing: DataFrame, grid: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT,
                 marks: DataFrame | None = None) -> DataFrame:
    """Status, reason and per-table row counts of every landing file (LOAD_STATUS schema)."""
    checks = extract.file_checks(grid, layout, marks=marks).withColumn("_decoded", F.lit(True))
    files = listing.select("source_path", "account_id", "file_name").join(checks, "source_path", "left")
    reason = (F.when(~F.coalesce(F.col("_decoded"), F.lit(False)), "undecodable")
              .when(F.col("opening_row").isNull(), "no opening marker")
              .when(F.col("closing_row").isNull(), "no closing marker")
              .when(F.col("bad_amounts") > 0, "bad amount"))
    ignored = is_ignored_name(F.col("file_name"))
    status = F.when(ignored, "ignored").when(reason.isNotNull(), "rejected").otherwise("loaded")
    decided = files.select("source_path", "account_id", "file_name", status.alias("status"),
                           F.when(~ignored, reason).alias("reason"), "amount_rows", "installment_rows")
    loaded = F.col("status") == "loaded"
    return decided.select(
        "source_path", "account_id", "status", "reason",
        F.when(loaded, F.col("amount_rows")).otherwise(0).cast("bigint").alias("txn_rows"),
        F.when(loaded, 1).otherwise(0).cast("bigint").alias("summary_rows"),
        F.when(loaded, F.col("installment_rows")).otherwise(0).cast("bigint").alias("installment_rows"),
        "file_name",
    )


def plan_load(listing: DataFrame, grid: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT,
              tables=STAGED_TABLES, choose=None) -> LoadPlan:
    """Decide every listed file and derive the staged rows of the loaded ones.

    The sheets are read once: the cells that the extractors use are written as
    columns to the checkpoint folder, and every later step reads its own
    columns there. The per-file marker rows and decisions are small (one row
    per file) and feed several steps, so they are written too.

    `choose`, given the decisions, may return the (source_path, account_id,
    file_name) of the files whose rows to take; by default all loaded files.
    """
    columns = materialize(extract.cells_as_columns(grid, layout))
    grid = extract.with_cells(columns, layout)
    marks = materialize(extract.markers(grid, layout))
    decided = materialize(decide_files(listing, grid, layout, marks))
    tags = (decided.where(F.col("status") == "loaded").select("source_path", "account_id", "file_name")
            if choose is None else choose(decided))

    def tagged(df: DataFrame, schema) -> DataFrame:
        return df.drop("file_name").join(tags, "source_path").select(*schema.fieldNames())

    builders = {
        "statement_txns": lambda: tagged(extract.extract_transactions(grid, layout, marks), STATEMENT_TXNS),
        "statement_summaries": lambda: tagged(extract.extract_summaries(grid, layout), STATEMENT_SUMMARIES),
        "installment_lines": lambda: tagged(extract.extract_installments(grid, layout), INSTALLMENT_LINES),
    }
    return LoadPlan(status=decided.select(*LOAD_STATUS.fieldNames()),
                    tables={t: builders[t]() for t in tables}, written=(columns, marks, decided))


def load_into(store: StatementStore, plan: LoadPlan, kind: str = "append", batch_id: int | None = None,
              extra_status: DataFrame | None = None) -> str:
    """Write a plan's rows, status and quarantine as one committed load."""
    status = plan.status if extra_status is None else plan.status.unionByName(extra_status)
    load_id = store.write_load(plan.tables, {"load_status": status, "quarantine": plan.quarantine},
                               kind=kind, batch_id=batch_id)
    plan.release()
    return load_id


def already_loaded_status(listing: DataFrame, loaded_paths: DataFrame) -> DataFrame:
    """Status rows for listed files that an earlier load recorded as loaded."""
    zero = F.lit(0).cast("bigint")
    return (listing.join(loaded_paths, "source_path", "left_semi")
            .select("source_path", "account_id", F.lit("already_loaded").alias("status"),
                    F.lit(None).cast("string").alias("reason"), zero.alias("txn_rows"),
                    zero.alias("summary_rows"), zero.alias("installment_rows")))


def merge_winners(status: DataFrame, listing: DataFrame) -> DataFrame:
    """Per statement key (account_id, file_name), the loadable file that wins a merge.

    Latest modified_at wins (a missing time loses), ties by greatest
    source_path. A grouped `max_by` with map-side partial aggregation, so a
    statement name with very many copies never lands in one task whole.
    """
    loadable = (status.where(F.col("status") == "loaded").select("source_path")
                .join(listing.select("source_path", "account_id", "file_name", "modified_at"), "source_path"))
    rank = F.struct(F.col("modified_at").isNotNull(), F.col("modified_at"), F.col("source_path"))
    return (loadable.groupBy("account_id", "file_name")
            .agg(F.max_by("source_path", rank).alias("source_path"))
            .select("source_path", "account_id", "file_name"))
