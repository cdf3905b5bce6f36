"""Jobs around repeated and coming loads: undo extra copies, and foresee what a load changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..layout import DEFAULT_LAYOUT, SheetLayout
from ..operators import extract
from ..operators.cycles import billing_cycles
from ..schemas import STAGED_SCHEMAS
from ..session import discard, materialize
from ..sinks.store import STATEMENT_KEY, StatementStore
from ..sources.landing import is_ignored_name
from .loading import decide_files, plan_load

REMOVED = {"statement_txns": "txn_rows_removed", "statement_summaries": "summary_rows_removed",
           "installment_lines": "installment_rows_removed"}


def repair_repeated_loads(store: StatementStore) -> DataFrame:
    """Take the extra copies of statements that were loaded several times out of the staged tables.

    A statement's number of loads is the smallest number of copies that any of
    its distinct summary rows has. A table whose distinct rows of the statement
    all have at least that many copies keeps one load's share of each, rounded
    up; otherwise it keeps all its rows of the statement. Only the statements
    concerned are written again, as one load. Returns one row per such statement
    with the rows removed from each table; without any, nothing is written.
    """
    def copies(table: str) -> DataFrame:
        return store.read(table).groupBy(*STAGED_SCHEMAS[table].fieldNames()).agg(F.count(F.lit(1)).alias("_n"))

    repeated = materialize(copies("statement_summaries").groupBy(*STATEMENT_KEY).agg(F.min("_n").alias("loads")).where("loads >= 2"))
    result, tables, counted = repeated, {}, []
    for table, removed in REMOVED.items():
        rows = materialize(copies(table).join(repeated, STATEMENT_KEY))
        counted.append(rows)
        fewest = rows.groupBy(*STATEMENT_KEY).agg(F.min("_n").alias("_fewest"))
        kept = rows.join(fewest, STATEMENT_KEY).withColumn(
            "_kept", F.when(F.col("_fewest") >= F.col("loads"), F.ceil(F.col("_n") / F.col("loads"))).otherwise(F.col("_n")))
        tables[table] = kept.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_kept")))
        result = (result.join(kept.groupBy(*STATEMENT_KEY).agg(F.sum(F.col("_n") - F.col("_kept")).alias(removed)), STATEMENT_KEY, "left")
                  .withColumn(removed, F.coalesce(F.col(removed), F.lit(0)).cast("long")))
    result = materialize(result)
    if not result.isEmpty():
        store.write_load(tables, {"merge_keys": repeated.select(*STATEMENT_KEY)}, kind="merge")
    discard(repeated, *counted)
    return result


def _cycle_starts(summaries: DataFrame, name: str) -> DataFrame:
    return billing_cycles(summaries).groupBy(*STATEMENT_KEY).agg(F.array_sort(F.collect_set("cycle_start")).alias(name))


def cycle_changes_after_load(summaries: DataFrame, listing: DataFrame, grid: DataFrame,
                             layout: SheetLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Staged statements whose cycle starts would differ once the loadable landing files are loaded; nothing is staged."""
    plan = plan_load(listing, grid, layout, tables=("statement_summaries",))
    later = summaries.unionByName(plan.tables["statement_summaries"])
    none = F.array().cast("array<date>")
    changes = (summaries.select(*STATEMENT_KEY).distinct()
               .join(_cycle_starts(summaries, "old_cycle_starts"), STATEMENT_KEY, "left")
               .join(_cycle_starts(later, "new_cycle_starts"), STATEMENT_KEY, "left")
               .select(*STATEMENT_KEY, *[F.coalesce(c, none).alias(c) for c in ("old_cycle_starts", "new_cycle_starts")])
               .where("old_cycle_starts != new_cycle_starts"))
    changes = materialize(changes)
    plan.release()
    return changes


LINE = ["transaction_date", "value_date", "description", "signed_amount"]


def statement_load_differences(listing: DataFrame, grid: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Transaction lines that don't occur equally often in all landed copies of a statement, with their count in each copy.

    Files of one account are copies if their names differ only by a copy number, as
    in `Gold_202511 (1).xls`. Only loadable files count, and only sheets of statements
    with several files are read. Where copies agree, nothing is returned.
    """
    statement = ["account_id", "statement_name"]
    name = F.regexp_replace("file_name", r" \([0-9]+\)(\.[^.]*)\z", "$1")
    named = listing.where(F.col("account_id").isNotNull() & ~is_ignored_name(F.col("file_name"))).withColumn("statement_name", name)
    several = named.groupBy(*statement).agg(F.count(F.lit(1)).alias("files")).where("files > 1").select(*statement)
    files = materialize(named.join(several, statement))
    sheets = materialize(grid.join(files.select("source_path"), "source_path", "left_semi"))
    marks = materialize(extract.markers(sheets, layout))
    loaded = decide_files(files, sheets, layout, marks).where("status = 'loaded'").select("source_path")
    copies = materialize(files.join(loaded, "source_path").select(*statement, "source_path"))
    counts = materialize(extract.extract_transactions(sheets, layout, marks).join(copies, "source_path")
                         .groupBy(*statement, "source_path", *LINE).agg(F.count(F.lit(1)).alias("line_count")))
    discard(files, sheets, marks)
    total = copies.groupBy(*statement).agg(F.count(F.lit(1)).alias("copies"))
    unequal = (counts.groupBy(*statement, *LINE)
               .agg(F.count(F.lit(1)).alias("holders"), F.min("line_count").alias("fewest"), F.max("line_count").alias("most"))
               .join(total, statement).where("holders < copies or fewest < most").select(*statement, *LINE))
    expected = unequal.join(copies, statement)
    found = counts.select("source_path", *(F.col(c).alias(f"_{c}") for c in LINE), "line_count")
    same = [expected["source_path"] == found["source_path"], *(expected[c].eqNullSafe(found[f"_{c}"]) for c in LINE)]
    return expected.join(found, same, "left").select(
        *statement, expected["source_path"], *LINE, F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"))
