"""Extraction of statement sheets into typed tables.

Input is the decoded sheet grid: one row per sheet row with
(source_path, file_name, row_idx, cells). Row order is data: a transaction
block lies between marker rows and multi-line descriptions are filled down.

Nothing here assumes a file is small. Each file is cut into chunks of
`CHUNK_ROWS` consecutive rows:

* marker rows are found with grouped minimums (aggregated map-side);
* block rows are joined to their file's chunk range, so the one shuffle of
  the full grid is keyed by (source_path, chunk) and a huge file spreads
  over many tasks;
* the fill-down runs inside each chunk, and a small per-chunk table carries
  the last value of earlier chunks into later ones and holds each file's
  count of bad amounts;
* summaries aggregate per (file, label) first, so a file's second
  aggregation sees one row per distinct label.

For ordinary sheets every file is a single chunk and the plan is one shuffle
of the grid plus small per-file tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import is_bad_amount, normalize_label, parse_count, parse_money, signed_amount
from ..functions.numbers import amount_number_part, amount_suffix
from ..layout import DEFAULT_LAYOUT, SheetLayout

# Consecutive sheet rows per chunk: the largest window partition of the fill-down.
CHUNK_ROWS = 1 << 16
CHUNK_KEY = ["source_path", "_chunk"]


def cell(pos: int) -> Column:
    """Raw cell text; NULL when the row is shorter than the position."""
    return F.get(F.col("cells"), pos)


def cell_value(pos: int, layout: SheetLayout = DEFAULT_LAYOUT) -> Column:
    """Cell text, NULL when blank (missing, past the row's end, or a missing-value spelling)."""
    c = cell(pos)
    return F.when(~c.isin(*layout.blank_tokens), c)


def cells_as_columns(grid: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT) -> DataFrame:
    """The sheet rows with each cell that the extractors use in a column of its own.

    Written as Parquet, such a table lets every extractor read its own cells
    alone, where an array column is always read whole. `with_cells` turns it
    back into sheet rows.
    """
    return grid.select("source_path", "file_name", "row_idx", *[cell(pos).alias(f"cell_{pos}") for pos in layout.positions()])


def with_cells(columns: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Sheet rows over a table of `cells_as_columns`; cells that no extractor uses are NULL."""
    used = set(layout.positions())
    cells = [F.col(f"cell_{pos}") if pos in used else F.lit(None).cast("string") for pos in range(max(used) + 1)]
    return columns.select("source_path", "file_name", "row_idx", F.array(*cells).alias("cells"))


def _chunk_of(row: Column, chunk_rows: int) -> Column:
    return F.floor(row / F.lit(chunk_rows)).cast("int")


def markers(grid: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT) -> DataFrame:
    """(source_path, _open, _close) per file with an opening marker.

    `_open` is the first data row whose marker cell is the opening text,
    `_close` the first closing row after it (NULL if none). The sheets are read
    once and only marker rows are shuffled.
    """
    marker = cell(layout.marker_pos)
    is_open = marker == layout.opening_marker
    rows = (grid.where((F.col("row_idx") >= 1) & marker.isin(layout.opening_marker, layout.closing_marker))
            .select("source_path", "row_idx", is_open.alias("_is_open")))
    first_open = F.min(F.when(F.col("_is_open"), F.col("row_idx"))).over(Window.partitionBy("source_path"))
    closes = ~F.col("_is_open") & (F.col("row_idx") > F.col("_open"))
    return (rows.withColumn("_open", first_open).where(F.col("_open").isNotNull())
            .groupBy("source_path", "_open").agg(F.min(F.when(closes, F.col("row_idx"))).alias("_close")))


def block_rows(grid: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT, chunk_rows: int = CHUNK_ROWS,
               marks: DataFrame | None = None) -> DataFrame:
    """Grid rows strictly between each file's markers, with their chunk number.

    `marks` may pass a precomputed `markers(grid)` table to share it between
    several extractions of one grid.
    """
    marks = markers(grid, layout) if marks is None else marks
    spans = (marks.where(F.col("_close").isNotNull())
             .select("source_path", "_open", "_close",
                     F.explode(F.sequence(_chunk_of(F.col("_open"), chunk_rows),
                                          _chunk_of(F.col("_close"), chunk_rows))).alias("_chunk")))
    keyed = grid.withColumn("_chunk", _chunk_of(F.col("row_idx"), chunk_rows))
    return (keyed.join(spans, CHUNK_KEY)
            .where((F.col("row_idx") > F.col("_open")) & (F.col("row_idx") < F.col("_close"))))


def _fill_names(layout: SheetLayout):
    t = layout.transaction
    return (("transaction_date", t.transaction_date), ("value_date", t.value_date), ("description", t.description))


def _chunk_fill(grid: DataFrame, layout: SheetLayout, chunk_rows: int,
                marks: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Block rows filled down within their chunk, and one row per chunk with what later chunks need.

    The per-chunk table is aggregated straight from the block rows (map-side
    partial aggregation), so only the fill-down shuffles the full rows.
    """
    names = _fill_names(layout)
    marks = markers(grid, layout) if marks is None else marks
    # Only the needed cells travel through the join and the fill-down.
    narrow = grid.select("source_path", "file_name", "row_idx",
                         *[cell_value(pos, layout).alias(f"_v_{n}") for n, pos in names],
                         cell_value(layout.transaction.amount, layout).alias("amount_text"))
    block = block_rows(narrow, layout, chunk_rows, marks)
    in_chunk = Window.partitionBy(*CHUNK_KEY).orderBy("row_idx").rowsBetween(Window.unboundedPreceding,
                                                                              Window.currentRow)
    local = block.select(
        "source_path", "file_name", "row_idx", "_chunk",
        *[F.last(f"_v_{n}", ignorenulls=True).over(in_chunk).alias(f"_l_{n}") for n, _ in names],
        "amount_text")
    amount = F.col("amount_text")
    per_chunk = block.groupBy(*CHUNK_KEY).agg(
        *[F.max_by(f"_v_{n}", F.when(F.col(f"_v_{n}").isNotNull(), F.col("row_idx"))).alias(f"_e_{n}") for n, _ in names],
        F.count_if(amount.isNotNull()).alias("_amounts"),
        F.count_if(amount.isNotNull() & is_bad_amount(amount)).alias("_bad"))
    return local, per_chunk


def transaction_rows(grid: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT, chunk_rows: int = CHUNK_ROWS,
                     marks: DataFrame | None = None) -> DataFrame:
    """Amount rows of each file's transaction block with dates and description filled down.

    Adds `_file_bad`, 1 when any amount of the file is not a plain number.
    """
    names = _fill_names(layout)
    local, per_chunk = _chunk_fill(grid, layout, chunk_rows, marks)
    earlier = Window.partitionBy("source_path").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("source_path")
    carry = per_chunk.select(
        *CHUNK_KEY,
        *[F.last(f"_e_{n}", ignorenulls=True).over(earlier).alias(f"_c_{n}") for n, _ in names],
        F.sum("_bad").over(whole).alias("_bad_in_file"))
    rows = local.where(F.col("amount_text").isNotNull()).join(carry, CHUNK_KEY)
    return rows.select(
        "source_path", "file_name", "row_idx",
        *[F.coalesce(f"_l_{n}", f"_c_{n}").alias(n) for n, _ in names],
        "amount_text",
        F.when(F.col("_bad_in_file") > 0, 1).otherwise(0).alias("_file_bad"))


def extract_transactions(grid: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT,
                         marks: DataFrame | None = None) -> DataFrame:
    """Signed transaction lines of every file that has both markers and only plain-number amounts."""
    rows = transaction_rows(grid, layout, marks=marks).where(F.col("_file_bad") == 0)
    return rows.select("source_path", "file_name", "row_idx", "transaction_date", "value_date", "description",
                       signed_amount(F.col("amount_text")).alias("signed_amount"))


def amount_sign_anomalies(grid: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Extracted amounts with a suffix other than 'CR' or a leading minus."""
    rows = transaction_rows(grid, layout).where(F.col("_file_bad") == 0)
    text = F.col("amount_text")
    suffix = amount_suffix(text)
    odd = (suffix.isNotNull() & (suffix != "CR")) | amount_number_part(text).startswith("-")
    return rows.where(odd).select("source_path", "row_idx", text.alias("amount_text"),
                                  signed_amount(text).alias("signed_amount"))


def _per_file_counts(grid: DataFrame, layout: SheetLayout) -> DataFrame:
    """Per file in the grid: rows with a marker text and installment rows (a map-side combined aggregation)."""
    i = layout.installment
    data_row = F.col("row_idx") >= 1
    is_marker = cell(layout.marker_pos).isin(layout.opening_marker, layout.closing_marker)
    inst = data_row & cell_value(i.merchant_name, layout).isNotNull() \
        & cell_value(i.enrollment_date, layout).isNotNull()
    return grid.groupBy("source_path").agg(F.count_if(is_marker).alias("marker_rows"),
                                           F.count_if(inst).alias("installment_rows"))


def statement_section_bounds(grid: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per file: opening and closing marker rows, rows between them and the number of marker rows."""
    return (_per_file_counts(grid, layout).join(markers(grid, layout), "source_path", "left")
            .select("source_path", F.col("_open").cast("int").alias("opening_row"),
                    F.col("_close").cast("int").alias("closing_row"),
                    (F.col("_close") - F.col("_open") - 1).cast("int").alias("block_rows"),
                    "marker_rows"))


def file_checks(grid: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT, chunk_rows: int = CHUNK_ROWS,
                marks: DataFrame | None = None) -> DataFrame:
    """Per decoded file: marker rows and row counts each extractor would give.

    Returns (source_path, opening_row, closing_row, amount_rows, bad_amounts,
    installment_rows); all parts are per-file or per-chunk aggregates.
    """
    marks = markers(grid, layout) if marks is None else marks
    _, per_chunk = _chunk_fill(grid, layout, chunk_rows, marks)
    amounts = per_chunk.groupBy("source_path").agg(F.sum("_amounts").alias("amount_rows"),
                                                   F.sum("_bad").alias("bad_amounts"))
    return (_per_file_counts(grid, layout)
            .join(marks, "source_path", "left")
            .join(amounts, "source_path", "left")
            .select("source_path", F.col("_open").alias("opening_row"), F.col("_close").alias("closing_row"),
                    F.coalesce("amount_rows", F.lit(0)).cast("bigint").alias("amount_rows"),
                    F.coalesce("bad_amounts", F.lit(0)).cast("bigint").alias("bad_amounts"),
                    "installment_rows"))


def extract_summaries(grid: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One wide summary row per file from its label/value pairs.

    Known labels (matched ignoring case) become columns, the lowest row winning
    a repeated label; the money fields are plain numbers or NULL. All other
    pairs go to `other_labels` in row order, first occurrence per exact label.
    Files without any pair still give a row.

    The first aggregation is per (file, exact label); rows that are not pairs
    fall into a NULL label group so that every file keeps a row. The second
    aggregation per file then sees one row per distinct label.
    """
    s = layout.summary
    label = normalize_label(cell_value(s.label, layout))
    value = cell_value(s.value, layout)
    pair = (F.col("row_idx") >= 1) & label.isNotNull() & value.isNotNull()
    firsts = (grid.select("source_path", "file_name", "row_idx",
                          F.when(pair, label).alias("_label"), F.when(pair, value).alias("_value"))
              .groupBy("source_path", "_label")
              .agg(F.first("file_name").alias("file_name"),
                   F.min_by("_value", "row_idx").alias("_value"), F.min("row_idx").alias("_row")))
    lowered = F.lower("_label")
    known_lower = [k.lower() for k in s.known_labels.values()]

    def first_value(known: str) -> Column:
        return F.min_by("_value", F.when(lowered == known.lower(), F.col("_row")))

    other = F.when(F.col("_label").isNotNull() & ~lowered.isin(*known_lower),
                   F.struct(F.col("_row").alias("row_idx"), F.col("_label").alias("label"),
                            F.col("_value").alias("value")))
    agg = firsts.groupBy("source_path").agg(
        F.first("file_name").alias("file_name"),
        *[first_value(lbl).alias(col) for col, lbl in s.known_labels.items()],
        F.array_sort(F.collect_list(other)).alias("_others"))
    return agg.select(
        "source_path", "file_name", "card_type", "payment_due_date",
        *[parse_money(F.col(c)).alias(c) for c in ("card_limit", "available_credit_limit", "total_amount_due")],
        F.transform("_others", lambda x: F.struct(x["label"].alias("label"), x["value"].alias("value")))
        .alias("other_labels"),
    )


def extract_installments(grid: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Installment lines: every data row with a merchant and an enrollment date (headings included).

    A narrow projection and filter: no shuffle.
    """
    i = layout.installment
    merchant, enrolled = cell_value(i.merchant_name, layout), cell_value(i.enrollment_date, layout)
    return grid.where((F.col("row_idx") >= 1) & merchant.isNotNull() & enrolled.isNotNull()).select(
        "source_path", "file_name", "row_idx",
        merchant.alias("merchant_name"), enrolled.alias("enrollment_date"),
        parse_money(cell_value(i.principal, layout)).alias("principal"),
        parse_money(cell_value(i.interest, layout)).alias("interest"),
        parse_money(cell_value(i.total, layout)).alias("total"),
        parse_count(cell_value(i.installment_no, layout)).alias("installment_no"),
        parse_count(cell_value(i.total_installments, layout)).alias("total_installments"),
    )


__all__ = [
    "CHUNK_ROWS",
    "amount_sign_anomalies",
    "block_rows",
    "cell",
    "cell_value",
    "cells_as_columns",
    "extract_installments",
    "extract_summaries",
    "extract_transactions",
    "file_checks",
    "markers",
    "statement_section_bounds",
    "transaction_rows",
    "with_cells",
]
