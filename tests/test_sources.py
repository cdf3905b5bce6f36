"""Landing sources: listing a real folder tree and decoding exported sheets, by round trip."""

from __future__ import annotations

import csv
import os

from pyspark.sql import functions as F

from compare import norm, sort_key
from statemint.operators import extract
from statemint.sinks.store import StatementStore
from statemint.sources.decoders import decode_csv_sheet, read_statement_files
from statemint.sources.landing import scan_statement_files
from statemint.sources.staged import read_table


def render_csv_tree(sheet_rows, root):
    """Write each file's sheet rows as a CSV file at root + its source path."""
    by_file = {}
    for r in sheet_rows.collect():
        by_file.setdefault(r.source_path, []).append((r.row_idx, r.cells))
    for path, rows in by_file.items():
        target = root + path
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", newline="", encoding="utf-8") as fh:
            writer = csv.writer(fh)
            for _, cells in sorted(rows):
                writer.writerow(["" if c is None else c for c in cells])
    return by_file


def blank_to_none(rows):
    return sorted(((p, i, tuple(None if c in (None, "") else c for c in cells)) for p, i, cells in rows), key=sort_key)


def test_decoded_csv_sheets_round_trip(spark, sf_tiny, scratch_dir):
    sheets = read_table(spark, sf_tiny, "sheet_rows")
    by_file = render_csv_tree(sheets, scratch_dir)
    decoded = read_statement_files(spark, scratch_dir + "/landing")
    got = [(r.source_path[len(scratch_dir):], r.row_idx, r.cells) for r in decoded.collect()]
    candidates = {p for p in by_file if not os.path.basename(p).startswith(("~$", ".", "_"))}
    want = [(p, i, c) for p, rows in by_file.items() if p in candidates for i, c in rows]
    assert blank_to_none(got) == blank_to_none(want)


def test_extraction_is_the_same_after_decoding(spark, sf_tiny, scratch_dir):
    sheets = read_table(spark, sf_tiny, "sheet_rows")
    render_csv_tree(sheets, scratch_dir)
    decoded = read_statement_files(spark, scratch_dir + "/landing").withColumn(
        "source_path", F.expr(f"substring(source_path, {len(scratch_dir) + 1})"))

    def rows(df):
        return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=sort_key)

    assert rows(extract.extract_transactions(decoded)) == rows(extract.extract_transactions(sheets))
    assert rows(extract.extract_installments(decoded)) == rows(extract.extract_installments(sheets))


def test_scan_lists_files_with_account_and_size(spark, sf_tiny, scratch_dir):
    render_csv_tree(read_table(spark, sf_tiny, "sheet_rows"), scratch_dir)
    listing = scan_statement_files(spark, scratch_dir + "/landing/statements").collect()
    assert listing
    for r in listing:
        assert r.size_bytes == os.path.getsize(r.source_path)
        folder = r.source_path[len(scratch_dir + "/landing/statements/"):].split("/")[0]
        assert r.account_id == (int(folder) if folder.isdigit() else None)


def test_undecodable_bytes_give_no_rows(spark, scratch_dir):
    # Made-up corrupt upload: bytes that are not UTF-8 text.
    path = os.path.join(scratch_dir, "landing", "7", "Gold_202401.xls")
    os.makedirs(os.path.dirname(path))
    with open(path, "wb") as fh:
        fh.write(b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1\xff\xfe")
    assert read_statement_files(spark, os.path.join(scratch_dir, "landing")).count() == 0


def test_csv_decoder_keeps_row_order_and_blanks():
    rows = decode_csv_sheet(b"a,,c\n,\n\"x,y\",z\n")
    assert rows == [["a", None, "c"], [None, None], ["x,y", "z"]]


def test_landing_folder_stream_loads_new_files_once(spark, sf_tiny, scratch_dir):
    from statemint.streaming.jobs import stream_landing_folder
    sheets = read_table(spark, sf_tiny, "sheet_rows")
    paths = sorted({r.source_path for r in sheets.select("source_path").distinct().collect()})
    first, later = paths[: len(paths) // 2], paths[len(paths) // 2:]
    landing_root = os.path.join(scratch_dir, "drop")
    render_csv_tree(sheets.where(F.col("source_path").isin(first)), landing_root)
    root = os.path.join(scratch_dir, "state")
    once = stream_landing_folder(spark, landing_root + "/landing/statements", root)
    assert once.count() == len(first)
    render_csv_tree(sheets.where(F.col("source_path").isin(later)), landing_root)
    both = stream_landing_folder(spark, landing_root + "/landing/statements", root)
    assert both.count() == len(paths)
    assert both.select("source_path").distinct().count() == len(paths)
    loaded = both.where("status = 'loaded'").agg(F.sum("txn_rows")).first()[0]
    assert StatementStore(spark, root + "/store").read("statement_txns").count() == loaded


def test_command_line_runs_a_job(spark, sf_tiny, scratch_dir):
    from statemint.__main__ import job_names, main
    assert "all_transactions" in job_names() and "stream_dated_ledger" in job_names()
    out = os.path.join(scratch_dir, "out")
    assert main(["monthly_credit_summary", sf_tiny, out, "--master", "local[2]"]) == 0
    from statemint import jobs
    assert spark.read.parquet(out).count() == jobs.monthly_credit_summary(spark, sf_tiny).count()
    assert main(["no_such_job", sf_tiny, out]) == 2
