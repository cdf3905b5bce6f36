"""Decoding exported sheets, and taking the copies of repeated loads out of a store. All rows are made up for the tests."""

from __future__ import annotations

import csv
import io

import pytest

from statemint import jobs
from statemint.plans.repair import repair_repeated_loads
from statemint.sinks.store import StatementStore, default_store_root
from statemint.sources.exports import decode_exports, undecodable_exports

FILES = {
    "plain": (b"a,b\nc,,d\n", [["a", "b"], ["c", None, "d"]]),
    "crlf, no last end": (b"a,b\r\n\r\nc", [["a", "b"], [None], ["c"]]),
    "byte order mark": (b'\xef\xbb\xbf"x, ""y""\r\nz",""\n', [['x, "y"\r\nz', None]]),
    "comma last": (b"a,", [["a", None]]),
    "blank lines": (b"\n\n", [[None], [None]]),
    "lone returns are text": (b"a\rb,c\r", [["a\rb", "c\r"]]),
    "quote inside a cell": (b'5" disk,b\n', [['5" disk', "b"]]),
    "many quotes": (b'"' + b'""' * 50_000 + b'",' + b"x" * 100_000 + b"\n", [['"' * 50_000, "x" * 100_000]]),
    "empty": (b"", []),
    "mark only": (b"\xef\xbb\xbf", []),
}
BROKEN = {"open quote": b'a,"b\nc\n', "text after a quote": b'a,"b"c\n', "not utf-8": b"a,\xff\n", "return after a quote": b'"a"\r'}


def test_decodes_exports(spark):
    rows = [(name, name, body) for name, (body, _) in FILES.items()] + [(name, name, body) for name, body in BROKEN.items()]
    exports = spark.createDataFrame(rows, "source_path string, file_name string, body binary")
    got = {name: [] for name in FILES}
    for row in decode_exports(exports).orderBy("source_path", "row_idx").collect():
        assert row.row_idx == len(got[row.source_path])
        got[row.source_path].append(row.cells)
    assert got == {name: cells for name, (_, cells) in FILES.items()}
    reasons = {r.source_path: r.reason for r in undecodable_exports(exports).collect()}
    assert reasons == {name: "not UTF-8 text" if name == "not utf-8" else "broken quotes" for name in BROKEN}


def test_sheets_survive_a_round_trip(spark, sf_tiny):
    sheets = {}
    for row in spark.read.parquet(f"{sf_tiny}/sheet_rows.parquet").orderBy("source_path", "row_idx").collect():
        sheets.setdefault(row.source_path, []).append([c or None for c in row.cells] or [None])
    files = []
    for path, rows in sheets.items():
        out = io.StringIO()
        csv.writer(out, quoting=csv.QUOTE_ALL).writerows([[c or "" for c in row] for row in rows])
        files.append((path, path, out.getvalue().encode()))
    exports = spark.createDataFrame(files, "source_path string, file_name string, body binary")
    decoded = {}
    for row in decode_exports(exports).orderBy("source_path", "row_idx").collect():
        decoded.setdefault(row.source_path, []).append(row.cells)
    assert decoded == sheets


@pytest.mark.parametrize("tables", ["sf_tiny", "odd_dir"])
def test_repair_is_complete_and_settled(spark, request, tables):
    folder = request.getfixturevalue(tables)
    root = default_store_root(spark, "repair-test")
    store = StatementStore(spark, root, folder)
    before = {t: store.read(t).count() for t in ("statement_txns", "statement_summaries", "installment_lines")}
    distinct = {t: store.read(t).distinct().count() for t in before}
    rows = jobs.repair_repeated_loads(spark, folder, root).collect()
    assert rows and all(r.loads >= 2 for r in rows)
    removed = {"statement_txns": sum(r.txn_rows_removed for r in rows),
               "statement_summaries": sum(r.summary_rows_removed for r in rows),
               "installment_lines": sum(r.installment_rows_removed for r in rows)}
    assert removed["statement_txns"] > 0
    for table, count in before.items():
        assert store.read(table).count() == count - removed[table]
        assert store.read(table).distinct().count() == distinct[table]
    assert repair_repeated_loads(store).isEmpty()
