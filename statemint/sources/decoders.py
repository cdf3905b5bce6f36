"""Decoding statement files into sheet rows.

A decoder turns one file's bytes into its first sheet's rows, each a list of
cell texts (None for a blank cell). `read_sheet_rows` runs a decoder inside
Spark tasks over a DataFrame of files (`binaryFile` rows), one file per input
row, and emits the `sheet_rows` schema; row order within a file becomes
`row_idx`. A file the decoder cannot read yields no rows, which the loaders
report as 'undecodable'.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import SHEET_ROWS
from .landing import is_ignored_name

Decoder = Callable[[bytes], list[list[str | None]]]


def decode_csv_sheet(content: bytes, encoding: str = "utf-8-sig") -> list[list[str | None]]:
    """Rows of a sheet exported as CSV; empty cells become None."""
    text = content.decode(encoding)
    return [[cell if cell != "" else None for cell in row] for row in csv.reader(io.StringIO(text))]


def decode_excel_sheet(content: bytes) -> list[list[str | None]]:
    """Rows of a workbook's first sheet via pandas (needs an Excel engine such as xlrd or openpyxl)."""
    frame = pd.read_excel(io.BytesIO(content), sheet_name=0, header=None, dtype=object)
    rows = []
    for values in frame.itertuples(index=False):
        row = []
        for v in values:
            if v is None or (isinstance(v, float) and v != v):
                row.append(None)
            elif isinstance(v, float) and v.is_integer():
                row.append(str(int(v)))
            elif hasattr(v, "isoformat"):
                row.append(v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat())
            else:
                row.append(str(v))
        rows.append(row)
    return rows


def _decode_batches(decoder: Decoder) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out_path, out_name, out_idx, out_cells = [], [], [], []
            for path, name, content in zip(batch["source_path"], batch["file_name"], batch["content"]):
                try:
                    rows = decoder(bytes(content)) if content is not None and len(content) else []
                except ImportError:  # a missing reader says nothing about the file
                    raise
                except Exception:
                    rows = []
                for idx, cells in enumerate(rows):
                    out_path.append(path)
                    out_name.append(name)
                    out_idx.append(idx)
                    out_cells.append(cells)
            if out_path:
                yield pd.DataFrame({"source_path": out_path, "file_name": out_name,
                                    "row_idx": pd.array(out_idx, dtype="int32"),
                                    "cells": pd.Series(out_cells, dtype=object)})
    return run


def read_sheet_rows(files: DataFrame, decoder: Decoder = decode_csv_sheet) -> DataFrame:
    """Decode files (columns source_path, file_name, content) into sheet rows.

    Each input row carries one whole file; for large workbooks lower
    `spark.sql.execution.arrow.maxRecordsPerBatch` so a batch holds few files.
    """
    return files.select("source_path", "file_name", "content").mapInPandas(_decode_batches(decoder), SHEET_ROWS)


def read_statement_files(spark: SparkSession, root: str, decoder: Decoder = decode_csv_sheet) -> DataFrame:
    """Decode every candidate statement file under `root` (any depth) into sheet rows."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select(F.regexp_replace("path", "^file:", "").alias("source_path"), "length", "content"))
    files = files.withColumn("file_name", F.substring_index("source_path", "/", -1))
    candidates = files.where(~is_ignored_name(F.col("file_name")) & (F.col("length") > 0))
    return read_sheet_rows(candidates, decoder)
