"""Decoding statement sheets that were exported as comma-separated text.

Rows end in LF or CR LF and commas separate cells. A cell that starts with a
double quote runs to its closing quote; two double quotes inside stand for one.
The text is cut into rows and the rows into cells by Spark's own functions, so a
file's cells never leave its task and no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_LAST_PLAIN = r'(?:[^",\n][^,\n]*?)??'
ROW = rf'(?:(?:{_QUOTED}|(?:[^",\n][^,\n]*+)?+),)*+(?:{_QUOTED}|{_LAST_PLAIN})\r?\n'
CELL = rf'({_QUOTED}|{_LAST_PLAIN})(?:,|\r?\n)'
BYTE_ORDER_MARK = "﻿"


def _with_last_row_end(text: Column) -> Column:
    """The text with its last row ended like the others; a lone CR at the end stays text."""
    return (F.when((text == "") | text.endswith("\n"), text)
            .when(text.endswith("\r"), F.concat(text, F.lit("\r\n")))
            .otherwise(F.concat(text, F.lit("\n"))))


def _cell_text(raw: Column) -> Column:
    """A cell without its quotes, NULL where nothing is left."""
    inner = F.replace(raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(raw.startswith('"'), inner).otherwise(raw), F.lit(""))


def split_exports(exports: DataFrame) -> DataFrame:
    """Each file (source_path, file_name, body) with its `rows` as text, and the `reason` why it can't be decoded, if so.

    A file is broken if it isn't UTF-8, leaves a quote open, or has anything but
    a comma or row end after a closing quote: then some text belongs to no row.
    An empty file has no rows and no reason.
    """
    text = F.col("body").cast("string")
    valid = F.is_valid_utf8(text)
    whole = F.when(text.startswith(BYTE_ORDER_MARK), text.substr(F.lit(2), F.length(text))).otherwise(text)
    files = exports.select("source_path", "file_name", F.when(valid, _with_last_row_end(whole)).alias("_text"))
    rows = files.withColumn("rows", F.regexp_extract_all("_text", F.lit(ROW), F.lit(0)))
    in_rows = F.aggregate("rows", F.lit(0), lambda total, row: total + F.length(row))
    return rows.select("source_path", "file_name", "rows",
                       F.when(F.col("_text").isNull(), "not UTF-8 text")
                       .when(in_rows != F.length("_text"), "broken quotes").alias("reason"))


def decode_exports(exports: DataFrame) -> DataFrame:
    """Sheet rows (source_path, file_name, row_idx, cells) of every export that can be decoded, blank rows included."""
    rows = split_exports(exports).where(F.col("reason").isNull()).select(
        "source_path", "file_name", F.posexplode("rows").alias("row_idx", "_row"))
    return rows.select("source_path", "file_name", "row_idx",
                       F.transform(F.regexp_extract_all("_row", F.lit(CELL), F.lit(1)), _cell_text).alias("cells"))


def undecodable_exports(exports: DataFrame) -> DataFrame:
    """The exports that can't be decoded, with the reason."""
    return split_exports(exports).where(F.col("reason").isNotNull()).select("source_path", "reason")
