"""Readers for the statement tables kept as Parquet.

A tables folder holds one Parquet dataset per table (`<dir>/<name>.parquet`),
as written by the loaders or by any other tool that follows the schemas in
`statemint.schemas`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one statement table as stored, with its fixed schema (columns in schema order)."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name)).select(*schema.fieldNames())


def register_tables(spark: SparkSession, tables_dir: str, names=None) -> None:
    """Register statement tables of a folder as temporary views under their own names (by default all but the exported sheets)."""
    for name in names or [name for name in TABLE_SCHEMAS if name != "sheet_exports"]:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
