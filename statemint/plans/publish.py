"""Publishing: SQL views for analysts, report tables for dashboards, exports for other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import cycles, installments, ledger, reports
from ..schemas import STAGED_SCHEMAS
from ..session import materialize
from ..sinks.versioned import read_latest, version_path, write_versions
from ..sources.staged import table_path
from . import view_sql

VIEW_NAMES = ("billing_cycles", "all_transactions", "all_installments")


def _staged(tables_dir: str, name: str) -> str:
    """A staged table as a FROM item that lists the folder's files anew in each query."""
    return f"parquet.`{table_path(tables_dir, name)}`"


def register_statement_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the staged tables and the cycle, ledger and installment views to this session's SQL.

    All are kept as SQL text over the Parquet folders, so each query reads the
    rows staged by then. Returns one row per registered derived view.
    """
    for name, schema in STAGED_SCHEMAS.items():
        cols = ", ".join(f"`{c}`" for c in schema.fieldNames())
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS SELECT {cols} FROM {_staged(tables_dir, name)}")
    texts = {
        "billing_cycles": view_sql.billing_cycles("statement_summaries"),
        "all_transactions": view_sql.all_transactions("statement_txns", "statement_summaries"),
        "all_installments": view_sql.all_installments("installment_lines", "statement_summaries"),
    }
    for name, text in texts.items():
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {text}")
    return (spark.sql("SHOW VIEWS").where(F.col("isTemporary") & F.col("viewName").isin(*VIEW_NAMES))
            .select(F.col("viewName").alias("view_name")))


def publish_dashboard_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the staged tables and four report views in the current database, for later sessions and dashboards.

    The tables are external: they point at the staged Parquet folders, and
    publishing again replaces the names without touching a row. A name that
    already holds a table managed by the catalog is an error, since dropping it
    would delete its rows. The views read the folders themselves, so rows staged
    later show up. Returns each name with its kind and number of rows.
    """
    database = f"`{spark.catalog.currentDatabase()}`"
    kinds = {row.name: row.tableType for row in spark.catalog.listTables() if not row.isTemporary}
    txns, summaries, lines = (_staged(tables_dir, name) for name in STAGED_SCHEMAS)
    views = {
        "billing_cycles": view_sql.billing_cycles(summaries),
        "all_transactions": view_sql.all_transactions(txns, summaries),
        "all_installments": view_sql.all_installments(lines, summaries),
        "monthly_credit_summary": view_sql.monthly_credit_summary(summaries),
    }
    names = [*STAGED_SCHEMAS, *views]
    managed = [name for name in names if kinds.get(name) == "MANAGED"]
    if managed:
        raise ValueError(f"{', '.join(managed)} in {database} would lose rows; publish into another database")
    for name in names:
        if name in kinds:
            spark.sql(f"DROP {'VIEW' if kinds[name] == 'VIEW' else 'TABLE'} {database}.{name}")
    for name, schema in STAGED_SCHEMAS.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE {database}.{name} ({columns}) USING parquet LOCATION '{table_path(tables_dir, name)}'")
    for name, text in views.items():
        spark.sql(f"CREATE VIEW {database}.{name} AS {text}")
    counts = [f"SELECT '{name}' AS name, '{'view' if name in views else 'table'}' AS kind, count(*) AS row_count FROM {database}.{name}"
              for name in names]
    return spark.sql(" UNION ALL ".join(counts))


def report_tables(txns: DataFrame, summaries: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    """The dashboard tables: dated ledger, dated installments and monthly credit report.

    The billing cycles are worked out and written once for both dated tables.
    """
    dated = materialize(cycles.cycles_with_previous(cycles.billing_cycles(summaries), materialize=True))
    return {
        "all_transactions": ledger.date_lines(txns, dated),
        "all_installments": installments.dated_installments(lines, installments.installment_anchors_from_cycles(lines, dated)),
        "monthly_credit_summary": reports.monthly_credit_summary(summaries),
    }


def written_row_counts(spark: SparkSession, out_root: str, version: str, names) -> DataFrame:
    """Row counts read back from the written files of one version."""
    counts = [spark.read.parquet(version_path(out_root, n, version)).select(
        F.lit(n).alias("table_name"), F.lit(1).alias("_one")) for n in names]
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    return union.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


def materialize_report_tables(spark: SparkSession, txns: DataFrame, summaries: DataFrame, lines: DataFrame,
                              out_root: str) -> DataFrame:
    """Write the three report tables as a new committed version; return their written row counts.

    Tables without rows still count: their version folder holds an empty file.
    """
    tables = report_tables(txns, summaries, lines)
    version = write_versions(spark, out_root, tables)
    counts = written_row_counts(spark, out_root, version, list(tables))
    names = spark.createDataFrame([(n,) for n in tables], "table_name string")
    return names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


LEDGER_EXPORT_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("value_date", T.DateType()),
    T.StructField("description", T.StringType()),
    T.StructField("signed_amount", T.DecimalType(18, 2)),
    T.StructField("month", T.DateType()),
])


def export_ledger_by_month(spark: SparkSession, txns: DataFrame, summaries: DataFrame, out_root: str) -> DataFrame:
    """Write the dated ledger partitioned by transaction month (NULL dates in a partition of their own).

    Each export replaces the previous one for all readers of `<out_root>/ledger`.
    Months are gathered before writing, large ones split, so they hold few
    files. Returns rows per written partition, read back from the files.
    """
    dated = ledger.all_transactions(txns, summaries).withColumn("month", F.trunc("transaction_date", "month")).hint("rebalance", "month")
    write_versions(spark, out_root, {"ledger": dated}, partition_by={"ledger": ["month"]})
    return read_exported_ledger(spark, out_root).groupBy("month").agg(F.count(F.lit(1)).alias("row_count"))


def read_exported_ledger(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest exported ledger, with its month partition column."""
    return read_latest(spark, out_root, "ledger", LEDGER_EXPORT_SCHEMA)
