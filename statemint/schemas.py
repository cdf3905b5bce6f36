"""Fixed schemas of the statement tables.

Reading with an explicit schema keeps every job independent of what a given
set of files happens to contain and lets Spark skip schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

LABEL_VALUE = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("value", T.StringType()),
])

LANDING_FILES = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

SHEET_ROWS = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

SHEET_EXPORTS = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.BinaryType()),
])

STATEMENT_TXNS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("value_date", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("signed_amount", MONEY),
])

STATEMENT_SUMMARIES = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("payment_due_date", T.StringType()),
    T.StructField("card_limit", MONEY),
    T.StructField("available_credit_limit", MONEY),
    T.StructField("total_amount_due", MONEY),
    T.StructField("other_labels", T.ArrayType(LABEL_VALUE)),
])

INSTALLMENT_LINES = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("enrollment_date", T.StringType()),
    T.StructField("principal", MONEY),
    T.StructField("interest", MONEY),
    T.StructField("total", MONEY),
    T.StructField("installment_no", T.IntegerType()),
    T.StructField("total_installments", T.IntegerType()),
])

LOAD_STATUS = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("txn_rows", T.LongType()),
    T.StructField("summary_rows", T.LongType()),
    T.StructField("installment_rows", T.LongType()),
])

STAGED_SCHEMAS = {
    "statement_txns": STATEMENT_TXNS,
    "statement_summaries": STATEMENT_SUMMARIES,
    "installment_lines": INSTALLMENT_LINES,
}

TABLE_SCHEMAS = {
    "landing_files": LANDING_FILES,
    "sheet_rows": SHEET_ROWS,
    "sheet_exports": SHEET_EXPORTS,
    **STAGED_SCHEMAS,
}
