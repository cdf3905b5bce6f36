"""Structured Streaming jobs over statement tables that keep arriving.

All jobs read Parquet tables as file streams, checkpoint their progress under
the job's root folder and run until the available input is processed
(`availableNow`), so they work both as continuous jobs and as restartable
catch-up runs. Restarting with the same root resumes from the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ledger import all_transactions
from ..operators.reports import monthly_credit_summary
from ..plans.loading import load_into, plan_load
from ..schemas import LANDING_FILES, LOAD_STATUS, STATEMENT_SUMMARIES, STATEMENT_TXNS, TABLE_SCHEMAS
from ..sinks.store import StatementStore
from ..sources.decoders import decode_csv_sheet, read_sheet_rows
from ..sources.landing import account_from_path, list_statement_files
from ..sources.staged import table_path
from .state import BucketedState, account_bucket

# Files that a micro-batch of small rows is written to.
FILES_PER_BATCH = 8


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A statement table as a file stream with its fixed schema.

    A table stored as a folder is streamed as it grows; a table stored as a
    single file is picked from its folder by name.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    if hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_landing_catalog(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Keep a catalog of candidate statement files as the landing listing grows.

    The Parquet file sink with a checkpoint writes each arriving row exactly
    once, across restarts. Returns the catalog as written.
    """
    out, ckpt = f"{root}/catalog", f"{root}/_checkpoints/catalog"
    listing = list_statement_files(read_stream(spark, tables_dir, "landing_files"))
    _run(listing.writeStream.format("parquet").option("checkpointLocation", ckpt)
         .trigger(availableNow=True).start(out))
    return spark.read.schema(LANDING_FILES).parquet(out)


def stream_landing_volume(spark: SparkSession, tables_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the number and size of the files that landed in each clock hour (UTC) as the listing grows.

    A file that shows up late still counts in its own hour, however long ago that is:
    the running totals have one small row per hour and are never given up, so there is
    no watermark. Each micro-batch appends the hours that it changed; of an hour's rows
    the latest counts, and a batch that is repeated after a stop writes the same ones.
    The changed hours are dealt to a few tasks once they are counted, so that each task
    that counts holds the state of its own share of the hours alone.
    """
    out = f"{root}/landing_volume"
    listing = read_stream(spark, tables_dir, "landing_files", max_files_per_trigger)
    hours = (listing.groupBy(F.window("modified_at", "1 hour").alias("hour"))
             .agg(F.count(F.lit(1)).alias("file_count"), F.sum("size_bytes").alias("total_bytes"))
             .select(F.col("hour.start").alias("hour"), "file_count", "total_bytes"))

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).repartition(FILES_PER_BATCH, "hour").write.mode("append").parquet(out)

    _run(hours.writeStream.outputMode("update").foreachBatch(keep).option("checkpointLocation", f"{root}/_checkpoints/landing_volume")
         .trigger(availableNow=True).start())
    written = spark.read.schema("hour timestamp, file_count long, total_bytes long, batch_id long").parquet(out)
    latest = F.max_by(F.struct("file_count", "total_bytes"), "batch_id").alias("latest")
    return written.groupBy("hour").agg(latest).select("hour", "latest.*")


def stream_statement_ingest(spark: SparkSession, tables_dir: str, root: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Load landing files as they are listed, each exactly once across restarts.

    Each micro-batch of listed files is decided and loaded against the decoded
    sheets through a `StatementStore` commit tagged with the batch id; a
    replayed batch that already committed is skipped. Sheets are looked up anew
    for each batch, so those decoded after the start count. Files add rows of
    their own only, so the order of arrival doesn't change the tables. Each batch
    reads the sheets once, so by default one batch takes all files listed by then.
    Returns the per-file status rows of every committed batch.
    """
    store = StatementStore(spark, f"{root}/store", base_dir=tables_dir)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        if batch_id in store.committed_batches():
            return
        grid = spark.read.schema(TABLE_SCHEMAS["sheet_rows"]).parquet(table_path(tables_dir, "sheet_rows"))
        files = batch.persist()
        paths = files.select("source_path")
        load_into(store, plan_load(files, grid.join(paths, "source_path", "left_semi")), batch_id=batch_id)
        files.unpersist()

    listing = read_stream(spark, tables_dir, "landing_files", max_files_per_trigger)
    _run(listing.writeStream.foreachBatch(ingest).option("checkpointLocation", f"{root}/_checkpoints/ingest")
         .trigger(availableNow=True).start())
    return store.read_log("load_status").select(*LOAD_STATUS.fieldNames())


def stream_monthly_credit_summary(spark: SparkSession, tables_dir: str, root: str, n_buckets: int = 64,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the per-account monthly credit report current as summaries arrive.

    Late months change later months' previous-row columns, so each batch
    recomputes the report of the account buckets it touched from their whole
    summary history. Returns the maintained report.
    """
    state = BucketedState(spark, f"{root}/state", n_buckets)
    schemas = {"statement_summaries": STATEMENT_SUMMARIES}

    def update(batch: DataFrame, batch_id: int) -> None:
        state.process_batch(batch_id, {"statement_summaries": batch},
                            lambda t: monthly_credit_summary(t["statement_summaries"]), schemas)

    summaries = read_stream(spark, tables_dir, "statement_summaries", max_files_per_trigger)
    _run(summaries.writeStream.foreachBatch(update).option("checkpointLocation", f"{root}/_checkpoints/report")
         .trigger(availableNow=True).start())
    return state.read_result(_schema_of(monthly_credit_summary(spark.createDataFrame([], STATEMENT_SUMMARIES))))


def stream_dated_ledger(spark: SparkSession, tables_dir: str, root: str, n_buckets: int = 64,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the dated ledger current as staged lines and summaries arrive, in any interleaving.

    Both tables are read as one stream (a union tagged by table). A new
    summary can change a card's modal day and previous cycles, so each batch
    recomputes the ledger of the account buckets it touched.
    """
    state = BucketedState(spark, f"{root}/state", n_buckets)
    schemas = {"statement_txns": STATEMENT_TXNS, "statement_summaries": STATEMENT_SUMMARIES}
    txn_cols = STATEMENT_TXNS.fieldNames()
    sum_cols = STATEMENT_SUMMARIES.fieldNames()

    def envelope(df: DataFrame, table: str) -> DataFrame:
        cols = []
        for field in STATEMENT_TXNS.fields + [f for f in STATEMENT_SUMMARIES.fields if f.name not in txn_cols]:
            present = field.name in df.columns
            cols.append((F.col(field.name) if present else F.lit(None)).cast(field.dataType).alias(field.name))
        return df.select(F.lit(table).alias("_table"), *cols)

    def update(batch: DataFrame, batch_id: int) -> None:
        raw = {"statement_txns": batch.where(F.col("_table") == "statement_txns").select(*txn_cols),
               "statement_summaries": batch.where(F.col("_table") == "statement_summaries").select(*sum_cols)}
        state.process_batch(batch_id, raw,
                            lambda t: all_transactions(t["statement_txns"], t["statement_summaries"],
                                                       bucket=account_bucket(state.n_buckets)), schemas)

    both = envelope(read_stream(spark, tables_dir, "statement_txns", max_files_per_trigger), "statement_txns").unionByName(
        envelope(read_stream(spark, tables_dir, "statement_summaries", max_files_per_trigger), "statement_summaries"))
    _run(both.writeStream.foreachBatch(update).option("checkpointLocation", f"{root}/_checkpoints/ledger")
         .trigger(availableNow=True).start())
    empty = all_transactions(spark.createDataFrame([], STATEMENT_TXNS), spark.createDataFrame([], STATEMENT_SUMMARIES))
    return state.read_result(_schema_of(empty))


def _schema_of(df: DataFrame):
    return df.schema


BINARY_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def stream_landing_folder(spark: SparkSession, landing_root: str, root: str, base_dir: str | None = None,
                          decoder=decode_csv_sheet, max_files_per_trigger: int = 1000) -> DataFrame:
    """Load statement files as they appear in a landing folder tree, each file once.

    Files are read as a binaryFile stream; each micro-batch is listed,
    decoded inside its tasks and loaded through a `StatementStore` commit
    tagged with the batch id, so a restart neither loses nor repeats files.
    Returns the per-file status rows of every committed batch.
    """
    store = StatementStore(spark, f"{root}/store", base_dir=base_dir)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        if batch_id in store.committed_batches():
            return
        path = F.regexp_replace("path", "^file:", "")
        files = batch.select(path.alias("source_path"), F.substring_index(path, "/", -1).alias("file_name"),
                             account_from_path(path, landing_root).alias("account_id"),
                             F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"),
                             "content").persist()
        listing = files.select(*LANDING_FILES.fieldNames())
        grid = read_sheet_rows(files.where(F.col("size_bytes") > 0), decoder)
        load_into(store, plan_load(listing, grid), batch_id=batch_id)
        files.unpersist()

    stream = (spark.readStream.format("binaryFile").schema(BINARY_FILE).option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", max_files_per_trigger).load(landing_root))
    _run(stream.writeStream.foreachBatch(ingest).option("checkpointLocation", f"{root}/_checkpoints/landing")
         .trigger(availableNow=True).start())
    return store.read_log("load_status").select(*LOAD_STATUS.fieldNames())
