"""Idempotent, bucketed state for micro-batch jobs.

Streaming reports here depend on a card's whole history (modal cycle days,
previous months), so a new row can change old results. Each micro-batch
therefore appends its raw rows, then recomputes the result only for the
account buckets it touched and writes those buckets as a new version:

    raw/<table>/load=<id>/bucket=<b>/...   raw rows of one batch
    result/load=<id>/bucket=<b>/...        recomputed buckets of one batch
    _commits/load=<id>/...                 (load, batch_id, touched buckets)

A batch is visible only after its commit row; a replayed batch id that is
already committed is skipped, and an attempt that died before committing is
ignored. The result of a bucket is the one written by the latest committed
batch that touched it. Buckets are `pmod(xxhash64(account_id), n)`, so work
per batch grows with the accounts it touches, not with the whole history.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sinks.store import new_load_id

COMMITS = T.StructType([
    T.StructField("load", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("buckets", T.ArrayType(T.IntegerType())),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("n_buckets", T.IntegerType()),
])


def account_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("account_id"), F.lit(n_buckets)).cast("int")


class BucketedState:
    """State under one root folder. Its first batch fixes the number of buckets; later runs keep that number."""

    def __init__(self, spark: SparkSession, root: str, n_buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.n_buckets = next((c.n_buckets for c in self.commits() if c.n_buckets), n_buckets)

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)

    def commits(self):
        path = f"{self.root}/_commits"
        if not self._exists(path):
            return []
        return (self.spark.read.schema(COMMITS).parquet(path)
                .select("load", "batch_id", "buckets", "n_buckets").collect())

    def _read(self, path: str, schema: T.StructType, loads: list[str]) -> DataFrame:
        full = T.StructType(schema.fields + [T.StructField("load", T.StringType()),
                                             T.StructField("bucket", T.IntegerType())])
        if not loads or not self._exists(path):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).option("basePath", path).parquet(path).where(F.col("load").isin(loads))

    def read_raw(self, table: str, schema: T.StructType, buckets: list[int] | None = None,
                 uncommitted: str | None = None) -> DataFrame:
        """A table's committed raw rows, and those of one load that is yet to be committed."""
        loads = [c.load for c in self.commits()] + ([uncommitted] if uncommitted else [])
        df = self._read(f"{self.root}/raw/{table}", schema, loads)
        if buckets is not None:
            df = df.where(F.col("bucket").isin(buckets))
        return df.select(*schema.fieldNames())

    def read_result(self, schema: T.StructType) -> DataFrame:
        latest: dict[int, str] = {}
        for c in sorted(self.commits(), key=lambda c: c.load):
            for b in c.buckets or []:
                latest[b] = c.load
        df = self._read(f"{self.root}/result", schema, sorted(set(latest.values())))
        if not latest:
            return df.select(*schema.fieldNames())
        by_load: dict[str, list[int]] = {}
        for b, load in latest.items():
            by_load.setdefault(load, []).append(b)
        keep = None
        for load, buckets in by_load.items():
            cond = (F.col("load") == load) & F.col("bucket").isin(buckets)
            keep = cond if keep is None else keep | cond
        return df.where(keep).select(*schema.fieldNames())

    def process_batch(self, batch_id: int, raw: dict[str, DataFrame],
                      recompute: Callable[[dict[str, DataFrame]], DataFrame],
                      schemas: dict[str, T.StructType]) -> None:
        """Append a batch's raw rows, recompute touched buckets, then commit.

        `recompute` receives every table's committed raw rows of the touched
        buckets plus this batch's rows and returns result rows with
        `account_id`, and with their `bucket` if it has it already. The batch's rows are read back as written, column by
        column, so a large batch isn't held in memory.
        """
        if batch_id in {c.batch_id for c in self.commits()}:
            return
        load = f"{batch_id:012d}-{new_load_id()}"
        n = self.n_buckets
        for t, df in raw.items():
            (df.withColumn("bucket", account_bucket(n)).write.mode("errorifexists").partitionBy("bucket")
             .parquet(f"{self.root}/raw/{t}/load={load}"))
        touched = set()
        for t in raw:
            written = self._read(f"{self.root}/raw/{t}", schemas[t], [load])
            touched.update(r.bucket for r in written.select("bucket").distinct().collect())
        buckets = sorted(touched)
        inputs = {t: self.read_raw(t, schema, buckets, load) for t, schema in schemas.items()}
        result = recompute(inputs)
        if "bucket" not in result.columns:
            result = result.withColumn("bucket", account_bucket(n))
        result.write.mode("errorifexists").partitionBy("bucket").parquet(f"{self.root}/result/load={load}")
        commit = self.spark.createDataFrame(
            [(load, batch_id, buckets, datetime.datetime.now(datetime.timezone.utc), n)], COMMITS).coalesce(1)
        commit.write.mode("errorifexists").parquet(f"{self.root}/_commits/load={load}")
