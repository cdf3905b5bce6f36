"""Staged statement tables kept as Parquet folders with a commit log.

Layout under the store root::

    statement_txns/load_id=<id>/...        rows written by one load
    statement_summaries/load_id=<id>/...
    installment_lines/load_id=<id>/...
    load_status/load_id=<id>/...           per-file outcome of the load
    quarantine/load_id=<id>/...            rejected files and reasons
    merge_keys/load_id=<id>/...            statement keys a merge replaced
    _commits/load_id=<id>/...              one row, written last

A load becomes visible only once its commit row exists, so readers never see
part of a load: a file's three tables appear together or not at all, and a
load that stopped half-way is simply ignored and redone. Nothing is deleted
or overwritten in place:

* ``append`` commits add rows;
* a ``snapshot`` commit hides every earlier load (and the base tables), which
  is how a full rebuild replaces the tables;
* a ``merge`` commit hides earlier rows of the statement keys it lists.

A store may sit on top of a read-only *base* folder of staged tables
(`<base>/<table>.parquet`), whose rows count as the oldest load. Load ids
sort by time, so "earlier" is a string comparison. The commit log holds one
small row per load, so collecting it on the driver is bounded by the number
of loads, not by data volume.
"""

from __future__ import annotations

import datetime
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import LOAD_STATUS, STAGED_SCHEMAS
from ..sources.staged import read_table, table_path

STATEMENT_KEY = ["account_id", "file_name"]
QUARANTINE = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("reason", T.StringType()),
])
MERGE_KEYS = T.StructType([T.StructField("account_id", T.LongType()), T.StructField("file_name", T.StringType())])
COMMITS = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])
MERGE_ACTIONS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("action", T.StringType()),
])
LOG_SCHEMAS = {"load_status": LOAD_STATUS, "quarantine": QUARANTINE, "merge_keys": MERGE_KEYS,
               "merge_actions": MERGE_ACTIONS}
BASE_LOAD_ID = ""


def new_load_id() -> str:
    now = datetime.datetime.now(datetime.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


@dataclass(frozen=True)
class Commit:
    load_id: str
    kind: str
    batch_id: int | None


class StatementStore:
    """The three staged tables plus load logs under one root folder."""

    def __init__(self, spark: SparkSession, root: str, base_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_dir = base_dir

    # Paths ----------------------------------------------------------------
    def _dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    # Commit log -------------------------------------------------------------
    def commits(self) -> list[Commit]:
        path = self._dir("_commits")
        if not self._exists(path):
            return []
        rows = self.spark.read.schema(COMMITS).parquet(path).select("load_id", "kind", "batch_id").distinct().collect()
        return sorted((Commit(r.load_id, r.kind, r.batch_id) for r in rows), key=lambda c: c.load_id)

    def _visible(self) -> tuple[list[Commit], bool]:
        commits = self.commits()
        snapshots = [i for i, c in enumerate(commits) if c.kind == "snapshot"]
        if snapshots:
            return commits[snapshots[-1]:], False
        return commits, self.base_dir is not None

    def committed_batches(self) -> set[int]:
        return {c.batch_id for c in self.commits() if c.batch_id is not None}

    # Reading ----------------------------------------------------------------
    def _read_logged(self, name: str, schema: T.StructType, load_ids: list[str]) -> DataFrame:
        path = self._dir(name)
        full = T.StructType(schema.fields + [T.StructField("load_id", T.StringType())])
        if not load_ids or not self._exists(path):
            return self.spark.createDataFrame([], full)
        return (self.spark.read.schema(full).option("basePath", path).parquet(path)
                .where(F.col("load_id").isin(load_ids)))

    def read(self, table: str, with_load_id: bool = False) -> DataFrame:
        """Visible rows of one staged table."""
        schema = STAGED_SCHEMAS[table]
        visible, include_base = self._visible()
        rows = self._read_logged(table, schema, [c.load_id for c in visible])
        if include_base:
            base = read_table(self.spark, self.base_dir, table).withColumn("load_id", F.lit(BASE_LOAD_ID))
            rows = base.unionByName(rows)
        merges = [c.load_id for c in visible if c.kind == "merge"]
        if merges:
            replaced = (self._read_logged("merge_keys", MERGE_KEYS, merges)
                        .groupBy(*STATEMENT_KEY).agg(F.max("load_id").alias("_replaced_by")))
            replaced = replaced.select(F.col("account_id").alias("_r_account_id"),
                                       F.col("file_name").alias("_r_file_name"), "_replaced_by")
            same_key = (rows["account_id"].eqNullSafe(replaced["_r_account_id"])
                        & rows["file_name"].eqNullSafe(replaced["_r_file_name"]))
            rows = (rows.join(replaced, same_key, "left")
                    .where(F.col("_replaced_by").isNull() | (F.col("load_id") >= F.col("_replaced_by")))
                    .drop("_replaced_by", "_r_account_id", "_r_file_name"))
        cols = schema.fieldNames() + (["load_id"] if with_load_id else [])
        return rows.select(*cols)

    def read_log(self, name: str, load_ids: list[str] | None = None) -> DataFrame:
        """Rows of a load log (load_status, quarantine) for committed loads, or the given ones."""
        ids = [c.load_id for c in self.commits()] if load_ids is None else load_ids
        return self._read_logged(name, LOG_SCHEMAS[name], ids)

    def loaded_paths(self) -> DataFrame:
        """Source paths that the visible loads settled: their rows are held, or a merge took a later copy's; a rebuild starts the record anew."""
        return (self.read_log("load_status", [c.load_id for c in self._visible()[0]]).where(F.col("status").isin("loaded", "superseded"))
                .select("source_path").distinct())

    # Writing ----------------------------------------------------------------
    def _write(self, name: str, load_id: str, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(f"{self._dir(name)}/load_id={load_id}")

    def write_load(self, tables: dict[str, DataFrame], logs: dict[str, DataFrame], kind: str = "append",
                   load_id: str | None = None, batch_id: int | None = None) -> str:
        """Write one load's tables and logs, then commit it. Returns the load id.

        Each part goes to a new folder of its own; the commit row is written
        last, so a failure before it leaves nothing visible.
        """
        if kind not in ("append", "snapshot", "merge"):
            raise ValueError(f"unknown commit kind: {kind!r}")
        load_id = load_id or new_load_id()
        for name, df in tables.items():
            self._write(name, load_id, df.select(*STAGED_SCHEMAS[name].fieldNames()))
        for name, df in logs.items():
            self._write(name, load_id, df.select(*LOG_SCHEMAS[name].fieldNames()))
        commit = self.spark.createDataFrame(
            [(load_id, kind, batch_id, datetime.datetime.now(datetime.timezone.utc))], COMMITS)
        self._write("_commits", load_id, commit.coalesce(1))
        return load_id


def compact_store(store: StatementStore) -> str:
    """Write the store's visible rows as one snapshot load and return its id.

    Afterwards reads no longer join against merge keys or union many load
    folders; the record of loaded files moves into the new load.
    """
    status = store.read_log("load_status", [c.load_id for c in store._visible()[0]]).drop("load_id")
    return store.write_load({t: store.read(t) for t in STAGED_SCHEMAS}, {"load_status": status}, kind="snapshot")


def export_staged(store: StatementStore, out_dir: str) -> None:
    """Write the store's visible tables as a plain tables folder (`<out>/<table>.parquet`)."""
    for table in STAGED_SCHEMAS:
        store.read(table).write.mode("errorifexists").parquet(table_path(out_dir, table))


def default_store_root(spark: SparkSession, job: str) -> str:
    """A new store folder for one run of a job, under the session's checkpoint folder."""
    from ..session import shared_scratch_dir
    return os.path.join(shared_scratch_dir(spark), "statemint", f"{job}-{new_load_id()}")
