"""Session helpers: where jobs may write their intermediate and output folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_scratch_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Jobs write checkpoints, stores and stream state below it, so on a cluster
    it must be a folder every executor can reach. When it is unset and Spark
    runs in local mode, a fresh local folder is taken and set as the
    checkpoint folder; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="statemint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


# Removes a query's shuffle files once it has ended; its written table is all that later steps read.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


# Names of the folders that this process wrote by `materialize` and has not discarded.
_written: set[str] = set()


def discard(*tables) -> None:
    """Delete the files of tables that `materialize` wrote in this process; nothing may read them afterwards."""
    for df in tables:
        folders = {f.rpartition("/")[0] for f in df.inputFiles()}
        for folder in folders:
            name = folder.rpartition("/")[2]
            if name in _written:
                sc = df.sparkSession.sparkContext
                path = sc._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
                _written.discard(name)


def materialize(df):
    """Write a DataFrame as Parquet under the shared checkpoint folder and read it back.

    Used for intermediates that a plan reads several times (a self-join's two
    sides), so they are computed once and survive the loss of executors. A
    written table is computed in one pass (an RDD checkpoint computes its input
    twice unless cached) and is read back column-pruned.
    """
    spark = df.sparkSession
    path = os.path.join(shared_scratch_dir(spark), "statemint-intermediate", uuid.uuid4().hex)
    _written.add(path.rpartition("/")[2])
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


# Settings suggested for large clusters; the library never changes a caller's
# session, so apply them when building the session.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}
