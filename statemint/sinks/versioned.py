"""Report outputs that replace earlier versions without deleting them.

Each write goes to a hidden folder below `<root>/<name>/`. Once all tables are
written, the versions before are hidden and the new ones shown, so any reader
of `<root>/<name>` finds the latest version alone; a failed write leaves the
previous one in place. A one-row file under `<root>/_versions/` then commits
the version. Hidden versions stay on disk until someone removes them.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .store import new_load_id

VERSIONS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


def version_path(root: str, name: str, version: str) -> str:
    return f"{root.rstrip('/')}/{name}/{version}"


def _show_only(spark: SparkSession, root: str, name: str, version: str) -> None:
    """Hide the table's shown versions behind an underscore, then show the new one."""
    sc = spark.sparkContext
    new_path = sc._jvm.org.apache.hadoop.fs.Path
    folder = new_path(f"{root.rstrip('/')}/{name}")
    fs = folder.getFileSystem(sc._jsc.hadoopConfiguration())
    shown = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory() and not s.getPath().getName().startswith("_")]
    for old, new in [*((v, f"_{v}") for v in shown), (f"_{version}", version)]:
        if not fs.rename(new_path(folder, old), new_path(folder, new)):
            raise OSError(f"could not rename {folder}/{old} to {new}")


def write_versions(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                   partition_by: dict[str, list[str]] | None = None, max_records_per_file: int = 5_000_000) -> str:
    """Write new versions of several tables and commit them together. Returns the version id."""
    version = new_load_id()
    for name, df in tables.items():
        writer = df.write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file)
        cols = (partition_by or {}).get(name)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(version_path(root, name, f"_{version}"))
    for name in tables:
        _show_only(spark, root, name, version)
    now = datetime.datetime.now(datetime.timezone.utc)
    commit = spark.createDataFrame([(name, version, now) for name in tables], VERSIONS).coalesce(1)
    commit.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/_versions/version={version}")
    return version


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    rows = (spark.read.schema(VERSIONS).parquet(f"{root.rstrip('/')}/_versions")
            .where(F.col("name") == name).agg(F.max("version").alias("v")).collect())
    return rows[0].v if rows else None


def read_latest(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """The latest committed version of a table."""
    version = latest_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(root, name, version))
