"""The landing area: statement files waiting to be loaded.

A landing listing has one row per file found under the landing root:
(source_path, file_name, account_id, size_bytes, modified_at). It can come
from a stored listing table or from `scan_statement_files`, which lists a
real folder tree with Spark's binaryFile source without reading file bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import LANDING_FILES

# Base-name prefixes of files that are never statements: office lock files,
# hidden files and temporary uploads.
IGNORED_PREFIXES = ("~$", ".", "_")


def is_ignored_name(file_name: Column) -> Column:
    out = F.lit(False)
    for prefix in IGNORED_PREFIXES:
        out = out | file_name.startswith(prefix)
    return out


def list_statement_files(listing: DataFrame) -> DataFrame:
    """Candidate statement files: ignored names and empty files left out, columns unchanged."""
    return listing.where(~is_ignored_name(F.col("file_name")) & (F.col("size_bytes") != 0)).select(
        *LANDING_FILES.fieldNames())


def base_name_collisions(listing: DataFrame) -> DataFrame:
    """Candidate files of one account that share a base name across folders.

    Groups hold the copies of one statement name within one account, a handful
    of paths, so collecting them into a sorted array is bounded.
    """
    return (list_statement_files(listing).where(F.col("account_id").isNotNull())
            .groupBy("account_id", "file_name")
            .agg(F.count(F.lit(1)).alias("path_count"), F.array_sort(F.collect_list("source_path")).alias("paths"))
            .where(F.col("path_count") >= 2))


def account_from_path(path: Column, root: str) -> Column:
    """Holder account from the first folder below the landing root when it is all digits."""
    rest = F.substring_index(F.regexp_replace(path, "^.*?" + _escape(root.rstrip("/")) + "/", ""), "/", 1)
    return F.when(rest.rlike("^[0-9]+$"), rest.try_cast("bigint"))


def _escape(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def scan_statement_files(spark: SparkSession, root: str) -> DataFrame:
    """List every file under `root` (any depth) as a landing listing.

    Only the path, length and modification time are read; Spark prunes the
    file body column. Spark's file index skips names starting with '_' or '.',
    which are never statements anyway.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length", "modificationTime"))
    path = F.regexp_replace(F.col("path"), "^file:", "")
    return files.select(
        path.alias("source_path"),
        F.substring_index(path, "/", -1).alias("file_name"),
        account_from_path(path, root).alias("account_id"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
