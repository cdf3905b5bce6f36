"""Run one job from the command line and write its result as Parquet.

    python -m statemint all_transactions /data/tables /data/out/ledger
    python -m statemint --list

The output folder must not exist yet. Spark settings come from the usual
`spark-submit` / `SPARK_CONF_DIR` configuration; `--master` is for local runs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from . import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m statemint", description="Run a statemint job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("out", nargs="?", help="folder to write the result to (must not exist)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()[0]
            print(f"{name:40s} {doc}")
        return 0
    if not (args.job and args.tables_dir and args.out) or args.job not in job_names():
        parser.print_usage(sys.stderr)
        return 2
    builder = SparkSession.builder.appName(f"statemint-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    existing = SparkSession.getActiveSession()
    spark = builder.getOrCreate()
    try:
        getattr(jobs, args.job)(spark, args.tables_dir).write.mode("errorifexists").parquet(args.out)
    finally:
        if existing is None:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
