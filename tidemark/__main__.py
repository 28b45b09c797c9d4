"""Run one job from the command line and write its result as parquet.

    spark-submit --py-files tidemark.zip -m tidemark JOB TABLES_DIR OUTPUT_DIR
    python -m tidemark JOB TABLES_DIR OUTPUT_DIR [--conf key=value ...]
    python -m tidemark --list

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (master, ``spark.checkpoint.dir``, memory) come from spark-submit or
the ``--conf`` options.  The output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidemark import jobs


def job_names() -> list[str]:
    """Names of the jobs in tidemark.jobs that take (spark, tables_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write its result; returns the exit code."""
    parser = argparse.ArgumentParser(prog="tidemark", description="Run a tidemark job and write its result.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the capture tables")
    parser.add_argument("output", nargs="?", help="parquet folder to write (must not exist)")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                        help="Spark setting for the session (repeatable)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("JOB, TABLES_DIR and OUTPUT are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"tidemark {args.job}")
    for kv in args.conf:
        key, _, value = kv.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    try:
        getattr(jobs, args.job)(spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
