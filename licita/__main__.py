"""Run one job from the command line.

    python -m licita JOB FOLDER [--write PATH] [--show N] [--master URL]

JOB is a job name (for example `raw_load` or `find_state`), FOLDER holds the
tables as `<table>.parquet`. With --write the result is written to PATH as
Parquet (refusing an existing path); otherwise the first N rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from licita.plans import merges, notices, requests, store, streams, universities

MODULES = (notices, store, merges, requests, universities, streams)


def find_job(name: str):
    """The job function of that name from the plan modules."""
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    """Parse arguments, run the job, and write or show its result."""
    parser = argparse.ArgumentParser(prog="python -m licita", description="Run one licita job.")
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--write", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"licita {args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = find_job(args.job)(spark, args.folder)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
