"""Run one job from the command line.

    python -m meterflow <job> <tables_dir> [--output PATH] [--show N]

Without ``--output`` the first rows are printed; with it the result is
written as Parquet (replacing PATH). ``python -m meterflow --list`` names the
jobs. The Spark session comes from the environment (``spark-submit`` or the
default builder), so cluster settings apply unchanged.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from meterflow.plans import jobs


def job_names() -> list[str]:
    """Public job functions: those taking (spark, tables_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"] and name not in ("job_folder", "run_folder"):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meterflow", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job to run")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list or not args.job:
        print("\n".join(names))
        return 0
    if args.job not in names or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"meterflow {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
