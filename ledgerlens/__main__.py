"""Run one packaged job and store its result as Parquet.

Usage (for example with spark-submit)::

    python -m ledgerlens benchmark_comparison /data/tables /data/out/benchmark_comparison

The first argument names a job in :mod:`ledgerlens.jobs`, the second the
folder holding the input tables, the third where the result is written
(replaced if it exists).  ``--list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerlens import jobs


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.tables or not args.output:
        parser.error("give a known job, the tables folder and the output path")
    spark = SparkSession.builder.appName(f"ledgerlens-{args.job}").getOrCreate()
    table[args.job](spark, args.tables).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
