"""Run one job from the command line and show or save its result.

    python -m hackney plans.marts.quarterly_revenue_growth /data/trips
    python -m hackney plans.reports.green_distance_bands /data/trips --out /data/out/bands

The job is named by its module path under ``hackney`` and function name;
it receives the session and the data folder.  Without ``--out`` the first
rows are printed; with it the result is written as Parquet to a folder
that must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hackney", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under hackney, e.g. plans.marts.od_matrix_monthly")
    parser.add_argument("data_dir", help="folder holding the raw tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder "
                                      "instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"hackney.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"hackney {func_name}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    # A report of data tests fails the run once all of them have reported.
    if {"test", "status"} <= set(result.columns) and result.where("status = 'error'").count():
        sys.exit("data tests failed")


if __name__ == "__main__":
    main()
