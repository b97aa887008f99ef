"""Run one job from the command line.

    python -m hostelry <job> <tables folder> [--out <folder>] [--show N]

The result is written as Parquet to ``--out`` when given, otherwise its first rows are
printed. ``python -m hostelry --list`` names every job."""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from hostelry.plans.catalog import JOBS, PURPOSES
from hostelry.session import apply_recommended


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hostelry")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(f"{name:40s} {PURPOSES.get(name, '')}" for name in sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.root:
        parser.error("give a job name from --list and the folder holding the tables")
    spark = SparkSession.builder.appName(f"hostelry-{args.job}").getOrCreate()
    apply_recommended(spark)
    df = JOBS[args.job](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
