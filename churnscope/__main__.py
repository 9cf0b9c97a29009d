"""Run one job from the command line.

    python -m churnscope segment_profile /data/loyalty
    python -m churnscope segment_table_build /data/loyalty --rows 0
    python -m churnscope churn_labels /data/loyalty --out /data/out/churn_labels

Without --out the first --rows rows are shown; with --out the result is written as a new
committed version of a Parquet table at that location.
"""

from __future__ import annotations

import argparse
import sys

from churnscope.plans import activity, campaigns, modeling, preparation, segmentation
from churnscope.sources import sinks

MODULES = (preparation, activity, segmentation, modeling, campaigns)


def find_job(name: str):
    """The job function called `name` in the plans modules."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv=None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m churnscope", description="Run one churn-study job.")
    parser.add_argument("job", help="job name, e.g. segment_profile")
    parser.add_argument("folder", help="folder holding the raw tables")
    parser.add_argument("--out", help="write the result as a table at this location")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if spark is None:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"churnscope-{args.job}").getOrCreate()
    result = job(spark, args.folder)
    if args.out:
        print(sinks.write_table(result, args.out))
    elif args.rows:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
