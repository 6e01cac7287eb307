"""Command line: run one published query or build over a folder of input tables.

    python -m ledgerlake mom_growth /data/sales --out /reports/mom_growth
    python -m ledgerlake quality_report /data/sales --fail-on-test-failure

Without ``--out`` the first rows are printed. With ``--fail-on-test-failure`` a data
test report with a failing test, or a warehouse build whose tests fail (its tables
are kept), makes the command exit with status 1. Session
settings (master, ``spark.checkpoint.dir``, memory) come from ``spark-submit`` or the
environment, as for any Spark application; the web UI is off for these batch runs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerlake import jobs
from ledgerlake.plans.quality import DataTestFailure, enforce


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=sorted(jobs.PUBLISHED))
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--fail-on-test-failure", action="store_true")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName(f"ledgerlake-{args.query}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    try:
        if args.query == "warehouse_build":
            result = jobs.warehouse_build(spark, args.data_dir, strict=args.fail_on_test_failure)
        else:
            result = getattr(jobs, args.query)(spark, args.data_dir)
            if args.fail_on_test_failure and {"test", "status"} <= set(result.columns):
                enforce(result)
    except DataTestFailure as failure:
        print(failure, file=sys.stderr)
        return 1
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
