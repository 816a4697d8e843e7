"""Command line for the scheduled jobs.

    python -m marginflow.plans.cli nightly --root RAW --out MARTS
    python -m marginflow.plans.cli tests --root RAW --out MARTS

``nightly`` rebuilds every view and report table and runs the data tests;
``tests`` builds the tested relations and runs the tests. Both exit with
status 1 when a data test fails.
"""

from __future__ import annotations

import argparse
import sys
from decimal import Decimal

from pyspark.sql import SparkSession

from marginflow.config import DEFAULT_TAX_RATE
from marginflow.plans import jobs
from marginflow.session import apply_recommended_conf


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marginflow")
    parser.add_argument("command", choices=["nightly", "pnl", "marketing", "tests"])
    parser.add_argument("--root", required=True, help="folder holding the raw feeds")
    parser.add_argument("--out", default=None, help="folder for the stored tables")
    parser.add_argument("--tax-rate", default=str(DEFAULT_TAX_RATE))
    parser.add_argument("--as-of", default=None, help="as-of date of the creative report")
    args = parser.parse_args(argv)

    spark = apply_recommended_conf(SparkSession.builder.appName(f"marginflow-{args.command}").getOrCreate())
    rate = Decimal(args.tax_rate)
    if args.command == "pnl":
        jobs.pnl_build(spark, args.root, args.out, rate).show(truncate=False)
        return 0
    if args.command == "marketing":
        jobs.marketing_build(spark, args.root, args.out, as_of=args.as_of).show(truncate=False)
        return 0
    if args.command == "nightly":
        jobs.nightly_refresh(spark, args.root, args.out, rate, as_of=args.as_of).show(truncate=False)
        results = jobs.report_tests_results(spark, args.root, args.out)
    else:
        results = jobs.report_tests(spark, args.root, args.out, rate, as_of=args.as_of)
    results.show(truncate=False)
    try:
        jobs.assert_tests_pass(results)
    except jobs.DataTestFailure as failure:
        print(failure, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
