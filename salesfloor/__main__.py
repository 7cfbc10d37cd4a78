"""Run the batch report job: ``python -m salesfloor CALLS INFO SALES OUTPUT``.

Also works under ``spark-submit``.  Inputs are read with their declared
schemas from CSV (default) or Parquet.
"""

from __future__ import annotations

import argparse

from salesfloor.plans.batch import run_all_reports
from salesfloor.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salesfloor", description="Publish the eight team reports as CSV files.")
    parser.add_argument("calls", help="call statistics per employee")
    parser.add_argument("info", help="personal data per employee")
    parser.add_argument("sales", help="the sales feed")
    parser.add_argument("output", help="folder that receives one sub-folder per report")
    parser.add_argument("--format", choices=["csv", "parquet"], default="csv", help="format of the three inputs")
    parser.add_argument(
        "--no-line-breaks", action="store_true", help="CSV fields hold no line breaks, so files are read in parallel"
    )
    args = parser.parse_args(argv)
    spark = build_session("salesfloor-reports")
    counts = run_all_reports(
        spark, args.calls, args.info, args.sales, args.output, args.format, line_breaks=not args.no_line_breaks
    )
    for report, rows in counts.collect():
        print(f"{report}\t{rows}")


if __name__ == "__main__":
    main()
