"""Command line: run reports, conversions or any job.

    python -m cinestat run-all      --data DIR --out DIR [--format parquet|csv]
    python -m cinestat convert-csv  --data DIR --out DIR
    python -m cinestat convert-feed --data DIR --out DIR
    python -m cinestat job NAME     --data DIR [--format parquet|csv] [--out DIR [--out-format parquet|csv]]
"""

from __future__ import annotations

import argparse

from cinestat import jobs
from cinestat.plans import reports
from cinestat.session import build_session, fresh_dir
from cinestat.sources import csv_to_parquet, read_table, write_csv_report
from cinestat.sources.feed import convert_feed
from cinestat.sources.tables import TABLE_NAMES, path_exists


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cinestat")
    sub = parser.add_subparsers(dest="command", required=True)
    run_all = sub.add_parser("run-all", help="write the five reports as CSV")
    sub.add_parser("convert-csv", help="convert headerless CSV tables to Parquet")
    sub.add_parser("convert-feed", help="convert raw feed lines to Parquet tables")
    job = sub.add_parser("job", help="run one job and show or write its result")
    job.add_argument("name")
    job.add_argument("--out-format", default="parquet", choices=["parquet", "csv"],
                     help="csv writes one headered file in the order of the result")
    for p in (run_all, job):
        p.add_argument("--format", default="parquet", choices=["parquet", "csv"],
                       help="format of the input tables; csv is headerless")
    for p in (run_all, sub.choices["convert-csv"], sub.choices["convert-feed"], job):
        p.add_argument("--data", required=True, help="folder holding the input tables")
        p.add_argument("--out", required=p is not job, help="output folder")
    args = parser.parse_args(argv)

    spark = build_session(f"cinestat-{args.command}")
    if args.command == "run-all":
        reports.run_all_reports(spark, args.data, args.out, args.format).show(truncate=False)
    elif args.command == "convert-csv":
        csv_to_parquet(spark, args.data, args.out)
    elif args.command == "convert-feed":
        lines = read_table(spark, args.data, "feed_lines")
        convert_feed(spark, lines, args.out).show(truncate=False)
    else:
        data = args.data
        if args.format == "csv":      # typed once, however often the job scans its tables
            data = fresh_dir(spark, "tables")
            csv_to_parquet(spark, args.data, data, tuple(
                name for name in TABLE_NAMES if path_exists(spark, f"{args.data.rstrip('/')}/{name}.csv")))
        result = getattr(jobs, args.name)(spark, data)
        if args.out and args.out_format == "csv":
            write_csv_report(result, args.out)
        elif args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(truncate=False)


if __name__ == "__main__":
    main()
