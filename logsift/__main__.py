"""Run one report from the command line.

    python -m logsift REPORT DATA_DIR [--out FOLDER] [--format parquet|tsv|show]
    python -m logsift --list

``DATA_DIR`` holds the raw tables as ``<name>.parquet``.  The result is
written to ``--out`` (Parquet by default, or TSV) or printed with ``show``.
Works the same under ``spark-submit``; the session's ``spark.checkpoint.dir``
must name a folder shared by all executors for reports that write files.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from logsift.plans.catalog import REPORTS
from logsift.sources.reports import write_tsv


def main(argv: list[str] | None = None) -> None:
    if argv is None:
        import sys

        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        print("\n".join(sorted(REPORTS)))
        return
    parser = argparse.ArgumentParser(prog="logsift", description="Run a logsift report (--list shows the names).")
    parser.add_argument("report", choices=sorted(REPORTS), metavar="REPORT", help="report name")
    parser.add_argument("data_dir", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--out")
    parser.add_argument("--format", choices=("parquet", "tsv", "show"), default="parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print with --format show")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"logsift-{args.report}").getOrCreate()
    result = REPORTS[args.report](spark, args.data_dir)
    if args.format == "show" or not args.out:
        result.show(args.rows, truncate=False)
    elif args.format == "tsv":
        write_tsv(result, args.out)
    else:
        result.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
