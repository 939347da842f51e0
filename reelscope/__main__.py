"""Command line: print the four catalog reports, or run any job, for a data folder.

    python -m reelscope /data/catalog                 # the four reports
    python -m reelscope /data/dumps --format tsv      # from the tab-separated dumps
    python -m reelscope /data/catalog --job series_profile --rows 50
"""

from __future__ import annotations

import argparse

from reelscope import jobs
from reelscope.plans import catalog_io
from reelscope.session import build_session
from reelscope.sources.catalog import load_catalog
from reelscope.sources.reports import report_show


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelscope", description=__doc__.splitlines()[0])
    parser.add_argument("root", help="folder holding the catalog tables (required)")
    parser.add_argument("--format", choices=("parquet", "tsv"),
                        help="format of the tables for the four reports (default: told by the file names, as for jobs)")
    parser.add_argument("--job", help="run one job from reelscope.jobs instead of the four reports")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.job:
        report_show(getattr(jobs, args.job)(spark, args.root), args.job, args.rows)
    else:
        catalog_io.catalog_reports_entry(spark, load_catalog(spark, args.root, args.format), args.rows)


if __name__ == "__main__":
    main()
