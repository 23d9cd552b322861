"""Run one report from the command line.

    spark-submit dispatchlens/__main__.py state_late_ranking /data/marketplace --show 30
    python -m dispatchlens category_scorecard /data/marketplace --write /out/category_scorecard

``--write`` stores the result as Parquet and refuses an existing path unless
``--overwrite`` is given; without it the first ``--show`` rows are printed.
``--state``, ``--status``, ``--min-orders`` and ``--top`` narrow a report that
takes such a selection, such as ``slice_report``.  ``--list`` prints the
available reports.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

if not __package__:
    # Run as a script (spark-submit dispatchlens/__main__.py): make the package importable.
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession

from dispatchlens import jobs


def available() -> dict[str, object]:
    """Public job functions taking ``(spark, data_dir)``."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    reports = available()
    parser = argparse.ArgumentParser(prog="dispatchlens", description="Delivery-performance reports on Spark")
    parser.add_argument("report", nargs="?", help="report name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the raw tables as Parquet")
    parser.add_argument("--write", metavar="PATH", help="store the result as Parquet at PATH")
    parser.add_argument("--overwrite", action="store_true", help="replace PATH if it exists")
    parser.add_argument("--show", type=int, default=20, metavar="N", help="rows to print when not writing")
    parser.add_argument("--state", action="append", dest="states", metavar="CODE", help="only this customer state (repeatable)")
    parser.add_argument("--status", action="append", dest="statuses", metavar="CLASS", help="only this delivery class (repeatable)")
    parser.add_argument("--min-orders", type=int, metavar="N", help="leave out categories with fewer orders")
    parser.add_argument("--top", type=int, dest="top_n", metavar="N", help="number of categories to rank")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted(reports.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if args.report not in reports or not args.data_dir:
        parser.error("give a report name from --list and a data folder")
    chosen = {k: v for k in ("states", "statuses", "min_orders", "top_n") if (v := getattr(args, k)) is not None}
    if unknown := set(chosen) - set(inspect.signature(reports[args.report]).parameters):
        parser.error(f"{args.report} has no selection by {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"dispatchlens-{args.report}").getOrCreate()
    result = reports[args.report](spark, args.data_dir, **chosen)
    if args.write:
        result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
