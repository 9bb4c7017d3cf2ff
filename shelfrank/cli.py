"""Run one job from the command line and store its result.

    spark-submit shelfrank/cli.py note_quality_daily /data/tables /data/out/top_notes
    python -m shelfrank batch_product_search /data/tables /data/out/answers --format json

The job's returned DataFrame is written to the output path (Parquet by
default); ``--run-date`` and ``--now`` set the job clock for daily and feed
jobs. ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfrank.plans import feeds, home_page, landing, product_search, recommendations
from shelfrank.session import NOW_KEY, RUN_DATE_KEY, build_session
from shelfrank.streaming import jobs as streaming_jobs

_MODULES = (home_page, recommendations, product_search, feeds, landing, streaming_jobs)


def jobs() -> dict[str, Callable]:
    """Every job of ``(spark, tables_dir)`` by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if ([p.name for p in params[:2]] == ["spark", "tables_dir"] and rest_optional
                    and sig.return_annotation in ("DataFrame", DataFrame)):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfrank", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("out", nargs="?", help="where to write the job's result")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv, ...)")
    parser.add_argument("--mode", default="errorifexists", help="save mode for the output")
    parser.add_argument("--run-date", help="run date of daily jobs, yyyy-MM-dd")
    parser.add_argument("--now", help="job clock of feed jobs, yyyy-MM-dd HH:mm:ss (UTC)")
    parser.add_argument("--index-path", help="folder of a stored product index; built there if it has none")
    parser.add_argument("--out-dir", help="folder in which the job keeps what it stores from day to day")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if not (args.job and args.tables_dir and args.out):
        parser.error("job, tables_dir and out are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    job, options = registry[args.job], {}
    for name, fault in (("index_path", "does not read a stored index"), ("out_dir", "stores nothing from day to day")):
        if value := getattr(args, name):
            if name not in inspect.signature(job).parameters:
                parser.error(f"{args.job} {fault}")
            options[name] = value
    spark = build_session(app_name=f"shelfrank-{args.job}")
    if args.run_date:
        spark.conf.set(RUN_DATE_KEY, args.run_date)
    if args.now:
        spark.conf.set(NOW_KEY, args.now)
    job(spark, args.tables_dir, **options).write.mode(args.mode).format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
