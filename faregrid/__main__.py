"""Run one job over a source folder: ``python -m faregrid JOB SOURCE_DIR [--output PATH]``.

With ``--table``, the job is a scheduled one that works on that lasting fact
table (see ``SCHEDULED``); checks and metrics are appended to ``--log``, and a
stream resumes from ``--checkpoint``.

With ``spark-submit``, pass this module's file as the application.  The job's
result is written as Parquet to ``--output`` (replacing what the path held)
or, without it, its first rows are printed.  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from faregrid.plans import jobs, loading, metrics, quality
from faregrid.sources.tables import read_fact
from faregrid.streaming import jobs as stream_jobs
from faregrid.streaming import load

_HELPERS = {"raw_trips", "zone_dimension", "fact"}


def available_jobs() -> dict:
    """Job name -> function of (spark, source_dir), from the batch and streaming job modules."""
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in _HELPERS:
                found[name] = fn
    return found


def daily_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the next source day."""
    print(loading.daily_load_run(spark, jobs.raw_trips(spark, args.source_dir), args.table))


def catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load every pending source day."""
    loading.catch_up(spark, jobs.raw_trips(spark, args.source_dir), args.table)


def hourly_checks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the rule checks and the freshness check to the log."""
    quality.hourly_quality_run(jobs.raw_trips(spark, args.source_dir), read_fact(spark, args.table), args.log)


def window_metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the metrics of the latest window to the log."""
    rows = metrics.window_metrics(read_fact(spark, args.table), jobs.raw_trips(spark, args.source_dir))
    metrics.append_metrics(rows, args.log)


def stream_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load files that landed since the last run."""
    root = args.checkpoint.rstrip("/")
    load.stream_load(spark, args.source_dir, args.table, f"{root}/staging", f"{root}/progress").awaitTermination()


# Scheduled job -> its function and the option it needs besides --table.
SCHEDULED = {
    "daily_load": (daily_load, None),
    "catch_up": (catch_up, None),
    "hourly_checks": (hourly_checks, "log"),
    "window_metrics": (window_metrics, "log"),
    "stream_load": (stream_load, "checkpoint"),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="faregrid", description="Run a faregrid job over a source folder.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder with yellow_trips, green_trips and zone_lookup")
    parser.add_argument("--output", help="write the result here as Parquet, replacing earlier content")
    parser.add_argument("--table", help="fact table of a scheduled job: " + ", ".join(SCHEDULED))
    parser.add_argument("--log", help="table that hourly_checks or window_metrics appends to")
    parser.add_argument("--checkpoint", help="folder that keeps a stream's progress and staged rows")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output path is given")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.list:
        print("\n".join(sorted(table)))
        return 0
    if args.table:
        run, option = SCHEDULED.get(args.job, (None, None))
        if run is None or not args.source_dir or (option and not getattr(args, option)):
            parser.error(f"a scheduled job needs a source folder{f' and --{option}' if option else ''}: {', '.join(SCHEDULED)}")
        run(SparkSession.builder.appName(f"faregrid-{args.job}").getOrCreate(), args)
        return 0
    if args.job not in table or not args.source_dir:
        parser.error("give a job name from --list and a source folder")
    spark = SparkSession.builder.appName(f"faregrid-{args.job}").getOrCreate()
    result = table[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
