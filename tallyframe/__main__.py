"""Run one analysis over a folder of Parquet tables from the command line.

    spark-submit --py-files tallyframe.zip tallyframe/__main__.py fire_calls_by_month --tables /data/tables
    python -m tallyframe ratings_genre_by_year --tables /data/tables --output /out/comedy --format parquet
    python -m tallyframe --list

Every job-level function of the ``plans`` modules (first parameters ``spark, tables_dir``) can
be run by name.  Without ``--output`` the first rows are shown; with it the whole result is
written to that path, which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from tallyframe.plans import (
    anonymous_release, citizens, comparable_sales, coordinated_voters, delay_shifts, fair_scores, fire, hotspots, incidents, people,
    profile, ratings, realestate, recommend, sensor_history, sensors, similar_titles, title_rules, vote_warehouse,
)

PLAN_MODULES = [
    fire, hotspots, delay_shifts, incidents, ratings, similar_titles, recommend, title_rules, fair_scores, coordinated_voters,
    vote_warehouse, sensors, sensor_history, citizens, people, anonymous_release, realestate, comparable_sales, profile,
]


def available_jobs() -> dict[str, Callable]:
    """Job-level functions by name: public functions whose first parameters are
    ``spark, tables_dir``."""
    jobs = {}
    for module in PLAN_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="name of the job to run")
    parser.add_argument("--tables", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the whole result to this new path instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:45s} {doc}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; use --list")
    if not args.tables:
        parser.error("--tables is required")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tallyframe {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
