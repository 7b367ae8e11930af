"""Run one job over a data folder and write its result as Parquet.

    spark-submit --py-files batchlens.zip batchlens/__main__.py monthly_zone_performance /lake/tables --out /lake/out/monthly
    python -m batchlens prepared_trips_small_files /lake/tables --set files=400 --out /lake/out/small
    python -m batchlens compact_folder /lake/curated/daily_zone_performance
    python -m batchlens log_folder_stage_metrics /lake/eventlogs --out /lake/out/stages
    python -m batchlens --list

The session comes from ``SparkSession.builder.getOrCreate()``, so master, memory and
``spark.checkpoint.dir`` are taken from the submit configuration.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from batchlens.plans import eventlog, folders, layout, ledger, profiles, session, trips
from batchlens.sources.tables import write_table

JOB_MODULES = (trips, profiles, layout, eventlog, ledger, session, folders)


def jobs() -> dict:
    """Every job taking (spark, data_dir) and optional settings, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                try:
                    first, second, *options = inspect.signature(fn).parameters.values()
                except (TypeError, ValueError):
                    continue
                if (first.name, second.name) == ("spark", "data_dir") and all(o.default is not o.empty for o in options):
                    found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="batchlens", description="Run a batchlens job over a data folder.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the job's input tables")
    parser.add_argument("--out", help="write the result as Parquet here, replacing it")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a setting of the job, see --list")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, job in available.items():
            print(name, *[f"{o.name}={o.default}" for o in list(inspect.signature(job).parameters.values())[2:]])
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    known = dict(list(inspect.signature(available[args.job]).parameters.items())[2:])
    settings = dict(entry.partition("=")[::2] for entry in args.set)
    if unknown := settings.keys() - known.keys():
        parser.error(f"{args.job} has no setting {', '.join(sorted(unknown))}; see --list")
    settings = {name: type(known[name].default)(value) for name, value in settings.items()}

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"batchlens-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir, **settings)
    if args.out:
        write_table(result, args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
