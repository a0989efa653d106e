"""Run one job from the command line and print its first rows.

    python -m tillroll reports.customer_day_summary /data/warehouse --rows 20
    python -m tillroll --list
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = ["reports", "upkeep", "streams"]


def available_jobs() -> dict[str, str]:
    """Job name (``module.function``) -> first line of its description."""
    jobs = {}
    for module_name in MODULES:
        module = importlib.import_module(f"tillroll.plans.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                jobs[f"{module_name}.{name}"] = (fn.__doc__ or "").strip().splitlines()[0]
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description=__doc__.strip().splitlines()[0])
    parser.add_argument("job", nargs="?", help="job to run, as module.function (see --list)")
    parser.add_argument("folder", nargs="?", help="warehouse folder holding <table>.parquet entries")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, summary in sorted(available_jobs().items()):
            print(f"{name:40s} {summary}")
        return
    if args.job not in available_jobs():
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.folder:
        parser.error("a warehouse folder is required")

    from pyspark.sql import SparkSession

    module_name, function_name = args.job.split(".", 1)
    job = getattr(importlib.import_module(f"tillroll.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"tillroll {args.job}").getOrCreate()
    job(spark, args.folder).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
