"""Find a job by name, and run one from the command line.

    python -m loadcurve.jobs model_inputs /data/folder [--show 20] [--out /path/result.parquet]

Every job is a function of ``(spark, data_dir)`` in one of the job modules.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

JOB_MODULES = (
    "loadcurve.plans.features",
    "loadcurve.plans.calendars",
    "loadcurve.plans.ingest",
    "loadcurve.plans.loads",
    "loadcurve.plans.catch_up",
    "loadcurve.plans.quality",
    "loadcurve.plans.reconcile",
    "loadcurve.plans.analytics",
    "loadcurve.plans.forecast",
    "loadcurve.streaming.pages",
    "loadcurve.streaming.records",
)


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function called ``name``."""
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == module_name:
            return fn
    raise KeyError(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"loadcurve-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
