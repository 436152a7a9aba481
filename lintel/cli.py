"""CLI for running jobs by name: ``python -m lintel --data <folder> --warehouse <folder> <job> ...``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lintel import plans, streaming
from lintel.plans.chat.asks import rename_to_display_labels
from lintel.session import build_session, clear_scratch, temporary_steps
from lintel.sources.warehouse import WAREHOUSE_SETTING

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name: public functions that take ``(spark, data_dir)``, excluding table readers."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                takes_data_dir = list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]
                if (
                    takes_data_dir
                    and function.__module__ == module.name
                    and not name.startswith(("_", "read_"))
                ):
                    jobs[name] = function
    return jobs


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    job_summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="lintel",
        description="Run listing jobs on Spark, one after the other, and show the first rows of each result.",
        epilog="\n".join(["jobs:", *job_summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("jobs", nargs="+", choices=jobs, metavar="job")
    parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    parser.add_argument(
        "--warehouse",
        help="the folder for tables, models and progress; without it none are kept",
    )
    parser.add_argument(
        "--results", help="a new folder in which to save each whole result as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lintel").setLevel(logging.INFO)
    spark = build_session(
        settings={WAREHOUSE_SETTING: args.warehouse} if args.warehouse else None
    )
    try:
        for name in args.jobs:
            with temporary_steps(spark):
                result_df = jobs[name](spark, args.data)
                if args.results:
                    result_df.write.parquet(f"{args.results}/{name}")
                    result_df = spark.read.parquet(f"{args.results}/{name}")
                rename_to_display_labels(result_df).show(truncate=60)
    finally:
        clear_scratch(spark)
