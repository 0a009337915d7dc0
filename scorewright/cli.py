"""Command-line interface with one subcommand per job, plus ``follow`` and ``sql``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scorewright.operators.cleaning import clean
from scorewright.plans.catalog import all_jobs
from scorewright.plans.streams import STREAM_JOBS
from scorewright.reports.summary import SUMMARY_VIEW, model_performance_summary
from scorewright.schema import STORED_TABLES
from scorewright.session import session_builder
from scorewright.sources.store import Store
from scorewright.sources.tables import load_tables, list_table_names
from scorewright.workspace import scratch_space

Jobs = Mapping[str, Callable[..., DataFrame]]

# Maps a job parameter's type annotation to its argparse settings.
ARGPARSE_KWARGS_BY_TYPE = {
    "str": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "datetime": {"type": datetime.fromisoformat},
    "Sequence[int]": {"type": int, "nargs": "+"},
}


def follow(
    spark: SparkSession,
    data_dir: str,
    stream: str,
    arrivals: str,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Run a streaming job on incoming files, at a trigger interval or else until caught up."""
    jobs = {job.name: job for job in STREAM_JOBS}
    if stream not in jobs:
        raise SystemExit(f"Choose a stream from {', '.join(jobs)}")
    job = jobs[stream](Store(spark, output_dir), data_dir)
    job.start(arrivals, interval).awaitTermination()
    return job.result()


def sql(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Run Spark SQL over the tables and views of a directory or store.

    If no summary view is saved there, it is built from the cleaned tables.
    """
    dataset = load_tables(spark, data_dir)
    table_names = list_table_names(spark, data_dir)
    dataset.create_views(table_names)
    if SUMMARY_VIEW not in table_names and all(
        table.name in table_names for table in STORED_TABLES
    ):
        model_performance_summary(clean(dataset))
    return spark.sql(query)


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "scorewright", description="Run one job on a data folder."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, job in (jobs or {**all_jobs(), "follow": follow, "sql": sql}).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="a store, or a folder of <table>.parquet tables"
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
    return parser


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        required = parameter.default is parameter.empty
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            required=required,
            # Manual loads default to the current time, regardless of the job's own default.
            default=None if required or name == "load_time" else parameter.default,
            help="required" if required else "default: %(default)s",
            **ARGPARSE_KWARGS_BY_TYPE[parameter.annotation.removesuffix(" | None")],
        )


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run one subcommand. Pass ``jobs`` to replace the default rating jobs."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    num_rows = options.pop("show")
    spark = session_builder().getOrCreate()
    with scratch_space(spark):
        result_df = job(spark, options.pop("data_dir"), **options)
        if save_path:
            result_df.write.parquet(save_path)
        else:
            result_df.show(num_rows, truncate=60)
