"""Command-line interface. Each job is a subcommand whose arguments are the job's parameters."""

import argparse
import datetime as dt
import importlib
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cardmart.plans.workspace import Workspace
from cardmart.session import session_builder
from cardmart.sources.catalog import register_views
from cardmart.sources.warehouse import Warehouse
from cardmart.streaming.jobs import STREAMING_JOBS
from cardmart.streaming.runtime import read_parquet_stream

BATCH_PACKAGES = (
    "plans",
    "cleaning",
    "star",
    "marts",
    "quality",
    "incremental",
    "analytics",
    "payments",
    "estimates",
    "network",
    "models",
)
PREVIEW_ROWS = 60

Job = Callable[..., DataFrame]


def discover_batch_jobs() -> dict[str, Job]:
    """Return the public functions of each batch package's ``jobs`` module, keyed by name."""
    modules = (
        importlib.import_module(f"cardmart.{package}.jobs")
        for package in BATCH_PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def stream(
    spark: SparkSession,
    name: str,
    arrivals_dir: str,
    source_dir: str,
    warehouse_dir: str,
    every: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Start or resume a streaming job on a directory; with --every, keep polling for new files."""
    job = STREAMING_JOBS[name]
    input_stream = read_parquet_stream(
        spark, arrivals_dir, job.consumes, files_per_batch
    )
    return job.run(Workspace(spark, source_dir, warehouse_dir), input_stream, every)


def sql(spark: SparkSession, warehouse_dir: str, statement: str) -> DataFrame:
    """Query the stored tables by their names, such as marts.finance_monthly."""
    register_views(Warehouse(spark, warehouse_dir))
    return spark.sql(statement)


def unused_folders(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List directories left by superseded or incomplete writes, for a retention job to delete."""
    warehouse = Warehouse(spark, warehouse_dir)
    rows = [
        (table_name, folder)
        for table_name in warehouse.table_names()
        for folder in warehouse.table(table_name).unused_folders()
    ]
    return spark.createDataFrame(rows, "table_name string, folder string")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cardmart", description="A card-payment warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (*discover_batch_jobs().values(), stream, sql, unused_folders):
        summary = inspect.getdoc(job).partition("\n")[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=inspect.getdoc(job)
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            # Secrets are keyword-only; skip them to keep them out of process lists and shell history.
            if parameter.kind is not parameter.KEYWORD_ONLY:
                _add_argument(subparser, parameter)
        subparser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        subparser.set_defaults(job=job)
    return parser


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is bool:
        subparser.add_argument(option, action="store_true")
    elif parameter.default is inspect.Parameter.empty:
        subparser.add_argument(
            parameter.name, choices=STREAMING_JOBS if parameter.name == "name" else None
        )
    else:
        arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        converter = dt.date.fromisoformat if arg_type is dt.date else arg_type
        help_text = None if parameter.default is None else "default: %(default)s"
        subparser.add_argument(
            option, type=converter, default=parameter.default, help=help_text
        )


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    output_dir = args.pop("output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cardmart").setLevel(logging.INFO)

    result_df = job(session_builder().getOrCreate(), **args)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        # Console output ends up in logs, so drop card numbers and CVVs from the preview.
        result_df.drop("card_number", "cvv").show(PREVIEW_ROWS, truncate=False)
