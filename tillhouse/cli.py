"""Command-line interface. Run ``python -m tillhouse --help`` for usage."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import intake, nightly
from tillhouse.jobs.configured import Configuration, run_job
from tillhouse.jobs.run_log import FAILURE
from tillhouse.queries import get_entry_points
from tillhouse.session import build_session
from tillhouse.sources.tables import SourceTables
from tillhouse.storage.lake import Lake
from tillhouse.streaming.intake import ingest_new_files

_NIGHTLY_PIPELINES = {"stock": nightly.nightly_stock, "sales": nightly.nightly_sales}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if any step of a configured job failed."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query_fn in get_entry_points().items():
            print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")
        return 0
    result = arguments.run(build_session(arguments.master), arguments)
    if arguments.out:
        result.write.parquet(arguments.out)
    else:
        result.show(truncate=60)
    return int(
        arguments.command == "job"
        and not result.where(result.status == FAILURE).isEmpty()
    )


def _build_parser() -> argparse.ArgumentParser:
    common_options = argparse.ArgumentParser(add_help=False)
    common_options.add_argument(
        "--master", help="Spark master; leave out under spark-submit"
    )
    common_options.add_argument(
        "--out",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    source_options = argparse.ArgumentParser(add_help=False, parents=[common_options])
    source_options.add_argument(
        "--data", required=True, help="folder of the source tables"
    )
    source_options.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="day of the run; today",
    )
    lake_options = argparse.ArgumentParser(add_help=False, parents=[source_options])
    lake_options.add_argument(
        "--lake", required=True, help="folder of the stored tables and outputs"
    )

    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Retail ETL and reporting on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    query_parser = subparsers.add_parser(
        "query", parents=[source_options], help="run one query"
    )
    query_parser.add_argument("name", choices=get_entry_points(), metavar="name")
    query_parser.add_argument(
        "--lake",
        help="folder for what the query stores; a new one in the shared workspace",
    )
    query_parser.set_defaults(run=_run_query)

    ingest_parser = subparsers.add_parser(
        "ingest",
        parents=[common_options],
        help="stage the files that landed since the last run",
    )
    ingest_parser.add_argument(
        "--landing",
        required=True,
        help="folder with one delivery=<number> subfolder per delivery",
    )
    ingest_parser.add_argument(
        "--lake", required=True, help="folder of the stored tables and outputs"
    )
    ingest_parser.add_argument(
        "--data", help="folder of source tables for a new lake to start from"
    )
    ingest_parser.set_defaults(run=_run_ingest)

    nightly_parser = subparsers.add_parser(
        "nightly", parents=[lake_options], help="run or resume a nightly chain"
    )
    nightly_parser.add_argument("chain", choices=_NIGHTLY_PIPELINES)
    nightly_parser.set_defaults(run=_run_nightly)

    job_parser = subparsers.add_parser(
        "job", parents=[lake_options], help="run a configured job"
    )
    job_parser.add_argument("number", type=int)
    job_parser.add_argument("--config", required=True, help="JSON file of steps")
    job_parser.set_defaults(run=_run_configured_job)
    return parser


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    query_fn = get_entry_points()[arguments.name]
    options = {"as_of": arguments.as_of, "lake_dir": arguments.lake}
    query_params = inspect.signature(query_fn).parameters
    return query_fn(
        spark,
        arguments.data,
        **{name: value for name, value in options.items() if name in query_params},
    )


def _run_ingest(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    lake = Lake(
        spark,
        arguments.lake,
        SourceTables(spark, arguments.data) if arguments.data else None,
    )
    ingest_new_files(lake, arguments.landing)
    return intake.summarize_staging(lake)


def _run_nightly(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    tables = SourceTables(spark, arguments.data)
    return _NIGHTLY_PIPELINES[arguments.chain](
        Lake(spark, arguments.lake, tables), tables, arguments.as_of
    )


def _run_configured_job(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    tables = SourceTables(spark, arguments.data)
    configuration = Configuration.read(spark, arguments.config)
    return run_job(
        Lake(spark, arguments.lake, tables),
        tables,
        configuration,
        arguments.number,
        arguments.as_of,
    )
