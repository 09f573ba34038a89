"""Command-line interface: `python -m aulastat <job> --input FOLDER --output FOLDER`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from aulastat.catalog import JOBS
from aulastat.functions.filters import In, Like, parse_filters
from aulastat.jobs.extract import crm_database_extract, latest_extract
from aulastat.session import build_session
from aulastat.sinks import Table
from aulastat.sources import Database, InputError, Source, catalog_tables
from aulastat.streaming import Pace

_STRING_OPTION_HELP = {
    "store": "a folder that spares later runs, with any filters, the large tables",
    "collation": "the alphabet to order names by, such as es; by default code points",
    "view_schema": "a catalog schema for views of the reports",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.view and not args.output:
        parser.error("--view needs --output")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("aulastat").setLevel(logging.INFO)
    try:
        result = args.run(build_session(args.master), args)
    except InputError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if args.show:
        result.show(args.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="aulastat", description="Adoption reporting on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS.values():
        command = _add_subcommand(subparsers, job, _run_job)
        source_group = command.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--input", help="a folder of tables, or of extracts")
        source_group.add_argument(
            "--input-schema", help="a catalog schema that holds the tables"
        )
        if not _writes_tables(job):
            command.add_argument(
                "--view", help="a catalog view to point at the written result"
            )
        _add_job_options(command, job)
    command = _add_subcommand(subparsers, crm_database_extract, _run_extract)
    command.add_argument(
        "--database",
        required=True,
        type=Path,
        help="a JSON file with url and, optionally, properties, relations, chunk_rows, connections",
    )
    return parser


def _add_subcommand(
    subparsers, job: Callable, handler: Callable
) -> argparse.ArgumentParser:
    doc = inspect.getdoc(job)
    command = subparsers.add_parser(
        job.__name__, help=doc.splitlines()[0], description=doc
    )
    command.set_defaults(job=job, run=handler, view=None)
    command.add_argument(
        "--output", required=_writes_tables(job), help="the folder to write to"
    )
    command.add_argument(
        "--master", help="the Spark master, unless spark-submit has set it"
    )
    command.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    return command


def _add_job_options(command: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        option = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name == "filters":
            _add_filter_options(command)
        elif name == "presets":
            command.add_argument(
                "--presets",
                type=_presets,
                default=default,
                help="a JSON object of filter lists",
            )
        elif name == "pace":
            command.add_argument(
                "--interval", help="keep looking for files, such as '1 minute'"
            )
            command.add_argument("--files-per-batch", type=int)
        elif name in _STRING_OPTION_HELP:
            command.add_argument(option, help=_STRING_OPTION_HELP[name])
        elif name == "redo":
            command.add_argument(
                "--redo", type=int, nargs="+", default=default, metavar="SEASON"
            )
        elif isinstance(default, int | float):
            arg_type = type(default)
            command.add_argument(
                option, type=arg_type, default=default, help=f"default {default}"
            )


def _add_filter_options(command: argparse.ArgumentParser) -> None:
    group = command.add_argument_group(
        "category filters", "Any number of them; all must hold."
    )
    group.add_argument(
        "--in", dest="lists", nargs="+", action="append", default=[], metavar="NAME"
    )
    group.add_argument(
        "--like", type=Like, action="append", default=[], metavar="PATTERN"
    )
    group.add_argument(
        "--filters", type=_filters, default=[], help="a dashboard's JSON list"
    )


def _filters(text: str) -> list:
    return parse_filters(json.loads(text))


def _presets(text: str) -> dict:
    return {name: parse_filters(specs) for name, specs in json.loads(text).items()}


def _writes_tables(job: Callable) -> bool:
    return "output" in inspect.signature(job).parameters


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = args.job
    parameters = inspect.signature(args.job).parameters
    options = {name: value for name, value in vars(args).items() if name in parameters}
    if "filters" in parameters:
        options["filters"] = [
            *(In(*names) for names in args.lists),
            *args.like,
            *args.filters,
        ]
    if "pace" in parameters:
        options["pace"] = Pace(args.interval, args.files_per_batch)
    result = job(spark, _source(spark, args), **options)
    if _writes_tables(job) or args.output is None:
        return result
    table = Table(spark, f"{args.output}/{job.__name__}")
    table.replace(result)
    if args.view:
        table.expose_as(args.view)
    return table.read()


def _source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.input_schema:
        return catalog_tables(spark, args.input_schema)
    return latest_extract(spark, args.input) or args.input


def _run_extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    database = Database(**json.loads(args.database.read_text("utf-8")))
    return crm_database_extract(spark, database, args.output)
