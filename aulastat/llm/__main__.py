"""Command-line entry point: `python -m aulastat.llm <job> --input FOLDER --output FOLDER`."""

import argparse
import inspect
from collections.abc import Sequence

from aulastat.llm import queries
from aulastat.session import build_session
from aulastat.sinks import Table


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on a corpus and publish the result as a table named after the job."""
    parser = argparse.ArgumentParser(prog="aulastat.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__ and not name.startswith("_"):
            doc = inspect.getdoc(job)
            subparser = subparsers.add_parser(
                name, help=doc.splitlines()[0], description=doc
            )
            subparser.set_defaults(job=job)
            subparser.add_argument(
                "--input", required=True, help="the folder of the corpus"
            )
            subparser.add_argument(
                "--output", required=True, help="the folder to write to"
            )
            subparser.add_argument(
                "--master", help="the Spark master, unless already set"
            )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    options = (
        {"output": f"{args.output}/token_files"}
        if args.job is queries.stored_tokens
        else {}
    )
    result_df = args.job(spark, args.input, **options)
    Table(spark, f"{args.output}/{args.job.__name__}").replace(result_df)


if __name__ == "__main__":
    main()
