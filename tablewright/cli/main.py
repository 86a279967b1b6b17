"""Run a built-in query, or a job on your own files."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablewright.cli import databases, football, tables, texts
from tablewright.cli.commands import DATA_ARG, Arguments, CommandGroup, argument
from tablewright.plans import catalog
from tablewright.runtime.session import build_session
from tablewright.sources.parquet import write_parquet

COMMANDS = CommandGroup(
    tables.COMMANDS | texts.COMMANDS | databases.COMMANDS | football.COMMANDS
)


@COMMANDS.add(
    "query",
    argument(
        "name",
        choices=catalog.discover_queries(),
        metavar="name",
        help="see the list command",
    ),
    DATA_ARG,
    argument(
        "--set", nargs="+", default=[], metavar="PARAMETER=VALUE", help="text, or JSON"
    ),
)
def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a built-in query."""
    query = catalog.discover_queries()[args.name]
    overrides = {}
    parameters = inspect.signature(query).parameters
    for name, _, raw_value in (assignment.partition("=") for assignment in args.set):
        if name not in parameters:
            raise ValueError(f"{args.name} has no parameter {name!r}")
        parsers = {str: str, str | None: str, date: date.fromisoformat}
        overrides[name] = parsers.get(parameters[name].annotation, json.loads)(
            raw_value
        )
    return query(spark, args.data, **overrides)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    parser.add_argument("--master", help="Spark master; by default the launcher's")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flags, kwargs in arguments:
            subparser.add_argument(*flags, **kwargs)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="keep the whole result as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="rows of the result to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result and return the exit code."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog.discover_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    try:
        result = handler(
            build_session(f"tablewright {args.command}", args.master), args
        )
    except (AnalysisException, FileNotFoundError, ValueError) as exc:
        print("error:", str(exc).partition("\n")[0], file=sys.stderr)
        return 1
    (write_parquet(result, args.save) if args.save else result).show(
        args.rows, truncate=60
    )
    return 0
