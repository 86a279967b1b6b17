"""Subcommand registration and shared CLI arguments."""

import argparse
import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.cleaning import strip_text
from tablewright.sources.csv_files import read_csv, read_csv_locale
from tablewright.sources.jdbc import Database
from tablewright.sources.parquet import read_parquet

Arguments = argparse.Namespace
CommandHandler = Callable[[SparkSession, Arguments], DataFrame]

READERS = {
    "parquet": read_parquet,
    "csv": lambda spark, path: strip_text(read_csv(spark, path)),
    "locale-csv": read_csv_locale,
}


class CommandGroup(dict[str, tuple[CommandHandler, tuple]]):
    """Registry mapping each subcommand name to its handler and arguments."""

    def add(
        self, name: str, *arguments: tuple
    ) -> Callable[[CommandHandler], CommandHandler]:
        """Return a decorator that registers a handler, whose docstring becomes the help text."""

        def register(handler: CommandHandler) -> CommandHandler:
            self[name] = (handler, arguments)
            return handler

        return register


def argument(*flags: str, **kwargs) -> tuple:
    """Bundle the parameters for a later `add_argument` call."""
    return flags, kwargs


DATA_ARG = argument("data", help="folder of <table>.parquet inputs")
OUTPUT_ARG = argument("output", help="folder for what the job writes")
MODEL_ARG = argument("model", help="folder of a saved model")
FORMAT_ARG = argument("--format", choices=READERS, default="parquet")
COLUMNS_ARG = argument("columns", nargs="+", metavar="TABLE.COLUMN")
DATABASE_ARGS = (
    argument("url", help="JDBC address"),
    argument(
        "--properties",
        type=Path,
        help="JSON file of connection properties and credentials",
    ),
    argument("--connections", type=int, default=Database.connections),
)


def parse_selected_columns(args: Arguments) -> dict[str, set[str]]:
    """Group the `COLUMNS_ARG` columns by table, with tables in order of first appearance."""
    columns_by_table = {}
    for table, _, column in (name.partition(".") for name in args.columns):
        columns_by_table.setdefault(table, set()).add(column)
    return columns_by_table


def database_from_args(args: Arguments) -> Database:
    """Build a `Database` from the parsed `DATABASE_ARGS`."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    return Database(args.url, properties, args.connections)
