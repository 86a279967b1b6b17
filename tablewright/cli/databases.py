"""Commands for any relational database."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.cli.commands import (
    DATABASE_ARGS,
    OUTPUT_ARG,
    COLUMNS_ARG,
    Arguments,
    CommandGroup,
    argument,
    database_from_args,
    parse_selected_columns,
)
from tablewright.runtime.storage import materialise
from tablewright.sources.csv_files import write_csv
from tablewright.sources.jdbc_catalog import read_catalog

COMMANDS = CommandGroup()

SCHEMA_ARG = argument("--schema", help="by default that of the connection")


@COMMANDS.add("database-schema", *DATABASE_ARGS, SCHEMA_ARG)
def _database_schema(spark: SparkSession, args: Arguments) -> DataFrame:
    """List a database's tables and columns, with their types, primary keys and foreign keys."""
    return read_catalog(spark, database_from_args(args), args.schema).columns()


@COMMANDS.add("database-join", *DATABASE_ARGS, SCHEMA_ARG, OUTPUT_ARG, COLUMNS_ARG)
def _database_join(spark: SparkSession, args: Arguments) -> DataFrame:
    """Join tables on their declared foreign keys and export the selected columns as a wide CSV."""
    catalog = read_catalog(spark, database_from_args(args), args.schema)
    joined_df = materialise(catalog.join(parse_selected_columns(args)))
    write_csv(joined_df, args.output)
    return joined_df
