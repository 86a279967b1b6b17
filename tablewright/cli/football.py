"""Batch and streaming commands for the football tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.cli.commands import (
    DATA_ARG,
    DATABASE_ARGS,
    MODEL_ARG,
    OUTPUT_ARG,
    COLUMNS_ARG,
    Arguments,
    CommandGroup,
    argument,
    database_from_args,
    parse_selected_columns,
)
from tablewright.plans.football import (
    attendance,
    exchange,
    goal_study,
    reports,
    savepoints,
    warehouse,
)
from tablewright.plans.football.database_copy import copy_to_database
from tablewright.plans.football.schema import SHEET_SCHEMAS
from tablewright.plans.football.upkeep import compact_warehouse, list_stored_versions
from tablewright.sources.parquet import read_tables
from tablewright.streaming.attendance import stream_attendance_forecasts
from tablewright.streaming.goals import load_goals, aggregate_team_goals
from tablewright.streaming.inbox import Inbox

COMMANDS = CommandGroup()

WORKBOOKS_ARG = argument("workbooks", help="folder of xlsx files")
CSV_FOLDER_ARG = argument(
    "csv_folder", help="folder with one CSV file or folder per table"
)
AS_OF_ARG = argument(
    "--as-of", type=date.fromisoformat, required=True, help="date for ages"
)
PLAYER_ARG = argument(
    "--player", default=reports.FEATURED_PLAYER, help="id of the featured player"
)
SAVEPOINT_ARGS = (
    argument("warehouse"),
    argument("savepoint", help="a name of your choice"),
)
STREAM_SOURCE_ARGS = (
    argument("inbox", help="folder into which Parquet files arrive"),
    argument("--files-per-batch", type=int, default=Inbox.files_per_batch),
    argument(
        "--poll-every", help="such as '30 seconds'; without it, stop when caught up"
    ),
)


@COMMANDS.add("convert-workbooks", WORKBOOKS_ARG, OUTPUT_ARG)
def _convert_workbooks(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert football workbooks into one CSV folder per sheet."""
    return exchange.convert_workbooks(spark, args.workbooks, args.output)


@COMMANDS.add("profile-workbooks", WORKBOOKS_ARG, OUTPUT_ARG)
def _profile_workbooks(spark: SparkSession, args: Arguments) -> DataFrame:
    """Enrich goal records from football workbooks, write them as CSV and profile every column."""
    return goal_study.profile_workbook_goals(spark, args.workbooks, args.output)


@COMMANDS.add(
    "load-warehouse",
    CSV_FOLDER_ARG,
    argument("warehouse"),
    argument(
        "--delivery", help="name of this delivery; by default a digest of its content"
    ),
)
def _load_warehouse(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate and idempotently load a delivery of football sheets; rerun to resume."""
    return warehouse.load_delivery(
        spark, args.csv_folder, args.warehouse, args.delivery
    )


@COMMANDS.add("list-deliveries", argument("warehouse"))
def _list_deliveries(spark: SparkSession, args: Arguments) -> DataFrame:
    """List each delivery's sheets and show which are still pending after an interrupted load."""
    return warehouse.delivered_sheets(spark, args.warehouse)


@COMMANDS.add("compact-warehouse", argument("warehouse"))
def _compact_warehouse(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact the small files left by incremental loads, and list which folders are still in use."""
    compact_warehouse(spark, args.warehouse)
    return list_stored_versions(spark, args.warehouse)


@COMMANDS.add(
    "savepoint",
    *SAVEPOINT_ARGS,
    argument("--release", action="store_true", help="forget it instead")
)
def _savepoint(spark: SparkSession, args: Arguments) -> DataFrame:
    """Create or release a named warehouse savepoint, and list which folders are still in use."""
    action = savepoints.release_savepoint if args.release else savepoints.take_savepoint
    action(spark, args.warehouse, args.savepoint)
    return list_stored_versions(spark, args.warehouse)


@COMMANDS.add(
    "changes-since", *SAVEPOINT_ARGS, argument("--table", choices=SHEET_SCHEMAS)
)
def _changes_since(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the rows added and removed since a savepoint, or list one table's changed rows."""
    if args.table:
        return savepoints.changed_rows(
            spark, args.warehouse, args.savepoint, args.table
        )
    return savepoints.count_changes(spark, args.warehouse, args.savepoint)


@COMMANDS.add("roll-back", *SAVEPOINT_ARGS)
def _roll_back(spark: SparkSession, args: Arguments) -> DataFrame:
    """Roll back all loads and deletes since a savepoint, without copying data."""
    savepoints.roll_back(spark, args.warehouse, args.savepoint)
    return warehouse.count_outcomes(spark, args.warehouse)


@COMMANDS.add("load-database", argument("warehouse"), *DATABASE_ARGS)
def _load_database(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy the warehouse into a relational database, parent tables first; rerun to resume."""
    return copy_to_database(spark, args.warehouse, database_from_args(args))


@COMMANDS.add(
    "delete-records",
    argument("warehouse"),
    argument("--matches-where", default="false", metavar="SQL"),
    argument("--players-where", default="false", metavar="SQL"),
)
def _delete_records(spark: SparkSession, args: Arguments) -> DataFrame:
    """Delete matches and players from the warehouse, and propagate the changes to goal records."""
    conditions = F.expr(args.matches_where), F.expr(args.players_where)
    return warehouse.delete_records(spark, args.warehouse, *conditions)


@COMMANDS.add(
    "csv-report",
    CSV_FOLDER_ARG,
    argument("--year", type=int, required=True),
    PLAYER_ARG,
)
def _csv_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Generate the standard football report from CSV files."""
    return reports.csv_report(spark, args.csv_folder, args.year, args.player)


@COMMANDS.add("database-report", *DATABASE_ARGS, AS_OF_ARG, PLAYER_ARG)
def _database_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Generate the standard football report from a relational database."""
    return reports.database_report(
        spark, database_from_args(args), args.as_of, args.player
    )


@COMMANDS.add("dashboard", CSV_FOLDER_ARG, OUTPUT_ARG, AS_OF_ARG)
def _dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Refresh the football dashboard's panels and summary metrics."""
    return reports.refresh_dashboard(spark, args.csv_folder, args.output, args.as_of)


@COMMANDS.add("auto-join", DATA_ARG, OUTPUT_ARG, COLUMNS_ARG)
def _auto_join(spark: SparkSession, args: Arguments) -> DataFrame:
    """Join selected football columns into a wide CSV, using the first table as the base table."""
    return exchange.auto_join_export(
        spark, args.data, args.output, parse_selected_columns(args)
    )


@COMMANDS.add("score-matches", DATA_ARG, argument("models"), argument("name"))
def _score_matches(spark: SparkSession, args: Arguments) -> DataFrame:
    """Forecast every match's attendance with a saved model, selected by name."""
    return attendance.score_matches(spark, args.data, args.models, args.name)


@COMMANDS.add("stream-goals", *STREAM_SOURCE_ARGS, OUTPUT_ARG)
def _stream_goals(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert a stream of goal files into a keyed table."""
    return load_goals(spark, _stream_source_from_args(args), args.output)


@COMMANDS.add("stream-tallies", *STREAM_SOURCE_ARGS, DATA_ARG, OUTPUT_ARG)
def _stream_tallies(spark: SparkSession, args: Arguments) -> DataFrame:
    """Maintain running goal counts per team and season."""
    matches, players = read_tables(
        spark, args.data, "football_matches", "players"
    ).values()
    return aggregate_team_goals(
        _stream_source_from_args(args), matches, players, args.output
    )


@COMMANDS.add("stream-attendance", *STREAM_SOURCE_ARGS, MODEL_ARG, OUTPUT_ARG)
def _stream_attendance(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score a stream of attendance forecast requests with a saved model."""
    return stream_attendance_forecasts(
        spark, _stream_source_from_args(args), args.model, args.output
    )


def _stream_source_from_args(args: Arguments) -> Inbox:
    return Inbox(args.inbox, args.files_per_batch, args.poll_every)
