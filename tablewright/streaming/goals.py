"""Streaming goal ingestion and aggregation. No watermark is set, so late rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.football.questions import (
    count_player_listings,
    match_seasons,
    count_goals_by_team_season,
)
from tablewright.plans.football.schema import sheet_ddl
from tablewright.runtime.concurrency import map_concurrently, run_concurrently
from tablewright.runtime.storage import materialise
from tablewright.streaming.inbox import Inbox
from tablewright.streaming.sinks import AppendTable, MergeTable

GOALS_SCHEMA = sheet_ddl("goals")
# Rows have no version or update time, so deduplication keeps the largest by these columns.
PRECEDENCE_COLUMNS = ("duration", "match_id", "pid", "assist", "goal_desc")


def get_goal_table(output: str) -> MergeTable:
    """Return the sink table for `load_goals`: one row per `goal_id`, with a `deliveries` count."""
    return MergeTable(
        f"{output}/goals", f"{GOALS_SCHEMA}, deliveries bigint", _deduplicate_goals
    )


def get_goal_quarantine_table(output: str) -> AppendTable:
    """Return the table where `load_goals` quarantines rows with a null `goal_id`."""
    return AppendTable(f"{output}/quarantine", GOALS_SCHEMA)


def get_team_goals_table(output: str) -> MergeTable:
    """Return the sink table for `aggregate_team_goals`."""
    return MergeTable(
        f"{output}/tallies",
        "season string, team string, goals bigint",
        lambda rows: rows.groupBy("season", "team").agg(F.sum("goals").alias("goals")),
    )


def load_goals(spark: SparkSession, inbox: Inbox, output: str) -> DataFrame:
    """Upsert incoming goals into a table keyed by `goal_id`, and return that table.

    Arrival order, batch boundaries and restarts do not change the result. Once the stream
    finishes, the stored files are compacted to one row per key.
    """
    table = get_goal_table(output)
    quarantine = get_goal_quarantine_table(output)

    def process_batch(goals: DataFrame, batch_id: int) -> None:
        valid_goals = goals.dropna(subset="goal_id").withColumn("deliveries", F.lit(1))
        run_concurrently(
            goals.sparkSession,
            lambda: quarantine.append(goals.filter("goal_id IS NULL"), batch_id),
            lambda: table.upsert(valid_goals, batch_id),
        )

    inbox.process(spark, GOALS_SCHEMA, process_batch, output)
    return table.consolidate(spark)


def aggregate_team_goals(
    inbox: Inbox, matches: DataFrame, players: DataFrame, output: str
) -> DataFrame:
    """Incrementally count goals by season and scorer's team, and return the totals.

    The match and player lookup tables are materialised once, when the stream starts.
    """
    spark = matches.sparkSession
    table = get_team_goals_table(output)
    lookups = [match_seasons(matches), count_player_listings(players, "team")]
    seasons, teams = map_concurrently(spark, materialise, lookups)

    def process_batch(goals: DataFrame, batch_id: int) -> None:
        table.upsert(count_goals_by_team_season(goals, seasons, teams), batch_id)

    inbox.process(spark, GOALS_SCHEMA, process_batch, output)
    return table.consolidate(spark)


def _deduplicate_goals(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy("goal_id").agg(
        F.max(F.struct(*PRECEDENCE_COLUMNS)).alias("winner"),
        F.sum("deliveries").alias("deliveries"),
    )
    return merged.select("goal_id", "winner.*", "deliveries").select(*rows.columns)
