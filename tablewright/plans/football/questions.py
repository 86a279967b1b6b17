"""Standard analytical queries on goals, players and matches.

The source sheets contain duplicate rows and keys, which cause join fan-out. Each side is therefore
pre-aggregated to counts per join key, and the counts are multiplied instead of the rows. Partial
aggregation also limits skew: a player with many goals is shuffled as one row per task.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.dates import AGE_METHODS, age_years, parse_date_text
from tablewright.functions.numbers import round_for_ranking, as_nullable_double
from tablewright.functions.strings import contains_text, full_name
from tablewright.operators.joins import lookup_join
from tablewright.operators.ordering import ascending, rank_report, top_k

HALF_TIME_MINUTE = 45
PENALTY_KEYWORD = "penalty"


def is_penalty(ignore_case: bool = True) -> Column:
    """Return a boolean column that is true when the goal description mentions a penalty."""
    return contains_text(F.col("goal_desc"), PENALTY_KEYWORD, ignore_case)


def top_teams(goals: DataFrame, players: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top teams by their players' goals, counting only non-null goal IDs."""
    scorers = _count_goals(goals, "pid").join(
        count_player_listings(players, "team"), "pid"
    )
    team_goals = scorers.groupBy("team").agg(
        F.expr("sum(goals * listings) AS goals_scored")
    )
    return top_k(team_goals, [F.desc("goals_scored"), *ascending("team")], limit)


def match_seasons(matches: DataFrame) -> DataFrame:
    """Count rows per match and season as `entries`."""
    return matches.groupBy("match_id", "season").agg(F.count("*").alias("entries"))


def count_player_listings(players: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows per player ID (aliased to `pid`) and `group_cols` as `listings`."""
    grouped = players.groupBy(F.col("player_id").alias("pid"), *group_cols)
    return grouped.agg(F.count("*").alias("listings"))


def count_goals_by_team_season(
    goals: DataFrame, seasons: DataFrame, teams: DataFrame
) -> DataFrame:
    """Count goals with a non-null ID by season and scorer's team.

    `seasons` comes from `match_seasons` and `teams` from `count_player_listings`.
    """
    return (
        lookup_join(
            _count_goals(goals, "match_id", "pid"), seasons, "match_id", source=goals
        )
        .groupBy("pid", "season")
        .agg(F.expr("sum(goals * entries) AS goals"))
        .join(teams, "pid")
        .groupBy("season", "team")
        .agg(F.expr("sum(goals * listings) AS goals"))
    )


def top_team_seasons(
    goals: DataFrame, matches: DataFrame, players: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top (season, team) pairs by goals, ranked overall rather than per season."""
    goal_counts = count_goals_by_team_season(
        goals, match_seasons(matches), count_player_listings(players, "team")
    )
    return top_k(goal_counts, [F.desc("goals"), *ascending("season", "team")], limit)


def goal_totals(goals: DataFrame, players: DataFrame) -> DataFrame:
    """Return one row with `total_goals` and `penalty_goals` for scorers found in `players`."""
    per_scorer = goals.groupBy("pid").agg(
        F.count("*").alias("goals"), F.count_if(is_penalty()).alias("penalties")
    )
    return per_scorer.join(count_player_listings(players), "pid").selectExpr(
        "coalesce(sum(goals * listings), 0) AS total_goals",
        "coalesce(sum(penalties * listings), 0) AS penalty_goals",
    )


def player_summaries(
    players: DataFrame, goals: DataFrame, player_id: str | None = None
) -> DataFrame:
    """Return each player's name, goal count and mean goal minute, optionally filtered by ID.

    Players are deduplicated by ID, and an unknown `player_id` returns no rows. The mean minute is 0
    for a player without goals.
    """
    names = (
        players.dropna(subset="player_id")
        .groupBy("player_id")
        .agg(
            F.min(full_name(F.col("first_name"), F.col("last_name"))).alias("full_name")
        )
    )
    goal_stats = goals.groupBy(F.col("pid").alias("player_id")).agg(
        F.count("*").alias("goals"), F.avg("duration").alias("minute")
    )
    summaries = names.join(goal_stats, "player_id", "left").selectExpr(
        "player_id",
        "full_name",
        "coalesce(goals, 0) AS goals_scored",
        "IF(goals IS NULL, 0D, minute) AS avg_goal_minute",
    )
    return (
        summaries
        if player_id is None
        else summaries.filter(F.col("player_id") == player_id)
    )


def player_goal_stats(
    players: DataFrame, goals: DataFrame, player_id: str, skip_null_names: bool = True
) -> DataFrame:
    """Return one player's `goals` and mean `minute` for each distinct `name`.

    Each goal is counted once per matching row in `players`.
    """
    name = full_name(F.col("first_name"), F.col("last_name"), skip_null_names).alias(
        "name"
    )
    name_counts = players.groupBy(F.col("player_id").alias("pid"), name).count()
    goal_stats = goals.groupBy("pid").agg(
        F.count("goal_id").alias("goals"), F.avg("duration").alias("minute")
    )
    player_stats = name_counts.join(goal_stats, "pid", "left").filter(
        F.col("pid") == player_id
    )
    return player_stats.selectExpr(
        "name", "count * coalesce(goals, 0) AS goals", "minute"
    )


def mean_penalty_scorer_age(
    goals: DataFrame,
    players: DataFrame,
    as_of: date,
    methods: Sequence[str] = AGE_METHODS,
    ignore_case: bool = True,
) -> DataFrame:
    """Return penalty scorers' mean age on `as_of` per age `method`, weighted by penalty count."""
    penalties = goals.filter(is_penalty(ignore_case)).groupBy("pid").count()
    penalties_by_dob = (
        penalties.join(count_player_listings(players, "dob"), "pid")
        .groupBy("dob")
        .agg(F.expr("sum(count * listings) AS pairs"))
        .withColumn("birth", parse_date_text(F.col("dob")).cast("date"))
    )
    penalty_count = F.coalesce(
        F.sum(F.when(F.col("birth").isNotNull(), F.col("pairs"))), F.lit(0)
    )

    def build_age_stats(method: str) -> Column:
        weighted_age_sum = F.sum(
            F.col("pairs") * age_years(F.col("birth"), F.lit(as_of), method)
        )
        return F.struct(
            F.lit(method), penalty_count, F.try_divide(weighted_age_sum, penalty_count)
        )

    return penalties_by_dob.select(
        F.inline(F.array(*map(build_age_stats, methods)))
    ).toDF("method", "penalties", "avg_age")


def max_weight_by_position(players: DataFrame) -> DataFrame:
    """Return the maximum player weight per position, ranked in descending order."""
    max_weights = players.groupBy("position").agg(
        F.max(as_nullable_double("weight")).alias("max_weight")
    )
    ranked = rank_report(max_weights, [F.desc("max_weight"), *ascending("position")])
    return ranked.withColumn("place", F.col("place").cast("int"))


def top_teams_by_home_match_goals(
    matches: DataFrame, players: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top teams by mean total goals per home match, excluding teams with no players."""
    home_averages = matches.groupBy(F.col("home_team").alias("team")).agg(
        F.expr("avg(bigint(home_team_score) + away_team_score) AS avg_goals")
    )
    teams_with_players = home_averages.join(players.select("team").distinct(), "team")
    return top_k(teams_with_players, [F.desc("avg_goals"), *ascending("team")], limit)


def top_teams_by_mean_scoring_rate(matches: DataFrame, limit: int = 10) -> DataFrame:
    """Rank teams that played both home and away by the mean of their two scoring rates."""
    rates = _scoring_rates(matches).filter("roles = 2")
    return _rank_rates(rates, F.expr("(home_avg + away_avg) / 2"), limit)


def top_teams_by_summed_scoring_rate(matches: DataFrame, limit: int = 10) -> DataFrame:
    """Rank teams by the sum of their home and away scoring rates, treating a null rate as 0."""
    rates = _scoring_rates(matches).fillna(0.0, ["home_avg", "away_avg"])
    return _rank_rates(rates, F.expr("home_avg + away_avg"), limit)


def goals_per_half(goals: DataFrame) -> DataFrame:
    """Count first-half, second-half (including extra time) and null-minute goals per match."""
    minute = F.col("duration")
    return (
        goals.dropna(subset="match_id")
        .groupBy("match_id")
        .agg(
            F.count_if(minute <= HALF_TIME_MINUTE).alias("first_half"),
            F.count_if(minute > HALF_TIME_MINUTE).alias("second_half"),
            F.count_if(minute.isNull()).alias("untimed"),
        )
    )


def _count_goals(goals: DataFrame, *keys: str) -> DataFrame:
    return goals.groupBy(*keys).agg(F.count("goal_id").alias("goals"))


def _scoring_rates(matches: DataFrame) -> DataFrame:
    team_scores = matches.selectExpr(
        """stack(2, home_team, true, home_team_score, away_team, false, away_team_score)
           AS (team, at_home, score)"""
    )
    return (
        team_scores.dropna(subset="team")
        .groupBy("team")
        .agg(
            F.expr("avg(IF(at_home, score, NULL)) AS home_avg"),
            F.expr("avg(IF(at_home, NULL, score)) AS away_avg"),
            F.expr("int(bool_or(at_home)) + int(bool_or(NOT at_home)) AS roles"),
        )
    )


def _rank_rates(rates: DataFrame, combined_rate: Column, limit: int) -> DataFrame:
    team_rates = rates.select(
        "team", "home_avg", "away_avg", combined_rate.alias("avg_goals")
    )
    return top_k(
        team_rates, [round_for_ranking("avg_goals").desc(), *ascending("team")], limit
    )
