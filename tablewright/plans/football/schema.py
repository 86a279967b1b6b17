"""Schemas, constraints and relationships for the six football source sheets."""

from tablewright.operators.auto_join import Relationship
from tablewright.operators.integrity import ForeignKey, TableRules

# Source schemas in dependency order (parents before children). Dates are unparsed strings.
SHEET_SCHEMAS = {
    "stadiums": {
        "name": "string",
        "city": "string",
        "country": "string",
        "capacity": "int",
    },
    "teams": {"team_name": "string", "country": "string", "home_stadium": "string"},
    "players": {
        "player_id": "string",
        "first_name": "string",
        "last_name": "string",
        "nationality": "string",
        "dob": "string",
        "team": "string",
        "jersey_number": "string",
        "position": "string",
        "height": "double",
        "weight": "double",
        "foot": "string",
    },
    "managers": {
        "first_name": "string",
        "last_name": "string",
        "nationality": "string",
        "dob": "string",
        "team": "string",
    },
    "football_matches": {
        "match_id": "string",
        "season": "string",
        "date_time": "string",
        "home_team": "string",
        "away_team": "string",
        "stadium": "string",
        "home_team_score": "int",
        "away_team_score": "int",
        "penalty_shoot_out": "int",
        "attendance": "int",
    },
    "goals": {
        "goal_id": "string",
        "match_id": "string",
        "pid": "string",
        "duration": "int",
        "assist": "string",
        "goal_desc": "string",
    },
}
SHEET_ALIASES = {"matches": "football_matches"}

# Columns with a stricter type in the warehouse than in the source sheets.
WAREHOUSE_TYPE_OVERRIDES = {
    "dob": "date",
    "date_time": "timestamp_ntz",
    "jersey_number": "int",
    "height": "int",
    "weight": "int",
}

# Warehouse constraints: primary keys, foreign keys and maximum lengths.
PERSON_MAX_LENGTHS = {"first_name": 50, "last_name": 50, "nationality": 50, "team": 100}
TABLE_RULES = {
    "stadiums": TableRules(
        key=("name", "country"), max_lengths={"name": 100, "city": 50, "country": 50}
    ),
    "teams": TableRules(
        key=("team_name",),
        max_lengths={"team_name": 100, "country": 50, "home_stadium": 100},
    ),
    "players": TableRules(
        key=("player_id",),
        foreign_keys=(ForeignKey("team", "teams", "team_name"),),
        max_lengths={**PERSON_MAX_LENGTHS, "position": 30, "foot": 1},
    ),
    "managers": TableRules(
        foreign_keys=(ForeignKey("team", "teams", "team_name"),),
        max_lengths=PERSON_MAX_LENGTHS,
    ),
    "football_matches": TableRules(
        key=("match_id",),
        foreign_keys=(
            ForeignKey("home_team", "teams", "team_name"),
            ForeignKey("away_team", "teams", "team_name"),
        ),
        max_lengths={"season": 20, "home_team": 100, "away_team": 100, "stadium": 100},
    ),
    "goals": TableRules(
        key=("goal_id",),
        foreign_keys=(
            ForeignKey("match_id", "football_matches", "match_id"),
            ForeignKey("pid", "players", "player_id"),
            ForeignKey("assist", "players", "player_id"),
        ),
    ),
}

# Join relationships available for building denormalized tables, in priority order.
RELATIONSHIPS = (
    Relationship("football_matches", "stadium", "stadiums", "name"),
    Relationship("football_matches", "home_team", "teams", "team_name"),
    Relationship("football_matches", "away_team", "teams", "team_name"),
    Relationship("players", "team", "teams", "team_name"),
    Relationship("goals", "match_id", "football_matches", "match_id"),
    Relationship("goals", "pid", "players", "player_id"),
)

# Input tables for the goal queries.
GOAL_TABLES = ("goals", "football_matches", "players")


def sheet_ddl(name: str) -> str:
    """Return a source sheet's schema as a DDL string."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in SHEET_SCHEMAS[name].items()
    )


def warehouse_types(name: str) -> dict[str, str]:
    """Map a source sheet's columns to their warehouse data types."""
    return {
        column: WAREHOUSE_TYPE_OVERRIDES.get(column, dtype)
        for column, dtype in SHEET_SCHEMAS[name].items()
    }


def warehouse_ddl(name: str) -> str:
    """Return a warehouse table's schema as DDL, with the surrogate key first for `managers`."""
    surrogate_key = ["manager_id bigint"] if name == "managers" else []
    return ", ".join([*surrogate_key, *map(" ".join, warehouse_types(name).items())])
