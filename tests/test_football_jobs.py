"""Tests for the ingest, warehouse and report jobs on a small synthetic league."""

import json
import logging
from datetime import date

import pytest
from tablewright.plans.football import questions
from tablewright.plans.football.schema import sheet_ddl
from tablewright.sources.csv_files import write_csv
from tablewright.sources.parquet import append_parquet, read_parquet
from tests.support import rows

KICK_OFF = "03-NOV-18 06.45.00.000000000 PM"
LEAGUE_TABLES = {
    "stadiums": [("Park", "North", "Here", 100), ("Park", "North", None, 100)],
    "teams": [
        ("A", "Here", "Park"),
        ("A ", "Here", "Park"),
        ("B", "x", None),
        ("B", "y", None),
    ],
    "players": [
        (
            "p1",
            "Ann",
            "Lee",
            None,
            "2000-07-01",
            " A",
            "7.0",
            "Forward",
            170.0,
            60.5,
            "R",
        ),
        ("p2", None, "Kim", None, "TBD", None, "n/a", None, float("nan"), 80.0, None),
        ("p3", "Bo", "Ek", None, None, "B", None, "Forward", None, None, "L"),
        ("p4", "Cy", "Oh", None, None, "A", None, "Keeper", None, 90.0, "Right"),
    ],
    "managers": [("Zed", "Zu", None, "", "A"), ("Al", "Ay", None, None, None)] * 2,
    "football_matches": [
        ("m1", "2018-2019", KICK_OFF, "A", None, "Park", 2, 1, 0, 90),
        ("m2", "2016-2017", "??", "A", "B", "Park", 0, 1, 0, None),
    ],
    "goals": [
        *[("g1", "m1", "p1", 10, "p2", 'a "penalty",\nlow')] * 3,
        ("g2", "m2", "p2", 50, None, None),
        ("g3", "m1", "p3", None, None, "Penalty"),
        (" ", "m1", "p1", 90, None, "PENALTY"),
    ],
}
EXPECTED_OUTCOMES = {
    "stadiums": {"loaded": 1, "null_key": 1},
    "teams": {"loaded": 1, "duplicate": 1, "key_conflict": 2},
    "players": {"loaded": 2, "orphan": 1, "too_long": 1},
    "managers": {"loaded": 4},
    "football_matches": {"loaded": 1, "orphan": 1},
    "goals": {"loaded": 1, "duplicate": 2, "orphan": 2, "null_key": 1},
}


@pytest.fixture
def league(frame):
    return {
        name: frame(sheet_ddl(name), records) for name, records in LEAGUE_TABLES.items()
    }


@pytest.fixture
def csv_folder(league, tmp_path):
    for name, df in league.items():
        write_csv(df.coalesce(1), f"{tmp_path}/csv/{name}")
    return f"{tmp_path}/csv"


def collect_outcome_counts(counts_df) -> dict:
    counts_by_table = {}
    for table, outcome, count in counts_df.filter("row_count > 0").collect():
        counts_by_table.setdefault(table, {})[outcome] = count
    return counts_by_table


def test_player_summaries_for_single_player(league):
    def get_summary(player_id):
        duplicated_players_df = league["players"].union(league["players"])
        return rows(
            questions.player_summaries(
                duplicated_players_df, league["goals"], player_id
            )
        )

    assert get_summary("p1") == [("p1", "Ann Lee", 4, 30.0)]
    assert get_summary("p3") + get_summary("p4") == [
        ("p3", "Bo Ek", 1, None),
        ("p4", "Cy Oh", 0, 0.0),
    ]
    assert get_summary("nobody") == []
