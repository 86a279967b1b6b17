"""Built-in queries on small synthetic tables, checked against hand-computed results."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablewright.plans.football import audits, squads
from tablewright.plans.football.schema import SHEET_SCHEMAS, sheet_ddl
from tablewright.plans.studies import housing, profiles
from tests.support import rows


@pytest.fixture
def run(spark, frame, tmp_path):
    """Run a query on [header, *rows] sheets; omitted sheets are empty, omitted columns null."""

    def run_query(query, **sheets):
        for name, columns in SHEET_SCHEMAS.items():
            header, *records = sheets.get(name, [""])
            data = [
                [dict(zip(header.split(), row)).get(c) for c in columns]
                for row in records
            ]
            pq.write_table(
                frame(sheet_ddl(name), data).toArrow(), tmp_path / f"{name}.parquet"
            )
        return query(spark, str(tmp_path))

    return run_query


def test_primary_key_violations(run, either_plan):
    goals = [
        "goal_id duration",
        *[("g1", 1)] * 2,
        ("g2", 1),
        ("g2", 2),
        ("g3", 1),
        (None, 1),
    ]
    stadiums = ["name country", ("Park", "X"), ("Park", "Y"), ("Park", None)]
    assert rows(run(audits.primary_key_violations, goals=goals, stadiums=stadiums)) == [
        ("goals", None, None, "null_key", 1, 1),
        ("goals", "g1", None, "repeated", 2, 1),
        ("goals", "g2", None, "repeated", 2, 2),
        ("stadiums", "Park", None, "null_key", 1, 1),
    ]


def test_foreign_key_orphans(run):
    players = ["player_id team", ("p1", "A"), ("p2", "a"), ("p3", None)]
    goals = ["pid assist", ("p1", "p9"), ("p9", "p9"), (None, "p3")]
    teams = ["team_name", ("A",)]
    assert rows(
        run(audits.foreign_key_orphans, teams=teams, players=players, goals=goals)
    ) == [
        ("goals", "assist", "p9", 2),
        ("goals", "pid", "p9", 1),
        ("players", "team", "a", 1),
    ]


def test_lengths_are_counted_in_characters(run):
    result = run(
        audits.length_violations,
        players=["foot", ("😀",), ("Right",), ("R ",), (None,)],
    )
    assert rows(result.filter("longest IS NOT NULL")) == [("players", "foot", 1, 2, 5)]
    assert set(rows(result.filter("longest IS NULL").select("too_long"))) == {(0,)}


def test_scatter_density(run):
    valid = [
        ("F", 100.0, 50.0),
        ("F", 100.5, 50.25),
        ("F", 200.0, 100.0),
        ("K", 150.0, 62.5),
    ]
    incomplete = [(None, 900.0, 50.0), ("K", float("nan"), 900.0)]
    result = run(
        squads.scatter_density, players=["position height weight", *valid, *incomplete]
    )
    assert rows(result) == [("F", 0, 0, 2), ("F", 99, 99, 1), ("K", 50, 25, 1)]


def test_table_overview(run, frame, tmp_path):
    for size, name in enumerate(profiles.STUDY_TABLES):
        df = frame("a int, b int", [(1, 2)] * size)
        pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
    shapes = {
        r[0]: r[1:] for r in rows(run(profiles.table_overview, teams=["", (), (), ()]))
    }
    assert len(shapes) == 9
    assert [shapes[name] for name in ("teams", "goals", "wines")] == [
        (3, 3),
        (0, 6),
        (2, 2),
    ]


def test_housing_correlations(spark, frame, tmp_path):
    lines = ["3;0;1;1;;;;;;10", "null;0;3;2;;;;;;20", "1;1;2,0;3;;;;;;30"]
    table = frame("line_no bigint, line string", enumerate(lines)).toArrow()
    pq.write_table(table, tmp_path / "housing_lines.parquet")
    result = housing.housing_target_correlations(spark, str(tmp_path)).dropna(
        subset="r"
    )
    assert rows(result.selectExpr("place", "feature", "level", "round(r, 3)")) == [
        (1, "medv", None, 1.0),
        (2, "rm", None, 1.0),
        (3, "chas", 1.0, 0.866),
        (4, "nox", None, 0.5),
        (5, "crim", None, -1.0),
    ]


def write_tables(output_dir, **tables):
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


def test_class_balance_excludes_unlabelled_rows(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        passengers={"survived": [0, 0, 0, 1, None]},
        wines={"quality": [5, 6, None]},
    )
    assert rows(profiles.class_balance(spark, input_dir)) == [
        ("good_wine", 0, 1, 50),
        ("good_wine", 1, 1, 50),
        ("survived", 0, 3, 75),
        ("survived", 1, 1, 25),
    ]
