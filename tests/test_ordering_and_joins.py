"""Global ordering, cumulative counts, skew joins and auto joins."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.operators import joins
from tablewright.operators.auto_join import auto_join
from tablewright.operators.ordering import (
    ascending,
    cumulative_counts,
    rank_report,
    top_k,
    with_position,
)
from tablewright.plans.football.schema import RELATIONSHIPS
from tests.support import rows

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing so small shuffles do not collapse into one task."""
    spark.conf.set(COALESCE_PARTITIONS_KEY, "false")
    yield
    spark.conf.unset(COALESCE_PARTITIONS_KEY)


@pytest.fixture
def lopsided(spark):
    """Return 30,000 skewed rows: a third have key 0 and a third have a null key."""
    key = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END"
    return spark.range(0, 30_000, 1, 12).selectExpr(f"{key} AS key", "id % 2 AS side")


def test_top_k_sorts_nulls_last_and_assigns_ranks(frame):
    scores = frame(
        "name string, score int", [("b", 2), (None, 2), ("a", 2), ("c", None), ("d", 9)]
    )
    top_df = top_k(scores, [F.desc("score"), *ascending("name")], 4)
    assert rows(top_df) == [(1, "d", 9), (2, "a", 2), (3, "b", 2), (4, None, 2)]


def test_positions_are_consecutive_with_many_duplicates(fixed_partitions, lopsided):
    actual = rows(with_position(lopsided, ascending("key", "side")))
    expected = sorted(
        rows(lopsided), key=lambda row: (row[0] is None, row[0] or 0, row[1])
    )
    assert actual == [(position, *row) for position, row in enumerate(expected, 1)]


@pytest.mark.parametrize("size", [0, 5, 1500])
def test_rank_report_ranks_all_rows(spark, size):
    ranked = rank_report(spark.range(size), [F.desc("id")])
    assert rows(ranked) == [(rank, size - rank) for rank in range(1, size + 1)]


def test_with_position_handles_empty_input(frame):
    assert rows(with_position(frame("x int"), ascending("x"))) == []


@pytest.mark.parametrize("descending", [False, True])
def test_cumulative_counts_per_group(frame, either_plan, descending):
    data = [(["a", None][i % 2], float(i * i % 97 - 40)) for i in range(600)]
    df = frame("team string, x double", data).repartition(4)
    result = cumulative_counts(df, "x", {"n": F.count("*")}, ["team"], descending)
    sign = -1 if descending else 1
    assert {(r.team, r.x): (r.n, r.running_n, r.total_n) for r in result.collect()} == {
        (team, x): (n, sum(t == team and sign * v <= sign * x for t, v in data), 300)
        for (team, x), n in Counter(data).items()
    }


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_salted_join_matches_unsalted_join(frame, partitioned, lopsided, how, hot_side):
    names = frame("key bigint, name string", zip([0, 0, 7, None, 999], "abcde"))
    left, right = (
        (lopsided, names) if hot_side == "left" else (names, lopsided.coalesce(1))
    )
    joined = joins.skew_join(left, right, "key", how=how)
    assert rows(joined) == rows(left.join(right, "key", how))


@pytest.mark.parametrize(
    "key",
    ["k", "IF(k = 0, double('NaN'), k)", "array(double(k))", "struct(k AS `a b`)"],
)
def test_skew_join_handles_two_sided_skew_for_any_key_type(
    spark, partitioned, monkeypatch, key
):
    monkeypatch.setattr(joins, "SKEW_SAMPLE_SHARE", 1.0)
    df = spark.range(0, 300, 1, 5).selectExpr("IF(id % 2 = 0, 0, id) AS k", "id")
    left = df.selectExpr(f"{key} AS key", "id")
    right = left.filter("id < 200").toDF("key", "other")
    joined = joins.skew_join(left, right, "key", how="left")
    expected = left.join(right, "key", "left")
    projection = ("string(key)", "id", "other")
    assert rows(joined.selectExpr(*projection)) == rows(
        expected.selectExpr(*projection)
    )


def test_hot_and_null_keys_span_multiple_partitions(
    frame, partitioned, fixed_partitions, lopsided
):
    def get_partition_ids(joined, key):
        key_partitions = joined.select("key", F.spark_partition_id()).collect()
        return {
            partition_id for row_key, partition_id in key_partitions if row_key == key
        }

    lookup_df = frame("key bigint, y int", [(0, 1)])
    hot_left = joins.skew_join(lopsided, lookup_df, "key", how="left")
    assert (
        len(get_partition_ids(hot_left, 0)) > 1
        and len(get_partition_ids(hot_left, None)) > 1
    )
    assert (
        len(
            get_partition_ids(
                joins.skew_join(lookup_df, lopsided, "key", how="left"), 0
            )
        )
        > 1
    )


def test_skew_join_redistributes_colocated_duplicates(
    spark, frame, partitioned, fixed_partitions
):
    by_key = (
        spark.range(30_000)
        .selectExpr("IF(id < 15000, 0, id) AS key")
        .repartition(8, "key")
    )
    joined = joins.skew_join(by_key, frame("key bigint, y int", [(0, 1)]), "key")
    partition_sizes = Counter(
        pid for _, pid in joined.select("y", F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 15_000 and max(partition_sizes.values()) <= 9_000


def test_repeat_rows_expands_counts_into_rows(frame, monkeypatch):
    monkeypatch.setattr(joins, "COPIES_PER_TASK", 10)
    counts = frame("x string, n bigint", [("a", 0), ("b", 10), (None, 35)])
    assert Counter(rows(joins.repeat_rows(counts, "n"))) == {("b",): 10, (None,): 35}


@pytest.fixture
def league(frame):
    return {
        "football_matches": frame(
            "match_id string, home_team string, away_team string, stadium string",
            [("m1", "A", "B", "Park"), ("m2", "B", "A", None)],
        ),
        "stadiums": frame(
            "name string, city string", [("Park", "North"), ("Park", "South")]
        ),
        "teams": frame(
            "team_name string, country string", [("A", "Here"), ("B", "There")]
        ),
        "players": frame("player_id string, team string", [("p1", "B"), ("p2", "A")]),
        "goals": frame(
            "goal_id string, match_id string, pid string", [("g1", "m1", "p1")]
        ),
        "managers": frame("last_name string", [("Boss",)]),
    }


def test_auto_join_uses_first_relationship(league):
    joined = auto_join(
        league, {"football_matches": ["match_id"], "teams": ["country"]}, RELATIONSHIPS
    )
    assert joined.columns == ["football_matches__match_id", "teams__country"]
    assert rows(joined) == [("m1", "Here"), ("m2", "There")]


def test_auto_join_adds_only_required_intermediate_tables(league):
    joined = auto_join(
        league, {"goals": ["goal_id"], "stadiums": ["city"]}, RELATIONSHIPS
    )
    assert rows(joined) == [("g1", "North"), ("g1", "South")]


def test_auto_join_prefers_paths_through_selected_tables(league):
    selection = {
        "football_matches": ["match_id"],
        "goals": ["goal_id"],
        "players": ["player_id"],
    }
    joined = auto_join(league, selection, RELATIONSHIPS)
    assert rows(joined) == [("m1", "g1", "p1"), ("m2", None, None)]


def test_auto_join_rejects_empty_selection_and_unrelated_tables(league):
    with pytest.raises(ValueError, match="at least one column"):
        auto_join(league, {"teams": []}, RELATIONSHIPS)
    with pytest.raises(ValueError, match="No relationship links managers"):
        auto_join(
            league, {"teams": ["country"], "managers": ["last_name"]}, RELATIONSHIPS
        )
