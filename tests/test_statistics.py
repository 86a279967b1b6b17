"""Quantiles, profiles, distributions, correlations and t-tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.operators import correlation, distributions, profiling, quantiles
from tablewright.operators.hypothesis import independent_t_test, paired_t_test
from tests.support import rows

NAN = math.nan


@pytest.mark.parametrize("size", [1, 2, 5, 400, 30_001])
@pytest.mark.parametrize("collectable", [quantiles.MAX_COLLECTED_VALUES, 0])
def test_medians_are_exact(frame, monkeypatch, size, collectable):
    monkeypatch.setattr(quantiles, "MAX_COLLECTED_VALUES", collectable)
    rng = np.random.default_rng(size)
    continuous = rng.lognormal(size=size)
    discrete = rng.integers(2, size=size)
    data = [*zip(continuous, discrete.tolist(), [None] * size), (NAN, None, NAN)]
    df = frame("`a.b` double, lumpy int, empty double", data).repartition(5)
    stats = quantiles.summarise_columns(df, df.columns, medians=True)
    assert {name: summary.median for name, summary in stats.items()} == pytest.approx(
        {"a.b": np.median(continuous), "lumpy": np.median(discrete)}, rel=1e-14
    )
    filled = stats["a.b"].after_median_fill()
    expected = np.append(continuous, np.median(continuous))
    assert (filled.mean, filled.deviation) == pytest.approx(
        (expected.mean(), expected.std())
    )


def test_constant_column_has_exactly_zero_stddev(frame):
    df = frame("x double", [(0.1,)] * 1000).repartition(7)
    summary = quantiles.summarise_columns(df, ["x"])["x"]
    assert (summary.mean, summary.deviation) == (0.1, 0.0)


def test_numeric_profile_handles_sparse_and_empty_columns(frame, either_plan):
    tables = {
        "some": frame("one int, none double, even int", [(4, NAN, 1), (None, None, 2)]),
        "empty": frame("x int"),
    }
    profile = profiling.numeric_profile(tables)
    assert rows(
        profile.select("column_name", "n", "missing_ratio", "variance", "median")
    ) == [
        ("even", 2, 0.0, 0.5, 1.5),
        ("none", 0, 1.0, None, None),
        ("one", 1, 0.5, None, 4.0),
        ("x", 0, None, None, None),
    ]


def test_categorical_profile_breaks_ties_by_code_point(frame):
    df = frame("a string, b boolean, c string", [("b", True, None), ("B", False, None)])
    profile = profiling.categorical_profile({"t": df}).drop(
        "table_name", "missing_ratio"
    )
    assert rows(profile) == [
        ("a", 0, 2, "B", 1),
        ("b", 0, 2, "false", 1),
        ("c", 2, 0, None, 0),
    ]


def test_feature_roles_at_cardinality_thresholds(frame):
    data = [(str(i % 12), str(i), float(i % 2), 2**60 + i, NAN) for i in range(13)]
    df = frame(
        "twelve string, thirteen string, flag double, big bigint, gaps double", data
    )
    assert rows(profiling.feature_roles({"t": df}).drop("table_name")) == [
        ("big", 13, "numeric"),
        ("flag", 2, "binary"),
        ("gaps", 0, "binary"),
        ("thirteen", 13, "other"),
        ("twelve", 12, "encodable"),
    ]


def test_approx_quantiles_are_within_rank_error_bound(frame):
    values = np.sort(np.random.default_rng(1).normal(size=60_000))
    df = frame("x double, none int", [(v, None) for v in (*values, NAN)]).repartition(6)
    profile = profiling.approx_quantile_profile({"t": df})
    for _, column, percent, n, estimate in profile.collect():
        if column == "none":
            assert (n, estimate) == (0, None)
        else:
            rank = np.flatnonzero(values == estimate)[0] + 1
            assert n == len(values) and abs(rank - n * percent / 100) <= 0.001 * n + 1


def test_approx_distinct_counts(spark):
    df = spark.range(0, 90_000, 1, 4).selectExpr(
        "string(id % 70000) AS many",
        "IF(id % 2 = 0, '', ' ') AS blank",
        "string(NULL) AS none",
    )
    counts = {
        row[1]: row[2:]
        for row in profiling.approx_distinct_profile({"t": df}).collect()
    }
    assert counts["many"][1] == pytest.approx(70_000, rel=0.05)
    assert (counts["blank"], counts["none"]) == ((90_000, 2), (0, 0))


def test_histograms_use_unit_bins_only_below_twenty_distinct_values(frame):
    data = [(i % 19 * 2, i * 2, 7.0, None) for i in range(20)]
    df = frame("nineteen int, twenty int, constant double, none int", data)
    bins = distributions.histograms({"t": df}).groupBy("column_name")
    summary = bins.agg(
        F.count("*"), F.sum("row_count"), F.min("lower_edge"), F.max("upper_edge")
    )
    assert rows(summary) == [
        ("constant", 30, 20, 6.5, 7.5),
        ("nineteen", 37, 20, 0.0, 37.0),
        ("twenty", 30, 20, 0.0, 38.0),
    ]


def test_boxplot_uses_inclusive_fences_and_keeps_null_group(frame, either_plan):
    data = [(None, v) for v in (-1.0, 2.0, 3.0, 4.0, 7.5, NAN)] + [
        ("one", 5.0),
        ("no", None),
    ]
    stats = distributions.boxplot_stats(frame("g string, v double", data), "v", ["g"])
    assert rows(stats) == [
        (None, 5, 2.0, 3.0, 4.0, -1.0, 4.0, 1),
        ("one", 1, *[5.0] * 5, 0),
    ]


def test_correlations_use_complete_pairs_and_are_null_for_constants(frame):
    data = [(1.0, 2.0, 0.1), (2.0, 1.0, 0.1), (4.0, 7.0, 0.1), (NAN, 9.0, 5.0)]
    df = frame("a double, b double, c double", data).repartition(3)
    matrix = {
        row[:2]: row[2:] for row in correlation.correlation_matrix(df, "abc").collect()
    }
    assert matrix["a", "b"] == matrix["b", "a"]
    assert matrix["a", "b"] == (
        3,
        pytest.approx(np.corrcoef([1, 2, 4], [2, 1, 7])[0, 1]),
    )
    assert (matrix["a", "c"], matrix["c", "c"]) == ((3, None), (4, 1.0))


def test_linear_trend_is_empty_without_two_distinct_x_values(frame):
    df = frame("x double, y double", [(1.0, 2.0), (1.0, 3.0), (2.0, NAN)])
    assert rows(correlation.linear_trend(df, "x", "y")) == []


# Student's 1908 data on extra hours of sleep under two drugs.
SLEEP_DATA = (
    [0.7, -1.6, -0.2, -1.2, -0.1, 3.4, 3.7, 0.8, 0.0, 2.0],
    [1.9, 0.8, 1.1, 0.1, -0.1, 4.4, 5.5, 1.6, 4.6, 3.4],
)


def test_paired_t_test_matches_published_result(frame):
    result = paired_t_test(
        frame("a double, b double", [*zip(*SLEEP_DATA), (1.0, NAN)]), "a", "b"
    ).first()
    assert (result.t_stat, result.p_value) == pytest.approx(
        (-4.0621, 0.002833), rel=1e-4
    )
    assert (result.n_a, result.dof, result.significant) == (10, 9, True)


def test_independent_t_test_matches_published_result(frame):
    df = frame(
        "first boolean, x double", [*((True, x) for x in SLEEP_DATA[0]), (True, None)]
    )
    df = df.union(frame("first boolean, x double", [(None, x) for x in SLEEP_DATA[1]]))
    result = independent_t_test(df, F.col("first"), "x").first()
    assert (result.t_stat, result.p_value) == pytest.approx(
        (-1.8608, 0.07919), rel=1e-4
    )
    assert (result.dof, result.significant) == (18, False)


@pytest.mark.parametrize("pairs", [[], [(1, 2)], [(1, 2), (2, 3), (5, 6)]])
def test_paired_t_test_returns_nulls_without_variance(frame, pairs):
    result = paired_t_test(frame("a int, b int", pairs), "a", "b").first()
    assert (result.t_stat, result.p_value, result.significant) == (None, None, False)
