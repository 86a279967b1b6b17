"""Tests comparing nearest-neighbour search with a brute-force reference."""

from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.ml.neighbours import search
from tablewright.ml.neighbours.cells import CellPartitioner, PointBlock
from tests.brute_force import nearest_ids, pairwise_distances
from tests.support import make_examples_df, rows


def make_tied_points(count: int, seed: int) -> np.ndarray:
    """Generate points on a coarse grid, with a third of them identical and one extreme outlier."""
    points = np.random.default_rng(seed).normal(size=(count, 3)).round(1)
    points[::3], points[1] = 0.1, 500.0
    return points


def collect_neighbour_ids(df) -> list[list[int]]:
    return [ids for _, ids in sorted(df.select("id", "neighbours.id").collect())]


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 900), st.integers(1, 6), st.integers(1, 40), st.integers(0, 2))
def test_block_search_is_exact(count, num_dims, k, decimals):
    rng = np.random.default_rng(count)
    points, queries = (
        rng.standard_cauchy((n, num_dims)).round(decimals) for n in (count, 50)
    )
    _, neighbour_ids, _ = PointBlock(np.arange(count), points, k).search(queries)
    assert (
        neighbour_ids.reshape(50, -1).tolist()
        == nearest_ids(queries, points, k).tolist()
    )


def test_search_radius_prunes_most_cells():
    points = np.random.default_rng(0).normal(size=(20_000, 3))
    cells = CellPartitioner(points, 100)
    queries = points[:100]
    squared_radii = np.sort(pairwise_distances(queries, points))[:, 5] ** 2
    visits = sum(
        len(query_indices)
        for _, query_indices in cells.nearby(
            queries, cells.locate(queries), squared_radii, 0.0
        )
    )
    assert visits < 0.02 * len(queries) * len(set(cells.locate(points)))


def test_knn_join_is_exact_with_ties_and_duplicates(spark, either_plan):
    points = make_tied_points(1500, 1)
    queries = make_tied_points(200, 2)
    result_df = search.with_neighbours(
        make_examples_df(spark, queries), make_examples_df(spark, points), 7
    )
    assert collect_neighbour_ids(result_df) == nearest_ids(queries, points, 7).tolist()


def test_splitting_skewed_cells_preserves_results(spark, partitioned, monkeypatch):
    monkeypatch.setattr(search, "QUERIES_PER_TILE", 20)
    monkeypatch.setattr(search, "EXAMPLES_PER_CELL", 30)
    monkeypatch.setattr(search, "MAX_SAMPLED_NUMBERS", 300)
    points = make_tied_points(900, 3)
    queries = make_tied_points(200, 4)
    result_df = search.with_neighbours(
        make_examples_df(spark, queries), make_examples_df(spark, points), 70
    )
    assert collect_neighbour_ids(result_df) == nearest_ids(queries, points, 70).tolist()


def test_approximate_search_is_within_error_bound(spark, either_plan):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(4000, 8))
    queries = rng.normal(size=(200, 8))
    result_df = search.with_neighbours(
        make_examples_df(spark, queries), make_examples_df(spark, points), 5, slack=1.0
    )
    distances = np.array(
        [d for _, d in sorted(result_df.select("id", "neighbours.distance").collect())]
    )
    exact_distances = np.sort(pairwise_distances(queries, points))[:, :5]
    assert (distances <= 2 * exact_distances).all()
    assert (distances <= exact_distances[:, -1:] + 1e-12).mean() >= 0.9


def test_approximate_search_is_independent_of_parallelism(spark, request, monkeypatch):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(4000, 8))
    queries = rng.normal(size=(300, 8))

    def run_search(parallelism: int) -> list:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        dfs = (
            make_examples_df(spark, matrix, parts=parallelism)
            for matrix in (queries, points)
        )
        return collect_neighbour_ids(search.with_neighbours(*dfs, 5, slack=2.0))

    baseline_ids = run_search(4)
    request.getfixturevalue("partitioned")
    assert run_search(16) == baseline_ids != nearest_ids(queries, points, 5).tolist()


def recall_at_k(result, points, k):
    pairs = zip(
        collect_neighbour_ids(result.points),
        nearest_ids(points, points, k),
        strict=True,
    )
    return (
        np.mean(
            [len({*actual_ids} & {*expected_ids}) for actual_ids, expected_ids in pairs]
        )
        / k
    )
