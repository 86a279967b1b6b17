"""Test integer k-means and its vantage-point tree against brute-force centroid search."""

import hashlib
import math

import numpy as np
import pytest

from tablewright.llm import queries, sql, vantage
from tablewright.llm.__main__ import main
from tablewright.llm.centroids import (
    assign_to_clusters,
    cluster_vectors,
    to_integer_vector,
)
from tablewright.sources.parquet import read_parquet
from tests.support import assert_same_rows, data_dir, rows, run_sql

VECTOR_SCHEMA = "id bigint, vector array<bigint>"


def reference_nearest_centroid(vector, centroids):
    distances = [
        sum((a - b) ** 2 for a, b in zip(vector, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_kmeans(records, k, iterations=3):
    def sampling_key(record):
        key, vector = record
        return key is None, hashlib.sha256(f"1:{key}".encode()).hexdigest(), vector

    centroids = [vector for _, vector in sorted(records, key=sampling_key)[:k]]
    for _ in range(iterations):
        labels = [
            reference_nearest_centroid(vector, centroids)[0] for _, vector in records
        ]
        for cluster in set(labels):
            members = [
                vector
                for (_, vector), label in zip(records, labels)
                if label == cluster
            ]
            centroids[cluster] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return [
        (key, *reference_nearest_centroid(vector, centroids)) for key, vector in records
    ], centroids


@pytest.mark.parametrize(
    ("k", "width", "reach"),
    [(1, 3, 5), (5, 1, 3), (16, 64, 40), (70, 2, 4), (200, 3, 1000), (30, 2, 2**62)],
)
def test_tree_finds_nearest_centroid_and_breaks_ties_by_index(k, width, reach):
    rng = np.random.default_rng(k)
    centroids, points = (rng.integers(-reach, reach, (n, width)) for n in (k, 400))
    actual = zip(*vantage.VantagePointTree(centroids).nearest(points))
    assert list(actual) == [
        reference_nearest_centroid(point, centroids.tolist())
        for point in points.tolist()
    ]


def test_tree_finds_ties_exactly_at_pruning_radius():
    steps = np.random.default_rng(0).permutation(60)[:, None]
    centroids = steps * [2, 6, 14]
    points = steps * [2, 6, 14] + [1, 3, 7]
    actual = zip(*vantage.VantagePointTree(centroids).nearest(points))
    assert list(actual) == [
        reference_nearest_centroid(point, centroids.tolist())
        for point in points.tolist()
    ]


def test_tree_prunes_most_distance_computations(monkeypatch):
    rng, batch_sizes = np.random.default_rng(1), []
    tree = vantage.VantagePointTree(rng.integers(0, 9999, (500, 3)))
    original_fn = vantage._squared_lengths
    monkeypatch.setattr(
        vantage,
        "_squared_lengths",
        lambda v: batch_sizes.append(len(v)) or original_fn(v),
    )
    tree.nearest(rng.integers(0, 9999, (300, 3)))
    assert sum(batch_sizes) < 0.1 * 500 * 300


def test_kmeans_handles_duplicate_rows_null_keys_and_empty_clusters(frame):
    vectors = np.random.default_rng(2).integers(-4, 4, (90, 2)).tolist()
    records = [
        *enumerate(vectors),
        *((n, [0, 0]) for n in range(90, 300)),
        (None, [9, -9]),
    ]
    records += [records[0], (1, [3, 3])]
    df = frame(
        f"{VECTOR_SCHEMA}, cluster string, draw int",
        [(*row, "old", 0) for row in records],
    )
    result = cluster_vectors(df.repartition(5), width=2, k=12)
    members, centroids = reference_kmeans(records, 12)
    assert rows(result.members) == rows(
        frame("id bigint, cluster int, distance bigint", members)
    )
    _, actual_centroids, sizes, inertias = zip(*rows(result.clusters))
    assert (
        list(actual_centroids) == centroids
        and 0 in sizes
        and sum(sizes) == len(records)
    )
    assert result.inertia == sum(inertias) == sum(distance for *_, distance in members)


def test_intermediate_sums_and_distances_can_exceed_int64(frame):
    records = list(enumerate([[2**62], [2**62], [2**62], [-(2**62)], [7]]))
    result = cluster_vectors(frame(VECTOR_SCHEMA, records), width=1, k=5)
    assert rows(result.members) == reference_kmeans(records, 5)[0]


def test_kmeans_skips_invalid_vectors_and_rejects_zero_k(frame):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 0.0],
        [-math.inf, 0.0],
        [1.0, 2.0, None],
    ]
    for valid, expected in [([], []), ([[-0.01, 0.99]], [(0, [-1, 63], 1, 0)])]:
        df = frame("id int, embedding array<float>", enumerate(valid + invalid))
        result = cluster_vectors(
            df.withColumn("vector", to_integer_vector("embedding", 64)), 2
        )
        assert rows(result.clusters) == expected and result.members.count() == len(
            valid
        )
    with pytest.raises(ValueError, match="k must be positive"):
        cluster_vectors(frame(VECTOR_SCHEMA), 2, k=0)


def test_assigns_new_vectors_to_nearest_non_null_centroid(frame):
    clusters_df = frame(
        "cluster int, centroid array<bigint>", [(7, [4, 0]), (2, [0, 0]), (3, None)]
    )
    vectors = [[2, 0], [2, 0], [5, 1], None, [], [1], [1, None], [1, 2, None]]
    df = frame(
        f"{VECTOR_SCHEMA}, cluster string",
        [(n, v, "old") for n, v in enumerate(vectors)],
    )
    actual = [row[2:] for row in rows(assign_to_clusters(df.coalesce(2), clusters_df))]
    assert actual == [(2, 4), (2, 4), (7, 2), *[(None, None)] * 5]
    assert {row[2:] for row in rows(assign_to_clusters(df, clusters_df.limit(0)))} == {
        (None, None)
    }
    assert rows(assign_to_clusters(frame(VECTOR_SCHEMA), clusters_df)) == []


def test_saved_centroids_reproduce_cluster_assignments(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    centroids_path = f"{tmp_path}/centroids"
    main(["embedding_centroids", input_dir, centroids_path])
    main(
        [
            "cluster_members",
            input_dir,
            f"{tmp_path}/members",
            "--centroids",
            centroids_path,
        ]
    )
    result_df = read_parquet(spark, f"{tmp_path}/members").dropna()
    expected = run_sql(sql.EMBEDDING_CLUSTERS, input_dir).select(result_df.columns)
    assert_same_rows(result_df.toArrow(), expected)


def test_embedding_clusters_query_matches_sql(spark):
    actual = queries.embedding_clusters(spark, data_dir("sf0.01")).toArrow()
    assert_same_rows(actual, run_sql(sql.EMBEDDING_CLUSTERS, data_dir("sf0.01")))
