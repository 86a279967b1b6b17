"""K-means (Lloyd's algorithm) for embeddings, using integer arithmetic for exact reproducibility.

Each iteration builds a vantage-point tree over the centroids and broadcasts it. Tasks use it to
assign their vectors and emit one partial sum per cluster and dimension, so vectors are never
shuffled and a dominant cluster causes no skew.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.functions.vectors import to_matrix
from tablewright.llm.batches import as_column
from tablewright.llm.vantage import VantagePointTree, upcast_to_avoid_overflow
from tablewright.runtime.frames import local_frame
from tablewright.runtime.storage import materialise, replace_materialised

# The centroids are broadcast, and summed in every task; this many components take 128 MB.
MAX_CENTROID_VALUES = 16_000_000
MEMBERSHIP_SCHEMA = "cluster int, distance bigint"
CLUSTERS_SCHEMA = "cluster int, centroid array<bigint>, size bigint, inertia bigint"


class Clustering(NamedTuple):
    """The result of a k-means run.

    `members` holds each vector's key, `cluster` and squared `distance`. `clusters` follows
    `CLUSTERS_SCHEMA`.
    """

    members: DataFrame
    clusters: DataFrame
    inertia: int


def to_integer_vector(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x); null or non-finite components become null."""
    values = as_column(vector).cast("array<double>")
    return F.transform(
        values, lambda x: F.when(F.abs(x) < float("inf"), F.floor(x * scale))
    )


def cluster_vectors(
    df: DataFrame,
    width: int,
    k: int = 16,
    num_iterations: int = 3,
    key: str = "id",
    vector_col: str = "vector",
    seed: int = 1,
) -> Clustering:
    """Run k-means on the integer vectors that have exactly `width` components and no nulls.

    The initial centroids are the `k` vectors (or all, if fewer) with the smallest SHA-256 of
    `seed:key`. Duplicate keys are ordered by vector, and null keys sort last. Each iteration sets
    every centroid to the floor of its cluster's mean; empty clusters keep their centroid. Distance
    ties go to the lowest cluster id. Duplicate rows count separately, other columns are ignored,
    and input with no valid vectors returns no rows.

    Distances are exact. An error is raised if an output distance overflows 64 bits.
    """
    if k < 1 or k * width > MAX_CENTROID_VALUES:
        raise ValueError(
            f"k must be positive, and k times width at most {MAX_CENTROID_VALUES}"
        )
    # Exploding a one-element array computes the vector once, for both the filter and the result.
    vector_expr = F.explode(F.array(named(vector_col).cast("array<bigint>"))).alias(
        "vector"
    )
    is_valid = f"size(vector) = {width} AND size(array_compact(vector)) = {width}"
    points_df = materialise(
        df.select(named(key).alias("id"), vector_expr).filter(is_valid)
    )

    sample_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    initial_rows = (
        points_df.withColumn("draw", sample_hash)
        .orderBy(F.asc_nulls_last("draw"), "vector")
        .take(k)
    )
    centroids = np.array([row.vector for row in initial_rows], np.int64)
    for _ in range(num_iterations if initial_rows else 0):
        centroids = _update_centroids(points_df, centroids)

    assignment = nearest_centroid("vector", centroids).alias("found")
    members_df = replace_materialised(
        points_df, points_df.select("id", assignment).select("id", "found.*")
    )
    totals = (
        members_df.groupBy("cluster").agg(F.count("*"), F.sum("distance")).collect()
    )
    cluster_stats = {cluster: (size, inertia) for cluster, size, inertia in totals}
    clusters = [
        (n, row, *cluster_stats.get(n, (0, 0)))
        for n, row in enumerate(centroids.tolist())
    ]
    return Clustering(
        members_df.withColumnRenamed("id", key),
        local_frame(df.sparkSession, clusters, CLUSTERS_SCHEMA),
        sum(inertia for _, inertia in cluster_stats.values()),
    )


def assign_to_clusters(
    df: DataFrame, clusters_df: DataFrame, vector_col: str = "vector"
) -> DataFrame:
    """Assign vectors to the clusters of a previous run, in one pass without a shuffle.

    Keeps every row and adds or overwrites `cluster` and `distance`. Both are null if the vector has
    the wrong dimension or contains a null, or if there are no clusters. `clusters_df` may be a
    subset of the original clusters; ids are preserved, and ties go to the lowest id.
    """
    centroids_df = clusters_df.select("cluster", "centroid").dropna()
    if (
        centroids_df.agg(F.sum(F.size("centroid"))).first()[0] or 0
    ) > MAX_CENTROID_VALUES:
        raise ValueError(
            f"The centroids may hold at most {MAX_CENTROID_VALUES} components"
        )
    table = centroids_df.toArrow().sort_by("cluster")
    cluster_ids = table["cluster"].to_numpy()
    centroids = np.array(table["centroid"].to_pylist())
    assignment = F.lit(None).cast(f"struct<{MEMBERSHIP_SCHEMA}>")
    if len(centroids):
        tree = _broadcast_tree(centroids)
        values = named(vector_col).cast("array<bigint>")

        def assign(vectors: pa.Array) -> pa.Array:
            is_null = np.asarray(vectors.is_null())
            cluster, distance = (
                np.zeros(len(vectors), dtype) for dtype in (np.int32, np.int64)
            )
            if not is_null.all():
                indices, squared_distances = tree.value.nearest(
                    to_matrix(vectors.drop_null())
                )
                cluster[~is_null], distance[~is_null] = (
                    cluster_ids[indices],
                    squared_distances,
                )
            columns = [pa.array(column, mask=is_null) for column in (cluster, distance)]
            return pa.StructArray.from_arrays(columns, ["cluster", "distance"])

        width = centroids.shape[1]
        is_valid = (F.size(values) == width) & (
            F.size(F.array_compact(values)) == width
        )
        assignment = F.arrow_udf(assign, MEMBERSHIP_SCHEMA)(F.when(is_valid, values))
    return df.withColumns({name: assignment[name] for name in ("cluster", "distance")})


def nearest_centroid(vector: Column | str, centroids: np.ndarray) -> Column:
    """Return a struct of the nearest `cluster` and squared `distance`, or null without centroids.

    `vector` must be an integer vector with the centroids' dimension and no nulls.
    """
    if not len(centroids):
        return F.lit(None).cast(f"struct<{MEMBERSHIP_SCHEMA}>")
    tree = _broadcast_tree(centroids)

    def assign(vectors: pa.Array) -> pa.Array:
        clusters, distances = tree.value.nearest(to_matrix(vectors))
        columns = {
            "cluster": clusters.astype(np.int32),
            "distance": distances.astype(np.int64),
        }
        return pa.record_batch(columns).to_struct_array()

    return F.arrow_udf(assign, MEMBERSHIP_SCHEMA)(
        as_column(vector).cast("array<bigint>")
    )


def _update_centroids(points_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the centroids after one iteration. An appended column of ones counts cluster sizes."""
    tree = _broadcast_tree(centroids)
    shape = (len(centroids), centroids.shape[1] + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, object)
        for batch in filter(len, batches):
            vectors = to_matrix(batch["vector"])
            clusters, _ = tree.value.nearest(vectors)
            order = np.argsort(clusters)
            cluster_ids, group_starts = np.unique(clusters[order], return_index=True)
            augmented = upcast_to_avoid_overflow(
                np.c_[vectors[order], np.ones(len(order), np.int64)]
            )
            sums[cluster_ids] += np.add.reduceat(augmented, group_starts).astype(object)
        flat_indices = np.flatnonzero(sums)
        totals = pa.array(sums.ravel()[flat_indices].tolist(), pa.decimal128(38))
        yield pa.record_batch({"cell": flat_indices, "total": totals})

    partial_sums_df = points_df.select("vector").mapInArrow(
        compute_partial_sums, "cell bigint, total decimal(38, 0)"
    )
    totals_table = (
        partial_sums_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    tree.destroy()
    sums = np.zeros(shape, object)
    sums.ravel()[totals_table["cell"].to_numpy()] = list(
        map(int, totals_table["total"].to_pylist())
    )
    new_centroids = centroids.copy()
    non_empty = sums[:, -1] > 0
    new_centroids[non_empty] = sums[non_empty, :-1] // sums[non_empty, -1:]
    return new_centroids


def _broadcast_tree(centroids: np.ndarray) -> Broadcast:
    return SparkSession.active().sparkContext.broadcast(VantagePointTree(centroids))
