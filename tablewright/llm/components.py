"""Connected components for graphs whose edge list and largest component do not fit in one task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.blocks import group_by_block
from tablewright.operators.joins import lookup_join
from tablewright.runtime.sizing import num_blocks_for
from tablewright.runtime.storage import materialise, replace_materialised

EDGES_PER_TASK = 500_000


def connected_components(
    df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each connected `node` to its component's smallest node, `root`; roots have no row.

    `df` is an edge list with two integer columns; nulls, duplicates and self-loops are ignored.
    Edges are directed to the smaller node, and blocks of about `edges_per_task` edges are
    contracted into stars. While stars from different blocks overlap, each edge is redirected to its
    target's smallest parent (pointer jumping) and the blocks are contracted again. These are the
    small-star and large-star steps of Kiveris et al. (2014); the iteration count is logarithmic in
    the longest path. Edges are partitioned by the larger node, so a high-degree root's edges are
    spread across all tasks.
    """
    directed_df = df.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    redirected_df = edges_df = materialise(
        directed_df.filter("node != root").distinct()
    )
    while True:
        num_blocks = num_blocks_for(edges_df.count(), edges_per_task)
        bucketed_df = redirected_df.withColumn(
            "block", F.pmod(F.xxhash64("node"), F.lit(num_blocks)).cast("int")
        )
        stars_df = group_by_block(bucketed_df, "block", num_blocks).applyInArrow(
            _contract_edges, edges_df.schema
        )
        edges_df = replace_materialised(edges_df, stars_df.distinct())
        if _is_star_forest(edges_df):
            return edges_df
        parents_df = edges_df.groupBy("node").agg(F.min("root")).toDF("root", "beyond")
        redirected_df = lookup_join(edges_df, parents_df, "root", how="left").select(
            "node", F.coalesce("beyond", "root").alias("root")
        )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, points)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees_df.filter("points AND links > 1").isEmpty()


def _contract_edges(block: pa.Table) -> pa.Table:
    """Contract a block's edges so each node points to the smallest node in its local component."""
    endpoints = np.concatenate([block["node"].to_numpy(), block["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    edges = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_root = nodes[parent] != nodes
    return pa.table({"node": nodes[non_root], "root": nodes[parent][non_root]})
