"""k-nearest-neighbour join using Euclidean distance.

Examples within the broadcast limit are broadcast, which avoids shuffling the queries by position.
Otherwise both sides are spatially partitioned. Each query searches its own cell first to get an
upper bound on the distance to its k-th neighbour, then searches only the cells within that bound.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import TIE_DECIMALS
from tablewright.functions.vectors import get_feature_dimension, to_matrix
from tablewright.ml.neighbours.cells import (
    CellPartitioner,
    PointBlock,
    group_indices_by_value,
    pad_squared_radius,
)
from tablewright.operators.blocks import append_columns, map_tiles
from tablewright.operators.joins import lookup_join
from tablewright.operators.ordering import top_k_per_group
from tablewright.operators.sampling import collect_sample
from tablewright.runtime.concurrency import map_concurrently
from tablewright.runtime.sizing import (
    num_blocks_for,
    broadcast_limit,
    repartition_if_small,
    deterministic_num_blocks,
)
from tablewright.runtime.storage import materialise

NEIGHBOURS = "array<struct<rounded:double,id:bigint,distance:double,label:double>>"
MIN_EXAMPLES_PER_CELL = 100
EXAMPLES_PER_CELL = 100_000
QUERIES_PER_TILE = 100_000
QUERIES_PER_BATCH = 10_000
NUMBERS_PER_BATCH = 250_000
SAMPLE_PER_CELL = 32
MAX_SAMPLED_NUMBERS = 16_000_000
MAX_GUEST_NUMBERS = 12_000_000
NEIGHBOURS_PER_TILE = 5_000_000
# Any k examples bound the k-th nearest distance, so an approximate search is enough for the bound.
BOUNDING_SLACK = 1.0


def with_neighbours(
    queries: DataFrame, examples: DataFrame, k: int, slack: float = 0.0
) -> DataFrame:
    """Add `neighbours`: each query's `k` nearest examples as (`id`, `distance`, `label`).

    Neighbours are sorted by distance rounded to nine decimals, with ties broken by the smaller
    id. The search is exact by default. A positive `slack` prunes more cells, and each distance is
    then at most 1 + slack times the true one (Arya et al., 1998). Approximate results depend on
    the cells, so they always use the partitioned plan, whose cells are determined by the data.
    """
    examples = _as_examples(examples)
    num_examples = examples.count()
    if not num_examples:
        return queries.withColumn("neighbours", F.array().cast(NEIGHBOURS))

    if slack or not _can_broadcast(examples, num_examples):
        return _partitioned_search(queries, examples, k, slack)
    searcher = _BlockSearcher(examples.toArrow(), k, slack)
    return append_columns(
        repartition_if_small(queries),
        lambda batch: [searcher.neighbours(batch)],
        f"neighbours {NEIGHBOURS}",
    )


def with_self_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Run `with_neighbours` as an exact self-join, optimised for large `k`.

    With large `k` the neighbour lists are far larger than the points, so this avoids shuffling
    or materialising them. Each searched cell emits only the ids of the candidates to replicate to
    the query's own cell, and each cell then computes its final lists locally.
    """
    examples = _as_examples(points)
    num_examples = examples.count()
    if not num_examples or _can_broadcast(examples, num_examples):
        return with_neighbours(points, points, k)
    partitioner, partitioned = _partition_candidates(examples, k)

    def compute_radii(
        query_block: pa.Table, example_block: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        point_block = _build_point_block(example_block, k)
        for batch in _batch_queries(query_block):
            _, _, radius = point_block.candidates(
                to_matrix(batch["features"]), BOUNDING_SLACK
            )
            yield batch.select(["features", "cell"]).append_column(
                "radius", pa.array(radius)
            )

    def find_candidates(
        query_block: pa.Table, example_block: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        point_block = _build_point_block(example_block, k)
        ids = example_block["id"].to_numpy()
        for batch in _batch_queries(query_block):
            radius = batch["radius"].to_numpy()
            query_idx, point_idx, _ = point_block.candidates(
                to_matrix(batch["features"]), radius=radius
            )
            for home_cell, pair_idx in group_indices_by_value(
                batch["home"].to_numpy()[query_idx]
            ):
                candidate_ids = ids[np.flatnonzero(np.bincount(point_idx[pair_idx]))]
                yield pa.record_batch(
                    {
                        "id": candidate_ids,
                        "cell": np.full(len(candidate_ids), home_cell),
                    }
                )

    bounds_schema = "features array<double>, cell int, radius double"
    bounds = _map_cells(
        partitioned.select("features", "cell"),
        partitioned,
        compute_radii,
        bounds_schema,
    )
    radii = bounds.groupBy("features", "cell").agg(F.min("radius").alias("radius"))
    probes = _replicate_to_nearby_cells(
        radii.withColumn("home", F.col("cell")), partitioner, 0.0
    )
    replica_ids = _map_cells(
        probes, partitioned, find_candidates, "id bigint, cell int"
    ).distinct()
    candidates = materialise(
        partitioned.unionByName(partitioned.drop("cell").join(replica_ids, "id"))
    )
    queries = points.select(
        F.col("id").cast("bigint"), "features", F.struct("*").alias("point")
    )
    result = with_cell_neighbours(
        materialise(with_cell(queries, partitioner)), candidates, k
    )
    return result.select("point.*", "neighbours")


def with_cell_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Add each query's `k` nearest `neighbours` among the candidates in the same `cell`.

    Both inputs are read twice, so materialise them first. Queries must have a unique `id`. The
    neighbour lists are shuffled only if a cell has more candidates than fit in one task.
    """
    columns = queries.columns
    max_candidates = MAX_GUEST_NUMBERS // (get_feature_dimension(candidates) + 2)

    def search_tile(
        query_block: pa.Table, candidate_block: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        searcher = _BlockSearcher(candidate_block, k, 0.0)
        for batch in _batch_queries(query_block.select(columns)):
            yield batch.append_column("neighbours", searcher.neighbours(batch))

    query_counts, candidate_counts = map_concurrently(
        queries.sparkSession, _count_rows_by_cell, [queries, candidates]
    )
    block_counts = {
        cell: (
            max(
                num_blocks_for(num_queries, QUERIES_PER_TILE),
                num_blocks_for(num_queries * k, NEIGHBOURS_PER_TILE),
            ),
            num_blocks_for(candidate_counts[cell], max_candidates),
        )
        for cell, num_queries in query_counts.items()
    }
    schema = f"{queries.schema.toDDL()}, neighbours {NEIGHBOURS}"
    tile_results = map_tiles(
        queries, candidates, block_counts, search_tile, schema, group="cell"
    )
    if max(candidate_counts.values()) <= max_candidates:
        return tile_results
    first_values = (F.first(name).alias(name) for name in columns if name != "id")
    return (
        tile_results.groupBy("id")
        .agg(*first_values, _merge_neighbours(k))
        .select(*tile_results.columns)
    )


def explode_neighbours(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode `with_neighbours` output into rows of `place`, `neighbour_id` and `distance`."""
    return df.select(*keep_columns, F.posexplode("neighbours")).selectExpr(
        *keep_columns,
        "pos + 1 AS place",
        "col.id AS neighbour_id",
        "col.distance AS distance",
    )


class _BlockSearcher:
    """Nearest-neighbour search over one block of examples, for Arrow batches of queries."""

    def __init__(self, examples: pa.Table, k: int, slack: float):
        self._ids = examples["id"].to_numpy()
        self._labels = examples["label"].to_numpy()
        self._block = _build_point_block(examples, k)
        self._slack = slack

    def neighbours(
        self, batch: pa.RecordBatch, radius: np.ndarray | float = np.inf
    ) -> pa.Array:
        query_idx, point_idx, distances = self._block.search(
            to_matrix(batch["features"]), self._slack, radius
        )
        entries = pa.StructArray.from_arrays(
            [
                distances.round(TIE_DECIMALS),
                self._ids[point_idx],
                distances,
                self._labels[point_idx],
            ],
            ["rounded", "id", "distance", "label"],
        )
        offsets = np.searchsorted(query_idx, np.arange(batch.num_rows + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, entries)


def _build_point_block(examples: pa.Table, k: int) -> PointBlock:
    return PointBlock(examples["id"].to_numpy(), to_matrix(examples["features"]), k)


def _batch_queries(queries: pa.Table) -> list[pa.RecordBatch]:
    max_rows = num_blocks_for(NUMBERS_PER_BATCH, max(len(queries["features"][0]), 1))
    return queries.combine_chunks().to_batches(min(QUERIES_PER_BATCH, max_rows))


def _as_examples(points: DataFrame) -> DataFrame:
    label = (F.col("label") if "label" in points.columns else F.lit(0)).cast("double")
    return points.select(F.col("id").cast("bigint"), "features", label.alias("label"))


def _can_broadcast(examples: DataFrame, rows: int) -> bool:
    return rows * (get_feature_dimension(examples) + 2) * 8 <= broadcast_limit(
        examples.sparkSession
    )


def _partition_candidates(
    examples: DataFrame, k: int
) -> tuple[CellPartitioner, DataFrame]:
    """Return a fitted partitioner and the candidate examples, materialised with their `cell`."""
    # Among duplicate vectors, only the k with the smallest ids can be selected as neighbours.
    candidates = materialise(
        top_k_per_group(examples, ["features"], [F.col("id")], k).drop("place")
    )
    num_candidates = candidates.count()
    num_cells = deterministic_num_blocks(
        num_candidates, MIN_EXAMPLES_PER_CELL, EXAMPLES_PER_CELL
    )
    partitioner = fit_cell_partitioner(candidates, num_candidates, num_cells)
    return partitioner, materialise(with_cell(candidates, partitioner))


def _merge_neighbours(k: int) -> Column:
    return F.slice(F.sort_array(F.flatten(F.collect_list("neighbours"))), 1, k).alias(
        "neighbours"
    )


def _partitioned_search(
    queries: DataFrame, examples: DataFrame, k: int, slack: float
) -> DataFrame:
    (partitioner, partitioned), top_k_agg = _partition_candidates(
        examples, k
    ), _merge_neighbours(k)
    distinct_queries = with_cell(queries.select("features").distinct(), partitioner)
    home_results = materialise(
        search_cells(
            distinct_queries.withColumn("radius", F.lit(np.inf)), partitioned, k, slack
        )
        .groupBy("features", "cell")
        .agg(top_k_agg)
    )
    radius = F.coalesce(F.get("neighbours", k - 1)["distance"], F.lit(np.inf))
    probes = _replicate_to_nearby_cells(
        home_results.select("features", "cell", radius.alias("radius")),
        partitioner,
        slack,
    )
    nearby_results = search_cells(probes, partitioned, k, slack).filter(
        F.size("neighbours") > 0
    )

    merged = home_results.union(nearby_results).groupBy("features").agg(top_k_agg)
    return lookup_join(queries, materialise(merged), "features")


def fit_cell_partitioner(
    points: DataFrame, rows: int, num_cells: int
) -> CellPartitioner:
    """Fit a partitioner of about `num_cells` balanced cells on a bounded sample of `rows` points."""
    return build_cell_partitioner(sample_for_cells(points, rows, num_cells))


def sample_for_cells(points: DataFrame, rows: int, num_cells: int) -> np.ndarray:
    """Collect a bounded random sample of feature vectors for fitting `num_cells` cells."""
    sample_size = min(
        num_cells * SAMPLE_PER_CELL,
        MAX_SAMPLED_NUMBERS // max(get_feature_dimension(points), 1),
    )
    return to_matrix(
        collect_sample(points.select("id", "features"), "id", sample_size, rows)[
            "features"
        ]
    )


def build_cell_partitioner(sample: np.ndarray) -> CellPartitioner:
    """Build a partitioner with about `SAMPLE_PER_CELL` sampled points per cell."""
    return CellPartitioner(sample, SAMPLE_PER_CELL * 5 // 4, SAMPLE_PER_CELL // 4)


def with_cell(points: DataFrame, cells: CellPartitioner) -> DataFrame:
    """Add the `cell` that contains each row's feature vector."""
    return append_columns(
        points,
        lambda batch: [pa.array(cells.locate(to_matrix(batch["features"])))],
        "cell int",
    )


def _replicate_to_nearby_cells(
    queries: DataFrame, cells: CellPartitioner, slack: float
) -> DataFrame:
    """Replicate each query to every other cell within its search radius."""

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["features"])
            squared_radii = pad_squared_radius(
                batch["radius"].to_numpy() ** 2, (points**2).sum(axis=1)
            )
            for cell, query_idx in cells.nearby(
                points, batch["cell"].to_numpy(), squared_radii, slack
            ):
                cell_column = pa.array(np.full(len(query_idx), cell, dtype=np.int32))
                yield batch.take(query_idx).set_column(1, "cell", cell_column)

    return queries.mapInArrow(replicate, queries.schema)


def search_cells(
    queries: DataFrame, examples: DataFrame, k: int, slack: float
) -> DataFrame:
    """Find each query's neighbours within its `cell`, splitting both sides of oversized cells."""

    def search_tile(
        query_block: pa.Table, example_block: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        searcher = _BlockSearcher(example_block, k, slack)
        for batch in _batch_queries(query_block):
            neighbours = searcher.neighbours(batch, batch["radius"].to_numpy())
            yield batch.select(["features", "cell"]).append_column(
                "neighbours", neighbours
            )

    schema = f"features array<double>, cell int, neighbours {NEIGHBOURS}"
    return _map_cells(queries, examples, search_tile, schema)


def _map_cells(
    queries: DataFrame, examples: DataFrame, search_tile: Callable, schema: str
) -> DataFrame:
    queries = materialise(queries.withColumn("id", F.xxhash64("features")))
    query_counts, example_counts = map_concurrently(
        queries.sparkSession, _count_rows_by_cell, [queries, examples]
    )
    block_counts = {
        cell: (
            num_blocks_for(num_queries, QUERIES_PER_TILE),
            num_blocks_for(example_counts[cell], 2 * EXAMPLES_PER_CELL),
        )
        for cell, num_queries in query_counts.items()
    }
    return map_tiles(queries, examples, block_counts, search_tile, schema, group="cell")


def _count_rows_by_cell(df: DataFrame) -> dict[int, int]:
    """Collect row counts per cell. The result size is bounded by the partitioner's sample size."""
    return dict(df.groupBy("cell").count().collect())
