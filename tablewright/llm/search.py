"""Exact top-k inner product search with term-at-a-time scoring."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.llm.batches import as_column
from tablewright.operators.blocks import map_tiles
from tablewright.operators.ordering import top_k_per_group
from tablewright.runtime.concurrency import map_concurrently
from tablewright.runtime.sizing import num_blocks_for, task_slots

POSTINGS_PER_BLOCK = 1_000_000
SCORES_PER_BATCH = 131_072
# Terms present in at least this fraction of a block's rows are scored with dense row updates.
DENSE_SHARE = 0.125
OVERFLOW_MESSAGE = "These weights are too large for exact 64-bit scores"


def quantise(vector: Column | str, scale: int) -> Column:
    """Convert a dense vector to a sparse map of index to floor(scale * component), omitting zeros.

    Return null if the vector is null or contains a null or non-finite component.
    """
    values = as_column(vector).cast("array<double>")
    all_finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    entries = F.transform(
        values, lambda x, i: F.struct(i, F.floor(x * scale).alias("weight"))
    )
    return F.when(
        all_finite,
        F.map_from_entries(F.filter(entries, lambda entry: entry.weight != 0)),
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    key: str = "id",
    vector: str = "vector",
    exclude_self: bool = False,
    postings_per_block: int = POSTINGS_PER_BLOCK,
) -> DataFrame:
    """Return each query's top `k` inner products as `query_id`, `rank`, `candidate_id`, `score`.

    Both tables have an integer `key` and a `vector` that maps integer terms to integer weights;
    other columns are ignored. Every candidate is scored; those with no shared terms score 0. Ties
    are broken by ascending candidate key. With `exclude_self`, a query skips its own key.

    Rows with a null key or vector are dropped, and null weights count as 0. Duplicate candidates
    are ranked separately; queries with the same key share one ranking. An empty table yields no
    rows. A top-k score that overflows 64 bits raises an error instead of wrapping around.

    Both sides are hash-partitioned into blocks of about `postings_per_block` weights. Each task
    scores one block against another and emits `k` rows per query, which are then merged.
    """
    spark = queries.sparkSession
    inputs = [_prepare_vectors(df, key, vector) for df in (queries, candidates)]
    sizes = map_concurrently(
        spark, lambda df: df.selectExpr("sum(size(terms) + 1)").first()[0], inputs
    )
    query_blocks, candidate_blocks = (
        num_blocks_for(size or 0, postings_per_block) for size in sizes
    )
    grid = {0: (query_blocks, max(candidate_blocks, task_slots(spark) // query_blocks))}

    def search_tile(
        query_block: pa.Table, candidate_block: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        return _search_tile(query_block, candidate_block.sort_by("id"), k, exclude_self)

    tile_top_k = map_tiles(
        *inputs, grid, search_tile, "query_id long, candidate_id long, score long"
    )
    merged = top_k_per_group(
        tile_top_k, ["query_id"], [F.desc("score"), F.asc("candidate_id")], k
    )
    score = F.coalesce("score", F.raise_error(OVERFLOW_MESSAGE)).alias("score")
    return merged.select(
        "query_id", F.col("place").alias("rank"), "candidate_id", score
    )


def _prepare_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    # Exploding a one-element array computes the vector once, for the filter and both columns.
    vector_expr = F.explode(F.array(named(vector).cast("map<bigint, bigint>"))).alias(
        "vector"
    )
    valid_rows = df.select(named(key).cast("bigint").alias("id"), vector_expr).dropna()
    return valid_rows.selectExpr(
        "id", "map_keys(vector) AS terms", "map_values(vector) AS weights"
    )


class _Postings(NamedTuple):
    """An inverted index: term `i` has the rows and weights from `bounds[i]` to `bounds[i + 1]`."""

    terms: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> "_Postings":
        term_lists = block["terms"].combine_chunks()
        terms = term_lists.flatten().to_numpy()
        weights = block["weights"].combine_chunks().flatten().fill_null(0).to_numpy()
        rows = np.repeat(np.arange(len(block)), term_lists.value_lengths().to_numpy())
        order = np.argsort(terms, kind="stable")
        unique_terms, offsets = np.unique(terms[order], return_index=True)
        return cls(
            unique_terms, np.append(offsets, len(terms)), rows[order], weights[order]
        )

    def at(self, term_index: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.bounds[term_index], self.bounds[term_index + 1])
        return self.rows[span], self.weights[span]

    def longest_norm(self) -> float:
        return np.sqrt(
            np.bincount(self.rows, self.weights.astype(float) ** 2).max(initial=0)
        )


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_self: bool
) -> Iterator[pa.RecordBatch]:
    index = _Postings.of(candidates)
    candidate_ids = candidates["id"].to_numpy()
    max_norm = index.longest_norm()
    batch_size = max(1, SCORES_PER_BATCH // len(candidate_ids))
    for offset in range(0, len(queries), batch_size):
        batch = queries.slice(offset, batch_size)
        query_postings = _Postings.of(batch)
        query_ids = batch["id"].to_numpy()
        # If any score could overflow 64 bits, use Python integers to check whether a top-k one does.
        score_bound = int(query_postings.longest_norm() * max_norm) * 2 + 1
        scores = np.zeros(
            (len(batch), len(candidate_ids)),
            np.int64 if score_bound < 2**63 else object,
        )
        _accumulate_scores(
            query_postings._replace(
                weights=query_postings.weights.astype(scores.dtype)
            ),
            index,
            scores,
        )
        excluded = (query_ids[:, None] == candidate_ids) & exclude_self
        scores[excluded] = -score_bound
        rows, columns = np.nonzero(
            _top_k_mask(scores, min(k, len(candidate_ids))) & ~excluded
        )
        top_scores = scores[rows, columns]
        if top_scores.max(initial=0) >= 2**63:
            raise OverflowError(OVERFLOW_MESSAGE)
        # Emit scores below the int64 range as null; other blocks may still outrank them.
        below_min = top_scores < -(2**63)
        top_scores = pa.array(
            np.where(below_min, 0, top_scores).astype(np.int64), mask=below_min
        )
        arrays = [query_ids[rows], candidate_ids[columns], top_scores]
        yield pa.record_batch(arrays, names=["query_id", "candidate_id", "score"])


def _accumulate_scores(
    query_postings: _Postings, index: _Postings, scores: np.ndarray
) -> None:
    """Add the products of query and candidate weights for each shared term to `scores` in place."""
    positions = np.searchsorted(index.terms, query_postings.terms)
    for i in np.flatnonzero(
        positions < np.searchsorted(index.terms, query_postings.terms, "right")
    ):
        (query_rows, query_weights), (rows, weights) = query_postings.at(i), index.at(
            positions[i]
        )
        if len(rows) < DENSE_SHARE * scores.shape[1]:
            scores[np.ix_(query_rows, rows)] += np.outer(query_weights, weights)
        else:
            dense_weights = np.zeros(scores.shape[1], np.int64)
            dense_weights[rows] = weights
            scores[query_rows] += np.outer(query_weights, dense_weights)


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Mark each row's `k` highest scores without sorting; ties go to the earlier column."""
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > threshold
    tied = scores == threshold
    return above | (
        tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
    )
