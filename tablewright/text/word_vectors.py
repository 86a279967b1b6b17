"""Skip-gram word vectors (Mikolov et al., 2013) and nearest-neighbour lookup.

The corpus is aggregated once into a table of word-context co-occurrence counts, which is
partitioned into tiles. In each stage, every tile trains local versions of its word and context
vectors, and these are then averaged across tiles. Vectors stay in DataFrames throughout, so unlike
with MLlib's Word2Vec no process ever holds the whole vocabulary. A task keeps its tile's vectors
in memory, and streams the momentum buffers and pairs through local disk.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.functions.numbers import round_for_ranking
from tablewright.functions.vectors import (
    dot,
    from_matrix,
    to_matrix,
    unit_vector,
    vector_literal,
)
from tablewright.ml.neighbours.cells import group_indices_by_value
from tablewright.operators.blocks import MAX_BLOCK_TASKS
from tablewright.operators.ordering import top_k
from tablewright.runtime.concurrency import map_concurrently
from tablewright.runtime.frames import union_all
from tablewright.runtime.sizing import num_blocks_for, deterministic_num_blocks
from tablewright.runtime.spools import DiskBackedArray
from tablewright.runtime.storage import materialise, replace_materialised
from tablewright.text.skipgram import PAIRS_PER_SLICE, build_pair_batches, train_tile
from tablewright.text.words import word_counts

MIN_PAIRS_PER_TILE = 20_000
MAX_PAIRS_PER_TILE = 2_500_000
WORDS_PER_BLOCK = 200_000
PASSES_PER_STAGE = 10
# Arrow batches are sized by row count, so short rows keep them small.
PAIRS_PER_ROW, VERSIONS_PER_BATCH = 64, 10_000
INIT_SCALE = 0.035
VECTOR_SCHEMA = "is_context boolean, id bigint, vector array<float>"


def train_word_vectors(
    sentences: DataFrame,
    vector_size: int = 100,
    window: int = 5,
    min_count: int = 2,
    epochs: int = 50,
    seed: int = 42,
) -> DataFrame:
    """Train a vector for each word that occurs at least `min_count` times in the `words` column.

    Returns (`word`, `occurrences`, `vector`). Context windows never cross sentence boundaries.
    Each result is the mean of the word's centre and context vectors, so words that co-occur or
    appear in similar contexts get similar vectors.
    """
    counts = word_counts(sentences.select(F.explode("words").alias("word")))
    frequent = counts.where(F.col("occurrences") >= min_count).withColumn(
        "id", F.xxhash64("word")
    )
    vocabulary, pairs = map_concurrently(
        sentences.sparkSession,
        materialise,
        [frequent, count_cooccurrences(sentences, window)],
    )
    tiles = _TileGrid(pairs, vocabulary.count())

    initial_vector = F.transform(
        F.sequence(F.lit(1), F.lit(vector_size)),
        lambda dim: (F.xxhash64(F.lit(seed), "id", dim) * (INIT_SCALE / 2**63)).cast(
            "float"
        ),
    )
    vectors = vocabulary.select(
        F.explode(F.lit([False, True])).alias("is_context"),
        "id",
        initial_vector.alias("vector"),
    )
    learning_rates = (1 - epoch / epochs for epoch in range(epochs))
    for stage, stage_rates in enumerate(batched(learning_rates, PASSES_PER_STAGE)):
        vectors = replace_materialised(
            vectors, tiles.train(vectors, stage_rates, (seed, stage))
        )

    mean = F.zip_with(
        F.first("vector"), F.last("vector"), lambda a, b: ((a + b) / 2).cast("float")
    )
    return vocabulary.join(vectors.groupBy("id").agg(mean.alias("vector")), "id").drop(
        "id"
    )


def count_cooccurrences(sentences: DataFrame, window: int) -> DataFrame:
    """Count word pairs within `window` positions of each other, keyed by hashes `a` <= `b`.

    Counts are down-weighted by distance, matching the effect of a randomly sized window.
    """
    return (
        sentences.selectExpr("transform(words, word -> xxhash64(word)) AS ids")
        .selectExpr("ids", f"explode(sequence(1, {window})) AS gap")
        .where("size(ids) > gap")
        .selectExpr(
            "gap", "inline(arrays_zip(ids, slice(ids, gap + 1, size(ids)))) AS (x, y)"
        )
        .dropna()
        .groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .agg(F.expr(f"float(sum({window + 1} - gap) / {window}) AS count"))
    )


class _TileGrid:
    """Pair counts in both directions, hash-partitioned into a grid of word and context blocks.

    This limits skew by spreading a frequent word's pairs across a full row and column of tiles.
    """

    def __init__(self, pairs: DataFrame, words: int):
        target_tiles = deterministic_num_blocks(
            pairs.count(), MIN_PAIRS_PER_TILE, MAX_PAIRS_PER_TILE
        )
        self._columns = max(
            math.isqrt(target_tiles), num_blocks_for(words, WORDS_PER_BLOCK)
        )
        self._rows = max(num_blocks_for(target_tiles, self._columns), self._columns)
        self._count = self._rows * self._columns
        versions = words * (self._rows + self._columns)
        self._lots = num_blocks_for(versions, self._count * VERSIONS_PER_BATCH)
        directed = pairs.selectExpr("stack(2, a, b, b, a) AS (id, context)", "count")
        context_lists = directed.groupBy(
            F.expr(f"{self._tile('id', 'context')} AS tile"), "id"
        ).agg(F.sort_array(F.collect_list(F.struct("context", "count"))).alias("met"))
        starts = F.sequence(F.lit(1), F.size("met"), F.lit(PAIRS_PER_ROW))
        slices = F.transform(starts, lambda start: F.slice("met", start, PAIRS_PER_ROW))
        chunks = context_lists.select(
            "tile", "id", F.posexplode(slices).alias("piece", "met")
        )
        unzip_exprs = ("met.context AS contexts", "met.count AS counts")
        self._pairs = materialise(
            chunks.selectExpr("tile", "id", "piece", *unzip_exprs)
        )

    def train(
        self, vectors: DataFrame, learning_rates: Sequence[float], seed: Sequence[int]
    ) -> DataFrame:
        """Train each tile for one pass per learning rate, and return the averaged vectors."""

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tile, sections in groupby(
                _split_tile_sections(batches), lambda batch: batch["tile"][0].as_py()
            ):
                yield from _train_tile_sections(
                    sections, learning_rates, np.random.default_rng([*seed, tile])
                )

        replicas = vectors.selectExpr(
            "*",
            f"explode(sequence(0, IF(is_context, {self._rows}, {self._columns}) - 1)) AS other",
        ).selectExpr(
            *vectors.columns,
            f"IF(is_context, {self._tile('other', 'id')}, {self._tile('id', 'other')}) AS tile",
        )
        # Use empty arrays because Spark converts runs of null arrays to Arrow much more slowly.
        replicas = replicas.withColumns(
            dict.fromkeys(["contexts", "counts"], F.array())
        )
        num_partitions = min(self._count, MAX_BLOCK_TASKS)
        versions = (
            union_all([replicas, self._pairs.withColumn("vector", F.array())])
            .repartitionById(num_partitions, "tile")
            .sortWithinPartitions("tile", F.asc_nulls_last("is_context"), "id", "piece")
            .mapInArrow(train_partition, f"{VECTOR_SCHEMA}, evidence float")
            .withColumn("share", F.pmod("id", F.lit(self._count)).cast("int"))
            .withColumn("lot", F.pmod(F.xxhash64("id"), F.lit(self._lots)))
        )
        buckets = versions.repartitionById(num_partitions, "share").groupBy(
            "share", "lot"
        )
        return buckets.applyInArrow(_average_vectors, VECTOR_SCHEMA)

    def _tile(self, word_col: str, context_col: str) -> str:
        rows, columns = self._rows, self._columns
        return f"int(pmod({word_col}, {rows}) * {columns} + pmod({context_col}, {columns}))"


def _split_tile_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split sorted batches wherever a tile's vector rows or pair rows begin."""
    for batch in batches:
        section_ids = 2 * batch["tile"].to_numpy() + np.asarray(
            batch["piece"].is_valid()
        )
        yield from (
            batch[rows[0] : rows[-1] + 1]
            for _, rows in group_indices_by_value(section_ids)
        )


def _train_tile_sections(
    sections: Iterator[pa.RecordBatch],
    learning_rates: Sequence[float],
    rng: np.random.Generator,
) -> Iterator[pa.RecordBatch]:
    """Train one tile and yield its local vectors, with their co-occurrence totals as `evidence`."""
    groups = groupby(sections, lambda section: section["piece"][0].is_valid)
    has_no_vectors, vector_batches = next(groups)
    if has_no_vectors:
        return
    is_context, ids, matrix = _load_vectors(vector_batches)
    num_words = len(ids) - is_context.sum()
    _, pairs = next(groups, (True, ()))
    local_pairs = _iter_local_pairs(
        pairs, pd.Index(ids[:num_words]), pd.Index(ids[num_words:])
    )
    pair_batches = build_pair_batches(local_pairs, num_words, len(ids) - num_words)
    weights = np.concatenate(
        train_tile(
            matrix[:num_words], matrix[num_words:], pair_batches, learning_rates, rng
        )
    )
    versions = {
        "is_context": is_context,
        "id": ids,
        "vector": from_matrix(matrix),
        "evidence": weights,
    }
    yield from pa.table(versions).to_batches(VERSIONS_PER_BATCH)


def _load_vectors(
    batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Load context flags, ids and vectors, concatenating on disk to avoid a second copy in RAM."""
    is_context = DiskBackedArray(np.bool_)
    ids = DiskBackedArray(np.int64)
    values = DiskBackedArray(np.float32)
    for batch in batches:
        is_context.extend(np.asarray(batch["is_context"]))
        ids.extend(batch["id"].to_numpy())
        values.extend(to_matrix(batch["vector"]).ravel())
    return is_context[:], ids[:], values[:].reshape(len(ids), -1)


def _iter_local_pairs(
    pairs: Iterable[pa.RecordBatch], words: pd.Index, contexts: pd.Index
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of tile-local row indices and counts, skipping out-of-vocabulary words."""
    for batch in pairs:
        for chunk in pa.table(batch).to_batches(PAIRS_PER_SLICE // PAIRS_PER_ROW):
            word_indices = words.get_indexer(chunk["id"].to_numpy())
            word_rows = np.repeat(word_indices, chunk["counts"].value_lengths())
            context_rows = contexts.get_indexer(chunk["contexts"].flatten().to_numpy())
            valid = (word_rows >= 0) & (context_rows >= 0)
            yield word_rows[valid], context_rows[valid], chunk[
                "counts"
            ].flatten().to_numpy()[valid]


def _average_vectors(versions: pa.Table) -> pa.Table:
    """Average the tile-local vectors for each (`is_context`, `id`), weighted by `evidence`."""
    versions = versions.sort_by([("is_context", "ascending"), ("id", "ascending")])
    is_context = versions["is_context"].to_numpy()
    ids = versions["id"].to_numpy()
    group_starts = np.flatnonzero(
        np.append(True, (ids[1:] != ids[:-1]) | (is_context[1:] != is_context[:-1]))
    )
    weights = versions["evidence"].to_numpy().astype(float)[:, None] + 1e-6
    columns = to_matrix(versions["vector"]).T
    means = np.column_stack(
        [np.add.reduceat(col * weights[:, 0], group_starts) for col in columns]
    )
    means /= np.add.reduceat(weights, group_starts)
    keys = versions.select(["is_context", "id"]).take(group_starts)
    return keys.append_column("vector", from_matrix(means.astype(np.float32)))


def select_valid_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    """Select the key and double-precision `vector` of rows with a finite, non-zero vector."""
    values = named(vector_col).cast("array<double>")
    is_finite = F.forall(values, lambda value: F.abs(value) <= sys.float_info.max)
    valid_df = df.where(is_finite & F.exists(values, lambda value: value != 0))
    return valid_df.select(named(key_col), values.alias("vector"))


def find_nearest_words(
    df: DataFrame,
    query: object,
    k: int = 5,
    key_col: str = "word",
    vector_col: str = "vector",
) -> DataFrame:
    """Return the top `k` other entries by cosine similarity to `query`; empty if it is unknown."""
    entries = select_valid_vectors(df, key_col, vector_col)
    query_row = entries.where(named(key_col) == F.lit(query)).first()
    query_vector = np.array(query_row["vector"] if query_row else [])
    unit_query = vector_literal(query_vector / np.linalg.norm(query_vector))
    candidates = entries.where(
        (named(key_col) != F.lit(query)) & (F.size("vector") == len(query_vector))
    )
    cosine = dot(unit_vector(F.col("vector")), unit_query)
    scored = candidates.select(named(key_col), cosine.alias("similarity"))
    return top_k(scored, [round_for_ranking("similarity").desc(), named(key_col)], k)
