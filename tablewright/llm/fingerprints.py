"""Weighted MinHash signatures for estimating generalised Jaccard similarity.

Uses consistent weighted sampling. For each sample, every term draws two Gamma(2, 1) variates and
one uniform variate, seeded by its hash. These quantise its weight to a level and assign it a key.
The sample is the term with the smallest key, paired with its level. Two weighted sets match on a
sample with probability sum(min(weights)) / sum(max(weights)) (Ioffe, "Improved Consistent
Sampling", 2010).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.llm.batches import (
    as_column,
    from_byte_buffer,
    map_text_batches,
    to_python_list,
    split_words,
)

NUM_SAMPLES = 64
# Each sample is stored as a hash of this size, giving a collision probability of 1 in 65,536.
SAMPLE_BYTES = 2
UNIFORMS_PER_SAMPLE = 5
GOLDEN_RATIO = np.uint32(0x9E3779B1)


def text_signature(
    text: Column | str, samples: int = NUM_SAMPLES, seed: int = 42
) -> Column:
    """Compute a binary signature from the lower-cased word counts of the full text.

    The signature depends only on the text, so it is comparable across tables and needs no shuffle.
    Null, empty and blank texts get an all-zero signature. No other column is read or modified, and
    empty input produces empty output.
    """

    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        row_ids, word_ids, words = split_words(pc.utf8_lower(texts))
        row_word_keys, counts = np.unique(
            row_ids * len(words) + word_ids, return_counts=True
        )
        row_ids, word_ids = np.divmod(row_word_keys, len(words))
        # Deduplicate (count, word) pairs across texts so their random draws are computed once.
        term_keys, term_indices = np.unique(
            counts * len(words) + word_ids, return_inverse=True
        )
        weights, word_ids = np.divmod(term_keys, len(words))
        row_lengths = np.bincount(row_ids, minlength=len(texts))
        return _compute_signatures(
            _hash_terms(words)[word_ids],
            weights,
            term_indices,
            row_lengths,
            samples,
            seed,
        )

    return map_text_batches(compute_batch_signatures, text, "binary")


def weighted_signature(
    weights: Column | str, samples: int = NUM_SAMPLES, seed: int = 42
) -> Column:
    """Compute a signature from a map of terms to real-valued weights, such as TF-IDF.

    Terms without a positive, finite weight are ignored. A null map is treated as empty.
    """

    def compute_batch_signatures(batch: pa.Array) -> pa.Array:
        terms, values = batch.flatten().flatten()
        term_indices = np.arange(len(terms))
        row_lengths = batch.value_lengths().fill_null(0).to_numpy()
        return _compute_signatures(
            _hash_terms(terms),
            values.to_numpy(),
            term_indices,
            row_lengths,
            samples,
            seed,
        )

    entries = F.map_entries(as_column(weights).cast("map<string, double>"))
    valid_entries = F.filter(
        entries, lambda entry: (entry.value > 0) & (entry.value < float("inf"))
    )
    return F.arrow_udf(compute_batch_signatures, "binary")(valid_entries)


def similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction (0 to 1) of matching samples, or null if either signature is null."""
    left, right, width = as_column(left), as_column(right), F.lit(SAMPLE_BYTES)
    num_matches = F.aggregate(
        F.sequence(F.lit(1), F.length(left), width),
        F.lit(0),
        lambda acc, pos: acc
        + (left.substr(pos, width) == right.substr(pos, width)).cast("int"),
    )
    return num_matches * SAMPLE_BYTES / F.length(left)


def _hash_terms(terms: pa.Array) -> np.ndarray:
    encoded = to_python_list(terms.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh64_intdigest, encoded), np.uint64, len(terms))


def _compute_signatures(
    hashes: np.ndarray,
    weights: np.ndarray,
    term_indices: np.ndarray,
    row_lengths: np.ndarray,
    samples: int,
    seed: int,
) -> pa.Array:
    """Compute one signature per row, where `row_lengths` splits `term_indices` into rows."""
    term_seeds = hashes.astype(np.uint32)
    term_ids = (hashes >> 32).astype(np.uint32)
    log_weights = np.log(weights).astype(np.float32)
    non_empty = row_lengths > 0
    row_starts = (row_lengths.cumsum() - row_lengths)[non_empty]
    signatures = np.zeros((len(row_lengths), samples), f"<u{SAMPLE_BYTES}")
    for sample in range(samples):
        uniform = [
            _hash_to_uniform(term_seeds, f"{seed}/{sample}/{n}")
            for n in range(UNIFORMS_PER_SAMPLE)
        ]
        step = -np.log(uniform[0] * uniform[1])
        scale = -np.log(uniform[2] * uniform[3])
        level = np.floor(log_weights / step + uniform[4])
        key = scale * np.exp(step * (uniform[4] - level - 1))
        sample_hash = (term_ids + level.view(np.uint32)) * GOLDEN_RATIO
        sample_hash = (sample_hash ^ sample_hash >> 16) * GOLDEN_RATIO
        # Positive floats sort by bit pattern, so the packed minimum holds the smallest key's hash.
        packed = key.view(np.uint32).astype(np.int64) << 32 | sample_hash
        selected_hashes = np.minimum.reduceat(
            packed.take(term_indices), row_starts
        ).astype(np.uint32)
        signatures[non_empty, sample] = selected_hashes >> 32 - 8 * SAMPLE_BYTES
    offsets = np.arange(len(row_lengths) + 1) * samples * SAMPLE_BYTES
    return from_byte_buffer(signatures.view(np.uint8).ravel(), offsets).cast(
        pa.binary()
    )


def _hash_to_uniform(seeds: np.ndarray, stream_id: str) -> np.ndarray:
    """Map each seed to a uniform value strictly between 0 and 1 using multiply-shift hashing."""
    multiplier = np.uint32(xxhash.xxh32_intdigest(stream_id.encode()) | 1)
    return ((seeds * multiplier >> 8) | 1).view(np.int32).astype(
        np.float32
    ) * np.float32(2**-24)
