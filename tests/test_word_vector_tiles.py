"""Skip-gram training on a co-occurrence matrix tile, using synthetic counts."""

import tracemalloc

import numpy as np
import pytest

from tablewright.text import skipgram


def test_large_tile_uses_all_pairs_without_retaining_them_in_memory():
    size, rng = 1500, np.random.default_rng(6)
    counts = rng.integers(5, size=(size, size)).astype(np.float32)
    pairs = ((np.full(size, row), np.arange(size), counts[row]) for row in range(size))
    tracemalloc.start()
    pair_batches = skipgram.build_pair_batches(
        ([v[chunk[2] > 0] for v in chunk] for chunk in pairs), size, size
    )
    retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert retained_bytes < counts.size and peak_bytes < 10 * counts.size

    fixed_vectors = rng.normal(size=(size, 4))
    zeros = np.zeros((size, 4))
    for batches, pair_counts in zip(pair_batches, (counts, counts.T)):
        expected = (
            0.5
            * pair_counts
            @ fixed_vectors
            / (pair_counts.sum(axis=1, keepdims=True) / 2 + 1)
        )
        assert batches.step(
            zeros, fixed_vectors, zeros[:1], zeros[:, 0]
        ) == pytest.approx(expected)


def test_train_tile_has_low_memory_overhead(monkeypatch):
    size, rng = 60_000, np.random.default_rng(7)
    pairs = [(np.arange(size), rng.permutation(size), np.ones(size))]
    initial = (rng.normal(size=(2, size, 100)) / 50).astype(np.float32)

    def train() -> tuple[np.ndarray, int]:
        vectors = initial.copy()
        pair_batches = skipgram.build_pair_batches(pairs, size, size)
        tracemalloc.start()
        skipgram.train_tile(
            *vectors, pair_batches, [1.0, 0.5], np.random.default_rng(8)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return vectors, peak_bytes

    chunked, peak_bytes = train()
    assert peak_bytes < initial.nbytes / 4
    monkeypatch.setattr(skipgram, "ROWS_PER_BAND", size)
    assert np.allclose(chunked, train()[0], atol=1e-7) and not np.allclose(
        chunked, initial
    )
