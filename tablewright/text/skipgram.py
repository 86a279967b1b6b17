"""Gradient updates for skip-gram with negative sampling, on one tile of co-occurrence counts.

The objective depends on the corpus only through its word-context co-occurrence counts (Levy and
Goldberg, 2014). One step over those counts is therefore equivalent to a full pass over the text.
"""

from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np

from tablewright.runtime.spools import DiskBackedArray

NEGATIVES_PER_PAIR = 5
NOISE_EXPONENT = 0.75
# All rows in a step share the negative samples, so their term is a single matrix product.
SHARED_NOISE_SAMPLES = 128
MOMENTUM = 0.5
LONGEST_STEP = 0.15
PAIRS_AT_ONCE = 2048
# A tile's pairs stay on disk. They are read in slices and packed one window at a time.
PAIRS_PER_SLICE = 65_536
SLOTS_PER_WINDOW = 1_048_576
# Vectors are updated one band of rows at a time to avoid tile-sized temporary arrays.
ROWS_PER_BAND = 4096


class PairBatches:
    """Pair counts grouped by word or by context, in padded batches of similar-length rows."""

    def __init__(
        self,
        rows: DiskBackedArray,
        cols: DiskBackedArray,
        counts: DiskBackedArray,
        size: int,
    ):
        chunks = [
            slice(i, i + PAIRS_PER_SLICE) for i in range(0, len(rows), PAIRS_PER_SLICE)
        ]
        degrees = np.zeros(size, np.intp)
        row_sums = np.zeros(size)
        for chunk in chunks:
            degrees += np.bincount(rows[chunk], minlength=size)
            np.add.at(row_sums, rows[chunk], counts[chunk].astype(float))
        self.mass = row_sums.astype(np.float32)
        self.total = counts[:].sum()
        self.bands = [
            slice(i, i + ROWS_PER_BAND) for i in range(0, size, ROWS_PER_BAND)
        ]

        self._batches = []
        row_offsets = np.zeros(size, np.intp)
        end = 0
        for band in self.bands:
            longest_first = band.start + np.argsort(-degrees[band], kind="stable")
            pending = longest_first[: np.count_nonzero(degrees[band])]
            self._batches.append([])
            while len(pending):
                width = degrees[pending[0]]
                batch, pending = np.split(pending, [max(1, PAIRS_AT_ONCE // width)])
                row_offsets[batch] = end + width * np.arange(len(batch))
                self._batches[-1].append((batch, slice(end, end + width * len(batch))))
                end += width * len(batch)

        self._padded = DiskBackedArray(np.int32), DiskBackedArray(np.float32)
        for start in range(0, end, SLOTS_PER_WINDOW):
            length = min(SLOTS_PER_WINDOW, end - start)
            cursors = row_offsets - start
            window = np.zeros(length, np.int32), np.zeros(length, np.float32)
            overlaps = (cursors < length) & (cursors + degrees > 0)
            for chunk in chunks:
                row_ids = rows[chunk]
                order = np.flatnonzero(overlaps[row_ids])
                order = order[np.argsort(row_ids[order], kind="stable")]
                added = np.bincount(row_ids[order], minlength=size)
                slots = (cursors - added.cumsum() + added)[row_ids[order]] + np.arange(
                    len(order)
                )
                in_window = (slots >= 0) & (slots < length)
                for values, source in zip(window, (cols, counts)):
                    values[slots[in_window]] = source[chunk][order[in_window]]
                cursors += added
            for array, values in zip(self._padded, window):
                array.extend(values)

    def step(
        self,
        vectors: np.ndarray,
        fixed_vectors: np.ndarray,
        noise: np.ndarray,
        noise_counts: np.ndarray,
        band_index: int | None = None,
    ) -> np.ndarray:
        """Compute the gradient that moves `vectors` toward paired vectors and away from `noise`.

        `noise_counts` is how often each row appears in a negative pair. The gradient is normalised
        by frequency and clipped by norm, so common and rare words learn at the same rate.
        If `band_index` is given, only the rows of that entry in `bands` are returned.
        """
        band = slice(0, len(vectors)) if band_index is None else self.bands[band_index]
        gradient = _sigmoid(vectors[band] @ noise.T) @ noise
        gradient *= -NEGATIVES_PER_PAIR * noise_counts[band, None] / len(noise)
        for rows, span in (
            chain(*self._batches) if band_index is None else self._batches[band_index]
        ):
            cols, counts = (
                array[span].reshape(len(rows), -1) for array in self._padded
            )
            positives = fixed_vectors.take(cols, axis=0)
            errors = counts * _sigmoid(-(positives @ vectors[rows, :, None])[:, :, 0])
            gradient[rows - band.start] += (errors[:, None, :] @ positives)[:, 0]
        gradient /= (self.mass[band] + noise_counts[band])[:, None] / 2 + 1
        norms = np.sqrt(np.einsum("ij,ij->i", gradient, gradient))
        gradient /= np.maximum(1, norms / LONGEST_STEP)[:, None]
        return gradient


def build_pair_batches(
    pairs: Iterable[Sequence[np.ndarray]], words: int, contexts: int
) -> tuple[PairBatches, PairBatches]:
    """Batch chunks of (word rows, context rows, counts) by word and by context."""
    word_rows, context_rows, counts = arrays = (
        DiskBackedArray(np.int32),
        DiskBackedArray(np.int32),
        DiskBackedArray(np.float32),
    )
    for chunk in pairs:
        for array, values in zip(arrays, chunk):
            array.extend(values)
    by_word = PairBatches(word_rows, context_rows, counts, words)
    return by_word, PairBatches(context_rows, word_rows, counts, contexts)


def train_tile(
    words: np.ndarray,
    contexts: np.ndarray,
    pairs: tuple[PairBatches, PairBatches],
    learning_rates: Sequence[float],
    random: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Update both matrices in place, with one pass over the pairs per learning rate.

    `pairs` comes from `build_pair_batches`. Returns the tile's total co-occurrence count for each
    word and for each context.
    """
    by_word, by_context = pairs
    if not by_word.total:
        return by_word.mass, by_context.mass
    smoothed_counts = by_context.mass**NOISE_EXPONENT
    smoothed_counts *= by_word.total / smoothed_counts.sum()

    def sample_negatives(candidates: np.ndarray, weights: np.ndarray) -> np.ndarray:
        cum_weights = weights.cumsum(dtype=float)
        quantiles = (
            np.arange(SHARED_NOISE_SAMPLES) + random.random()
        ) / SHARED_NOISE_SAMPLES
        return candidates[np.searchsorted(cum_weights, quantiles * cum_weights[-1])]

    sides = (
        (by_word, words, contexts, smoothed_counts, by_word.mass),
        (by_context, contexts, words, by_word.mass, smoothed_counts),
    )
    velocities = {}
    for learning_rate in learning_rates:
        for side, vectors, fixed_vectors, noise_weights, noise_counts in sides:
            noise = sample_negatives(fixed_vectors, noise_weights)
            dim = vectors.shape[1]
            prev_velocities, velocities[side] = velocities.get(side), DiskBackedArray(
                vectors.dtype
            )
            for band_index, rows in enumerate(side.bands):
                velocity = side.step(
                    vectors, fixed_vectors, noise, noise_counts, band_index
                )
                velocity *= learning_rate
                if prev_velocities:
                    prev_velocity = prev_velocities[rows.start * dim : rows.stop * dim]
                    velocity += MOMENTUM * prev_velocity.reshape(velocity.shape)
                vectors[rows] += velocity
                velocities[side].extend(velocity.ravel())
    return by_word.mass, by_context.mass


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function to `scores` in place."""
    scores *= 0.5
    np.tanh(scores, out=scores)
    scores *= 0.5
    scores += 0.5
    return scores
