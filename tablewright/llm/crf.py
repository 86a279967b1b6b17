"""Span tagging with a linear-chain conditional random field (CRF; Lafferty et al., 2001).

Uses BIO tagging: each span kind has a begin state and an inside state. A token's emission score
for a state is the sum of the feature weights over its context window. The features are word shapes
and words that are frequent in the training data, such as "born" or "Street".
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm import chains
from tablewright.llm.batches import as_text
from tablewright.llm.chains import OUTSIDE
from tablewright.llm.word_shapes import (
    ENCODING,
    NUM_COARSE_SHAPES,
    NUM_SHAPES,
    Tokens,
    encode_spellings,
    tokenise,
)
from tablewright.operators.sampling import collect_sample

LABELLED_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"
MAX_EXAMPLES = 5000
# Number of tokens on each side that contribute to a token's emission score.
FEATURE_WINDOW_RADIUS = 3
MIN_WORD_COUNT, MAX_WORDS = 15, 2000
EPOCHS, EXAMPLES_PER_STEP, MIN_STEPS = 4, 100, 60
LEARNING_RATE, FIRST_ENERGY = 0.3, 1e-4
# Transitions get a stronger L2 penalty than emission weights, so a span only continues while its
# tokens support it.
WEIGHT_PENALTY, MOVE_PENALTY = 1e-4, 0.01
TOKENS_AT_ONCE, SPANS_AT_ONCE = 16_384, 1024
# Span confidence marginalises over all paths through the span plus this many tokens on each side.
CONTEXT = 8


@dataclass(frozen=True)
class SpanTagger:
    """A CRF with emission `weights` (offset, feature, state) and a transition matrix, `moves`.

    The features are, in order: word shapes, coarse shapes, the unknown word, and the vocabulary
    `words`. The states are `OUTSIDE`, then a begin and an inside state for each of `kinds`.

    A span's confidence is the marginal probability of its kind and exact boundaries. Raising
    `min_confidence` trades recall for precision; at 0, confidences are not computed.
    """

    kinds: tuple[str, ...]
    words: tuple[str, ...]
    weights: np.ndarray
    moves: np.ndarray
    min_confidence: float = 0.0

    def find(self, texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
        """Yield (row, kind, start, end) for each Viterbi-decoded span with a begin state."""
        tokens = tokenise(texts)
        windows = _Windows.of(tokens, self.words)
        positions, scores = self._undecided(windows)
        # Adding the row index leaves a gap between texts, so no sequence crosses a text boundary.
        is_sequence_start = (
            np.diff(positions + tokens.owners[positions], prepend=-2) > 1
        )
        lengths = np.diff(np.flatnonzero(np.append(is_sequence_start, True)))
        states = chains.viterbi(scores, lengths, self.moves)

        kind_ids = (states + 1) // 2
        is_begin = states % 2 == 1
        run_starts = np.flatnonzero(
            is_sequence_start | is_begin | (np.diff(kind_ids, prepend=-1) != 0)
        )
        run_ends = np.append(run_starts, len(states))[1:] - 1
        spans = np.c_[positions[run_starts], positions[run_ends], states[run_starts]][
            is_begin[run_starts]
        ]
        for batch_start in range(0, len(spans), SPANS_AT_ONCE):
            batch = spans[batch_start : batch_start + SPANS_AT_ONCE]
            if self.min_confidence:
                batch = batch[
                    self._confidences(batch, windows, tokens.owners)
                    >= self.min_confidence
                ]
            for first, last, state in batch:
                kind = self.kinds[state // 2]
                yield tokens.owners[first], kind, tokens.starts[first], tokens.ends[
                    last
                ]

    def _confidences(
        self, spans: np.ndarray, windows: "_Windows", row_ids: np.ndarray
    ) -> np.ndarray:
        """Return the marginal probability of each (first token, last token, begin state) span."""
        first_tokens, last_tokens, _ = spans.T
        context_starts = np.maximum(
            first_tokens - CONTEXT, row_ids.searchsorted(row_ids[first_tokens])
        )
        context_ends = np.minimum(
            last_tokens + CONTEXT + 1,
            row_ids.searchsorted(row_ids[first_tokens], "right"),
        )
        lengths = context_ends - context_starts
        positions = np.arange(lengths.sum()) + np.repeat(
            context_ends - lengths.cumsum(), lengths
        )
        scores = windows.scores(windows.tables(self.weights), positions)

        position, (first, last, state) = (
            positions[:, None],
            spans.T.repeat(lengths, axis=1)[:, :, None],
        )
        is_span_state = np.arange(len(self.moves)) == state + (position > first)
        disallowed = (first <= position) & (position <= last) & ~is_span_state | (
            position == last + 1
        ) & is_span_state
        constrained_log_z = chains.log_partitions(
            np.where(disallowed, -np.inf, scores), lengths, self.moves
        )
        return np.exp(
            constrained_log_z - chains.log_partitions(scores, lengths, self.moves)
        )

    def _undecided(self, windows: "_Windows") -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and emission scores of tokens that could belong to a span."""
        tables = windows.tables(self.weights)
        candidates = []
        all_positions = np.arange(len(windows.centres))
        for positions in np.array_split(
            all_positions, len(all_positions) // TOKENS_AT_ONCE + 1
        ):
            scores = windows.scores(tables, positions)
            is_candidate = ~chains.surely_outside(scores, self.moves)
            candidates.append((positions[is_candidate], scores[is_candidate]))
        positions, scores = map(np.concatenate, zip(*candidates))
        return positions, scores


def fit_tagger(labelled_df: DataFrame, limit: int = MAX_EXAMPLES) -> SpanTagger:
    """Fit a tagger by L2-regularised maximum likelihood on short texts in `LABELLED_SCHEMA`.

    Span offsets are in code points, end-exclusive, and a span covers the tokens that start inside
    it. Inputs with more than `limit` rows are sampled independently of row order. Null texts and
    null span lists are treated as empty, and spans with a null field are ignored. If there are no
    labelled spans, the tagger predicts none.
    """
    examples_df = labelled_df.select(as_text("text").alias("text"), "spans")
    keyed_df = examples_df.withColumn("key", F.xxhash64("text", "spans"))
    sample = collect_sample(keyed_df, "key", limit, labelled_df.count())
    texts = sample["text"].combine_chunks()
    spans = [
        [span for span in row or [] if span and None not in span.values()]
        for row in sample["spans"].to_pylist()
    ]
    kinds = sorted({span["kind"] for row in spans for span in row})
    vocabulary = _build_vocabulary(texts)
    num_states = 1 + 2 * len(kinds)
    weights = np.zeros(
        (
            2 * FEATURE_WINDOW_RADIUS + 1,
            NUM_SHAPES + NUM_COARSE_SHAPES + 1 + len(vocabulary),
            num_states,
        )
    )
    tagger = SpanTagger(
        tuple(kinds), vocabulary, weights, np.zeros((num_states, num_states))
    )
    if kinds:
        batch_slices = (
            slice(n, n + EXAMPLES_PER_STEP)
            for n in range(0, len(spans), EXAMPLES_PER_STEP)
        )
        _train(
            tagger,
            [Lesson.of(tagger, texts[rows], spans[rows]) for rows in batch_slices],
        )
    return tagger


def _build_vocabulary(texts: pa.Array) -> tuple[str, ...]:
    counts = pc.value_counts(tokenise(texts).spellings).to_pylist()
    ranked = sorted((-row["counts"], row["values"].decode(ENCODING)) for row in counts)
    return tuple(
        word for neg_count, word in ranked[:MAX_WORDS] if -neg_count >= MIN_WORD_COUNT
    )


def _train(tagger: SpanTagger, batches: Sequence["Lesson"]) -> None:
    """Train the tagger in place with AdaGrad, cycling through the mini-batches."""
    parameters = (tagger.weights, tagger.moves)
    penalties = (WEIGHT_PENALTY, MOVE_PENALTY)
    accumulators = [np.full_like(param, FIRST_ENERGY) for param in parameters]
    for step in range(max(EPOCHS * len(batches), MIN_STEPS)):
        gradients = batches[step % len(batches)].slopes(tagger)
        for param, accumulator, grad, penalty in zip(
            parameters, accumulators, gradients, penalties
        ):
            grad += penalty * param
            accumulator += grad**2
            param -= LEARNING_RATE * grad / np.sqrt(accumulator)


class _Windows(NamedTuple):
    """Context windows over tokens encoded as type ids, one per distinct (shape, word) pair.

    `types` is the sequence of type ids, padded around each text. `features` has one row per type,
    and the padding id is `len(features)`. `centres` holds each token's index in `types`.
    """

    types: np.ndarray
    centres: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, tokens: Tokens, vocabulary: Sequence[str]) -> "_Windows":
        word_ids = (
            pc.index_in(tokens.spellings, encode_spellings(vocabulary))
            .fill_null(-1)
            .to_numpy()
            + 1
        )
        encoded = pa.array(word_ids * NUM_SHAPES + tokens.shapes).dictionary_encode()
        word, shape = np.divmod(encoded.dictionary.to_numpy(), NUM_SHAPES)
        features = np.c_[
            shape,
            NUM_SHAPES + shape % NUM_COARSE_SHAPES,
            NUM_SHAPES + NUM_COARSE_SHAPES + word,
        ]
        centres = np.arange(len(word_ids)) + FEATURE_WINDOW_RADIUS * (tokens.owners + 1)
        types = np.full(
            centres.max(initial=0) + FEATURE_WINDOW_RADIUS + 1, len(features)
        )
        types[centres] = encoded.indices.to_numpy()
        return cls(types, centres, features)

    def around(self, positions: np.ndarray | slice) -> Iterator[np.ndarray]:
        """Yield the type ids at each window offset from the tokens at `positions`."""
        centres = self.centres[positions]
        return (
            self.types[centres + offset]
            for offset in range(-FEATURE_WINDOW_RADIUS, FEATURE_WINDOW_RADIUS + 1)
        )

    def tables(self, weights: np.ndarray) -> np.ndarray:
        """Build emission score lookup tables, indexed by offset, type and state."""
        return np.pad(weights[:, self.features].sum(axis=2), [(0, 0), (0, 1), (0, 0)])

    def scores(self, tables: np.ndarray, positions: np.ndarray | slice) -> np.ndarray:
        return sum(
            table.take(types, axis=0)
            for table, types in zip(tables, self.around(positions))
        )


class Lesson(NamedTuple):
    """A training mini-batch of token sequences, with their `lengths` and ground-truth `states`."""

    windows: _Windows
    lengths: np.ndarray
    states: np.ndarray

    @classmethod
    def of(
        cls, tagger: SpanTagger, texts: pa.Array, spans: Sequence[list[dict]]
    ) -> "Lesson":
        tokens = tokenise(texts)
        row_offsets = np.searchsorted(tokens.owners, np.arange(len(texts) + 1))
        states = np.full(len(tokens.owners), OUTSIDE)
        for row_start, row_end, row_spans in zip(row_offsets, row_offsets[1:], spans):
            for span in row_spans:
                start, end = tokens.starts[row_start:row_end].searchsorted(
                    [span["start"], span["end"]]
                )
                span_states = states[row_start:row_end][start:end]
                span_states[:] = 2 + 2 * tagger.kinds.index(span["kind"])
                span_states[:1] -= 1
        return cls(
            _Windows.of(tokens, tagger.words), np.diff(np.unique(row_offsets)), states
        )

    def slopes(self, tagger: SpanTagger) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and transition gradients of the mean negative log-likelihood."""
        windows = self.windows
        num_states = len(tagger.moves)
        all_positions = slice(None)
        tables = windows.tables(tagger.weights)
        scores = windows.scores(tables, all_positions)
        score_grad, transition_grad = chains.expected_counts(
            scores, self.lengths, tagger.moves
        )
        score_grad[np.arange(len(score_grad)), self.states] -= 1
        transition_grad -= chains.count_transitions(
            self.states, self.lengths, num_states
        )

        weight_grad = np.zeros_like(tagger.weights)
        for feature_grad, types in zip(weight_grad, windows.around(all_positions)):
            flat_indices = (types[:, None] * num_states + np.arange(num_states)).ravel()
            type_grad = np.bincount(
                flat_indices, score_grad.ravel(), tables[0].size
            ).reshape(-1, 1, num_states)
            np.add.at(feature_grad, windows.features, type_grad[:-1])
        num_examples = max(len(self.lengths), 1)
        return weight_grad / num_examples, transition_grad / num_examples
