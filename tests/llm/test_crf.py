"""Test the conditional random field against exhaustive path enumeration, on synthetic texts."""

from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import chains
from tablewright.llm.crf import LABELLED_SCHEMA, Lesson, fit_tagger
from tablewright.llm.word_shapes import encode_spellings, tokenise

CHAIN_LENGTHS = np.array([3, 1, 6, 2, 6, 4])


def path_scores(emissions, transitions):
    """Return the score of every possible state path through one chain."""
    return {
        path: sum(row[state] for row, state in zip(emissions, path))
        + sum(transitions[state_pair] for state_pair in pairwise([0, *path, 0]))
        for path in product(range(len(transitions)), repeat=len(emissions))
    }


def path_scores_per_chain(emissions, lengths, transitions):
    return [
        path_scores(chain, transitions)
        for chain in np.split(emissions, lengths.cumsum()[:-1])
    ]


def test_tokenise_returns_spellings_offsets_and_word_shapes():
    tokens = tokenise(pa.array(["", "Éva met ÉVA,\nMcÉv 😀😀x12", " ", "Bob"]))
    words = ["éva", "met", "éva", ",", "mcév", "😀", "😀", "x", "12", "bob"]
    assert tokens.spellings == encode_spellings(words) and tokens.owners.tolist() == [
        1
    ] * 9 + [3]
    assert tokens.starts.tolist() == [0, 4, 8, 11, 13, 18, 19, 20, 21, 0]
    assert (tokens.ends - tokens.starts).tolist() == list(map(len, words))
    first_shape_indices = [
        tokens.shapes.tolist().index(shape) for shape in tokens.shapes
    ]
    assert first_shape_indices == [0, 1, 2, 3, 4, 5, 3, 7, 8, 0]


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_outside_mask_agree_with_best_path(monkeypatch, seed):
    monkeypatch.setattr(chains, "CHAINS_AT_ONCE", 4)
    rng = np.random.default_rng(seed)
    emissions = 3 * rng.normal(size=(CHAIN_LENGTHS.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    emissions[:, chains.OUTSIDE] += rng.choice([0, 3, 12], len(emissions))
    best_path = np.concatenate(
        [
            max(p, key=p.get)
            for p in path_scores_per_chain(emissions, CHAIN_LENGTHS, transitions)
        ]
    )
    assert (
        chains.viterbi(emissions, CHAIN_LENGTHS, transitions).tolist()
        == best_path.tolist()
    )
    assert set(best_path[chains.surely_outside(emissions, transitions)]) == {
        chains.OUTSIDE
    }


def test_gradient_matches_finite_difference_of_enumerated_loss(frame):
    texts = ["to Ann Lee now", "", "12 ab"]
    spans = [[{"kind": "name", "start": 3, "end": 10}], [], []]
    tagger = fit_tagger(frame(LABELLED_SCHEMA, zip(texts, spans)))
    rng = np.random.default_rng(0)
    batch = Lesson.of(tagger, pa.array(texts), spans)
    assert batch.states.tolist() == [0, 1, 2, 0, 0, 0]

    def compute_loss():
        emissions = batch.windows.scores(
            batch.windows.tables(tagger.weights), slice(None)
        )
        examples = zip(
            path_scores_per_chain(emissions, batch.lengths, tagger.moves),
            [(0, 1, 2, 0), (0, 0)],
        )
        return np.mean(
            [
                np.logaddexp.reduce([*scores.values()]) - scores[gold_path]
                for scores, gold_path in examples
            ]
        )

    parameters = (tagger.weights, tagger.moves)
    for values in parameters:
        values[:] = rng.normal(scale=0.3, size=values.shape)
    for values, gradient in zip(parameters, batch.slopes(tagger)):
        base_loss = compute_loss()
        delta = rng.normal(scale=1e-7, size=values.shape)
        values += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_span_confidence_matches_enumerated_probability(frame):
    texts = ["to Ann Lee now", "", "12 ab Cd - e", "X"]
    rng = np.random.default_rng(3)
    tagger = fit_tagger(
        frame(LABELLED_SCHEMA, [(texts[0], [("name", 3, 10), ("time", 11, 14)])])
    )
    for values in (tagger.weights, tagger.moves):
        values[:] = rng.normal(scale=0.3, size=values.shape)
    tagger.moves[:, 1::2] += 1.5
    spans = list(tagger.find(pa.array(texts)))
    assert len(spans) > 1
    for row, kind, start, end in spans:
        text = pa.array([texts[row]])
        windows = Lesson.of(tagger, text, [[]]).windows
        starts = tokenise(text).starts
        emissions = windows.scores(windows.tables(tagger.weights), slice(None))
        potentials = {
            path: np.exp(score)
            for path, score in path_scores(emissions, tagger.moves).items()
        }
        (first, stop), state = starts.searchsorted(
            [start, end]
        ), 1 + 2 * tagger.kinds.index(kind)
        span_states = (state, *[state + 1] * (stop - first - 1))
        matching_paths = [
            p
            for p in potentials
            if p[first:stop] == span_states and (*p, 0)[stop] != state + 1
        ]
        probability = sum(map(potentials.get, matching_paths)) / sum(
            potentials.values()
        )
        for factor, should_detect in {0.999: True, 1.001: False}.items():
            predicted = replace(tagger, min_confidence=factor * probability).find(
                pa.array(texts)
            )
            assert ((row, kind, start, end) in predicted) == should_detect


def test_tagger_trained_without_labels_finds_no_spans(frame):
    assert (
        list(fit_tagger(frame(LABELLED_SCHEMA)).find(pa.array(["Dear Ann Lee", ""])))
        == []
    )
