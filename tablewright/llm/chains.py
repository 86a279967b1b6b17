"""Batched Viterbi and forward-backward algorithms for linear chains.

Chains are concatenated in a `scores` matrix with one row per token and one column per state. A
transition from state a to b adds `transitions[a, b]`, and `OUTSIDE` is every chain's start and end
state. Each step processes one position of all chains that are long enough, so no padding is needed.
"""

from collections.abc import Iterator

import numpy as np

OUTSIDE = 0
CHAINS_AT_ONCE = 4096


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each token's state on its chain's best path; ties go to the lowest state."""
    best_scores = scores.copy()
    states = np.zeros(len(scores), np.intp)
    for starts, active_counts in _batches(lengths):
        best_scores[starts] += transitions[OUTSIDE]
        for step, count in enumerate(active_counts[1:], 1):
            rows = starts[:count] + step
            prev_scores = np.ascontiguousarray(best_scores[rows - 1].T)
            best_scores[rows] += (
                (prev_scores[:, None, :] + transitions[:, :, None]).max(axis=0).T
            )
        next_states = np.full(len(starts), OUTSIDE)
        for step, count in reversed(list(enumerate(active_counts))):
            rows = starts[:count] + step
            next_states[:count] = (
                best_scores[rows] + transitions.T[next_states[:count]]
            ).argmax(axis=1)
            states[rows] = next_states[:count]
    return states


def surely_outside(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of tokens whose best state is `OUTSIDE` regardless of neighbouring states.

    Every best path is in `OUTSIDE` at these tokens, so splitting a chain there is lossless.
    """
    max_incoming_gain = (transitions - transitions[:, [OUTSIDE]]).max(axis=0)
    max_outgoing_gain = (transitions - transitions[[OUTSIDE]]).max(axis=1)
    return (scores + max_incoming_gain + max_outgoing_gain).argmax(axis=1) == OUTSIDE


def expected_counts(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-token state marginals and expected transition counts using forward-backward."""
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
    transition_potentials = np.exp(transitions)
    forward = np.zeros_like(potentials)
    marginals = np.zeros_like(potentials)
    transition_counts = np.zeros_like(transition_potentials)
    outside_one_hot = np.eye(len(transitions))[[OUTSIDE]]
    for starts, active_counts in _batches(lengths):
        for step, count in enumerate(active_counts):
            rows = starts[:count] + step
            unnormalized = (
                (forward[rows - 1] if step else outside_one_hot)
                @ transition_potentials
                * potentials[rows]
            )
            forward[rows] = unnormalized / unnormalized.sum(axis=1, keepdims=True)
        next_messages = outside_one_hot.repeat(len(starts), axis=0)
        for step, count in reversed(list(enumerate(active_counts))):
            rows = starts[:count] + step
            backward = next_messages[:count] @ transition_potentials.T
            normalizer = (forward[rows] * backward).sum(axis=1, keepdims=True)
            transition_counts += (
                (forward[rows] / normalizer).T
                @ next_messages[:count]
                * transition_potentials
            )
            marginals[rows] = forward[rows] * backward / normalizer
            next_messages[:count] = potentials[rows] * backward / normalizer
        transition_counts[OUTSIDE] += marginals[starts].sum(axis=0)
    return marginals, transition_counts


def log_partitions(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the log partition function of each chain. A score of -inf forbids a state."""
    log_scales = scores.max(axis=1)
    transition_potentials = np.exp(transitions)
    forward = np.exp(scores - log_scales[:, None])
    ends = lengths.cumsum()
    for starts, active_counts in _batches(lengths):
        for step, count in enumerate(active_counts):
            rows = starts[:count] + step
            unnormalized = forward[rows] * (
                forward[rows - 1] @ transition_potentials
                if step
                else transition_potentials[OUTSIDE]
            )
            forward[rows] = unnormalized / unnormalized.sum(axis=1, keepdims=True)
            log_scales[rows] += np.log(unnormalized.sum(axis=1))
    return np.add.reduceat(log_scales, ends - lengths) + np.log(
        forward[ends - 1] @ transition_potentials[:, OUTSIDE]
    )


def count_transitions(states: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Return the `size` by `size` matrix of state transition counts for the given paths."""
    path = np.insert(states, np.r_[0, lengths.cumsum()], OUTSIDE)
    return np.bincount(path[:-1] * size + path[1:], minlength=size**2).reshape(
        size, size
    )


def _batches(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, list[int]]]:
    """Batch non-empty chains, longest first, yielding start rows and active counts per step."""
    starts = lengths.cumsum() - lengths
    order = np.argsort(-lengths, kind="stable")
    for batch_start in range(0, len(order), CHAINS_AT_ONCE):
        chains = order[batch_start : batch_start + CHAINS_AT_ONCE]
        steps = np.arange(lengths[chains[0]])
        yield starts[chains], np.searchsorted(-lengths[chains], -steps).tolist()
