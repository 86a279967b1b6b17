"""Gradient descent on mean squared error, starting from zero weights and recording each step.

Every update is an affine map of the parameters. Spark computes that map once, so the number of
scans is independent of the number of steps or epochs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.functions.vectors import from_matrix, to_matrix
from tablewright.ml.linear import LinearModel, Moments
from tablewright.operators.blocks import sum_over_batches
from tablewright.operators.sampling import assign_fold
from tablewright.runtime.sizing import num_blocks_for

ROWS_PER_SHARD = 10_000


def batch_descent(
    moments: Moments, learning_rate: float = 0.01, steps: int = 1000
) -> list[LinearModel]:
    """Return the model after each full-batch step, or an empty list if there are no rows."""
    if not moments.rows:
        return []
    # Second moments of (features, 1, label); the parameters are (weights, intercept, -1).
    means = np.insert(moments.means, -1, 1.0)
    covariance = np.insert(
        np.insert(moments.covariance, -1, 0.0, axis=0), -1, 0.0, axis=1
    )
    return _iterate_updates(
        _build_update_matrices(covariance + np.outer(means, means), learning_rate),
        steps,
    )


def stochastic_descent(
    examples: DataFrame,
    moments: Moments,
    learning_rate: float = 0.01,
    epochs: int = 20,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> list[LinearModel]:
    """Run SGD with one update per row and return the model after each epoch.

    `moments` must be computed from `examples`. Rows are hash-partitioned into shards of bounded
    size. In each epoch, every shard processes its rows in id order and the results are averaged,
    weighted by shard size (Zinkevich et al., 2010).
    """
    if not moments.rows:
        return []

    def compute_epoch_update(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        rows = np.column_stack(
            [
                to_matrix(shard["features"]),
                np.ones(shard.num_rows),
                shard["label"].to_numpy(),
            ]
        )
        row_updates = _build_update_matrices(
            rows[:, :, None] * rows[:, None, :], learning_rate
        )
        return pa.table(
            {
                "map": from_matrix(
                    shard.num_rows * _compose_updates(row_updates).reshape(1, -1)
                )
            }
        )

    shards = examples.select("id", "features", "label").groupBy(
        assign_fold("id", num_blocks_for(moments.rows, rows_per_shard))
    )
    size = len(moments.means) + 1
    weighted_sum = sum_over_batches(
        shards.applyInArrow(compute_epoch_update, "map array<double>"),
        lambda batch: to_matrix(batch["map"]).sum(axis=0).reshape(size, size),
        (size, size),
    )
    return _iterate_updates(weighted_sum / moments.rows, epochs)


def _build_update_matrices(
    second_moments: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Build the update matrix of one gradient step for each second-moment matrix."""
    gradient = 2 * second_moments
    gradient[..., -1, :] = 0
    return np.eye(gradient.shape[-1]) - learning_rate * gradient


def _compose_updates(updates: np.ndarray) -> np.ndarray:
    """Compose `updates` into a single matrix equivalent to applying them in order."""
    while len(updates) > 1:
        num_paired = len(updates) // 2 * 2
        updates = np.concatenate(
            [updates[1:num_paired:2] @ updates[0:num_paired:2], updates[num_paired:]]
        )
    return updates[0]


def _iterate_updates(update: np.ndarray, num_iterations: int) -> list[LinearModel]:
    params = np.append(np.zeros(len(update) - 1), -1.0)
    models = []
    for _ in range(num_iterations):
        params = update @ params
        models.append(LinearModel(params[:-2], float(params[-2])))
    return models
