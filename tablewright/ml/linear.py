"""Least squares, lasso and elastic net regression in a single pass over the data.

Means and covariances are sufficient statistics for squared error. Spark aggregates them once,
and any number of models can then be fitted from the resulting small matrix.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.vectors import double_sql, get_feature_dimension, to_matrix
from tablewright.operators.blocks import sum_over_batches

# Variance below this fraction of a column's mean square, or of the largest variance, is treated as
# floating-point noise.
NOISE_FLOOR = 1e-12


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariance of the features, followed by the label if any."""

    rows: int
    means: np.ndarray
    covariance: np.ndarray

    def mean_squared_error(self, weights: np.ndarray, intercept: float) -> float:
        """Return the mean squared error of a linear model on the summarised rows."""
        residual_weights = np.append(-weights, 1.0)
        bias = residual_weights @ self.means - intercept
        return float(
            max(residual_weights @ self.covariance @ residual_weights, 0.0) + bias**2
        )


@dataclass(frozen=True)
class LinearModel:
    """A linear model that predicts `dot(weights, features) + intercept`."""

    weights: np.ndarray
    intercept: float

    def value(self) -> Column:
        """Return the prediction as a column expression over `features`."""
        terms = [double_sql(self.intercept)]
        terms += [
            f"{double_sql(w)} * features[{index}]"
            for index, w in enumerate(self.weights)
        ]
        while len(terms) > 1:
            terms = [
                f"({' + '.join(terms[i : i + 2])})" for i in range(0, len(terms), 2)
            ]
        return F.expr(terms[0])

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add the model's prediction as the `output` column."""
        return df.withColumn(output, self.value())

    def terms(self, feature_names: Sequence[str]) -> list[tuple[str, float]]:
        """Return (feature name, weight) pairs, followed by the intercept."""
        return [
            *zip(feature_names, self.weights.tolist(), strict=True),
            ("intercept", self.intercept),
        ]


def gather_moments(examples: DataFrame, with_label: bool = True) -> Moments:
    """Compute the moments in one pass without a shuffle, weighting rows by `copies` if present."""
    is_weighted = "copies" in examples.columns

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        label = [batch["label"].to_numpy()] if with_label else []
        rows = np.column_stack(
            [np.ones(batch.num_rows), to_matrix(batch["features"]), *label]
        )
        return (rows.T * batch["copies"].to_numpy() if is_weighted else rows.T) @ rows

    size = 1 + get_feature_dimension(examples) + with_label
    columns = ["features", *["label"] * with_label, *["copies"] * is_weighted]
    sums = sum_over_batches(
        examples.select(*columns), compute_gram_matrix, (size, size)
    )
    averages = sums / max(sums[0, 0], 1)
    means = averages[0, 1:]
    second_moments = averages[1:, 1:]
    covariance = second_moments - np.outer(means, means)
    has_variance = covariance.diagonal() > NOISE_FLOOR * second_moments.diagonal()
    return Moments(
        round(sums[0, 0]), means, covariance * np.outer(has_variance, has_variance)
    )


def least_squares(moments: Moments) -> LinearModel:
    """Fit ordinary least squares, using the minimum-norm solution if the fit is not unique."""
    covariance = moments.covariance
    weights = np.linalg.lstsq(
        covariance[:-1, :-1], covariance[:-1, -1], rcond=NOISE_FLOOR
    )[0]
    return _fit_intercept(weights, moments)


def fit_lasso(
    moments: Moments, alpha: float = 1.0, max_iterations: int = 5000
) -> LinearModel:
    """Minimise half the mean squared error plus `alpha` times the weights' L1 norm."""
    return elastic_net(moments, alpha, 1.0, max_iterations)


def elastic_net(
    moments: Moments,
    alpha: float = 1.0,
    l1_ratio: float = 0.5,
    max_iterations: int = 5000,
) -> LinearModel:
    """Minimise MSE / 2 + alpha * (l1_ratio * ||w||_1 + (1 - l1_ratio) * ||w||_2^2 / 2).

    Uses coordinate descent on the covariances (Friedman, Hastie and Tibshirani, 2010), which sets
    the weights of unselected features to exactly 0.
    """
    gram = moments.covariance[:-1, :-1]
    label_covariance = moments.covariance[:-1, -1]
    threshold = alpha * l1_ratio
    curvature = gram.diagonal() + alpha * (1 - l1_ratio)
    weights = np.zeros(len(label_covariance))
    for _ in range(max_iterations):
        previous_weights = weights.copy()
        for j in np.flatnonzero(gram.diagonal()):
            residual_covariance = (
                label_covariance[j] - gram[j] @ weights + gram[j, j] * weights[j]
            )
            weights[j] = (
                residual_covariance
                - np.clip(residual_covariance, -threshold, threshold)
            ) / curvature[j]
        if np.allclose(weights, previous_weights, rtol=1e-12, atol=1e-14):
            break
    return _fit_intercept(weights, moments)


def _fit_intercept(weights: np.ndarray, moments: Moments) -> LinearModel:
    return LinearModel(weights, float(moments.means[-1] - weights @ moments.means[:-1]))
