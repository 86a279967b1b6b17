"""Reference implementations for small matrices, used to verify the distributed algorithms."""

from collections.abc import Callable

import numpy as np


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute all pairwise Euclidean distances by brute force."""
    return np.array([np.linalg.norm(right - row, axis=1) for row in left])


def nearest_ids(queries: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each query's `k` nearest points, breaking ties by lowest index."""
    return np.argsort(pairwise_distances(queries, points).round(9), kind="stable")[
        :, :k
    ]


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute the silhouette coefficient of each point."""
    scores = []
    for distances, label in zip(pairwise_distances(points, points), labels):
        num_peers = (labels == label).sum() - 1
        a = distances[labels == label].sum() / max(num_peers, 1)
        b = min(
            distances[labels == other].mean()
            for other in np.unique(labels)
            if other != label
        )
        scores.append((b - a) / max(a, b) if num_peers else 0.0)
    return np.array(scores)


def trustworthiness(points: np.ndarray, embedded: np.ndarray, k: int = 10) -> float:
    """Measure how well embedded neighbours match those in the input space (Venna and Kaski)."""
    n = len(points)
    self_mask = np.diag(np.full(len(points), np.inf))
    ranks = (pairwise_distances(points, points) + self_mask).argsort().argsort() + 1
    neighbours = (pairwise_distances(embedded, embedded) + self_mask).argsort()[:, :k]
    penalty = np.maximum(np.take_along_axis(ranks, neighbours, axis=1) - k, 0).sum()
    return 1 - 2 * penalty / (n * k * (2 * n - 3 * k - 1))


def exact_kernel_pca(points: np.ndarray, kernel: str) -> np.ndarray:
    """Compute the top two principal components from the full centred kernel matrix."""
    gram = points @ points.T
    num_features = points.shape[1]
    matrix = {
        "linear": gram,
        "poly": (gram / num_features + 1) ** 3,
        "rbf": np.exp(-(pairwise_distances(points, points) ** 2) / num_features),
        "sigmoid": np.tanh(gram / num_features + 1),
        "cosine": gram / np.sqrt(np.outer(gram.diagonal(), gram.diagonal())),
    }[kernel]
    means = matrix.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        matrix - means - means[:, None] + means.mean()
    )
    return (eigenvectors[:, -2:] * np.sqrt(eigenvalues[-2:]))[:, ::-1]


def solve_elastic_net(
    x: np.ndarray, y: np.ndarray, l1: float, l2: float
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept by least squares, or proximal gradient descent if penalised."""
    centred = x - x.mean(axis=0)
    weights = np.linalg.lstsq(centred, y - y.mean(), rcond=1e-9)[0]
    gram = centred.T @ centred / len(y) + l2 * np.eye(len(weights))
    cov_xy = y @ centred / len(y)
    step = 1 / np.linalg.norm(gram, 2)
    for _ in range(20_000 if l1 or l2 else 0):
        updated = weights - step * (gram @ weights - cov_xy)
        weights = np.sign(updated) * np.maximum(np.abs(updated) - step * l1, 0)
    return weights, y.mean() - x.mean(axis=0) @ weights


def solve_logistic(x: np.ndarray, y: np.ndarray, c: float = 1.0) -> Callable:
    """Fit L2 logistic regression using a fixed Hessian bound; return its probability function."""
    inputs = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([1.0] * x.shape[1] + [0.0])
    step, weights = np.linalg.inv(c * inputs.T @ inputs / 4 + ridge), np.zeros(
        len(ridge)
    )
    for _ in range(2000):
        weights -= step @ (
            c * (1 / (1 + np.exp(-inputs @ weights)) - y) @ inputs + ridge @ weights
        )
    return lambda rows: 1 / (1 + np.exp(-rows @ weights[:-1] - weights[-1]))


def solve_svm_dual(kernel: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the dual objective and all margins for C=1, using sequential minimal optimisation.

    `kernel` has one column per training row. Any rows after the training rows are also scored.
    """
    signs, dual_coef = 2.0 * y - 1, np.zeros(len(y))
    lower = np.minimum(signs, 0)
    upper = np.maximum(signs, 0)
    gradient = signs.copy()
    while True:
        i = np.where(dual_coef < upper - 1e-12, gradient, -np.inf).argmax()
        j = np.where(dual_coef > lower + 1e-12, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-3:
            return dual_coef @ (signs + gradient) / 2, kernel @ dual_coef + gradient[i]
        curvature = kernel[i, i] + kernel[j, j] - 2 * kernel[i, j] + 1e-12
        max_step = min(upper[i] - dual_coef[i], dual_coef[j] - lower[j])
        step = min((gradient[i] - gradient[j]) / curvature, max_step)
        dual_coef[[i, j]] += step, -step
        gradient -= step * (kernel[i] - kernel[j])
