"""Nearest-neighbour search over integer centroids using a vantage-point tree (Yianilos, 1993).

Each internal node stores one centroid as its vantage point and partitions the rest by distance to
it. The triangle inequality gives a lower bound on the distance from a query to either subtree.
Bounds are conservative floating-point values; candidates are compared by exact integer distances.
"""

import math

import numpy as np

LEAF_SIZE = 4
POINTS_AT_ONCE = 2048
# Relative tolerance on distance bounds, well above rounding error so that ties are never pruned.
ALLOWANCE = 1e-12
NOBODY = -1


class VantagePointTree:
    """A vantage-point tree over the rows of an integer matrix. Requires at least one row."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        vectors = upcast_to_avoid_overflow(centroids)
        groups = [np.arange(len(centroids))]
        self._members = np.full((len(centroids), LEAF_SIZE), NOBODY)
        self._children = np.full((len(centroids), 2), NOBODY)
        # Minimum and maximum distance from a node's vantage point to the centroids in each subtree.
        self._nearest, self._farthest = np.full((2, len(centroids), 2), np.inf)
        for node, group in enumerate(groups):
            if len(group) <= LEAF_SIZE:
                self._members[node, : len(group)] = group
                continue
            # Choose a vantage point on the boundary, where the spread of distances is widest.
            vantage = group[
                _squared_lengths(vectors[group] - vectors[group[0]]).argmax()
            ]
            self._members[node, 0], others = vantage, group[group != vantage]
            distances = _sqrt_distances(
                _squared_lengths(vectors[others] - vectors[vantage])
            )
            for side, half in enumerate(
                np.array_split(np.argsort(distances, kind="stable"), 2)
            ):
                self._children[node, side] = len(groups)
                self._nearest[node, side] = distances[half[0]] * (1 - ALLOWANCE)
                self._farthest[node, side] = distances[half[-1]] * (1 + ALLOWANCE)
                groups.append(others[half])

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index (lowest on ties) and squared distance."""
        points = upcast_to_avoid_overflow(points, self.centroids)
        batches = np.array_split(points, len(points) // POINTS_AT_ONCE + 1)
        indices, distances = zip(*map(self._search, batches))
        return np.concatenate(indices), np.concatenate(distances)

    def _search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search. Each point's frontier is one row of `nodes` and `bounds`."""
        rows = np.arange(len(points))
        best_ids = np.full(len(points), NOBODY)
        min_squared = np.zeros(len(points), points.dtype)
        nodes = np.zeros((len(points), 1), int)
        bounds = np.zeros((len(points), 1))

        def update_nearest(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
            squared = _squared_lengths(points[rows] - self.centroids[centroids])
            wins_tie = (squared == min_squared[rows]) & (centroids < best_ids[rows])
            is_better = (
                (squared < min_squared[rows]) | wins_tie | (best_ids[rows] == NOBODY)
            )
            best_ids[rows[is_better]], min_squared[rows[is_better]] = (
                centroids[is_better],
                squared[is_better],
            )
            return squared

        while len(rows):
            selected = np.arange(len(rows)), bounds.argmin(axis=1)
            node = nodes[selected]
            first, *rest = self._members[node].T
            distance = _sqrt_distances(update_nearest(rows, first))[:, None]
            for members in rest:
                update_nearest(rows[members != NOBODY], members[members != NOBODY])

            inner_bound = self._nearest[node] - distance * (1 + ALLOWANCE)
            outer_bound = distance * (1 - ALLOWANCE) - self._farthest[node]
            child_bounds = np.maximum(
                np.maximum(inner_bound, outer_bound), bounds[selected][:, None]
            )
            nodes[selected], bounds[selected] = (
                self._children[node, 0],
                child_bounds[:, 0],
            )
            nodes = np.c_[nodes, self._children[node, 1]]
            bounds = np.c_[bounds, child_bounds[:, 1]]
            # Also visit nodes exactly at the search radius: they may hold a tie with a lower index.
            is_active = bounds.min(axis=1) <= _sqrt_distances(min_squared[rows])
            rows, nodes, bounds = rows[is_active], nodes[is_active], bounds[is_active]
        return best_ids, min_squared


def upcast_to_avoid_overflow(points: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Upcast `points` to Python integers if a squared distance to any row could overflow int64."""
    limit = math.isqrt(np.iinfo(np.int64).max // max(points.shape[1], 1)) // 2
    fits_int64 = all(
        ((-limit <= matrix) & (matrix <= limit)).all() for matrix in (points, *others)
    )
    return points if fits_int64 else points.astype(object)


def _squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _sqrt_distances(squared: np.ndarray) -> np.ndarray:
    return np.sqrt(squared.astype(float))
