"""Spatial partitioning and nearest-neighbour search within a bounded block of points.

The same k-d tree partitioning (Bentley, 1975) assigns rows to tasks and, within a task, prunes the
points that each query is compared against.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tablewright.functions.numbers import TIE_DECIMALS
from tablewright.functions.vectors import left_distance_factor, right_distance_factor

POINTS_PER_LEAF = 128
DIFFERENCE_BATCH_SIZE = 100_000
# Extra candidates, as a fraction of `k`, that exact search buffers before shrinking a query radius.
SPARE_FRACTION = 0.3


class _SplitNode(NamedTuple):
    """An internal k-d tree node: its split plane, bounds along the split axis, and child ids."""

    axis: int
    at: float
    low: float
    high: float
    below: int
    above: int


class CellPartitioner:
    """Partitions all of space into axis-aligned cells with similar numbers of `points`.

    Cells are numbered from 0.
    """

    def __init__(self, points: np.ndarray, max_points: int, min_points: int = 1):
        self._cuts: dict[int, _SplitNode] = {}
        self._numbers: dict[int, int] = {}
        stack = [(0, points, {})]
        while stack:
            node, node_points, bounds = stack.pop()
            plane = (
                _choose_split_plane(node_points, min_points)
                if len(node_points) > max_points
                else None
            )
            if plane is None:
                self._numbers[node] = len(self._numbers)
                continue
            axis, threshold = plane
            low, high = bounds.get(axis, (-np.inf, np.inf))
            left_child = 2 * len(self._cuts) + 1
            self._cuts[node] = _SplitNode(
                axis, threshold, low, high, left_child, left_child + 1
            )
            is_below = node_points[:, axis] <= threshold
            stack.append(
                (left_child, node_points[is_below], {**bounds, axis: (low, threshold)})
            )
            stack.append(
                (
                    left_child + 1,
                    node_points[~is_below],
                    {**bounds, axis: (threshold, high)},
                )
            )

    def __len__(self) -> int:
        return len(self._numbers)

    def locate(self, queries: np.ndarray) -> np.ndarray:
        """Return the id of the cell containing each query."""
        cells = np.zeros(len(queries), dtype=np.int32)
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, query_idx = stack.pop()
            split = self._cuts.get(node)
            if split is None:
                cells[query_idx] = self._numbers[node]
            elif len(query_idx):
                is_below = queries[query_idx, split.axis] <= split.at
                stack += [
                    (split.below, query_idx[is_below]),
                    (split.above, query_idx[~is_below]),
                ]
        return cells

    def nearby(
        self,
        queries: np.ndarray,
        query_cells: np.ndarray,
        sq_radii: np.ndarray,
        slack: float,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of queries outside it whose search radius overlaps it.

        The squared radii, `sq_radii`, may be reduced in place during iteration. Distances to cells
        are scaled by 1 + `slack`, so a positive `slack` makes the search approximate.
        """
        stack = [(0, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, query_idx, sq_dists = stack.pop()
            in_radius = sq_dists * (1 + slack) ** 2 <= sq_radii[query_idx]
            query_idx = query_idx[in_radius]
            sq_dists = sq_dists[in_radius]
            split = self._cuts.get(node)
            if split is None:
                external_idx = query_idx[query_cells[query_idx] != self._numbers[node]]
                if len(external_idx):
                    yield self._numbers[node], external_idx
            elif len(query_idx):
                coords = queries[query_idx, split.axis]
                offsets = coords - np.clip(coords, split.low, split.high)
                far_sq_dists = sq_dists - offsets**2 + (coords - split.at) ** 2
                is_below = coords <= split.at
                stack.append(
                    (split.below, query_idx, np.where(is_below, sq_dists, far_sq_dists))
                )
                stack.append(
                    (split.above, query_idx, np.where(is_below, far_sq_dists, sq_dists))
                )


def _choose_split_plane(
    points: np.ndarray, min_points: int
) -> tuple[int, float] | None:
    """Choose a plane near the median of the highest-variance axis that can be split.

    The plane separates two distinct values. Return None if there is no valid split.
    """
    for axis in np.argsort(-points.var(axis=0), kind="stable"):
        values = np.sort(points[:, axis])
        candidates = np.flatnonzero(values[1:] > values[:-1]) + 1
        candidates = candidates[
            (candidates >= min_points) & (candidates <= len(values) - min_points)
        ]
        if len(candidates):
            split_idx = candidates[np.abs(2 * candidates - len(values)).argmin()]
            midpoint = (values[split_idx - 1] + values[split_idx]) / 2
            return int(axis), float(
                midpoint if midpoint < values[split_idx] else values[split_idx - 1]
            )
    return None


def pad_squared_radius(sq_radii: np.ndarray, query_sq_norms: np.ndarray) -> np.ndarray:
    """Pad squared radii so that boundary points are not lost to rounding error or ties."""
    return (np.sqrt(sq_radii) + 2 * 10.0**-TIE_DECIMALS) ** 2 * (
        1 + 1e-12
    ) + 1e-12 * query_sq_norms


class PointBlock:
    """A bounded set of points, indexed for batched k-nearest-neighbour queries."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, k: int):
        self._ids, self._points, self._k = ids, points, k
        leaf_size = max(POINTS_PER_LEAF, 4 * k)
        self._cells = CellPartitioner(points, leaf_size, k)
        self._members = {
            cell: (
                members
                if len(members) <= leaf_size
                else self._without_spare_copies(members)
            )
            for cell, members in group_indices_by_value(self._cells.locate(points))
        }

    def _without_spare_copies(self, members: np.ndarray) -> np.ndarray:
        """Keep only the `k` smallest ids in each group of duplicate points.

        Duplicates cannot be split across cells, and the others can never rank in the top `k`.
        """
        _, group_ids = np.unique(self._points[members], axis=0, return_inverse=True)
        return members[_top_k_indices_per_group(group_ids, self._k, self._ids[members])]

    def search(
        self,
        queries: np.ndarray,
        slack: float = 0.0,
        radius: np.ndarray | float = np.inf,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each query's `k` nearest points within `radius`.

        Return (query index, point index, distance) arrays, sorted by query, distance and id.
        """
        query_idx, point_idx, _ = self.candidates(queries, slack, radius)
        return self._rank(queries, query_idx, point_idx)

    def candidates(
        self,
        queries: np.ndarray,
        slack: float = 0.0,
        radius: np.ndarray | float = np.inf,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return an unranked superset of the pairs from `search`, and each query's final radius."""
        sq_norms = np.einsum("ij,ij->i", queries, queries)
        sq_radii = pad_squared_radius(
            np.broadcast_to(radius, sq_norms.shape) ** 2, sq_norms
        )
        # In approximate search the radii affect the results, so they must always be up to date.
        bounds = _DistanceBounds(
            sq_radii, sq_norms, self._k, 0 if slack else int(SPARE_FRACTION * self._k)
        )
        query_factors = left_distance_factor(queries)
        matches = []

        def scan_cell(cell: int, cell_query_idx: np.ndarray) -> None:
            members = self._members[cell]
            point_factors = np.ascontiguousarray(
                right_distance_factor(self._points[members])
            )
            batch_size = 1 + DIFFERENCE_BATCH_SIZE // len(members)
            cell_matches = []
            for start in range(0, len(cell_query_idx), batch_size):
                query_idx = cell_query_idx[start : start + batch_size]
                sq_dists = query_factors.take(query_idx, axis=0) @ point_factors
                match_idx = np.flatnonzero(sq_dists <= sq_radii[query_idx, None])
                row_idx, col_idx = np.divmod(match_idx, len(members))
                cell_matches.append(
                    (query_idx[row_idx], members[col_idx], sq_dists.take(match_idx))
                )
            query_idx, point_idx, sq_dists = map(np.concatenate, zip(*cell_matches))
            bounds.add(query_idx, sq_dists)
            in_radius = sq_dists <= sq_radii[query_idx]
            matches.append(
                (query_idx[in_radius], point_idx[in_radius], sq_dists[in_radius])
            )

        query_cells = self._cells.locate(queries)
        for cell, query_idx in group_indices_by_value(query_cells):
            scan_cell(cell, query_idx)
        for cell, query_idx in self._cells.nearby(
            queries, query_cells, sq_radii, slack
        ):
            scan_cell(cell, query_idx)

        query_idx, point_idx, sq_dists = map(np.concatenate, zip(*matches))
        in_final_radius = sq_dists <= sq_radii[query_idx]
        return query_idx[in_final_radius], point_idx[in_final_radius], np.sqrt(sq_radii)

    def _rank(
        self, queries: np.ndarray, query_idx: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Recompute candidate distances directly and keep the `k` nearest for each query."""
        distances = np.zeros(len(query_idx))
        batch_size = 1 + DIFFERENCE_BATCH_SIZE // (1 + queries.shape[1])
        for start in range(0, len(query_idx), batch_size):
            batch = slice(start, start + batch_size)
            diffs = queries.take(query_idx[batch], axis=0) - self._points.take(
                points[batch], axis=0
            )
            distances[batch] = np.linalg.norm(diffs, axis=1)
        top_k = _nearest_k_per_query(
            query_idx, self._k, distances.round(TIE_DECIMALS), self._ids[points]
        )
        return query_idx[top_k], points[top_k], distances[top_k]


class _DistanceBounds:
    """Tracks each query's smallest squared distances and shrinks `sq_radii` in place."""

    def __init__(
        self, sq_radii: np.ndarray, sq_norms: np.ndarray, k: int, extra_capacity: int
    ):
        self._reach = sq_radii
        self._norms = sq_norms
        self._k = k
        self._least = np.full((len(sq_radii), k + extra_capacity), np.inf)
        self._held = np.zeros(len(sq_radii), np.intp)

    def add(self, query_idx: np.ndarray, sq_dists: np.ndarray) -> None:
        """Buffer candidate distances, keeping the `k` smallest when a query's buffer fills up.

        `query_idx` must be sorted in ascending order.
        """
        starts = np.flatnonzero(np.diff(query_idx, prepend=-1))
        unique_idx = query_idx[starts]
        counts = np.diff(starts, append=len(query_idx))
        slots = np.arange(len(query_idx)) + np.repeat(
            self._held[unique_idx] - starts, counts
        )
        self._held[unique_idx] += counts
        capacity = self._least.shape[1]
        is_full = self._held[unique_idx] >= capacity
        full_idx = unique_idx[is_full]
        overflows = np.repeat(is_full, counts)
        self._least[query_idx[~overflows], slots[~overflows]] = sq_dists[~overflows]
        if not len(full_idx):
            return
        merged = np.full((len(full_idx), self._held[full_idx].max()), np.inf)
        merged[:, :capacity] = self._least[full_idx]
        merged[np.arange(len(full_idx)).repeat(counts[is_full]), slots[overflows]] = (
            sq_dists[overflows]
        )
        merged.partition(self._k - 1)
        merged[:, self._k : capacity] = np.inf
        self._least[full_idx], self._held[full_idx] = merged[:, :capacity], self._k
        new_sq_radii = pad_squared_radius(
            np.maximum(merged[:, self._k - 1], 0), self._norms[full_idx]
        )
        self._reach[full_idx] = np.minimum(self._reach[full_idx], new_sq_radii)


def _nearest_k_per_query(
    query_idx: np.ndarray, k: int, rounded_dists: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Return the indices of each query's `k` nearest candidates, breaking ties by id.

    Equivalent to `_top_k_indices_per_group`, but sorts on one composite key and re-sorts only ties.
    """
    scale = 2 * rounded_dists.max(initial=0) + 1
    if not np.isfinite(scale):
        return _top_k_indices_per_group(query_idx, k, rounded_dists, ids)
    sort_keys = query_idx + rounded_dists / scale
    order = np.argsort(sort_keys)
    equals_previous = np.diff(sort_keys[order], prepend=-1, append=np.inf) == 0
    is_tied = equals_previous[1:] | equals_previous[:-1]
    tied = np.sort(order[is_tied])
    order[is_tied] = tied[np.lexsort((ids[tied], rounded_dists[tied], query_idx[tied]))]
    counts = np.bincount(query_idx)
    return order[
        np.arange(len(order)) - np.repeat(counts.cumsum() - counts, counts) < k
    ]


def _top_k_indices_per_group(
    groups: np.ndarray, k: int, *sort_keys: np.ndarray
) -> np.ndarray:
    """Return the indices of each group's first `k` entries, sorted by group, then `sort_keys`."""
    order = np.lexsort((*reversed(sort_keys), groups))
    ranks = np.arange(len(order)) - np.searchsorted(groups[order], groups[order])
    return order[ranks < k]


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct value paired with the indices at which it occurs."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))
