"""Align a page with a template page using simple tree matching (Yang, 1991).

Finds the maximum-weight top-down, order-preserving matching. A matched pair has weight 1, or 2 if
the texts are equal. All nodes are considered, with no depth limit. Two optimisations keep long
sibling lists cheap: nodes with different labels are never scored, and subtrees that differ only in
text absent from the other page are scored once, since they have the same weight against any subtree.
"""

import math
from collections import defaultdict
from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, islice

import numpy as np

from tablewright.llm.dom import TEXT_TAG, Node

# Up to this many siblings with the same label are scored directly, without a shared-text lookup.
SMALL_CANDIDATE_COUNT = 4


class TemplateTree:
    """The reference tree that pages are aligned with. Nodes are numbered in document order."""

    def __init__(self, root: Node):
        self.root = root
        self.numbers = {node: index for index, node in enumerate(root.walk())}
        self.digests = {node.digest for node in self.numbers if node.tag == TEXT_TAG}

    def has_route(self, labels: Sequence[str]) -> bool:
        """Return whether any path descending from the root has this sequence of labels."""
        frontier = [self.root]
        for label in labels:
            frontier = [
                child
                for node in frontier
                for child in node.children
                if child.label == label
            ]
        return bool(frontier)


@dataclass(eq=False, slots=True)
class _Kind:
    """An equivalence class of subtrees. `most` is the weight of matching any two of them.

    `digest` is set only for text present in both pages. `bare` is the structure-only kind with all
    digests removed, or None if there are none to remove.
    """

    label: str
    digest: int | None
    children: tuple["_Kind", ...]
    most: int
    bare: "_Kind | None"

    def digests(self) -> Iterator[int]:
        stack = [self]
        while stack:
            kind = stack.pop()
            stack += (child for child in kind.children if child.bare)
            if kind.digest is not None:
                yield kind.digest


_Pair = tuple[_Kind, _Kind]
_Positions = list[tuple[int, int]]


def align(template: TemplateTree, root: Node) -> dict[Node, tuple[int, bool]]:
    """Map each matched page node to its template node's index and whether their texts are equal."""
    nodes = list(root.walk())
    matcher = _Matcher(
        template.digests.intersection(n.digest for n in nodes if n.tag == TEXT_TAG)
    )
    kinds = matcher.kinds([*template.numbers, *nodes])
    matches, stack = {}, [(template.root, root)]
    while stack:
        template_node, node = stack.pop()
        is_same_text = node.tag == TEXT_TAG and template_node.digest == node.digest
        matches[node] = template.numbers[template_node], is_same_text
        if kinds[template_node] is kinds[node]:
            stack += zip(template_node.children, node.children)
        else:
            positions = matcher.children_matched((kinds[template_node], kinds[node]))
            stack += (
                (template_node.children[i], node.children[j]) for i, j in positions
            )
    return matches


class _Matcher:
    """Memoised subtree matcher for two pages that have `shared_digests` in common."""

    def __init__(self, shared_digests: set[int]):
        self._shared = shared_digests
        self._kinds = {}
        self._weights = {}
        self._places = {}

    def kinds(self, nodes: Sequence[Node]) -> dict[Node, _Kind]:
        """Map each node to its kind. Parents must precede their children in `nodes`."""
        node_kinds = {}
        for node in reversed(nodes):
            digest = (
                node.digest
                if node.digest in self._shared and node.tag == TEXT_TAG
                else None
            )
            node_kinds[node] = self._intern(
                node.label, digest, tuple(map(node_kinds.get, node.children))
            )
        return node_kinds

    def children_matched(self, pair: _Pair) -> _Positions:
        """Return the positions of matched children, using a generator stack to avoid recursion."""
        stack = [] if pair in self._places else [self._match(*pair)]
        while stack:
            dependency = next(stack[-1], None)
            if dependency is None:
                stack.pop()
            elif dependency not in self._weights:
                stack.append(self._match(*dependency))
        return self._places[pair]

    def _intern(
        self, label: str, digest: int | None, children: tuple[_Kind, ...]
    ) -> _Kind:
        if (kind := self._kinds.get(key := (label, digest, children))) is None:
            bare_children = tuple(child.bare or child for child in children)
            is_bare = digest is None and bare_children == children
            bare = None if is_bare else self._intern(label, None, bare_children)
            max_weight = (
                1 + (digest is not None) + sum(child.most for child in children)
            )
            kind = self._kinds[key] = _Kind(*key, max_weight, bare)
        return kind

    def _match(self, first: _Kind, second: _Kind) -> Iterator[_Pair]:
        """Score two kinds with the same label, yielding each pair that must be scored first."""
        left, right = first.children, second.children
        # Matching the common prefix and suffix directly is always optimal.
        prefix_len, suffix_len, min_len = 0, 0, min(len(left), len(right))
        while prefix_len < min_len and left[prefix_len] is right[prefix_len]:
            prefix_len += 1
        while (
            prefix_len + suffix_len < min_len
            and left[-1 - suffix_len] is right[-1 - suffix_len]
        ):
            suffix_len += 1
        positions = [(pos, pos) for pos in (*range(prefix_len), *range(-suffix_len, 0))]
        weight = 1 + sum(left[pos].most for pos, _ in positions)
        if prefix_len + suffix_len < min_len:
            unmatched = (
                left[prefix_len : len(left) - suffix_len],
                right[prefix_len : len(right) - suffix_len],
            )
            inner_weight, inner_positions = yield from self._match_runs(*unmatched)
            weight += inner_weight
            positions += [(prefix_len + i, prefix_len + j) for i, j in inner_positions]
        self._weights[first, second], self._places[first, second] = weight, positions

    def _match_runs(
        self, left: Sequence[_Kind], right: Sequence[_Kind]
    ) -> Generator[_Pair, None, tuple[int, _Positions]]:
        labels = [kind.label for kind in left]
        if labels == [kind.label for kind in right] and len(set(labels)) == len(labels):
            yield from zip(left, right)
            weight = sum(self._weights[pair] for pair in zip(left, right))
            return weight, [(pos, pos) for pos in range(len(left))]

        candidate_index = _CandidateIndex(left)
        candidates = {}
        for kind in dict.fromkeys(right):
            candidates[kind] = candidate_index.of(kind)
            yield from (pair for pair, _ in candidates[kind])

        def compute_next_row(prev_row: np.ndarray, kind: _Kind) -> np.ndarray:
            row = prev_row.copy()
            for pair, positions in candidates[kind]:
                row[1:][positions] = prev_row[positions] + self._weights[pair]
            return np.maximum.accumulate(np.maximum(row, prev_row))

        # Row j of the DP table holds the best weights of right[:j] against each prefix of left.
        # Only one row per stride is checkpointed; the rest are recomputed during backtracking.
        stride, pos, weight, matches = max(64, math.isqrt(len(right))), len(left), 0, []
        starts = range(0, len(right), stride)
        table = accumulate(
            right[: starts[-1]], compute_next_row, initial=np.zeros(pos + 1, np.int64)
        )
        for start, checkpoint in reversed(
            list(zip(starts, islice(table, 0, None, stride)))
        ):
            rows = list(
                accumulate(
                    right[start : start + stride], compute_next_row, initial=checkpoint
                )
            )
            weight = max(weight, int(rows[-1][-1]))
            for j in reversed(range(len(rows) - 1)):
                if (best := rows[j + 1][pos]) > rows[j][pos]:
                    pos = int(rows[j + 1].searchsorted(best)) - 1
                    matches.append((pos, start + j))
        return weight, matches


class _CandidateIndex:
    """An index of sibling subtrees by label, structure and the text digests they contain."""

    def __init__(self, siblings: Sequence[_Kind]):
        kinds, shapes = (defaultdict(lambda: defaultdict(list)) for _ in range(2))
        for pos, kind in enumerate(siblings):
            kinds[kind.label][kind].append(pos)
            shapes[kind.label][kind.bare or kind].append(pos)
        self._kinds, self._shapes = (
            {
                label: {k: np.array(positions) for k, positions in group.items()}
                for label, group in index.items()
            }
            for index in (kinds, shapes)
        )
        self._holders = defaultdict(list)
        for large_group in (
            group for group in kinds.values() if len(group) > SMALL_CANDIDATE_COUNT
        ):
            for kind in large_group:
                for digest in kind.digests():
                    self._holders[kind.label, digest].append(kind)

    def of(self, kind: _Kind) -> list[tuple[_Pair, np.ndarray]]:
        """Return candidate pairs for `kind` with their positions. Later entries take precedence."""
        candidates = self._kinds.get(kind.label, {})
        if len(candidates) <= SMALL_CANDIDATE_COUNT:
            return [
                ((candidate, kind), positions)
                for candidate, positions in candidates.items()
            ]
        # If two subtrees share no text, their weight depends only on their structure.
        text_matches = {
            candidate
            for digest in kind.digests()
            for candidate in self._holders[kind.label, digest]
        }
        shapes = self._shapes[kind.label].items()
        shape_pairs = [
            ((shape, kind.bare or kind), positions) for shape, positions in shapes
        ]
        return shape_pairs + [
            ((candidate, kind), candidates[candidate]) for candidate in text_matches
        ]
