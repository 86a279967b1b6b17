"""BPE encoding by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
i.e. is the encoding of its own bytes. So of the tokens that end a prefix, exactly one is compatible
with the encoding of the preceding bytes. A table of these last tokens encodes every prefix at once,
and each entry stays valid when bytes after its prefix are appended or changed.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.batches import BoundedCache, to_byte_buffer

NO_TOKEN = -1
# This many leading bytes are vectorised across pieces; the rare longer pieces finish in a scalar loop.
LOCKSTEP_BYTES = 48
# Size of the token-pair compatibility cache (a prime number).
COMPATIBILITY_CACHE_SLOTS = 2_000_003


class PrefixEncoder:
    """A BPE encoder that builds and backtracks through last-token tables for a batch of pieces."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self.ranks = dict(ranks)
        self.tokens = [None] * (max(ranks.values()) + 1)
        # The final merge pair of each token, and all tokens reachable through merges.
        self.halves: dict[int, tuple[int, int]] = {}
        reachable: dict[bytes, int] = {}
        for token, rank in sorted(ranks.items(), key=lambda entry: entry[1]):
            self.tokens[rank] = token
            for split in range(1, len(token)):
                pair = reachable.get(token[:split]), reachable.get(token[split:])
                if None not in pair and self._stay_apart(pair, below=rank):
                    self.halves[rank] = pair
                    break
            if rank in self.halves or len(token) == 1:
                reachable[token] = rank

        self.vocabulary = pa.array(self.tokens, pa.binary())
        self.lengths = pc.binary_length(self.vocabulary).fill_null(0).to_numpy()
        self.shorter = np.full(len(self.tokens), NO_TOKEN, np.int32)
        for token, rank in reachable.items():
            suffixes = (token[split:] for split in range(1, len(token)))
            self.shorter[rank] = next(
                (reachable[s] for s in suffixes if s in reachable), NO_TOKEN
            )
        # Trie of reversed tokens; each edge is encoded as 256 * parent node + next byte.
        suffixes = list(
            dict.fromkeys(t[split:] for t in reachable for split in range(len(t)))
        )
        node_ids = {suffix: node for node, suffix in enumerate([b"", *suffixes], -1)}
        self.edges = pa.array(
            [256 * node_ids[suffix[1:]] + suffix[0] for suffix in suffixes]
        )
        self.token_at = np.array(
            [reachable.get(suffix, NO_TOKEN) for suffix in suffixes], np.int32
        )
        self.verdicts: np.ndarray | None = None

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece by backtracking through its last-token table."""
        data, offsets = to_byte_buffer(pieces)
        last_ids = self.last_tokens(data, offsets)
        starts = offsets[:-1]
        ends = offsets[1:]
        # A piece found in the vocabulary encodes as that token, even if no merge produces it.
        exact_matches = pc.index_in(pieces.cast(pa.binary()), self.vocabulary)
        last_ids[ends - 1] = exact_matches.fill_null(
            pa.array(last_ids[ends - 1])
        ).to_numpy()
        is_token_end = np.zeros(len(data), bool)
        while len(ends):
            is_token_end[ends - 1] = True
            ends = ends - self.lengths[last_ids[ends - 1]]
            starts, ends = starts[ends > starts], ends[ends > starts]
        return pa.ListArray.from_arrays(
            np.r_[0, is_token_end.cumsum()][offsets], last_ids[is_token_end]
        )

    def last_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each byte, return the last token in the encoding of the piece's prefix ending with it."""
        starts, ends = offsets[:-1], offsets[1:]
        last_ids = self._longest_tokens(data, np.repeat(starts, ends - starts))
        for size in range(2, LOCKSTEP_BYTES + 1):
            starts, ends = starts[ends - starts >= size], ends[ends - starts >= size]
            pending = (starts + size - 1)[
                self.lengths[last_ids[starts + size - 1]] < size
            ]
            while len(pending):
                candidates = last_ids[pending]
                pending = pending[
                    ~self._fit(last_ids[pending - self.lengths[candidates]], candidates)
                ]
                last_ids[pending] = self.shorter[last_ids[pending]]

        compatible = BoundedCache(self._stay_apart)
        table, lengths, suffix_links = map(
            memoryview, (last_ids, self.lengths, self.shorter)
        )
        for start, end in zip(starts.tolist(), ends.tolist()):
            for i in range(start + LOCKSTEP_BYTES, end):
                token = table[i]
                while (
                    i - lengths[token] >= start
                    and not compatible[table[i - lengths[token]], token]
                ):
                    token = suffix_links[token]
                table[i] = token
        return last_ids

    def _longest_tokens(self, data: np.ndarray, piece_starts: np.ndarray) -> np.ndarray:
        """For each byte, return the longest token that ends with it and lies within its piece."""
        longest = np.empty(len(data), np.int32)
        ends = np.arange(len(data))
        nodes, depth = np.full(len(data), -1), 0
        while len(ends):
            edge_keys = pa.array(256 * nodes + data[ends - depth], pa.int64())
            nodes = pc.index_in(edge_keys, self.edges).fill_null(-1).to_numpy()
            tokens = np.where(nodes < 0, NO_TOKEN, self.token_at[nodes])
            longest[ends[tokens != NO_TOKEN]] = tokens[tokens != NO_TOKEN]
            depth += 1
            is_active = (nodes >= 0) & (ends - depth >= piece_starts[ends])
            ends, nodes = ends[is_active], nodes[is_active]
        return longest

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check a batch of pairs with `_stay_apart`, caching each result as `2 * pair_id + result`."""
        if self.verdicts is None:
            self.verdicts = np.full(COMPATIBILITY_CACHE_SLOTS, -1)
        pair_ids = left.astype(np.int64) * len(self.tokens) + right
        entries = self.verdicts[pair_ids % COMPATIBILITY_CACHE_SLOTS]
        is_miss = entries >> 1 != pair_ids
        misses, inverse = np.unique(pair_ids[is_miss], return_inverse=True)
        results = [
            self._stay_apart(divmod(pair_id, len(self.tokens)))
            for pair_id in misses.tolist()
        ]
        self.verdicts[misses % COMPATIBILITY_CACHE_SLOTS] = updates = (
            2 * misses + np.array(results, bool)
        )
        entries[is_miss] = updates[inverse]
        return entries & 1 == 1

    def _stay_apart(self, pair: tuple[int, int], below: float = math.inf) -> bool:
        """Return whether no merge with a rank less than `below` crosses the boundary of two tokens.

        Merges along the boundary are undone in reverse order. At each step, the two adjacent tokens
        must not merge earlier than the merge just undone. Ties go to the leftmost merge.
        """
        (left, right), tokens, merges = pair, self.tokens, self.halves
        while self.ranks.get(tokens[left] + tokens[right], math.inf) >= below:
            if left in merges and (left > right or right not in merges):
                below, left = left, merges[left][1]
            elif right in merges:
                below, right = right + 1, merges[right][0]
            else:
                return True
        return False
