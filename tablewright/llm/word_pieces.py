"""Count greedy WordPiece tokens in linear time without materialising them.

The vocabulary is stored in a trie. On a mismatch, a failure link gives the node to resume from and
the number of pieces completed, so no character is read twice (Song et al., "Fast WordPiece
Tokenization", 2021).
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from tablewright.llm.batches import (
    BoundedCache,
    map_text_batches,
    to_python_list,
    split_words,
)
from tablewright.llm.vocabularies import CONTINUATION_PREFIX

COUNT_FIELDS = ("n_words", "n_tokens", "n_unknown")
# Unicode punctuation and ASCII symbols. Each of these characters counts as a separate word.
PUNCTUATION_CHARS = r"\p{P}!-/:-@\[-`{-~"
WORD_PATTERN = f"[{PUNCTUATION_CHARS}]|[^{PUNCTUATION_CHARS}]+"
WORD_ROOT, CONTINUATION_ROOT = 0, 1


class PieceAutomaton:
    """A WordPiece vocabulary trie with failure links and failure pop counts."""

    def __init__(self, pieces: Iterable[str]):
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self.links: list[int | None] = [None] * len(self.children)
        self.pops = [0] * len(self.children)
        queue = deque([WORD_ROOT, CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self.children[parent].items():
                self.links[node], self.pops[node] = (
                    (CONTINUATION_ROOT, 1)
                    if node in terminal_nodes
                    else self._fail(parent, character)
                )
                queue.append(node)

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = CONTINUATION_ROOT if is_continuation else WORD_ROOT
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            node = self.children[node].setdefault(character, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def _fail(self, parent: int, character: str) -> tuple[int | None, int]:
        """Compute a child's failure link and pop count by following its parent's failure links."""
        link, pops = self.links[parent], self.pops[parent]
        while link is not None and character not in self.children[link]:
            link, pops = self.links[link], pops + self.pops[link]
        return (None, 0) if link is None else (self.children[link][character], pops)

    def count(self, word: str) -> int | None:
        """Return the longest-match-first piece count, or None if `word` cannot be tokenized."""
        children = self.children
        links = self.links
        pops = self.pops
        node, n_pieces = WORD_ROOT, 0
        for character in word:
            while (child := children[node].get(character)) is None:
                n_pieces += pops[node]
                if (node := links[node]) is None:
                    return None
            node = child
        while node != CONTINUATION_ROOT:
            n_pieces += pops[node]
            if (node := links[node]) is None:
                return None
        return n_pieces


def token_counts(
    text: Column | str, pieces: Iterable[str], lower_case: bool = False
) -> Column:
    """Return a struct of `n_words`, `n_tokens` and `n_unknown` for the full text.

    `pieces` is a vocabulary in WordPiece notation. Words are split on whitespace and punctuation
    and have no length limit. A word that cannot be tokenized counts as one unknown token. All
    counts are zero for null or empty text, and duplicate rows get identical counts. No other column
    is read or modified, no shuffle is needed, and empty input returns no rows.
    """
    automaton = PieceAutomaton(pieces)
    pattern = regex.compile(WORD_PATTERN)

    def count_chunk(chunk: str) -> tuple[int, int, int]:
        n_words = n_tokens = n_unknown = 0
        for word in (chunk,) if chunk.isalnum() else pattern.findall(chunk):
            n_pieces = automaton.count(word)
            n_words = n_words + 1
            n_tokens = n_tokens + (n_pieces or 1)
            n_unknown = n_unknown + (n_pieces is None)
        return n_words, n_tokens, n_unknown

    cache = BoundedCache(count_chunk)

    def count_batch(texts: pa.Array) -> pa.Array:
        text_indices, codes, chunks = split_words(
            pc.utf8_lower(texts) if lower_case else texts
        )
        dtype = [(name, np.int32) for name in COUNT_FIELDS]
        chunk_counts = np.fromiter(
            map(cache.__getitem__, to_python_list(chunks)), dtype, len(chunks)
        )
        totals = (
            np.bincount(text_indices, chunk_counts[name][codes], len(texts))
            for name in COUNT_FIELDS
        )
        return pa.StructArray.from_arrays(
            [total.astype(np.int64) for total in totals], COUNT_FIELDS
        )

    return map_text_batches(
        count_batch, text, ", ".join(f"{name} bigint" for name in COUNT_FIELDS)
    )
