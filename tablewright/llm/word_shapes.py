"""Tokenise a batch of texts and compute a word shape feature for each token.

A token is a run of letters, a run of digits, or any other single non-whitespace character. Its
shape encodes its form (lowercase, capitalised, uppercase, mixed case, digits or symbol), the
preceding separator (none, space or line break) and its length. For words, the length only
distinguishes single letters from longer words.
"""

import unicodedata
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablewright.llm.batches import from_byte_buffer, to_python_list

LINE_BREAK, SPACE, SMALL, CAPITAL, DIGIT, SIGN = range(6)
FORMS, GAPS, LENGTHS = 6, 3, 12
# A shape modulo this value gives the coarse shape: form and separator, without the length.
NUM_COARSE_SHAPES = FORMS * GAPS
NUM_SHAPES = LENGTHS * NUM_COARSE_SHAPES
ENCODING = "utf-32-le"


class Tokens(NamedTuple):
    """A batch's tokens, in order. `starts` and `ends` are code point offsets within each text."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    shapes: np.ndarray
    spellings: pa.Array


def encode_spellings(words: Iterable[str]) -> pa.Array:
    """Encode lowercase words in the binary format used by `Tokens.spellings`."""
    return pa.array([word.encode(ENCODING) for word in words], pa.large_binary())


def tokenise(texts: pa.Array) -> Tokens:
    """Tokenise a batch of non-null texts."""
    strings = to_python_list(texts)
    code_points = np.frombuffer("\n".join(["", *strings, ""]).encode(ENCODING), "<u4")
    class_table, lower_table = _build_character_tables(code_points)
    classes = class_table.take(code_points)
    uncased_classes = np.where(classes == CAPITAL, SMALL, classes)
    is_visible = classes > SPACE
    boundaries = (
        np.flatnonzero(
            (uncased_classes[1:] != uncased_classes[:-1]) | (classes[1:] == SIGN)
        )
        + 1
    )
    starts = boundaries[is_visible[boundaries]]
    ends = boundaries[is_visible[boundaries - 1]]

    lengths = ends - starts
    first_class = classes[starts]
    upper_cumsum = np.cumsum(classes == CAPITAL, dtype=np.int32)
    n_upper = upper_cumsum[ends - 1] - upper_cumsum[starts - 1]
    is_capitalised = (n_upper == 1) & (first_class == CAPITAL)
    conditions = [
        first_class == SIGN,
        first_class == DIGIT,
        n_upper == 0,
        is_capitalised,
        n_upper == lengths,
    ]
    forms = np.select(conditions, range(len(conditions)), default=len(conditions))
    gaps = np.minimum(classes[starts - 1], GAPS - 1)
    max_lengths = np.where(first_class == DIGIT, LENGTHS, 2)
    shapes = (
        (np.minimum(lengths, max_lengths) - 1) * NUM_COARSE_SHAPES + forms * GAPS + gaps
    )

    text_starts = np.cumsum([1, *(len(string) + 1 for string in strings)])
    text_indices = np.repeat(
        np.arange(len(strings)), np.diff(np.searchsorted(starts, text_starts))
    )
    lowercased = lower_table.take(code_points[is_visible])
    spellings = from_byte_buffer(
        lowercased.view(np.uint8), lowercased.itemsize * np.r_[0, lengths.cumsum()]
    )
    offsets = text_starts[text_indices]
    return Tokens(text_indices, starts - offsets, ends - offsets, shapes, spellings)


def _build_character_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build character class and lowercase lookup tables for the given code points."""
    present = np.flatnonzero(np.bincount(code_points))
    class_table, lower_table = (
        np.zeros(present[-1] + 1, dtype) for dtype in (np.uint8, "<u4")
    )
    characters = list(map(chr, present))
    class_table[present] = list(map(_classify_character, characters))
    lower_table[present] = [ord(character.lower()[0]) for character in characters]
    return class_table, lower_table


def _classify_character(character: str) -> int:
    if character.isspace():
        return LINE_BREAK if character in "\n\r" else SPACE
    if unicodedata.category(character)[0] in "LM":
        return CAPITAL if character.istitle() else SMALL
    return DIGIT if character.isdecimal() else SIGN
