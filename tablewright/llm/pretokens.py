"""Pre-tokenisation: split a batch of texts into pieces that byte-level BPE encodes independently."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.batches import from_byte_buffer

# The split pattern of the 50k rank files. `piece_offsets` is its vectorised implementation.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
OTHER, LETTER, NUMBER, BLANK = range(4)


def character_kinds() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    data = np.frombuffer(
        code_points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
    )
    characters = from_byte_buffer(data, _character_offsets(data)).cast(
        pa.large_string()
    )
    class_table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    predicates = {
        LETTER: pc.utf8_is_alpha,
        NUMBER: pc.utf8_is_numeric,
        BLANK: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        class_table[code_points[np.asarray(predicate(characters))]] = char_class
    # Arrow treats the four ASCII separator control characters as whitespace; Unicode does not.
    class_table[0x1C:0x20] = OTHER
    return class_table


def piece_offsets(
    data: np.ndarray, offsets: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of `SPLIT_PATTERN` matches in the UTF-8 texts delimited by `offsets`."""
    code_points = _code_points(data)
    char_offsets = _character_offsets(data)
    is_text_start = np.zeros(len(char_offsets), bool)
    is_text_start[np.searchsorted(char_offsets, offsets)] = True

    # A piece starts where the character class changes. The last character of a whitespace run is
    # split off and, if it is a space, becomes the prefix of the next piece.
    classes = class_table.take(code_points)
    is_piece_start = is_text_start.copy()
    class_changes = (classes[1:] != classes[:-1]) & ~is_text_start[1:-1]
    is_piece_start[1:-1] |= class_changes & (code_points[:-1] != ord(" "))
    is_piece_start[:-2] |= class_changes & (classes[:-1] == BLANK)

    apostrophes = np.flatnonzero(is_piece_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for shift, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + shift]]
            matches = matches[code_points[matches + shift] == ord(letter)]
        is_piece_start[matches + 1], is_piece_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return char_offsets[is_piece_start]


def find_stable_boundaries(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets where the two adjacent characters alone force a piece boundary."""
    code_points = _code_points(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    classes = class_table.take(code_points)
    may_join_next = (classes[:-1] == BLANK) | (code_points[:-1] == ord("'"))
    is_boundary[_character_offsets(data)[1:-1]] = (
        classes[:-1] != classes[1:]
    ) & ~may_join_next
    return is_boundary


def _code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def _character_offsets(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
