"""Language-agnostic surface features that distinguish prose from spam, lists and noise."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tablewright.functions.vectors import from_matrix
from tablewright.llm.batches import (
    TokenizedWords,
    to_byte_buffer,
    map_text_batches,
    split_words,
)

# ASCII character classes, each measured as a fraction of the text's bytes.
BYTE_CLASSES = {
    "digits": string.digits,
    "full_stops": ".",
    "clause_marks": ",;:",
    "exclamations": "!?",
    "separators": "|\\/\t",
    "symbols": "#$%&*<>^_`{}~",
    "line_breaks": "\n",
}
# Word categories, each measured as a fraction of the text's words.
WORD_PREDICATES = {
    "plain_words": pc.utf8_is_alpha,
    "upper_case_words": pc.utf8_is_upper,
    "one_character_words": lambda words: pc.equal(pc.utf8_length(words), 1),
    "long_words": lambda words: pc.greater(pc.utf8_length(words), 20),
}
REPETITION_STATISTICS = ("commonest_word", "doubled_words", "repeated_phrases")
STATISTICS = ("log_words", *BYTE_CLASSES, *WORD_PREDICATES, *REPETITION_STATISTICS)
# Added to every denominator so that one unusual word cannot skew the ratios of a short text.
SMOOTHING_WORDS = 10
SMOOTHING_BYTES = 60
TRIGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_statistics(text: Column | str) -> Column:
    """Return the full text's `STATISTICS` as `array<double>`, all zeros for null or empty text."""
    return map_text_batches(_compute_statistics, text, "array<double>")


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    word_counts = np.bincount(words.owners, minlength=len(texts))
    masks = (
        predicate(words.distinct).to_numpy(zero_copy_only=False)
        for predicate in WORD_PREDICATES.values()
    )
    counts = [
        np.bincount(words.owners[mask[words.codes]], minlength=len(texts))
        for mask in masks
    ]
    counts += _count_repetitions(words, len(texts))
    ratios = [count / (word_counts + SMOOTHING_WORDS) for count in counts]
    return from_matrix(
        np.column_stack([np.log1p(word_counts), _byte_class_ratios(texts), *ratios])
    )


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    class_lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(BYTE_CLASSES.values(), 1):
        class_lookup[list(characters.encode())] = class_id
    data, offsets = to_byte_buffer(texts)
    positions = np.flatnonzero(classes := class_lookup[data])
    counts = np.zeros((len(texts), len(BYTE_CLASSES)))
    np.add.at(
        counts,
        (np.searchsorted(offsets, positions, "right") - 1, classes[positions] - 1),
        1,
    )
    return counts / (np.diff(offsets)[:, None] + SMOOTHING_BYTES)


def _count_repetitions(words: TokenizedWords, texts: int) -> list[np.ndarray]:
    """Count repeats of the most frequent word, of the preceding word and of trigrams, per text."""
    text_indices, codes, vocabulary = words
    word_keys = text_indices * len(vocabulary) + codes
    unique_keys, counts = np.unique(word_keys, return_counts=True)
    top_word_repeats = np.zeros(texts, np.int64)
    np.maximum.at(top_word_repeats, unique_keys // len(vocabulary), counts - 1)
    adjacent_repeats = text_indices[1:][word_keys[1:] == word_keys[:-1]]

    # Pack each trigram's hash into the high bits and its text index into the low bits.
    unsigned_keys = word_keys.astype(np.uint64)
    index_mask = np.uint64(2 ** texts.bit_length() - 1)
    trigrams = np.zeros_like(unsigned_keys[2:])
    for shifted_keys in (unsigned_keys[:-2], unsigned_keys[1:-1], unsigned_keys[2:]):
        trigrams = (trigrams ^ trigrams >> 32 ^ shifted_keys) * TRIGRAM_HASH_MULTIPLIER
    trigrams = trigrams & ~index_mask | text_indices[2:].astype(np.uint64)
    trigrams = np.sort(trigrams[text_indices[2:] == text_indices[:-2]])
    trigram_repeats = (trigrams[1:][trigrams[1:] == trigrams[:-1]] & index_mask).astype(
        np.int64
    )
    return [
        top_word_repeats,
        *(
            np.bincount(indices, minlength=texts)
            for indices in (adjacent_repeats, trigram_repeats)
        ),
    ]
