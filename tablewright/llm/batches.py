"""Helpers for passing text to Python in size-bounded Arrow batches and splitting it into words."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import named

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SLICE_BYTES = 4 * 1024 * 1024


def limit_batch_bytes(spark: SparkSession) -> None:
    """Set an Arrow batch size limit suited to long texts, unless one is already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)


def as_column(column: Column | str) -> Column:
    """Resolve an exact column name to a Column, or return a Column unchanged."""
    return named(column) if isinstance(column, str) else column


def as_text(text: Column | str) -> Column:
    """Cast to string, mapping null to an empty string and invalid UTF-8 to U+FFFD."""
    return F.coalesce(F.make_valid_utf8(as_column(text).cast("string")), F.lit(""))


def map_text_batches(
    batch_fn: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply `batch_fn` as an Arrow UDF to whole, non-null texts, a few megabytes at a time."""

    def compute_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([batch_fn(chunk) for chunk in _slice_by_bytes(texts)])

    return F.arrow_udf(compute_in_slices, return_type)(as_text(text))


def _slice_by_bytes(texts: pa.Array) -> Iterator[pa.Array]:
    _, offsets = to_byte_buffer(texts)
    boundaries = np.flatnonzero(np.diff(offsets[:-1] // SLICE_BYTES)) + 1
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield texts[start:end]


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and start offsets, ending with the total length."""
    binary_values = values.cast(pa.large_binary())
    _, offsets, data = binary_values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_values.offset : binary_values.offset + len(binary_values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes; the inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list; several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words, in order: each word's text index and its index in `distinct`."""

    owners: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def split_words(texts: pa.Array) -> TokenizedWords:
    """Tokenize texts on whitespace, matching `str.split`."""
    # Append a sentinel: Arrow reads one byte past the last text, which can hide trailing whitespace.
    padded = pa.concat_arrays([texts, pa.array(["."], texts.type)])
    word_lists = pc.utf8_split_whitespace(padded)[:-1]
    text_indices = np.repeat(
        np.arange(len(texts)), word_lists.value_lengths().to_numpy()
    )
    non_empty = pc.binary_length(word_lists.flatten()).to_numpy() > 0
    words = word_lists.flatten().filter(non_empty).dictionary_encode()
    return TokenizedWords(
        text_indices[non_empty],
        words.indices.to_numpy().astype(np.int64),
        words.dictionary,
    )


class BoundedCache(dict):
    """A memoization cache that is cleared on a miss once it holds `limit` entries."""

    def __init__(self, function: Callable, limit: int = 340_000):
        self.function, self.limit = function, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        result = self[key] = self.function(key)
        return result
