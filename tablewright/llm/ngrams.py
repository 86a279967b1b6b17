"""Hashed word n-gram features, extracted using pre-tokenizer offsets."""

import re
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tablewright.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    map_text_batches,
    to_python_list,
)

# Any character except ASCII controls, spaces, punctuation and capitals; text is lower-cased first.
WORD_CHARACTER_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
# The pre-tokenizer is fastest on short chunks. Chunks end at word boundaries, so no word is split.
CHUNK_PATTERN = re.compile(f".{{1,2000}}{WORD_CHARACTER_PATTERN}*".encode(), re.DOTALL)


def hashed_ngrams(text: Column | str, longest: int, buckets: int) -> Column:
    """Hash the full text's n-grams into a struct of `n_words`, `n_features` and packed `buckets`.

    The features are all n-grams of 1 to `longest` words, ASCII lower-cased and joined by single
    spaces. A feature's bucket id is the CRC-32 of its UTF-8 bytes modulo `buckets`. Null texts have
    no features.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        encoded = to_python_list(texts.cast(pa.large_binary()))
        joined_words, offsets = _pre_tokenise(b" ".join(encoded).lower())
        text_starts = np.cumsum([0, *(len(data) + 1 for data in encoded)])
        first_word_indices = np.searchsorted(offsets[:, 0], text_starts)
        n_words = np.diff(first_word_indices)
        words_remaining = np.repeat(first_word_indices[1:], n_words) - np.arange(
            len(offsets)
        )
        within_text = words_remaining[:, None] > np.arange(longest)
        bucket_ids = _window_buckets(joined_words, offsets, longest, buckets)[
            within_text
        ]
        row_offsets = np.r_[0, np.minimum(words_remaining, longest).cumsum()][
            first_word_indices
        ]
        packed = from_byte_buffer(
            bucket_ids.view(np.uint8), row_offsets * bucket_ids.itemsize
        ).cast(pa.binary())
        columns = {
            "n_words": n_words,
            "n_features": np.diff(row_offsets),
            "buckets": packed,
        }
        return pa.record_batch(columns).to_struct_array()

    return map_text_batches(
        hash_batch, text, "n_words bigint, n_features bigint, buckets binary"
    )


def unpack_buckets(packed: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened bucket ids and row offsets. The last offset is the total id count."""
    (data, offsets), dtype = to_byte_buffer(packed), _bucket_type(buckets)
    return data.view(dtype), offsets // dtype.itemsize


def _bucket_type(buckets: int) -> np.dtype:
    return np.min_scalar_type(buckets - 1).newbyteorder("<")


def _pre_tokenise(data: bytes) -> tuple[bytes, np.ndarray]:
    """Return the words joined by single spaces, and their (start, end) byte offsets in `data`."""
    # Import lazily so that other operators work without `tokenizers` installed.
    from tokenizers import PreTokenizedString, Regex, pre_tokenizers

    splitter = pre_tokenizers.Split(
        Regex(f"{WORD_CHARACTER_PATTERN}+"), "removed", invert=True
    )
    joined_chunks = []
    offsets = [np.zeros(0, np.int64)]
    for chunk in CHUNK_PATTERN.finditer(data):
        pre_tokenised = PreTokenizedString(chunk[0].decode())
        splitter.pre_tokenize(pre_tokenised)
        if splits := pre_tokenised.get_splits(offset_type="byte"):
            words, word_offsets, _ = zip(*splits)
            joined_chunks.append(" ".join(words).encode())
            offsets.append(
                np.fromiter(chain.from_iterable(word_offsets), np.int64) + chunk.start()
            )
    return b" ".join(joined_chunks), np.concatenate(offsets).reshape(-1, 2)


def _window_buckets(
    joined_words: bytes, offsets: np.ndarray, longest: int, buckets: int
) -> np.ndarray:
    """Return a matrix where [i, n] is the bucket id of the n-gram from word i through i + n."""
    lengths = offsets[:, 1] - offsets[:, 0]
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    bucket_ids = np.zeros((len(ends), longest), _bucket_type(buckets))
    for n in range(longest):
        ngrams = map(joined_words.__getitem__, map(slice, starts.data, ends[n:].data))
        checksums = np.fromiter(map(zlib.crc32, ngrams), np.uint32)
        bucket_ids[: len(checksums), n] = checksums % buckets
    return bucket_ids
