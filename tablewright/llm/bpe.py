"""Byte-level BPE as column functions: encoding, decoding, and re-encoding after an edit."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.llm.batches import (
    as_column,
    as_text,
    from_byte_buffer,
    to_byte_buffer,
    map_text_batches,
)
from tablewright.llm.prefix_table import NO_TOKEN, PrefixEncoder
from tablewright.llm.pretokens import (
    character_kinds,
    piece_offsets,
    find_stable_boundaries,
)


class BytePairCodec:
    """A BPE tokenizer that applies merge ranks to each pre-token, without special tokens.

    Rows are processed independently, so there is no shuffle and duplicate rows get identical
    results. No other column is read or changed, and empty input gives empty output. Each distinct
    pre-token is encoded once per batch.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._encoder = PrefixEncoder(ranks)
        self._kinds = character_kinds()

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as `array<int>` token ids; null or empty text gives an empty array."""
        return map_text_batches(self._encode, text, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes; return null for a null array or any null or unknown id."""
        vocabulary = self._encoder.vocabulary
        return _map_id_batches(lambda lists: _decode(vocabulary, lists), ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the packed token `ids` and their `decoded` bytes for verification.

        Uses one Python worker per task, whereas `encode` followed by `decode` uses two.
        """

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            fields = [_pack_id_lists(ids), _decode(self._encoder.vocabulary, ids)]
            return pa.StructArray.from_arrays(fields, ["ids", "decoded"])

        return map_text_batches(encode_and_decode, text, "ids binary, decoded binary")

    def reencode(self, ids: Column | str, text: Column | str) -> Column:
        """Compute `encode(text)` incrementally from the `ids` of a previous version of the text.

        Only pre-tokens from the first change to the last are re-encoded, so an append or local
        edit costs little more than encoding the change. Without valid ids, encodes the full text.
        """

        def reencode(lists: pa.Array, texts: pa.Array) -> pa.Array:
            prefix_ids, changed_spans, suffix_ids = [], [], []
            old_texts = _decode(self._encoder.vocabulary, lists).to_pylist()
            for row, old, new in zip(
                lists, old_texts, texts.cast(pa.binary()).to_pylist()
            ):
                if not old or old.decode(errors="ignore").encode() != old:
                    old = b""
                old_ids = row.values.to_numpy() if old else np.zeros(0, np.int32)
                end_offsets = self._encoder.lengths[old_ids].cumsum()
                prefix_len, suffix_len = _common_affix_lengths(old, new, self._kinds)
                prefix_ids.append(old_ids[end_offsets <= prefix_len])
                changed_spans.append(new[prefix_len : len(new) - suffix_len])
                suffix_ids.append(old_ids[end_offsets > len(old) - suffix_len])
            changed_ids = self._encode(pa.array(changed_spans, pa.binary())).to_numpy(
                zero_copy_only=False
            )
            return pa.array(
                map(np.concatenate, zip(prefix_ids, changed_ids, suffix_ids)),
                pa.list_(pa.int32()),
            )

        return F.arrow_udf(reencode, "array<int>")(as_column(ids), as_text(text))

    def _encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(texts)
        boundaries = piece_offsets(data, offsets, self._kinds)
        pretokens = from_byte_buffer(data, boundaries).dictionary_encode()
        ids = self._encoder.encode(pretokens.dictionary).take(pretokens.indices)
        text_starts = ids.offsets.take(np.searchsorted(boundaries, offsets))
        return pa.ListArray.from_arrays(text_starts, ids.values)


def pack_ids(ids: Column | str) -> Column:
    """Pack ids as little-endian 32-bit integers for training loaders; null gives empty bytes."""
    return _map_id_batches(_pack_id_lists, ids)


def _map_id_batches(
    batch_fn: Callable[[pa.Array], pa.Array], ids: Column | str
) -> Column:
    # Use an iterator UDF: Spark would fuse a scalar UDF with the encoder and re-encode on each use.
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(batch_fn, batches)

    return F.arrow_udf(map_batches, "binary")(as_column(ids))


def _common_affix_lengths(
    old: bytes, new: bytes, char_classes: np.ndarray
) -> tuple[int, int]:
    """Return the common prefix and suffix lengths in bytes, aligned to pre-token boundaries."""
    old_bytes = np.frombuffer(old, np.uint8)
    new_bytes = np.frombuffer(new, np.uint8)
    min_len = min(len(old), len(new))
    prefix_len = np.append(old_bytes[:min_len] != new_bytes[:min_len], True).argmax()
    suffix_len = np.append(
        old_bytes[::-1][: min_len - prefix_len]
        != new_bytes[::-1][: min_len - prefix_len],
        True,
    ).argmax()
    old_boundaries = find_stable_boundaries(old_bytes, char_classes)
    new_boundaries = find_stable_boundaries(new_bytes, char_classes)
    prefix_boundaries = (
        old_boundaries[: prefix_len + 1] & new_boundaries[: prefix_len + 1]
    )
    suffix_boundaries = (
        old_boundaries[::-1][: suffix_len + 1] & new_boundaries[::-1][: suffix_len + 1]
    )
    return np.flatnonzero(prefix_boundaries).max(initial=0), np.flatnonzero(
        suffix_boundaries
    ).max(initial=0)


def _pack_id_lists(lists: pa.Array) -> pa.Array:
    data = lists.flatten().to_numpy().astype("<u4").view(np.uint8)
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return from_byte_buffer(data, 4 * np.r_[0, sizes.cumsum()]).cast(pa.binary())


def _decode(vocabulary: pa.Array, lists: pa.Array) -> pa.Array:
    ids = lists.flatten().fill_null(NO_TOKEN).to_numpy()
    tokens = vocabulary.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary))))
    offsets = np.r_[0, lists.value_lengths().fill_null(0).to_numpy().cumsum()].astype(
        np.int32
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens, mask=lists.is_null()), b""
    )
