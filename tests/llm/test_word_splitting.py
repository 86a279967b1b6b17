"""Tests that word splitting ignores buffer contents outside the string offsets."""

import pyarrow as pa

from tablewright.llm.batches import split_words


def test_split_words_ignores_bytes_past_last_offset():
    # Pad the data buffer with synthetic bytes beyond the last offset.
    offsets = pa.array([0, 3, 4], pa.int32()).buffers()[1]
    content = pa.py_buffer(b"one \x80\x80")
    row_indices, _, words = split_words(
        pa.Array.from_buffers(pa.string(), 2, [None, offsets, content])
    )
    assert row_indices.tolist() == [0] and words.to_pylist() == ["one"]
