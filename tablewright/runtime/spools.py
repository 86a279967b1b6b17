"""Arrays spilled to local disk so a task can reread them without holding them in memory."""

import tempfile
import weakref

import numpy as np


class DiskBackedArray:
    """A 1-D array backed by an anonymous temporary file that is deleted on garbage collection."""

    def __init__(self, dtype: type):
        self._dtype = np.dtype(dtype)
        self._file = tempfile.TemporaryFile()
        self._length = 0
        weakref.finalize(self, self._file.close)

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: slice) -> np.ndarray:
        start, stop, _ = index.indices(self._length)
        self._file.seek(start * self._dtype.itemsize)
        values = np.empty(stop - start, self._dtype)
        self._file.readinto(values)
        return values

    def extend(self, values: np.ndarray) -> None:
        """Append values to the array."""
        self._file.seek(self._length * self._dtype.itemsize)
        self._file.write(np.ascontiguousarray(values, self._dtype))
        self._length += len(values)
