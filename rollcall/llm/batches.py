"""Ragged arrays and text batching utilities for use inside a task."""

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Ragged(NamedTuple):
    """A ragged array of flat values and offsets: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_lists(cls, lists: Sequence[Sequence[int]]) -> "Ragged":
        offsets = lengths_to_offsets(np.fromiter(map(len, lists), np.int64, len(lists)))
        return cls(
            np.fromiter(chain.from_iterable(lists), np.int32, offsets[-1]), offsets
        )

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> "Ragged":
        """Convert an Arrow list array, treating null lists as empty."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), lengths_to_offsets(lengths))

    @classmethod
    def from_bytes(cls, texts: pa.Array) -> "Ragged":
        """Return a zero-copy view of the bytes of each string or binary value."""
        texts = texts.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of each value's parent list."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths())

    def lists(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert lists of bytes to an Arrow binary array without copying the values."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)

    def expand(self, indices: "Ragged") -> "Ragged":
        """For each list in ``indices``, gather the lists at those indices and concatenate them."""
        gathered = Ragged.from_arrow(self.to_arrow().take(indices.values))
        return Ragged(gathered.values, gathered.bounds[indices.bounds])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def iter_batch_slices(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts, about ``batch_bytes`` each, to bound a task's memory usage."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    total_bytes = int(end_offsets[-1]) if len(end_offsets) else 0
    batch_ids = end_offsets * round(total_bytes / batch_bytes) // (total_bytes + 1)
    boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))
