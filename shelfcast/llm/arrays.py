"""Ragged array helpers that keep sequences in one flat NumPy array to avoid per-item loops."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_chunks(values: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole strings, about `chunk_bytes` each, to bound task memory."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // chunk_bytes)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(values)]):
        if start < stop:
            yield values[start:stop]


def byte_strings(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def split_at_offsets(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the bytes between consecutive offsets."""
    offsets = np.ascontiguousarray(offsets if len(offsets) else [0], np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return each sequence's start offset and the final end offset: [2, 3] gives [0, 2, 5]."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the sequence index of each item: [2, 3] gives [0, 0, 1, 1, 1]."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ranges: starts [10, 20] and lengths [2, 3] give [10, 11, 20, 21, 22]."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each sequence along the last axis; empty sequences sum to 0."""
    non_empty = np.flatnonzero(lengths)
    sums = np.add.reduceat(values, lengths_to_offsets(lengths)[non_empty], axis=-1)
    result = np.zeros((*values.shape[:-1], len(lengths)), sums.dtype)
    result[..., non_empty] = sums
    return result


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and sequence lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from named arrays."""
    return pa.record_batch(fields).to_struct_array()


class TimeMajorLayout:
    """Time-major ordering that lets a recurrence be vectorised across all sequences.

    The first items of all sequences come first, then the second items, and so on. Sequences are
    sorted by descending length, so those still active at any step form one contiguous slice.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        rank = np.argsort(np.argsort(-lengths, kind="stable"))
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        starts = lengths_to_offsets(active_counts)
        self._starts = starts.tolist()
        self.first = slice(0, np.count_nonzero(lengths))
        self.places = starts[concat_ranges(0, lengths)] + np.repeat(rank, lengths)

    def arrange(self, values: np.ndarray) -> np.ndarray:
        """Convert values to time-major order. Indexing by `places` restores the original order."""
        time_major = np.empty_like(values)
        time_major[self.places] = values
        return time_major

    def steps(self, backwards: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield aligned (previous, current) item slices for each step after the first."""
        starts = self._starts
        for step in range(1, len(starts) - 1)[:: -1 if backwards else 1]:
            prev_start, start, stop = starts[step - 1 : step + 2]
            yield slice(prev_start, prev_start + stop - start), slice(start, stop)
