"""Helpers for ragged arrays: variable-length segments stored as a flat array of values plus offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment. Empty segments sum to zero."""
    is_nonempty = np.diff(offsets) > 0
    totals = np.zeros((len(is_nonempty), *values.shape[1:]), values.dtype)
    totals[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return totals


def balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices of roughly equal total size. A slice may exceed `limit` by less than its last item."""
    offsets = lengths_to_offsets(sizes)
    num_slices = max(1, -(-int(offsets[-1]) // limit))
    split_points = np.searchsorted(
        offsets, offsets[-1] * np.arange(1, num_slices) // num_slices
    )
    return (
        slice(start, stop)
        for start, stop in pairwise(sorted({0, *split_points.tolist(), len(sizes)}))
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets into `lists.flatten()`, treating null lists as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def max_list_length(*list_arrays: pa.Array) -> int:
    """Return the length of the longest list across all arrays, with a minimum of 1."""
    return max(
        int(np.diff(list_offsets(lists)).max(initial=1)) for lists in list_arrays
    )


def to_padded_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert numeric lists to a matrix with one zero-padded row per list."""
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < np.diff(list_offsets(lists))[:, None]] = values
    return matrix


def flatten_records(lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten lists of numeric structs into each struct's parent list index, followed by one array per field."""
    return offsets_to_segment_ids(list_offsets(lists)), *(
        field.to_numpy() for field in lists.flatten().flatten()
    )


def unflatten_records(
    num_lists: int, parent_indices: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build `num_lists` lists of structs. Inverse of `flatten_records`; `parent_indices` must be sorted ascending."""
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.LargeListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)), records
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
