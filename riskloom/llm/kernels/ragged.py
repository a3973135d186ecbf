"""Ragged array utilities. Variable-length rows are stored as a flat values array plus row offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Process texts in chunks of about this size to limit the memory used by a task's temporary arrays.
CHUNK_BYTES = 2 * 1024 * 1024

# Token ids are packed into binary columns as little-endian unsigned 32-bit integers.
TOKEN_ID = np.dtype("<u4")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def from_binary(
    column: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (zero-copy) and offsets of a string or binary column. The column must not contain nulls."""
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def concat_groups(column: pa.Array, group_offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate each group of rows delimited by ``group_offsets`` into a single row."""
    values, offsets = from_binary(column)
    return to_binary(values, offsets[group_offsets])


def iter_chunks(
    columns: Iterable[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield the rows in chunks of about ``chunk_bytes``, without splitting any row."""
    for column in columns:
        for start, end in pairwise(
            run_offsets(from_binary(column)[1][:-1] // chunk_bytes)
        ):
            yield column[start:end]
