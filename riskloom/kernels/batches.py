"""Convert between Arrow columns of equal-length arrays and NumPy matrices. Arrow nulls map to NaN."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def to_matrix(arrays: pa.ListArray, width: int) -> np.ndarray:
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _to_list_array(values: pa.Array, width: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, width, dtype=np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return _to_list_array(pa.array(matrix.ravel(), from_pandas=True), matrix.shape[1])


def from_matrices(**fields: np.ndarray) -> pa.ListArray:
    """Build arrays of structs from one matrix per field. All matrices must have the same shape."""
    columns = [pa.array(matrix.ravel(), from_pandas=True) for matrix in fields.values()]
    return _to_list_array(
        pa.StructArray.from_arrays(columns, list(fields)),
        next(iter(fields.values())).shape[1],
    )


def compress_array(values: np.ndarray) -> bytes:
    """Compress the array in row-major order with zstd, prefixed with its uncompressed size in bytes."""
    return values.nbytes.to_bytes(8, "little") + pa.compress(
        values.tobytes(), "zstd", asbytes=True
    )


def decompress_array(buffer: pa.Buffer, dtype: np.dtype) -> np.ndarray:
    """Decompress the output of :func:`compress_array` into a flat array."""
    return np.frombuffer(
        pa.decompress(
            buffer[8:], int.from_bytes(buffer[:8].to_pybytes(), "little"), "zstd"
        ),
        dtype,
    )


def iter_scalar_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[dict[str, pa.Scalar]]:
    """Yield each row as a dict keyed by column name, without copying its values."""
    for batch in batches:
        yield from (dict(zip(batch.column_names, row)) for row in zip(*batch.columns))


def rebatch(batches: Iterable[pa.RecordBatch], min_rows: int) -> Iterator[pa.Table]:
    """Buffer batches and yield them as a table whenever they reach ``min_rows``. The last table may be smaller."""
    buffered = []
    for batch in filter(len, batches):
        buffered.append(batch)
        if sum(map(len, buffered)) >= min_rows:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)
