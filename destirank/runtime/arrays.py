"""Executor-side conversions between Arrow columns and NumPy arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def flatten_lists(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a 1-D NumPy array."""
    combined = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return combined.flatten().to_numpy(zero_copy_only=False)


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int = -1) -> np.ndarray:
    """Convert equal-length lists to the rows of a matrix. Pass `width` if `list_array` may be empty."""
    return flatten_lists(list_array).reshape(len(list_array), width)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def unpack_records(blocks: pa.ChunkedArray, record_dtype: np.dtype) -> np.ndarray:
    """Deserialize binary blocks into a single NumPy array of `record_dtype`."""
    return np.frombuffer(b"".join(blocks.to_pylist()), record_dtype)


def chunks(length: int, chunk_size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most `chunk_size` elements to bound memory use in matrix multiplication."""
    chunk_size = max(1, chunk_size)
    return (slice(start, start + chunk_size) for start in range(0, length, chunk_size))


def iter_group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct integer in `keys` with the indices where it occurs."""
    order = np.argsort(keys, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
        if len(indices):
            yield int(keys[indices[0]]), indices
