"""Conversions between NumPy matrices and the Arrow columns that Spark passes to tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack_rows(matrix: np.ndarray, starts: np.ndarray | None = None) -> pa.Array:
    """Pack each matrix row, or each range of rows beginning at an index in ``starts``, into one binary value.

    Spark copies a binary value in bulk, but copies an array element by element.
    """
    bounds = (
        np.arange(len(matrix) + 1) if starts is None else np.append(starts, len(matrix))
    )
    offsets = pa.array(bounds * matrix[:1].nbytes, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(matrix).reshape(-1))
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], data]
    )


def unpack_rows(
    column: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float32
) -> np.ndarray:
    """Unpack the output of :func:`pack_rows` into a single read-only matrix."""
    if len(column) == 0:
        return np.empty((0, width), dtype)
    values = _combine_chunks(column).cast(pa.large_binary())
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data[start:end], dtype).reshape(-1, width)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an array column."""
    rows = pa.FixedSizeListArray.from_arrays(
        pa.array(matrix.reshape(-1)), matrix.shape[1]
    )
    return rows.cast(pa.list_(rows.type.value_type))


def lists_to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an array column without nulls to a float64 matrix."""
    return (
        _combine_chunks(column)
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, width)
    )


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    if isinstance(column, pa.Array):
        return column
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
