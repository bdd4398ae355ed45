"""Executor-side helpers for processing Arrow batches as numpy arrays in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_lengths(*columns: np.ndarray) -> np.ndarray:
    """Return the lengths of the runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.diff(np.flatnonzero(is_boundary))


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 64-bit hashes.

    A plain sort is several times faster than argsort, so the hashes are presorted with their indices packed into the
    low bits.
    """
    index_mask = 2 ** len(hashes).bit_length() - 1
    approx_order = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | None = None
) -> pa.ListArray:
    """Split ``values`` into lists at ``offsets``, or wrap them in a single list if no offsets are given."""
    return pa.ListArray.from_arrays(
        pa.array([0, len(values)] if offsets is None else offsets, pa.int32()), values
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return slices that divide texts into balanced chunks of up to roughly ``max_bytes``, never splitting a text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    total = offsets[-1] + 1
    chunk_ids = offsets[:-1] * -(-total // max_bytes) // total
    return (
        slice(start, stop)
        for start, stop in pairwise(lengths_to_offsets(run_lengths(chunk_ids)).tolist())
    )


def split_batches_by_bytes(
    batches: Iterator[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds up to roughly ``max_bytes`` of text."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch[column], max_bytes)
    )
