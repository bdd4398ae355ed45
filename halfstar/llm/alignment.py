"""Bit-parallel longest common subsequence (LCS), computing one dynamic programming row at a time (Hyyrö 2004).

Each row is an integer with one bit per column. A zero bit marks a column where the LCS length increases by one.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

_STRIP_ROWS = 512
_TILE_COLUMNS = 4096


def _build_match_masks(columns: Sequence[Hashable]) -> dict[Hashable, int]:
    masks: dict[Hashable, int] = {}
    for index, item in enumerate(columns):
        masks[item] = masks.get(item, 0) | 1 << index
    return masks


def _iter_tile_rows(
    items: Sequence[Hashable], columns: Sequence[Hashable], row: int, carries: list[int]
) -> Iterator[int]:
    """Yield the rows after ``row`` within one column tile, updating ``carries`` in place for the next tile."""
    masks = _build_match_masks(columns)
    width = len(columns)
    tile_mask = (1 << width) - 1
    for row_index, item in enumerate(items):
        matched = row & masks.get(item, 0)
        total = row + matched + carries[row_index]
        carries[row_index] = total >> width
        row = (total | row - matched) & tile_mask
        yield row


def _compute_strip_rows(
    items: Sequence[Hashable], columns: Sequence[Hashable], row: int
) -> list[int]:
    """Return ``row`` followed by one row per item. Tiling the columns keeps the match masks small."""
    rows, carries = [0] * len(items), [0] * len(items)
    for start in range(0, len(columns), _TILE_COLUMNS):
        tile = columns[start : start + _TILE_COLUMNS]
        tile_rows = _iter_tile_rows(
            items, tile, row >> start & (1 << len(tile)) - 1, carries
        )
        rows = [
            prefix | tile_row << start
            for prefix, tile_row in zip(rows, tile_rows, strict=True)
        ]
    return [row, *rows]


def banded_lcs_length(
    first: Sequence[Hashable], second: Sequence[Hashable], band: int
) -> int:
    """Return the LCS length over alignments within a band around the diagonal.

    The result is a lower bound. It is exact if an optimal alignment skips at most ``band`` items of the shorter
    sequence.
    """
    short, long = sorted((first, second), key=len)
    left = right = increments = prefix_length = 0
    for start in range(0, len(short), _STRIP_ROWS):
        shift = max(0, start - band) - left
        prefix_length += (increments & (1 << shift) - 1).bit_count()
        left = left + shift
        right = min(len(long), start + _STRIP_ROWS + len(long) - len(short) + band)
        band_mask = (1 << right - left) - 1
        increments = (
            _compute_strip_rows(
                short[start : start + _STRIP_ROWS],
                long[left:right],
                increments >> shift ^ band_mask,
            )[-1]
            ^ band_mask
        )
    return prefix_length + increments.bit_count()


def lcs_indices(first: Sequence[Hashable], second: Sequence[Hashable]) -> list[int]:
    """Return the indices in ``first`` of one longest common subsequence, in ascending order."""
    common_items = set(first) & set(second)
    indices = [index for index, item in enumerate(first) if item in common_items]
    items = [first[index] for index in indices]
    columns = [item for item in second if item in common_items]
    if items == columns:
        return indices
    # Checkpoint only the first row of each strip. The traceback recomputes the remaining rows.
    starts = range(0, len(items), _STRIP_ROWS)
    checkpoints = [(1 << len(columns)) - 1]
    for start in starts[:-1]:
        checkpoints.append(
            _compute_strip_rows(
                items[start : start + _STRIP_ROWS], columns, checkpoints[-1]
            )[-1]
        )
    matched_indices, column = [], len(columns)
    for start, checkpoint in zip(reversed(starts), reversed(checkpoints), strict=True):
        rows = _compute_strip_rows(
            items[start : start + _STRIP_ROWS], columns, checkpoint
        )
        for row_index in reversed(range(len(rows) - 1)):
            column = (~rows[row_index + 1] & (1 << column) - 1).bit_length()
            if column and items[start + row_index] == columns[column - 1]:
                matched_indices.append(indices[start + row_index])
                column -= 1
    return matched_indices[::-1]
