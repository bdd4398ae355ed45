"""Simple-8b encoding of token ids (Anh and Moffat 2010), with escapes and block offsets.

The top four bits of a 64-bit word select how the other sixty are split into equal-width fields, filled from the least
significant bit. Ids are first remapped to their rank by descending frequency, so common ids fit in narrow fields. One
field per word may hold an escape code (all ones) that refers to the next entry of a separate list, so a rare id does
not widen its neighbours' fields. Words never span blocks and each block's offsets are stored, so any range can be
decoded independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from halfstar.llm.arrays import lengths_to_offsets

# Number of fields and bits per field, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
IDS_PER_BLOCK = 2048

_MAGIC = b"S8BTOKS1"
_HEADER_DTYPE = np.dtype(
    [(name, "<u8") for name in ("ids", "words", "alphabet", "escapes")]
)


class PackedIds(NamedTuple):
    """An encoded sequence of ids. Field value ``v`` decodes to the id ``alphabet[v]``."""

    n_ids: int
    words: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    alphabet: np.ndarray
    escapes: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize as magic bytes, the id, word, alphabet and escape counts, and the five arrays (little-endian)."""
        header = np.array(
            (self.n_ids, len(self.words), len(self.alphabet), len(self.escapes)),
            _HEADER_DTYPE,
        )
        arrays = (
            values.astype(dtype)
            for values, (dtype, _) in zip(
                self[1:], _section_layout(header), strict=True
            )
        )
        return b"".join(
            [_MAGIC, header.tobytes(), *(values.tobytes() for values in arrays)]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> PackedIds:
        """Deserialize the output of :meth:`to_bytes` as zero-copy views."""
        if data[: len(_MAGIC)] != _MAGIC:
            raise ValueError("These bytes hold no packed token ids.")
        header = np.frombuffer(data, _HEADER_DTYPE, 1, len(_MAGIC))[0]
        arrays = []
        offset = len(_MAGIC) + _HEADER_DTYPE.itemsize
        for dtype, count in _section_layout(header):
            arrays.append(np.frombuffer(data, dtype, count, offset))
            offset += arrays[-1].nbytes
        return cls(int(header["ids"]), *arrays)

    def unpack(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the ids in ``[start, stop)``. Only the overlapping blocks are decoded, vectorized per selector."""
        stop = self.n_ids if stop is None else stop
        block_range = [start // IDS_PER_BLOCK, -(-stop // IDS_PER_BLOCK)]
        words = self.words[slice(*self.word_offsets[block_range])]
        selectors = (words >> 60).astype(np.uint8)
        offsets = lengths_to_offsets(SELECTOR_COUNTS[selectors])
        values = np.zeros(offsets[-1], np.int32)
        for word_indices, shifts, escape_code in _group_by_selector(selectors):
            fields = words[word_indices].view(np.int64) >> shifts[:, None] & escape_code
            values[offsets[word_indices] + np.arange(len(shifts))[:, None]] = np.where(
                fields == escape_code, -1, fields
            )
        values[values < 0] = self.escapes[slice(*self.escape_offsets[block_range])]
        return self.alphabet[
            values[start - block_range[0] * IDS_PER_BLOCK :][: stop - start]
        ]


def pack(ids: np.ndarray) -> PackedIds:
    """Encode a sequence of zero-based vocabulary ids."""
    frequencies = np.bincount(ids)
    alphabet = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    ranks = np.zeros(len(frequencies), _escape_dtype(len(alphabet)))
    ranks[alphabet] = np.arange(len(alphabet))
    values = ranks[ids]

    starts, selectors = _choose_words(values)
    words = selectors.astype(np.uint64) << 60
    is_escaped = np.zeros(len(values), bool)
    for word_indices, shifts, escape_code in _group_by_selector(selectors):
        positions = starts[word_indices] + np.arange(len(shifts))[:, None]
        fields = np.minimum(values[positions].astype(np.int64), escape_code)
        is_escaped[positions[fields == escape_code]] = True
        words[word_indices] |= (fields << shifts[:, None]).sum(axis=0).view(np.uint64)
    escape_positions = np.flatnonzero(is_escaped)
    block_starts = np.arange(0, len(values) + IDS_PER_BLOCK, IDS_PER_BLOCK)
    offsets = (
        np.searchsorted(positions, block_starts)
        for positions in (starts, escape_positions)
    )
    return PackedIds(len(values), words, *offsets, alphabet, values[escape_positions])


def _escape_dtype(alphabet_size: int) -> str:
    return "<u2" if alphabet_size <= 2**16 else "<u4"


def _section_layout(header: np.ndarray) -> list[tuple[str, int]]:
    n_ids, n_words, alphabet_size, n_escapes = header.item()
    offsets_section = ("<u4", -(-n_ids // IDS_PER_BLOCK) + 1)
    return [
        ("<u8", n_words),
        offsets_section,
        offsets_section,
        ("<u4", alphabet_size),
        (_escape_dtype(alphabet_size), n_escapes),
    ]


def _group_by_selector(selectors: np.ndarray):
    """Yield the word indices, field shifts and escape code for each selector with a non-zero bit width."""
    for selector in np.flatnonzero(SELECTOR_BIT_WIDTHS).tolist():
        width = int(SELECTOR_BIT_WIDTHS[selector])
        yield np.flatnonzero(selectors == selector), np.arange(
            SELECTOR_COUNTS[selector]
        ) * width, 2**width - 1


def _choose_words(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start position and selector. Packing is greedy and vectorized across blocks."""
    densest = _find_densest_selectors(values)
    min_selector_by_remaining = np.searchsorted(
        -SELECTOR_COUNTS, -np.arange(IDS_PER_BLOCK + 1)
    ).astype(np.uint8)
    is_start = np.zeros(len(values), bool)
    positions = np.arange(0, len(values), IDS_PER_BLOCK)
    stops = np.minimum(positions + IDS_PER_BLOCK, len(values))
    while len(positions):
        is_start[positions] = True
        densest[positions] = selectors = np.maximum(
            densest[positions], min_selector_by_remaining[stops - positions]
        )
        positions = positions + SELECTOR_COUNTS[selectors]
        positions, stops = positions[positions < stops], stops[positions < stops]
    starts = np.flatnonzero(is_start)
    return starts, densest[starts]


def _find_densest_selectors(values: np.ndarray) -> np.ndarray:
    """For each position, return the selector with the most fields that fits a word starting there.

    If a selector fits then so do all higher ones, so it is enough to count the selectors that fit.
    """
    densest = np.full(len(values), len(SELECTOR_COUNTS), np.uint8)
    for count, width in zip(
        SELECTOR_COUNTS[::-1].tolist(), SELECTOR_BIT_WIDTHS[::-1].tolist(), strict=True
    ):
        overflows = (values >= max(1, 2**width - 1)).view(np.uint8)
        overflow_counts = overflows.copy()
        for offset in range(1, count):
            overflow_counts[:-offset] += overflows[offset:]
        fits = overflow_counts <= min(width, 1)
        if not fits[: len(values) - count + 1].any():
            break
        densest -= fits
    return densest
