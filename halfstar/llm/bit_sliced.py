"""Exact top-k inner product search over a bit-sliced index (Rinfret, O'Neil and O'Neil 2001).

Components are quantised to ``floor(scale * x)``. For every attribute, a shard stores one bitmap over its rows per bit
position. A query sums these slices, shifted by the set bits of its weights, using only AND, OR and XOR on whole
bitmaps. The top rows are then selected by scanning the slices of the sum from the most significant bit down.

Input tables have ``vec_id`` and ``embedding`` columns. A query or candidate row is skipped if its id is null, its
vector is null or empty, or any component is null or non-finite. Rows are deduplicated by id and quantised vector.
Scores are exact at any magnitude, and a pair is dropped only if its own score overflows a ``bigint``.
An empty index or query table yields no hits. Extra columns are ignored and may have any name.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, floor, transform, when

from halfstar.llm.vector_shards import (
    Shard,
    build_shards,
    filter_finite_vectors,
    search_shards,
)

_INDEX_SCHEMA = "ids array<bigint>, minima array<bigint>, slices array<bigint>, huge_at array<bigint>, huge array<double>"
_INT64_RANGE = range(-(2**63), 2**63)
# Quantised components are stored as doubles scaled by this factor, which is lossless and keeps the largest finite.
_OVERFLOW_SCALE = 2.0**-64
# Below this threshold, the differences and complements of components fit in 64 bits.
_OVERFLOW_THRESHOLD = 2**61 * _OVERFLOW_SCALE


def build_sliced_index(
    vectors: DataFrame, scale: float = 256, shard_size: int = 32_768
) -> DataFrame:
    """Build an index of all valid vectors, with one row per shard. Write it to Parquet to reuse it later.

    ``slices`` holds the bitmaps of each value's offset from its entry in ``minima``, ordered by bit and then attribute.
    Rows whose components would overflow are listed in ``huge_at``, stored in ``huge`` and scored directly.
    """
    return build_shards(
        _quantise_vectors(vectors, scale),
        shard_size,
        _build_sliced_shard,
        _INDEX_SCHEMA,
    )


def search_top_inner_products(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: float = 256,
    block_size: int = 256,
) -> DataFrame:
    """Return the exact top ``k`` rows per query: ``query_id``, 1-based ``rank``, ``vec_id`` and an integer ``score``.

    Ties are broken by the smaller id. Rows with the query's own id or a different dimension are excluded. Queries that
    share an id are ranked independently.
    """
    search = partial(_search_slices, k)
    return search_shards(
        index,
        _quantise_vectors(queries, scale),
        block_size,
        search,
        "bigint",
        desc("score"),
        k,
    )


def _quantise_vectors(df: DataFrame, scale: float) -> DataFrame:
    def quantise(component: Column) -> Column:
        """Quantise a component. Spark's ``floor`` is limited to 64 bits, but doubles from 2**53 up are integral."""
        scaled = component * scale
        return when(
            F.abs(scaled) < 2.0**53, floor(scaled) * _OVERFLOW_SCALE
        ).otherwise(component * (scale * _OVERFLOW_SCALE))

    return filter_finite_vectors(df).withColumn("vector", transform("vector", quantise))


def _to_python_ints(values: np.ndarray) -> np.ndarray:
    """Convert quantised components to Python integers, which cannot overflow."""
    ratios = map(float.as_integer_ratio, values.ravel().tolist())
    return np.array(
        [numer * int(1 / _OVERFLOW_SCALE) // denom for numer, denom in ratios], object
    ).reshape(values.shape)


def _pack_bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def _bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )


def _build_sliced_shard(ids: np.ndarray, vectors: np.ndarray) -> Shard:
    is_overflow = np.abs(vectors).max(axis=1) >= _OVERFLOW_THRESHOLD
    values = (np.where(is_overflow[:, None], 0, vectors) / _OVERFLOW_SCALE).astype(
        np.int64
    )
    minima = values.min(axis=0)
    deltas = (values - minima).T
    slices = [
        _pack_bitmaps(deltas >> bit_index & 1)
        for bit_index in range(max(1, int(deltas.max()).bit_length()))
    ]
    overflow_fields = {
        "huge_at": np.flatnonzero(is_overflow),
        "huge": vectors[is_overflow],
    }
    return {
        "ids": ids,
        "minima": minima,
        "slices": np.stack(slices).view(np.int64),
    } | overflow_fields


def _search_slices(k: int, shard: Shard, query_ids: np.ndarray, queries: np.ndarray):
    ids = shard["ids"]
    slices = (
        shard["slices"]
        .view(np.uint64)
        .reshape(-1, queries.shape[1], -(-len(ids) // 64))
    )
    overflow_ids = ids[shard["huge_at"]].tolist()
    overflow_vectors = _to_python_ints(shard["huge"].reshape(-1, queries.shape[1]))
    is_sliced = np.isin(np.arange(len(ids)), shard["huge_at"], invert=True)
    # Negative weights use the complemented slices, which encode the distance from the largest representable value.
    signed_slices = np.concatenate([slices, ~slices], axis=1)
    offsets = np.concatenate(
        [shard["minima"], -(shard["minima"] + 2 ** len(slices) - 1)]
    ).tolist()
    hits = []
    for query_index, (query_id, query) in enumerate(
        zip(query_ids, _to_python_ints(queries), strict=True)
    ):
        weights = np.concatenate([query, -query]).clip(min=0)
        sum_slices = _weighted_sum(signed_slices, weights)
        base_score = sum(
            weight * offset
            for weight, offset in zip(weights.tolist(), offsets, strict=True)
        )
        candidates = _filter_at_most(
            sum_slices,
            _pack_bitmaps(is_sliced & (ids != query_id)),
            _INT64_RANGE[-1] - base_score,
        )
        scored = [
            (vec_id, score)
            for vec_id, score in zip(
                overflow_ids, overflow_vectors @ query, strict=True
            )
            if vec_id != query_id
        ]
        for row in _select_top_k_rows(sum_slices, candidates, k).tolist():
            bits = (sum_slices[:, row // 64] >> row % 64 & 1).tolist()
            scored.append(
                (
                    ids[row],
                    base_score
                    + sum(bit << bit_index for bit_index, bit in enumerate(bits)),
                )
            )
        top_k = sorted(
            (-score, vec_id) for vec_id, score in scored if score in _INT64_RANGE
        )[:k]
        hits += [(query_index, vec_id, -neg_score) for neg_score, vec_id in top_k]
    return np.array(hits, np.int64).reshape(-1, 3).T


def _filter_at_most(
    sum_slices: np.ndarray, row_mask: np.ndarray, bound: int
) -> np.ndarray:
    """Return the rows in ``row_mask`` whose sum is at most ``bound``, comparing on the highest differing bit."""
    if bound < 0:
        return np.zeros_like(row_mask)
    if bound >> len(sum_slices):
        return row_mask
    exceeds = np.zeros_like(row_mask)
    for bit_index, bit_slice in enumerate(sum_slices):
        exceeds = exceeds & bit_slice if bound >> bit_index & 1 else exceeds | bit_slice
    return row_mask & ~exceeds


def _weighted_sum(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the bit slices of each row's weighted sum, least significant first, using shift-and-add multiplication.

    Slice ``d`` of an attribute is added to column ``d + s`` for each bit ``s`` that is set in the attribute's weight.
    """
    attrs_by_shift = [
        np.flatnonzero(weights >> shift & 1)
        for shift in range(int(weights.max()).bit_length())
    ]
    sum_slices, carries = [], []
    while carries or len(sum_slices) < len(slices) + len(attrs_by_shift):
        column = len(sum_slices)
        terms = [
            slices[column - shift, attrs]
            for shift, attrs in enumerate(attrs_by_shift)
            if 0 <= column - shift < len(slices)
        ]
        bit_slice, carries = _carry_save_add(
            np.concatenate([np.zeros_like(slices[0, :1]), *terms, *carries])
        )
        sum_slices.append(bit_slice)
    return np.stack(sum_slices)


def _carry_save_add(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of equal weight in groups of three using full adders. Return the sum bitmap and the carries."""
    carries = []
    while (n_adders := len(bitmaps) // 3) > 0:
        first = bitmaps[:n_adders]
        second = bitmaps[n_adders : 2 * n_adders]
        third = bitmaps[2 * n_adders : 3 * n_adders]
        partial_sum = first ^ second
        first &= second
        first |= np.bitwise_and(partial_sum, third, out=second)
        third ^= partial_sum
        carries.append(first)
        bitmaps = bitmaps[2 * n_adders :]
    if len(bitmaps) == 2 and (carry := bitmaps[:1] & bitmaps[1:]).any():
        carries.append(carry)
    return np.bitwise_xor.reduce(bitmaps), carries


def _select_top_k_rows(
    sum_slices: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the top ``k`` rows in the ``candidates`` bitmap, narrowing it one slice at a time.

    Candidates left after the last slice are tied at the cutoff score, so they fill the remaining slots in row order.
    """
    selected = np.zeros_like(candidates)
    for bit_slice in sum_slices[::-1]:
        tentative = selected | candidates & bit_slice
        if np.bitwise_count(tentative).sum() > k:
            candidates = candidates & bit_slice
        else:
            selected = tentative
            candidates = candidates & ~bit_slice
    return np.concatenate(
        [_bitmap_to_indices(selected), _bitmap_to_indices(candidates)]
    )[:k]
