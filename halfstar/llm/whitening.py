"""PCA whitening of embeddings, with a cost that scales with the number of distinct vectors.

Components are quantised to integers ``x``, and vectors are deduplicated and weighted by their row count. The covariance
is a sum of weighted, centred matrix products, one per task; only its ``d * d`` entries are collected to the driver.
Each distinct vector is then whitened once, and the result is joined back to the input rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    forall,
    lit,
    size,
    transform,
    xxhash64,
)

from halfstar.llm.arrays import to_list_array
from halfstar.llm.staging import stage
from halfstar.operators.lookup import lookup_join

# Below this magnitude, the difference between two quantised components fits in 64 bits.
_MAX_MAGNITUDE = 2.0**61
_WHITENED_SCHEMA = "vector_id bigint, check_id bigint, weight bigint, deviation bigint, whitened array<double>"


@dataclass(frozen=True)
class WhiteningSettings:
    """Each value ``c`` is quantised to ``floor(scale * c) + offset``, and the top ``components`` principal axes are kept.

    If ``count_copies`` is set, each vector is weighted by its row count. Otherwise every distinct vector has weight 1,
    so heavily duplicated vectors cannot bias the principal axes.
    """

    components: int = 8
    scale: float = 1024
    offset: int = 0
    count_copies: bool = True


class WhiteningModel(NamedTuple):
    """A fitted transform: total weight ``n``, exact ``sums``, and principal ``axes`` as columns by descending variance.

    Each axis is signed so that its largest-magnitude entry is positive. ``total_variance`` is the trace of the
    population covariance (divisor ``n``).
    """

    settings: WhiteningSettings
    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each axis."""
        return [variance / self.total_variance for variance in self.variances.tolist()]


class WhiteningResult(NamedTuple):
    """The whitened ``rows``, the ``model``, and the maximum absolute error of their weighted covariance from identity."""

    rows: DataFrame
    model: WhiteningModel
    identity_error: float


def whiten_embeddings(
    df: DataFrame, settings: WhiteningSettings = WhiteningSettings()
) -> WhiteningResult:
    """Fit a whitening transform on the ``embedding`` column of all valid rows, and apply it to them.

    Each output row has ``vec_id``, the ``whitened`` array, and ``deviation``: the exact sum of ``(n * x - sums)^2``, or
    null if that overflows a bigint. A row is invalid if its vector is null or empty, has a component that is null,
    non-finite or beyond 2^61 quantisation steps, or does not have the most common length (ties go to the shortest).
    Rows with null or duplicate ids are kept. Zero-variance directions cannot be whitened and are dropped, so the output
    arrays may be shorter than requested or empty. Axes with equal variance form an arbitrary basis of their subspace.
    Empty input returns no rows, and extra columns are ignored regardless of name.
    """
    quantised_df = _quantise_embeddings(df, settings)
    distinct_df = _deduplicate_vectors(quantised_df, settings)
    length_counts_df = distinct_df.groupBy(size("x").alias("length")).agg(
        F.sum("weight").alias("n")
    )
    num_dims, n = length_counts_df.orderBy(desc("n"), "length").first() or (0, 0)
    distinct_df = distinct_df.filter(size("x") == num_dims)

    sums = [
        int(total)
        for total in _sum_partition_arrays(
            distinct_df, _compute_exact_sums, "decimal(38, 0)"
        ).to_pylist()
    ]
    covariance = _compute_covariance(
        distinct_df, partial(_centre_vectors, n, sums), num_dims, n
    )
    model = WhiteningModel(
        settings,
        n,
        sums,
        *_compute_principal_axes(covariance, settings.components),
        float(covariance.trace()),
    )
    whitened_df = _whiten_distinct_vectors(distinct_df, model)
    return WhiteningResult(
        _join_whitened_vectors(quantised_df, whitened_df),
        model,
        _compute_identity_error(whitened_df, model),
    )


def apply_whitening(df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Apply a fitted model to new embeddings, returning the same columns as :func:`whiten_embeddings`.

    Embeddings whose length differs from the model's are dropped.
    """
    quantised_df = _quantise_embeddings(df, model.settings)
    distinct_df = _deduplicate_vectors(quantised_df, model.settings).filter(
        size("x") == len(model.sums)
    )
    return _join_whitened_vectors(
        quantised_df, _whiten_distinct_vectors(distinct_df, model)
    )


def _quantise_embeddings(df: DataFrame, settings: WhiteningSettings) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_valid = (size(vector) > 0) & forall(
        vector, lambda value: F.abs(value * settings.scale) < _MAX_MAGNITUDE
    )
    x = transform(vector, lambda value: floor(value * settings.scale) + settings.offset)
    return df.filter(is_valid).select("vec_id", x.alias("x"))


def _with_hash_keys(df: DataFrame) -> DataFrame:
    """Add two hashes of ``x`` (128 bits in total), used as the key for joining results back to the input rows."""
    return df.withColumns(
        {"vector_id": xxhash64("x"), "check_id": xxhash64(lit(1), "x")}
    )


def _deduplicate_vectors(df: DataFrame, settings: WhiteningSettings) -> DataFrame:
    weight = count("*") if settings.count_copies else lit(1).cast("bigint")
    return stage(df.groupBy("x").agg(weight.alias("weight")))


def _whiten_distinct_vectors(
    distinct_df: DataFrame, model: WhiteningModel
) -> DataFrame:
    return stage(
        _with_hash_keys(distinct_df).mapInArrow(
            partial(_whiten_batches, model), _WHITENED_SCHEMA
        )
    )


def _join_whitened_vectors(
    quantised_df: DataFrame, whitened_df: DataFrame
) -> DataFrame:
    joined_df = lookup_join(
        stage(_with_hash_keys(quantised_df).drop("x")),
        "inner",
        ["check_id"],
        vector_id=whitened_df.drop("weight"),
    )
    return joined_df.select("vec_id", "deviation", "whitened")


def _sum_partition_arrays(
    vectors_df: DataFrame,
    aggregate_fn: Callable[[Iterator[pa.RecordBatch]], pa.Array],
    data_type: str,
) -> pa.Array:
    """Reduce each partition to one array with ``aggregate_fn``, then sum those arrays element-wise."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = aggregate_fn(batches)
        yield pa.record_batch({"entry": np.arange(len(totals)), "total": totals})

    partial_sums_df = vectors_df.select("x", "weight").mapInArrow(
        aggregate_partition, f"entry bigint, total {data_type}"
    )
    return (
        partial_sums_df.groupBy("entry")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("entry")["total"]
    )


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(len(batch), -1)


def _compute_exact_sums(batches: Iterator[pa.RecordBatch]) -> pa.Array:
    batch_sums = []
    for batch in batches:
        x = _to_matrix(batch)
        weights = batch["weight"].to_numpy()
        fits_64_bits = int(np.abs(x).max()) * int(weights.sum()) < 2**63
        batch_sums.append(
            (
                weights @ x
                if fits_64_bits
                else weights.astype(object) @ x.astype(object)
            ).tolist()
        )
    return pa.array(
        [Decimal(sum(column)) for column in zip(*batch_sums, strict=True)],
        pa.decimal128(38, 0),
    )


def _centre_vectors(n: int, sums: list[int], x: np.ndarray) -> np.ndarray:
    """Subtract the mean. Its integer part is subtracted in integer arithmetic, so a large offset loses no precision."""
    return (x - np.int64([total // n for total in sums])) - np.array(
        [total % n / n for total in sums]
    )


def _compute_covariance(
    vectors_df: DataFrame,
    centre_fn: Callable[[np.ndarray], np.ndarray],
    num_dims: int,
    n: int,
) -> np.ndarray:
    def compute_scatter_matrix(batches: Iterator[pa.RecordBatch]) -> pa.Array:
        total = np.zeros((num_dims, num_dims))
        for batch in batches:
            deviations = centre_fn(_to_matrix(batch))
            total += (deviations.T * batch["weight"].to_numpy()) @ deviations
        return pa.array(total.ravel())

    return _sum_partition_arrays(
        vectors_df, compute_scatter_matrix, "double"
    ).to_numpy().reshape(num_dims, num_dims) / max(n, 1)


def _compute_principal_axes(
    covariance: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    variances, axes = np.linalg.eigh(covariance)
    tolerance = variances.max(initial=0) * len(variances) * np.finfo(float).eps
    top_indices = np.flatnonzero(variances > tolerance)[::-1][:num_components]
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[top_indices]]
    return axes[:, top_indices] * signs, variances[top_indices]


def _whiten_batches(
    model: WhiteningModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    wrapped_sums = np.uint64([total % 2**64 for total in model.sums])
    for batch in batches:
        x = _to_matrix(batch)
        centred = _centre_vectors(model.n, model.sums, x)
        whitened = centred @ model.axes / np.sqrt(model.variances)
        # Compute the deviation modulo 2^64 with unsigned integers, and use a floating-point estimate to detect overflow.
        deviation = (
            np.square(x.view(np.uint64) * np.uint64(model.n) - wrapped_sums)
            .sum(axis=1)
            .view(np.int64)
        )
        overflow_mask = (deviation < 0) | (
            np.square(centred * model.n).sum(axis=1) > 1.5 * 2.0**63
        )
        results = {
            "deviation": pa.array(deviation, mask=overflow_mask),
            "whitened": to_list_array(
                whitened.ravel(), np.arange(len(x) + 1) * whitened.shape[1]
            ),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("vector_id", "check_id", "weight")}
            | results
        )


def _compute_identity_error(whitened_df: DataFrame, model: WhiteningModel) -> float:
    num_components = len(model.variances)
    if not num_components:
        return 0.0
    vectors_df = whitened_df.select(col("whitened").alias("x"), "weight")

    def compute_weighted_sums(batches: Iterator[pa.RecordBatch]) -> pa.Array:
        return pa.array(
            sum(
                (batch["weight"].to_numpy() @ _to_matrix(batch) for batch in batches),
                np.zeros(num_components),
            )
        )

    mean = (
        _sum_partition_arrays(vectors_df, compute_weighted_sums, "double").to_numpy()
        / model.n
    )
    return float(
        np.abs(
            _compute_covariance(vectors_df, lambda x: x - mean, num_components, model.n)
            - np.eye(num_components)
        ).max()
    )
