"""Cross-validation errors of the bias model for every fold and lambda, using two shuffles of the ratings.

A movie's training totals for a fold are its overall totals minus that fold's. Each rating is therefore joined to its
movie's per-fold totals and partitioned into user blocks, where users are fitted and scored for all folds and lambdas.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, col, collect_list, expr, struct

from halfstar.functions.draws import pair_fold
from halfstar.models.bias import regularized_mean
from halfstar.operators.lookup import find_hot_keys, lookup_join
from halfstar.operators.sizing import limit_task_size, repartition_if_small
from halfstar.operators.user_blocks import (
    map_user_blocks,
    factorize_users,
    sum_squared_error,
)
from halfstar.sources.scratch import materialize

# Per fold, user and lambda: the count and sum of the training residuals; then the count, sum and sum of squares of
# the test residuals. Residuals are net of the mean and the movie bias.
_SUM_COLUMNS = ("n_u", "s_u", "n", "miss", "squares")


def compute_fold_errors(
    ratings: DataFrame, grid: Sequence[float], folds: int, seed: int
) -> DataFrame:
    """Return one row per fold with scored ratings: their count ``n`` and summed squared ``errors`` in grid order."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {folds}")
    df = repartition_if_small(ratings.select("user_id", "item_id", "rating"))
    df = materialize(df.withColumn("fold", pair_fold(folds, seed)))
    counts = [expr(f"count_if(fold = {fold}) AS n_{fold}") for fold in range(folds)]
    sums = [
        expr(f"sum(if(fold = {fold}, rating, 0D)) AS sum_{fold}")
        for fold in range(folds)
    ]
    items = materialize(df.groupBy("item_id").agg(*counts, *sums))
    fold_counts, fold_sums = np.reshape(
        [value or 0 for value in items.agg(*map(F.sum, items.columns[1:])).first()],
        (2, folds),
    )
    means = (fold_sums.sum() - fold_sums) / np.maximum(
        fold_counts.sum() - fold_counts, 1
    )
    n_ratings = int(fold_counts.sum())

    with limit_task_size(ratings.sparkSession, n_ratings):
        valid_ratings = df.filter(col("user_id").isNotNull())
        hot_users = find_hot_keys(valid_ratings, ["user_id"])["user_id"]
        schema = "fold int, user_id bigint, place int, lam double, " + ", ".join(
            f"{name} double" for name in _SUM_COLUMNS
        )
        joined = lookup_join(valid_ratings, "inner", item_id=items)
        partial_sums = map_user_blocks(
            joined, n_ratings, hot_users, partial(_aggregate_block, grid, means), schema
        )
        users = partial_sums.groupBy("fold", "user_id", "place", "lam").agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )
        error = sum_squared_error(
            "n", "miss", "squares", regularized_mean(col("s_u"), "n_u", col("lam"))
        )
        grouped = users.filter((col("n_u") > 0) & (col("n") > 0)).groupBy(
            "fold", "place"
        )
        grid_errors = grouped.agg(
            F.sum("n").cast("bigint").alias("n"), F.sum(error).alias("error")
        )
        errors = array_sort(collect_list(struct("place", "error"))).getField("error")
        return materialize(grid_errors.groupBy("fold", "n").agg(errors.alias("errors")))


def _aggregate_block(
    grid: Sequence[float], means: np.ndarray, block: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Compute partial sums per fold and lambda for each user who is split across blocks.

    All other users are fully scored here and combined into a single row with a null id and zero bias.
    """
    user_ids, is_split, user_idx = factorize_users(block)
    ratings = block["rating"].to_numpy()
    rating_folds = block["fold"].to_numpy()
    counts, sums = (
        np.stack([block[f"{prefix}_{fold}"].to_numpy() for fold in range(len(means))])
        for prefix in ("n", "sum")
    )
    output_ids = pa.concat_arrays([user_ids.filter(is_split), pa.nulls(1, pa.int64())])

    def sum_by_user(
        indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, values, len(user_ids)).astype(np.float64)

    for fold, mu in enumerate(means):
        n_i = counts.sum(axis=0) - counts[fold]
        s_i = sums.sum(axis=0) - sums[fold] - n_i * mu
        is_test = (rating_folds == fold) & (n_i > 0)
        n = sum_by_user(user_idx[is_test])
        is_train = (rating_folds != fold) & (is_split | (n > 0))[user_idx]
        train, test = (
            [values[mask] for values in (user_idx, ratings - mu, s_i, n_i * 1.0)]
            for mask in (is_train, is_test)
        )
        n_u = sum_by_user(train[0])
        is_complete = ~is_split & (n_u > 0)
        for grid_idx, lam in enumerate(grid):
            train_residuals, test_residuals = (
                centered - s / (count + lam) for _, centered, s, count in (train, test)
            )
            s_u = sum_by_user(train[0], train_residuals)
            b_u = np.divide(s_u, n_u + lam, out=np.zeros(len(n_u)), where=is_complete)
            sum_squares = sum_by_user(test[0], (test_residuals - b_u[test[0]]) ** 2)
            complete_sums = (
                1.0,
                0.0,
                n[is_complete].sum(),
                0.0,
                sum_squares[is_complete].sum(),
            )
            partial_sums = (
                values[is_split]
                for values in (
                    n_u,
                    s_u,
                    n,
                    sum_by_user(test[0], test_residuals),
                    sum_squares,
                )
            )
            key_columns = {
                "fold": np.full(len(output_ids), fold, np.int32),
                "user_id": output_ids,
                "place": np.full(len(output_ids), grid_idx, np.int32),
                "lam": np.full(len(output_ids), lam, np.float64),
            }
            yield pa.record_batch(
                key_columns
                | dict(
                    zip(
                        _SUM_COLUMNS,
                        map(np.append, partial_sums, complete_sums),
                        strict=True,
                    )
                )
            )
