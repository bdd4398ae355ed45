"""Partition ratings into user blocks, for per-user aggregations that are compute-heavy relative to their input size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from halfstar.operators.lookup import SALT_COLUMN, HotKeys

_RATINGS_PER_BLOCK = 400_000


def map_user_blocks(
    df: DataFrame,
    n_rows: int,
    hot_users: HotKeys,
    func: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition ``df`` by user in a single shuffle and apply ``func`` to each non-empty partition (block).

    All rows of a user land in the same block, except for ``hot_users``, whose rows are salted across blocks and
    flagged ``is_spread``. The caller must sum the partial results for those users.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if len(batch)]:
            yield from func(pa.Table.from_batches(non_empty_batches))

    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, n_rows // _RATINGS_PER_BLOCK
    )
    partitioned_df = (
        hot_users.salt(df)
        .repartition(n_partitions, "user_id", SALT_COLUMN)
        .drop(SALT_COLUMN)
    )
    return partitioned_df.withColumn("is_spread", hot_users.is_hot()).mapInArrow(
        process_partition, schema
    )


def factorize_users(block: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a block's distinct user ids (including null), each user's ``is_spread`` flag, and each row's user index."""
    encoded_ids = block["user_id"].combine_chunks().dictionary_encode("encode")
    user_indices = encoded_ids.indices.to_numpy().astype(np.int64)
    return (
        encoded_ids.dictionary.cast("int64"),
        np.bincount(user_indices, block["is_spread"].to_numpy()) > 0,
        user_indices,
    )


def sum_squared_error(
    count_col: str, sum_col: str, square_sum_col: str, bias: Column
) -> Column:
    """Return the sum of ``(error - bias)^2``, derived from the count, sum and sum of squares of the errors."""
    return greatest(
        col(square_sum_col) - bias * (2 * col(sum_col) - col(count_col) * bias),
        lit(0.0),
    )
