"""Alternating refit of movie and user biases, using messages between blocks that contain only values.

Users and movies are each hash-partitioned into blocks. A rating is held by its user's block, or by its movie's block
if the user is a hot key. The two blocks share a message *slot* for the rating's other key. In one direction the slot
carries that key's bias; in the other, the sum of the biases paired with that key in the holding block. Both blocks
sort their slots in the same order once, so the messages need no ids.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.models.packing import pack_rows, unpack_rows
from halfstar.operators.lookup import find_hot_keys
from halfstar.operators.sizing import limit_task_size
from halfstar.session import eager_shuffle_cleanup
from halfstar.sources.scratch import materialize

_BLOCK_RATINGS = 2_000_000
_PIECE_BYTES = 16 * 1024
# A row holds a chunk (`piece`) of a serialized block layout, the slot values from a `sender`, or the `bias` of a `key`.
_ROW_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "piece": pa.int64(),
        "sender": pa.int32(),
        "numbers": pa.binary(),
        "key": pa.int64(),
        "bias": pa.float64(),
    }
)


class _BlockLayout(NamedTuple):
    block: int
    keys: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    owners: (
        np.ndarray
    )  # Per cell: its index in `keys`, its slot, and the weight of the slot's value.
    slots: np.ndarray
    weights: np.ndarray
    partners: np.ndarray  # The block ids on the other side, and the first slot of each.
    starts: np.ndarray


def refit_alternating(
    centered_ratings: DataFrame,
    n_ratings: int,
    user_biases: DataFrame,
    passes: int,
    lam: float,
) -> tuple[DataFrame, DataFrame]:
    """Run one or more additional passes and return the movie and user biases, each as ``key`` and ``bias``.

    ``centered_ratings`` has both ids and ``s``, the rating minus the mean. ``user_biases`` has each user's id and
    current bias.
    """
    spark = centered_ratings.sparkSession
    n_blocks = max(spark.sparkContext.defaultParallelism, n_ratings // _BLOCK_RATINGS)
    valid_ratings = centered_ratings.dropna(subset=["user_id", "item_id"])

    def block_id(key: str) -> Column:
        return pmod(xxhash64(col(key).cast("bigint")), lit(n_blocks)).cast("int")

    def apply_per_block(
        rows: DataFrame, func: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        return rows.groupBy("block").applyInArrow(
            lambda block: func(block), from_arrow_schema(_ROW_SCHEMA)
        )

    def run_step(
        layouts: DataFrame, incoming: DataFrame, is_last: bool = False
    ) -> DataFrame:
        combined = incoming.repartition(n_blocks, "block").unionByName(
            layouts, allowMissingColumns=True
        )
        return apply_per_block(combined, partial(_solve_block, lam, is_last))

    def build_messages(layouts: DataFrame, biases: DataFrame) -> DataFrame:
        valid_biases = biases.toDF("key", "bias").where(col("key").isNotNull())
        return run_step(
            layouts,
            valid_biases.select(
                block_id("key").alias("block"), col("key").cast("bigint"), "bias"
            ),
        )

    with limit_task_size(spark, n_ratings), eager_shuffle_cleanup(
        spark
    ), ExitStack() as cleanup:
        flagged = valid_ratings.withColumn(
            "is_busy", find_hot_keys(valid_ratings, ["user_id"])["user_id"].is_hot()
        )

        def build_layouts(key: str, other_key: str, is_held: Column) -> DataFrame:
            slot_key = (
                when(is_held, col(other_key)).otherwise(col(key)).alias("slot_key")
            )
            cell_columns = (
                col(key).alias("key"),
                block_id(other_key).alias("partner"),
                slot_key,
                is_held.alias("is_held"),
            )
            cells = flagged.select(*cell_columns, "is_busy", lit(1).alias("n"), "s")
            # Only ratings held by a user's block are few enough per key to shuffle without pre-aggregation.
            skip_aggregation = col("is_held") & ~col("is_busy")
            aggregated = (
                cells.where(~skip_aggregation)
                .groupBy(cells.columns[:-2])
                .agg(F.sum("n"), F.sum("s"))
            )
            partitioned = (
                cells.where(skip_aggregation)
                .union(aggregated)
                .withColumn("block", block_id("key"))
                .repartition(n_blocks, "block")
            )
            cached = (
                apply_per_block(partitioned, _build_block_layout)
                .repartition(n_blocks, "block")
                .persist()
            )
            cleanup.callback(cached.unpersist)
            # Spark only knows the partitioning of a cached table once it has been materialized.
            cached.count()
            return cached

        user_layouts = build_layouts("user_id", "item_id", ~col("is_busy"))
        item_layouts = build_layouts("item_id", "user_id", col("is_busy"))
        messages = build_messages(user_layouts, user_biases)
        for _ in range(passes - 1):
            messages = run_step(user_layouts, run_step(item_layouts, messages))
        item_biases = materialize(
            run_step(item_layouts, messages, is_last=True).select("key", "bias")
        )
        return item_biases, materialize(
            run_step(
                user_layouts, build_messages(item_layouts, item_biases), is_last=True
            ).select("key", "bias")
        )


def _build_block_layout(cells: pa.Table) -> pa.Table:
    slot_columns = ("partner", "is_busy", "slot_key")
    cells = cells.sort_by([(name, "ascending") for name in (*slot_columns, "key")])
    partner, n, s = (cells[name].to_numpy() for name in ("partner", "n", "s"))
    change_masks = [
        values[1:] != values[:-1]
        for values in (cells[name].to_numpy() for name in slot_columns)
    ]
    slots = np.append(0, np.logical_or.reduce(change_masks).cumsum())
    keys, key_idx = np.unique(cells["key"].to_numpy(), return_inverse=True)
    partners, first_cell_idx = np.unique(partner, return_index=True)
    weights = np.where(cells["is_held"].to_numpy(), n, 1)
    cell_arrays = (
        values.astype(np.min_scalar_type(values.max()))
        for values in (key_idx, slots, weights)
    )
    block = cells["block"][0].as_py()
    totals = (np.bincount(key_idx, n), np.bincount(key_idx, s))
    layout = _BlockLayout(
        block, keys, *totals, *cell_arrays, partners, slots[first_cell_idx]
    )
    serialized = np.frombuffer(pickle.dumps(tuple(layout)), np.uint8)
    starts = np.arange(0, len(serialized), _PIECE_BYTES)
    return _build_table(
        block=np.full(len(starts), block),
        piece=starts,
        numbers=pack_rows(serialized, starts),
    )


def _solve_block(lam: float, is_last: bool, rows: pa.Table) -> pa.Table:
    """Solve a block's biases from its incoming messages, unless the biases are provided.

    Returns the messages for the other side, or the biases themselves if ``is_last``.
    """

    def sorted_non_null(column: str) -> pa.Table:
        return rows.filter(rows[column].is_valid()).sort_by(column)

    layout = _BlockLayout(
        *pickle.loads(unpack_rows(sorted_non_null("piece")["numbers"], 1, np.uint8))
    )
    biases = sorted_non_null("key")["bias"].to_numpy()
    if not len(biases):
        incoming = unpack_rows(sorted_non_null("sender")["numbers"], 1, np.float64)[
            :, 0
        ]
        other_bias_sums = np.bincount(
            layout.owners, layout.weights * incoming[layout.slots]
        )
        biases = (layout.sums - other_bias_sums) / (layout.counts + lam)
    if is_last:
        return _build_table(key=layout.keys, bias=biases)
    outgoing = pack_rows(
        np.bincount(layout.slots, layout.weights * biases[layout.owners]), layout.starts
    )
    return _build_table(
        block=layout.partners,
        sender=np.full(len(outgoing), layout.block),
        numbers=outgoing,
    )


def _build_table(**columns: np.ndarray | pa.Array) -> pa.Table:
    n_rows = len(next(iter(columns.values())))
    return pa.table(
        {field.name: pa.nulls(n_rows, field.type) for field in _ROW_SCHEMA} | columns,
        schema=_ROW_SCHEMA,
    )
