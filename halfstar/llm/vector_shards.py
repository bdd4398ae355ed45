"""Shared helpers for vector search: partition vectors into shards, query every shard, and merge the results.

Each shard fits in one task, and its index is stored as a single row. A search shuffles that row once and streams any
number of queries against it in blocks of bounded size. Only vectors with the same dimensionality are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from halfstar.llm.arrays import to_list_array
from halfstar.llm.staging import stage
from halfstar.models.packing import pack_rows
from halfstar.operators.lookup import lookup_join
from halfstar.session import get_shuffle_partitions

Shard = dict[str, np.ndarray]
# Takes ids in ascending order and their vectors, and returns the flat arrays of an index.
ShardBuildFn = Callable[[np.ndarray, np.ndarray], Shard]
# Takes an index, query ids and query vectors, and returns the hits as (query positions, matched ids, scores).
ShardSearchFn = Callable[
    [Shard, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and a double-precision ``vector`` for rows with an id and a non-empty, finite embedding."""
    vectors_df = df.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda component: F.abs(component) < float("inf"))
    return vectors_df.filter(
        col("vec_id").isNotNull() & (size("vector") > 0) & is_finite
    )


def build_shards(
    vectors_df: DataFrame, shard_size: int, build_fn: ShardBuildFn, schema: str
) -> DataFrame:
    """Build the index as one row per shard, with ``dimensions``, ``shard`` and the array columns in ``schema``."""

    def index_shard(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        arrays = build_fn(group["vec_id"].to_numpy(), _to_matrix(group))
        key_columns = {
            name: pa.array([value])
            for name, value in zip(("dimensions", "shard"), key, strict=True)
        }
        return pa.table(
            key_columns
            | {name: to_list_array(values.ravel()) for name, values in arrays.items()}
        )

    grouped_by_shard = _repartition_fixed(
        _assign_hash_buckets(vectors_df, shard_size, "shard"), "dimensions", "shard"
    ).groupBy("dimensions", "shard")
    return stage(
        grouped_by_shard.applyInArrow(
            index_shard, f"dimensions int, shard int, {schema}"
        ),
        wide_rows=True,
    )


def search_shards(
    index_df: DataFrame,
    queries_df: DataFrame,
    block_size: int,
    search: ShardSearchFn,
    score_type: str,
    order_by: Column,
    k: int,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` hits by ``order_by``, then id."""
    hits_df = colocate_shards_and_queries(index_df, queries_df, block_size).mapInArrow(
        partial(_search_partition, search),
        f"query_id bigint, row_id bigint, vec_id bigint, score {score_type}",
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "row_id").orderBy(order_by, "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def colocate_shards_and_queries(
    index_df: DataFrame, queries_df: DataFrame, block_size: int
) -> DataFrame:
    """Shuffle the search inputs so that, in each partition, a shard's ``arrays`` are followed by its ``queries`` blocks.

    The index is replicated only if it has fewer shards than there are cores, so that each core handles a subset of the
    query blocks (a *lane*).
    """

    def pack_block(key: tuple, group: pa.Table) -> pa.Table:
        columns = (
            group["vec_id"].to_numpy(),
            group["row_id"].to_numpy(),
            _to_matrix(group),
        )
        packed = to_list_array(
            pa.concat_arrays(
                [pack_rows(column, np.zeros(1, int)) for column in columns]
            )
        )
        return pa.table(
            {
                "dimensions": pa.array([key[0]]),
                "block": pa.array([key[1]]),
                "queries": packed,
            }
        )

    shard_counts_df = stage(
        index_df.groupBy("dimensions").agg((F.max("shard") + 1).alias("shards"))
    )
    num_lanes = max(
        1,
        index_df.sparkSession.sparkContext.defaultParallelism
        // max(1, index_df.count()),
    )
    arrays = struct(*index_df.drop("dimensions", "shard").columns).alias("arrays")
    shards_df = index_df.select(
        "dimensions",
        "shard",
        explode(lit(list(range(num_lanes)))).alias("lane"),
        arrays,
    )

    blocks = _assign_hash_buckets(queries_df, block_size, "block").groupBy(
        "dimensions", "block"
    )
    blocks = stage(
        blocks.applyInArrow(
            pack_block, "dimensions int, block int, queries array<binary>"
        ),
        wide_rows=True,
    )
    exploded_shard = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    replicated_blocks_df = lookup_join(
        blocks, "inner", dimensions=shard_counts_df
    ).select(
        "dimensions",
        exploded_shard,
        (col("block") % num_lanes).alias("lane"),
        "queries",
    )
    partition_keys = ("dimensions", "shard", "lane")
    combined_df = shards_df.unionByName(replicated_blocks_df, allowMissingColumns=True)
    sorted_df = _repartition_fixed(combined_df, *partition_keys).sortWithinPartitions(
        *partition_keys, col("arrays").isNull()
    )
    return sorted_df.select(struct(*partition_keys).alias("lane"), "arrays", "queries")


def _search_partition(
    search: ShardSearchFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard, current_lane = {}, None
    for row in (row for batch in batches for row in batch.to_struct_array()):
        if row["arrays"].is_valid:
            shard = {
                name: values.values.to_numpy() for name, values in row["arrays"].items()
            }
            current_lane = row["lane"].as_py()
        elif row["lane"].as_py() == current_lane:
            query_ids, row_ids, vectors = (
                np.frombuffer(buffer.as_py(), np.int64)
                for buffer in row["queries"].values
            )
            query_indices, hit_ids, scores = search(
                shard, query_ids, vectors.view(np.float64).reshape(len(query_ids), -1)
            )
            yield pa.record_batch(
                {
                    "query_id": query_ids[query_indices],
                    "row_id": row_ids[query_indices],
                    "vec_id": hit_ids,
                    "score": scores,
                }
            )


def _assign_hash_buckets(
    vectors_df: DataFrame, bucket_size: int, bucket_col: str
) -> DataFrame:
    """Deduplicate rows and hash them into buckets of about ``bucket_size`` rows.

    The hash includes the id, so duplicate vectors are spread across buckets.
    """
    hashed_df = vectors_df.withColumns(
        {"dimensions": size("vector"), "row_id": xxhash64("vec_id", "vector")}
    )
    bucket_counts_df = stage(
        hashed_df.groupBy("dimensions").agg(
            ceil(count("*") / bucket_size).alias("parts")
        )
    )
    bucketed_df = lookup_join(
        hashed_df, "inner", dimensions=bucket_counts_df
    ).withColumn(bucket_col, pmod("row_id", "parts").cast("int"))
    return bucketed_df.drop("parts").dropDuplicates(["vec_id", "row_id"])


def _repartition_fixed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with a fixed partition count. AQE would coalesce by byte size, a poor proxy for compute cost here."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
