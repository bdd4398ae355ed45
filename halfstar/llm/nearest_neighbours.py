"""Approximate nearest neighbour search: build one HNSW graph per shard and merge the per-shard results.

Inputs have ``vec_id`` and ``embedding`` columns. A row is excluded, both as a query and as a candidate, if its id is
null or its vector is null, empty, all zeros or has a null or non-finite component. Rows with the same id and vector
are deduplicated. An empty index or query set returns no results. Extra columns are ignored, regardless of name.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, exists

from halfstar.llm.arrays import lengths_to_offsets, positions_within_runs, run_lengths
from halfstar.llm.small_world import build_layers, search_nearest_nodes
from halfstar.llm.vector_shards import (
    Shard,
    build_shards,
    filter_finite_vectors,
    search_shards,
)

_GRAPH_SCHEMA = (
    "ids array<bigint>, id_offsets array<bigint>, vectors array<double>, "
    "layer_shapes array<bigint>, neighbours array<int>"
)


def build_graph_index(
    vectors: DataFrame, shard_size: int = 8192, degree: int = 16, beam: int = 48
) -> DataFrame:
    """Build an index of all valid vectors, with one row per shard. It can be saved as Parquet and reused.

    ``neighbours`` holds the concatenated layers, and ``layer_shapes`` the node count and degree of each layer.
    Identical vectors share one node, whose ids are the slice of ``ids`` between two consecutive ``id_offsets``.
    """
    if degree < 2:
        raise ValueError("A node needs at least two neighbours.")
    return build_shards(
        _filter_nonzero_vectors(vectors),
        shard_size,
        partial(_build_graph, degree, beam),
        _GRAPH_SCHEMA,
    )


def search_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam: int = 256,
    block_size: int = 1024,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the exact Euclidean distance, with ties broken by the smaller id. Rows with the query's own id or a
    different dimension are excluded. Queries that share an id are ranked separately. A wider ``beam`` improves recall.
    """
    search_fn = partial(_search_graph, k, max(beam, k + 1))
    return search_shards(
        index,
        _filter_nonzero_vectors(queries),
        block_size,
        search_fn,
        "double",
        asc("score"),
        k,
    )


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    return filter_finite_vectors(df).filter(
        exists("vector", lambda component: component != 0)
    )


def _build_graph(degree: int, beam: int, ids: np.ndarray, vectors: np.ndarray) -> Shard:
    unique_vectors, inverse_indices = np.unique(vectors, axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    nodes = np.argsort(permutation)[inverse_indices]
    layers = build_layers(unique_vectors[permutation], degree, beam)
    return {
        "ids": ids[np.argsort(nodes, kind="stable")],
        "id_offsets": lengths_to_offsets(np.bincount(nodes)),
        "vectors": unique_vectors[permutation],
        "layer_shapes": np.array([layer.shape for layer in layers], np.int64),
        "neighbours": np.concatenate([layer.ravel() for layer in layers]),
    }


def _search_graph(
    k: int, beam: int, shard: Shard, query_ids: np.ndarray, queries: np.ndarray
):
    shapes = shard["layer_shapes"].reshape(-1, 2)
    flat_layers = np.split(shard["neighbours"], np.cumsum(shapes.prod(axis=1))[:-1])
    layers = [
        layer.reshape(shape) for layer, shape in zip(flat_layers, shapes, strict=True)
    ]
    nodes, sq_distances = search_nearest_nodes(
        shard["vectors"].reshape(-1, queries.shape[1]), layers, queries, beam
    )
    query_indices = (nodes >= 0).nonzero()[0]
    distances = np.sqrt(sq_distances[nodes >= 0])
    nodes = nodes[nodes >= 0]

    # A node's ids are sorted and unique, so only its first k + 1 can reach the top k once the query's id is excluded.
    counts = np.minimum(np.diff(shard["id_offsets"])[nodes], k + 1)
    ids = shard["ids"][
        np.repeat(shard["id_offsets"][nodes], counts) + positions_within_runs(counts)
    ]
    query_indices = np.repeat(query_indices, counts)
    distances = np.repeat(distances, counts)
    order = np.lexsort((ids, distances, query_indices))
    order = order[(ids != query_ids[query_indices])[order]]
    top_k = order[positions_within_runs(run_lengths(query_indices[order])) < k]
    return query_indices[top_k], ids[top_k], distances[top_k]
