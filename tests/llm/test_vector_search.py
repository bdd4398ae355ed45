"""Tests for graph-based and bit-sliced vector search against a brute-force reference."""

import math
from fractions import Fraction
from itertools import product
from operator import mul

import numpy as np
import pytest

from halfstar.llm import queries
from halfstar.llm.bit_sliced import build_sliced_index, search_top_inner_products
from halfstar.llm.nearest_neighbours import build_graph_index, search_nearest_neighbours
from halfstar.llm.small_world import build_layers
from halfstar.llm.vector_shards import (
    filter_finite_vectors,
    colocate_shards_and_queries,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    (90, None),
    (91, []),
    (92, [1.0, None]),
    (93, [math.nan, 1.0]),
    (94, [-math.inf, 1.0]),
    (None, [1.0, 0.0]),
]


def brute_force_top_k(rows, query_stride, k, score_fn, sort_sign):
    ids, vectors = (np.array(column) for column in zip(*rows, strict=True))
    results = []
    for query_id, query in zip(
        ids[ids % query_stride == 0].tolist(),
        vectors[ids % query_stride == 0],
        strict=True,
    ):
        scores = score_fn(vectors, query)
        top_indices = [
            i for i in np.lexsort((ids, sort_sign * scores)) if ids[i] != query_id
        ][:k]
        results += [
            (query_id, rank, ids[i].item(), scores[i].item())
            for rank, i in enumerate(top_indices, 1)
        ]
    return results


def euclidean_distances(vectors, query):
    return np.linalg.norm(vectors - query, axis=1)


def quantized_dot_products(vectors, query):
    return np.floor(256 * vectors).astype(int) @ np.floor(256 * query).astype(int)


def test_graph_search_has_high_recall_with_many_near_duplicates(spark, table, tmp_path):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4_500, 32))
    vectors[::6] = vectors[0]
    vectors[1::6] = vectors[1] + rng.normal(0, 0.01, (750, 32))
    rows = list(enumerate(vectors.tolist()))
    build_graph_index(table(VECTORS_SCHEMA, rows), shard_size=1_500).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))

    actual = search_nearest_neighbours(
        index_df, table(VECTORS_SCHEMA, rows[::25]), beam=64, block_size=64
    ).collect()

    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_top_k(
            rows, 25, 10, euclidean_distances, 1
        )
    }
    assert index_df.count() == 3
    assert sorted(
        vec_id for shard in index_df.select("ids").collect() for vec_id in shard.ids
    ) == list(range(4_500))
    assert len(actual) == len(expected)
    assert sum((row.query_id, row.vec_id) in expected for row in actual) >= 0.97 * len(
        expected
    )
    assert all(
        row.score
        == pytest.approx(math.dist(vectors[row.query_id], vectors[row.vec_id]))
        for row in actual
    )


def test_layers_shrink_and_have_unique_intra_layer_edges():
    layers = build_layers(
        np.random.default_rng(2).normal(size=(700, 8)), degree=4, beam=16
    )
    assert [adjacency.shape for adjacency in layers] == [
        (700, 8),
        (175, 4),
        (43, 4),
        (10, 4),
        (2, 4),
    ]
    for adjacency in layers:
        for node, row in enumerate(adjacency.tolist()):
            neighbours = [neighbour for neighbour in row if neighbour >= 0]
            assert (
                0
                < len(neighbours)
                == len(set(neighbours) & set(range(len(adjacency))) - {node})
            )


def test_graph_search_handles_edge_case_rows(table):
    rows = [
        (1, [3.0, 0.0]),
        (1, [3.0, 0.0]),
        (2, [0.0, 4.0]),
        (3, [0.0, -4.0]),
        (4, [0.0, 0.0]),
        (5, [1.0, 1.0, 1.0]),
    ]
    vectors_df = with_conflicting_columns(table(VECTORS_SCHEMA, rows + INVALID_VECTORS))
    assert_same_rows(
        search_nearest_neighbours(build_graph_index(vectors_df), vectors_df),
        [
            (1, 1, 2, 5.0),
            (1, 2, 3, 5.0),
            (2, 1, 1, 5.0),
            (2, 2, 3, 8.0),
            (3, 1, 1, 5.0),
            (3, 2, 2, 8.0),
        ],
    )


@pytest.mark.parametrize(
    "spread", [0.004, 1, 300_000], ids=["many ties", "usual", "near overflow"]
)
def test_bit_sliced_search_is_exact(table, spread):
    rows = list(
        enumerate(np.random.default_rng(3).normal(0, spread, (700, 6)).tolist(), -100)
    )
    index_df = build_sliced_index(table(VECTORS_SCHEMA, rows), shard_size=200)
    result_df = search_top_inner_products(
        index_df, table(VECTORS_SCHEMA, rows[::20]), k=7, block_size=16
    )
    assert_same_rows(
        result_df, brute_force_top_k(rows, 20, 7, quantized_dot_products, -1)
    )


def test_each_shard_is_shuffled_once_regardless_of_query_block_count(spark, table):
    n_shards = 2 * spark.sparkContext.defaultParallelism
    vectors_df = table(
        VECTORS_SCHEMA,
        enumerate(np.random.default_rng(4).normal(size=(25 * n_shards, 3)).tolist()),
    )
    index_df = build_sliced_index(vectors_df, shard_size=25)
    colocated_df = colocate_shards_and_queries(
        index_df, filter_finite_vectors(vectors_df), block_size=10
    )
    n_shard_rows, n_block_rows = colocated_df.selectExpr(
        "count(arrays)", "count(queries)"
    ).first()
    assert n_shard_rows == n_shards and n_block_rows > 2 * n_shards * n_shards


def test_bit_sliced_search_handles_edge_case_rows(table):
    rows = [
        (1, [1.0, -0.001]),
        (1, [1.0, -0.001]),
        (2, [0.0, 0.0]),
        (3, [0.5, 1.0]),
        (4, [1e30, 0.0]),
        (5, [1.0]),
    ]
    vectors_df = with_conflicting_columns(table(VECTORS_SCHEMA, rows + INVALID_VECTORS))
    assert_same_rows(
        search_top_inner_products(build_sliced_index(vectors_df), vectors_df),
        [
            (1, 1, 3, 32_512),
            (1, 2, 2, 0),
            (2, 1, 1, 0),
            (2, 2, 3, 0),
            (3, 1, 1, 32_512),
            (3, 2, 2, 0),
        ]
        + [(2, 3, 4, 0), (4, 1, 2, 0)],
    )


@pytest.mark.parametrize("k", [2, 200])
def test_excludes_only_scores_that_overflow_int64(table, k):
    magnitudes = [0.0, 1 / 256, 1.0, 3e7, 2.0**52, 2.0**55, 1e308]
    components = sorted(
        {sign * magnitude for magnitude in magnitudes for sign in (1, -1)}
    )
    rows = list(enumerate(map(list, product(components, repeat=2))))
    quantized = [
        [math.floor(256 * Fraction(component)) for component in vector]
        for _, vector in rows
    ]
    expected = []
    for query_id, query in enumerate(quantized):
        scores = {
            vec_id: sum(map(mul, query, vector))
            for vec_id, vector in enumerate(quantized)
            if vec_id != query_id
        }
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in scores.items()
            if -(2**63) <= score < 2**63
        )[:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, (_, vec_id) in enumerate(top_k, 1)
        ]
    vectors_df = table(VECTORS_SCHEMA, rows)
    result_df = search_top_inner_products(
        build_sliced_index(vectors_df, shard_size=100), vectors_df, k=k
    )
    assert sorted(map(tuple, result_df.collect())) == expected


@pytest.mark.parametrize(
    ("build", "search"),
    [
        (build_graph_index, search_nearest_neighbours),
        (build_sliced_index, search_top_inner_products),
    ],
)
def test_empty_index_or_queries_return_no_results(table, build, search):
    empty_df = table(VECTORS_SCHEMA, [])
    vectors_df = table(VECTORS_SCHEMA, [(1, [1.0]), (2, [2.0])])
    assert (
        search(build(empty_df), vectors_df).count()
        == search(build(vectors_df), empty_df).count()
        == 0
    )


def test_sample_queries_match_brute_force(spark, small_dir):
    rows = (
        queries.read_corpus_table(spark, small_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert_same_rows(
        queries.graph_neighbours(spark, small_dir),
        brute_force_top_k(rows, 100, 10, euclidean_distances, 1),
    )
    assert_same_rows(
        queries.top_inner_products(spark, small_dir),
        brute_force_top_k(rows, 50, 5, quantized_dot_products, -1),
    )
