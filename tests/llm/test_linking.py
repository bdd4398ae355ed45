"""Test connected components and similarity clustering against a brute-force all-pairs comparison."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, lit, udf, xxhash64

from halfstar.llm import linking
from halfstar.llm.components import connected_components
from halfstar.llm.linking import shared_buckets, similarity_classes
from halfstar.llm.staging import bloom_prefilter
from tests.llm.corpus import find_connected_components


def test_path_and_star_graphs_each_form_one_component(table):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *pairwise(path),
        *((9_999, leaf) for leaf in range(1_000, 3_000)),
        (7, 7),
        (500, 500),
        (9_999, 1_000),
    ]
    roots = dict(
        connected_components(table("node_id bigint, other_id bigint", edges)).collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(1_001, 3_000), 9_999], 1_000
    )


def test_finds_all_matches_in_unsplittable_oversized_buckets(table, without_broadcasts):
    rng = random.Random(2)
    values = {0: -100} | {node: rng.randrange(4_000) for node in range(1, 700)}
    buckets = {node: {0, 1} if node % 4 == 0 else {node % 2} for node in values}
    nodes_df = table(
        "node_id bigint, sketch int, content int",
        [(node, value, value) for node, value in values.items()],
    )
    memberships_df = table(
        "node_id bigint, bucket_id bigint",
        [(node, bucket_id) for node in buckets for bucket_id in buckets[node]],
    )
    result_df = similarity_classes(
        shared_buckets(memberships_df),
        nodes_df.withColumn("parts", array(lit(0))),
        lambda left, right: F.abs(left - right) <= 8,
        lambda left, right: F.abs(left - right) <= 4,
    )
    expected = find_connected_components(
        values, lambda a, b: buckets[a] & buckets[b] and abs(values[a] - values[b]) <= 4
    )
    assert sorted(result_df.collect()) == [
        (node, root) for node, root in expected.items() if node != root
    ]


@pytest.mark.parametrize("tile_side", [32, 2048], ids=["many tiles", "one tile"])
def test_finds_all_matches_between_nodes_sharing_only_an_oversized_bucket(
    spark, monkeypatch, tile_side
):
    monkeypatch.setattr(linking, "_TILE_SIDE", tile_side)
    nodes_df = spark.range(200).selectExpr(
        "id AS node_id", "id AS sketch", "array(id) AS parts", "id AS content"
    )
    result_df = similarity_classes(
        shared_buckets(nodes_df.selectExpr("node_id", "0L AS bucket_id")),
        nodes_df,
        lambda left, right: left % 50 == right % 50,
        lambda left, right: left % 100 == right % 100,
    )
    assert sorted(result_df.collect()) == [
        (node, node - 100) for node in range(100, 200)
    ]


def test_star_shaped_cluster_needs_one_comparison_per_member(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def is_match(left, right):
        comparison_count.add(1)
        return 1_234 in (left, right)

    buckets_df = spark.range(3_000).selectExpr(
        "id AS node_id", "explode(array(0L, 1L, 2L)) AS bucket_id"
    )
    result_df = similarity_classes(
        shared_buckets(buckets_df.filter("node_id = 1234 OR node_id % 3 != bucket_id")),
        spark.range(3_000).selectExpr(
            "id AS node_id", "id AS sketch", "array(0) AS parts", "id AS content"
        ),
        lambda left, right: left != right,
        is_match,
    )
    assert result_df.groupBy("root_id").count().collect() == [(0, 2_999)]
    assert comparison_count.value == 2_999


def test_candidate_pairs_scale_near_linearly_for_templated_nodes(spark):
    def count_candidate_pairs(num_nodes):
        """Count candidate pairs for distinct nodes in one bucket, with 75% of their parts from a shared template."""
        parts_expr = "transform(sequence(0, 31), part -> if(pmod(hash(id, part), 4) = 0, pmod(xxhash64(id, part), 128), 0))"
        nodes_df = spark.range(num_nodes).selectExpr(
            "id AS node_id", "0L AS bucket_id", "id AS class", f"{parts_expr} AS parts"
        )
        levels = linking._iter_refined_buckets(nodes_df.drop("parts"), nodes_df)
        counts_by_level = (
            level.groupBy("bucket_id").agg(count_if("is_active") * count("*")).collect()
            for level in levels
        )
        return sum(
            num_pairs
            for bucket_counts in counts_by_level
            for _, num_pairs in bucket_counts
        )

    small_count = count_candidate_pairs(5_000)
    large_count = count_candidate_pairs(20_000)
    assert (
        large_count <= 6 * small_count
        and large_count <= linking.OVERSIZED_BUCKET_THRESHOLD * 20_000
    )


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(20_000).select("id", xxhash64("id").alias("key"))
    retained_ids = {
        row.id for row in bloom_prefilter(df, df.filter("id < 1000"), "key").collect()
    }
    assert retained_ids >= set(range(1_000))
    assert len(retained_ids) < 1_020
