"""Test that all matches in an oversized bucket are found without materializing a row per pair."""

import random

import pytest
from pyspark.sql.functions import udf

from halfstar.llm import crowds, order_minhash
from halfstar.llm.order_minhash import NearDuplicateConfig, cluster_near_duplicates
from tests.llm.corpus import (
    DOCS_SCHEMA,
    find_connected_components,
    apply_random_edits,
    words,
)
from tests.llm.test_order_minhash import are_near_duplicates, compute_sketches
from tests.support import assert_same_rows


@pytest.mark.parametrize("tile_words", [3_000, 2**19], ids=["many tiles", "one tile"])
def test_clusters_match_brute_force_near_threshold(table, monkeypatch, tile_words):
    monkeypatch.setattr(crowds, "_TILE_WORDS", tile_words)
    rng, texts, config = (
        random.Random(3),
        [],
        NearDuplicateConfig(samples=1, sketches=4),
    )
    for seed in range(70):
        body = words(rng.randrange(8, 50), seed)
        texts += [
            words(rng.randrange(50, 70), "passage") + suffix
            for suffix in (body, apply_random_edits(body, len(body) // 3, seed))
        ]
    buckets = list(map(set, compute_sketches(texts, config)["parts"].to_pylist()))
    clusters = find_connected_components(
        range(140),
        lambda a, b: buckets[a] & buckets[b]
        and are_near_duplicates(texts[a], texts[b]),
    )
    assert 30 < len(set(clusters.values())) < 110
    result_df = cluster_near_duplicates(
        table(DOCS_SCHEMA, enumerate(map(" ".join, texts))), config
    )
    assert_same_rows(result_df.drop("class_size"), clusters.items())


def test_templated_texts_avoid_all_pairs_enumeration(spark, table, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_comparison(_left, _right):
        comparison_count.add(1)
        return False

    monkeypatch.setattr(order_minhash, "_alignment_test", lambda _: count_comparison)
    texts = [
        " ".join(words(390, "template") + [f"own{doc_id}x{i}" for i in range(110)])
        for doc_id in range(200)
    ]
    result_df = cluster_near_duplicates(
        table(DOCS_SCHEMA, enumerate(texts)), NearDuplicateConfig(samples=1, sketches=4)
    )
    assert result_df.filter("class_size = 1").count() == 200
    assert comparison_count.value <= 10 * 200
