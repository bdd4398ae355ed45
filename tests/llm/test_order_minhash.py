"""Test near-duplicate clustering against brute-force alignment of all document pairs."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from halfstar.llm import order_minhash, queries
from halfstar.llm.order_minhash import (
    NearDuplicateConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from halfstar.llm.words import PUNCTUATION
from tests.llm.corpus import (
    DOCS_SCHEMA,
    find_connected_components,
    lcs_length,
    apply_random_edits,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows


def are_near_duplicates(left, right):
    scaled_threshold = 4 * max(len(left), len(right))
    return (
        5 * (Counter(left) & Counter(right)).total() >= scaled_threshold
        and 5 * lcs_length(left, right) >= scaled_threshold
    )


def compute_sketches(texts, config=NearDuplicateConfig()):
    key_columns = dict.fromkeys(
        ("sort_id", "row_id", "doc_id"), list(range(len(texts)))
    )
    return next(
        order_minhash._sketch_texts(
            config,
            [pa.record_batch(key_columns | {"text": list(map(" ".join, texts))})],
        )
    )


def test_clusters_match_brute_force(table, without_broadcasts):
    texts, shared_prefix = [], words(50, "passage")
    for group_id, length in enumerate((30, 60, 90, 150)):
        variants = [words(length, group_id)]
        for step in range(12):
            variants.append(
                apply_random_edits(
                    variants[-1] if group_id % 2 else variants[0],
                    1 + step % 4,
                    (group_id, step),
                )
            )
        texts += [
            *variants,
            variants[0],
            variants[0][length // 2 :] + variants[0][: length // 2],
        ]
    texts += [
        shared_prefix + words(suffix_length, suffix_length)
        for suffix_length in range(2, 30, 2)
    ]
    # Near duplicates with up to 15% of words edited, which share few shingles, plus a pair with too many edits to match.
    texts += [
        apply_random_edits(words(200, edits), edits * multiplier, edits)
        for edits in (10, 20, 30, 90)
        for multiplier in (0, 1)
    ]
    texts += [["spam", "and", "eggs"] * repeats for repeats in (20, 22, 40)]

    clusters = find_connected_components(
        range(len(texts)), lambda a, b: are_near_duplicates(texts[a], texts[b])
    )
    cluster_sizes = Counter(clusters.values())
    assert 20 < len(cluster_sizes) < len(texts) - 50
    assert_same_rows(
        cluster_near_duplicates(table(DOCS_SCHEMA, enumerate(map(" ".join, texts)))),
        [(doc_id, root, cluster_sizes[root]) for doc_id, root in clusters.items()],
    )


def make_templated_duplicates():
    """Return document rows, search config and expected clusters for near-duplicate pairs that all share a prefix."""
    texts, config = [], NearDuplicateConfig(samples=1, sketches=8)
    for seed in range(60):
        body = words(60, seed)
        texts += [
            words(40, "passage") + body,
            words(40, "passage") + apply_random_edits(body, 15, seed),
        ]
    buckets = list(map(set, compute_sketches(texts, config)["parts"].to_pylist()))

    def is_match(a, b):
        return buckets[a] & buckets[b] and are_near_duplicates(texts[a], texts[b])

    return (
        list(enumerate(map(" ".join, texts))),
        config,
        find_connected_components(range(len(texts)), is_match),
    )


def test_finds_near_duplicates_in_shared_prefix_buckets(table):
    docs, config, clusters = make_templated_duplicates()
    assert len(set(clusters.values())) < 70
    assert_same_rows(
        cluster_near_duplicates(table(DOCS_SCHEMA, docs), config).drop("class_size"),
        clusters.items(),
    )


def test_keeps_one_document_per_cluster_with_shared_prefix(table):
    docs, config, clusters = make_templated_duplicates()
    assert_same_rows(
        drop_near_duplicates(table(DOCS_SCHEMA, docs), config),
        [docs[root] for root in set(clusters.values())],
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    text = words(400, "order")
    variants = [text, apply_random_edits(text, 2, 0), text[::-1], text * 2]
    config = NearDuplicateConfig(shingle_words=1, samples=3, sketches=600)
    original, *others = np.array(
        compute_sketches(variants, config)["parts"].to_pylist()
    )
    # Reversing a text never preserves the order of three samples. In a doubled text, all three fall in the first half 1/8 of the time.
    np.testing.assert_allclose(
        (others == original).mean(axis=1), [0.98, 0, 0.125], atol=0.04
    )


@pytest.mark.parametrize("length", [100, 5_000])
def test_sketch_prefilter_accepts_near_duplicates_and_rejects_partial_overlap(
    spark, length
):
    original = words(length, "original")
    texts = [
        original[: length * shared_tenths // 10]
        + words(length * (10 - shared_tenths) // 10, shared_tenths)
        for shared_tenths in (10, 9, 8, 4, 2)
    ]
    sketches_df = spark.createDataFrame(pa.table(compute_sketches(texts))).select(
        "doc_id", "sketch"
    )
    pairs_df = sketches_df.join(sketches_df.toDF("other_id", "other")).filter(
        "doc_id < other_id"
    )
    candidates_df = pairs_df.filter(
        order_minhash._is_candidate_pair(
            NearDuplicateConfig(), col("sketch"), col("other")
        )
    )
    assert_same_rows(
        candidates_df.select("doc_id", "other_id"), [(0, 1), (0, 2), (1, 2)]
    )


def test_clusters_match_brute_force_on_sample_corpus(spark, small_dir):
    rows = queries.read_corpus_table(spark, small_dir).collect()
    texts = {
        row.doc_id: [
            word.strip(PUNCTUATION) or word for word in row.text.lower().split()
        ]
        for row in rows
    }
    clusters = find_connected_components(
        sorted(texts), lambda a, b: are_near_duplicates(texts[a], texts[b])
    )
    assert sum(texts[doc_id] != texts[root] for doc_id, root in clusters.items()) >= 3
    assert_same_rows(
        queries.near_duplicates(spark, small_dir).drop("class_size"), clusters.items()
    )


def test_empty_input_returns_no_rows(table):
    assert cluster_near_duplicates(table(DOCS_SCHEMA, [])).isEmpty()


def test_handles_edge_case_rows(table):
    long_text = words(40_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Hello, world!"),
        (4, "Hello, world!"),
        (None, "hello  WORLD"),
    ]
    rows += [
        (5, "hello"),
        (6, "?!"),
        (7, " ".join(long_text)),
        (8, " ".join(apply_random_edits(long_text, 300, 1))),
    ]
    rows += [(9, " ".join(long_text[:25_000] + words(15_000, "other end")))]
    expected = [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 3),
        (4, 4, 3),
        (None, 4, 3),
        (5, 5, 1),
        (6, 6, 1),
    ]
    result_df = cluster_near_duplicates(
        with_conflicting_columns(table(DOCS_SCHEMA, rows))
    )
    assert_same_rows(result_df, [*expected, (7, 7, 2), (8, 7, 2), (9, 9, 1)])
