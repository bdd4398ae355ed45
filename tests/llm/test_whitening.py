"""Tests for embedding whitening against a reference SVD of the full dataset."""

import math

import numpy as np
import pytest

from halfstar.llm import queries
from halfstar.llm.whitening import WhiteningSettings, apply_whitening, whiten_embeddings
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_whitening(fit_vectors, input_vectors, n_components):
    """Return the whitened ``input_vectors``, their exact deviations, and the explained variance ratios."""
    x_fit, x = (
        np.floor(1024 * np.array(vectors, float))
        for vectors in (fit_vectors, input_vectors)
    )
    _, singular_values, axes = np.linalg.svd(
        x_fit - x_fit.mean(axis=0), full_matrices=False
    )
    axes = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:n_components]]
    )
    whitened = (
        (x - x_fit.mean(axis=0))
        @ axes.T
        / singular_values[:n_components]
        * math.sqrt(len(x_fit))
    )
    column_sums = [sum(map(int, column)) for column in x_fit.T]
    deviations = [
        sum(
            (len(x_fit) * int(value) - total) ** 2
            for value, total in zip(row, column_sums, strict=True)
        )
        for row in x
    ]
    return (
        whitened,
        deviations,
        (singular_values**2 / (singular_values**2).sum())[:n_components],
    )


@pytest.mark.parametrize("count_copies", [True, False])
def test_duplicates_are_weighted_by_count_or_deduplicated(
    table, without_broadcasts, count_copies
):
    distinct_vectors = (
        np.random.default_rng(0).normal(size=(200, 6)) * np.arange(1, 7) + 1e6
    ).tolist()
    vectors = (
        distinct_vectors
        + [distinct_vectors[0]] * 400
        + [[value + 1e-7 for value in distinct_vectors[1]]]
    )
    settings = WhiteningSettings(components=4, offset=10**17, count_copies=count_copies)
    result_df, model, identity_error = whiten_embeddings(
        table(VECTORS_SCHEMA, enumerate(vectors)).repartition(3), settings
    )

    whitened, deviations, explained = reference_whitening(
        vectors if count_copies else distinct_vectors, vectors, 4
    )
    actual = result_df.orderBy("vec_id").collect()
    np.testing.assert_allclose([row.whitened for row in actual], whitened, atol=1e-8)
    np.testing.assert_allclose(model.explained, explained)
    assert [row.deviation for row in actual] == deviations
    assert model.n == (601 if count_copies else 200) and identity_error < 1e-12
    new_df = table(VECTORS_SCHEMA, [(7, vectors[7]), (8, [1.0]), (9, None)])
    assert_same_rows(
        apply_whitening(new_df, model).select("vec_id", "deviation"),
        [(7, deviations[7])],
    )


def test_handles_edge_case_rows(table):
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [math.nan, 0.0],
        [0.0, -math.inf],
        [1e300, 0.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [(1, [0.0, 5.0]), (1, [0.0, 5.0]), (None, [2.0, 5.0]), (2, [2.0, 5.0])]
    embeddings_df = with_conflicting_columns(
        table(VECTORS_SCHEMA, [*enumerate(invalid_vectors, 10), *valid_rows])
    )
    result_df, model, _ = whiten_embeddings(
        embeddings_df.selectExpr("*", "0 AS x", "0 AS weight")
    )
    assert model.explained == [1.0]
    assert_same_rows(
        result_df,
        [(vec_id, 4_096**2, [vector[0] - 1]) for vec_id, vector in valid_rows],
    )


def test_deviation_is_exact_or_null_on_int64_overflow(table):
    for delta in (3_037_000_499, 3_037_000_500, 2**40):
        result_df = whiten_embeddings(
            table(VECTORS_SCHEMA, [(1, [0.0]), (2, [delta / 1024])])
        ).rows
        assert {row.deviation for row in result_df.collect()} == {
            delta**2 if delta**2 < 2**63 else None
        }


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]] * 3])
def test_handles_empty_and_zero_variance_input(table, vectors):
    result_df, model, identity_error = whiten_embeddings(
        table(VECTORS_SCHEMA, enumerate(vectors))
    )
    assert (model.explained, identity_error) == ([], 0.0)
    assert_same_rows(result_df, [(vec_id, 0, []) for vec_id in range(len(vectors))])


def test_sample_embeddings_match_reference(spark, medium_dir):
    rows = (
        queries.read_corpus_table(spark, medium_dir, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    vectors = [row.embedding for row in rows]
    whitened, deviations, explained = reference_whitening(vectors, vectors, 8)
    assert_same_rows(
        queries.whitened_embeddings(spark, medium_dir),
        [
            (
                row.vec_id,
                axis + 1,
                len(rows),
                deviations[i],
                whitened[i, axis],
                explained[axis],
                0.0,
            )
            for i, row in enumerate(rows)
            for axis in range(8)
        ],
    )
