"""Tests for matrix factorization, fold-in and recommendations against brute-force reference implementations."""

import logging
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql.functions import avg, col, sqrt

from halfstar.functions.scale import RATING_SCALE
from halfstar.models.bias import fit_biases
from halfstar.models.factors import FactorModel, FactorOptions, train_factors
from halfstar.queries import factors as queries
from halfstar.queries.factors_sql import EXACT_RECOMMENDATIONS
from halfstar.queries.inputs import read_history, read_probe
from halfstar.session import settings
from halfstar.sources.scratch import RollingCheckpoint, materialize
from halfstar.sources.tables import read_table
from tests.support import assert_same_rows, connect_duckdb

RESIDUALS_SCHEMA = "user_id bigint, item_id bigint, residual double"


def make_skewed_residuals():
    """Generate residuals with a hot movie, a hot user, a heavily duplicated user-movie pair and extreme IDs."""
    rng = random.Random(11)
    users = [-(2**63), 2**63 - 1, *range(60)]
    items = [2**40, *range(25)]
    pairs = [(rng.choice(users[:30]), rng.choice(items)) for _ in range(250)]
    pairs += (
        [(user, 0) for user in users]
        + [(0, item) for item in items]
        + [(0, 0)] * 150
        + [(777, 777)]
    )
    return [(user, item, rng.gauss(0, 1)) for user, item in pairs]


def test_training_rmse_matches_mllib_als(spark, small_dir):
    ratings_df = read_history(spark, small_dir).where(
        "greatest(user_id, item_id) < 2147483648"
    )
    residuals_df = materialize(fit_biases(ratings_df).residuals(ratings_df))
    als = ALS(
        rank=8,
        regParam=0.1,
        maxIter=8,
        userCol="user_id",
        itemCol="item_id",
        ratingCol="residual",
        seed=1,
    )
    error = col("residual") - col("prediction")
    (expected,) = (
        als.setNumBlocks(2)
        .fit(residuals_df)
        .transform(residuals_df)
        .agg(sqrt(avg(error * error)))
        .first()
    )
    curve_df = train_factors(
        residuals_df, FactorOptions(8, 0.1, 0.1), iterations=8
    ).curve
    assert curve_df.where("iteration = 7").first().train_rmse == pytest.approx(
        expected, rel=0.02
    )


def test_als_half_step_shuffles_only_messages(table, monkeypatch):
    plans = []
    original_advance = RollingCheckpoint.advance

    def spy_advance(checkpoint, state_df):
        plans.append(state_df._jdf.queryExecution().executedPlan().toString())
        return original_advance(checkpoint, state_df)

    monkeypatch.setattr(RollingCheckpoint, "advance", spy_advance)
    train_factors(
        table(RESIDUALS_SCHEMA, make_skewed_residuals()),
        FactorOptions(dim=2),
        iterations=2,
    )
    assert plans[0].count("InMemoryTableScan") == 5
    assert "ENSURE_REQUIREMENTS" not in plans[0]


def test_l2_penalties_must_be_positive(table):
    with pytest.raises(ValueError, match="positive"):
        train_factors(table(RESIDUALS_SCHEMA, []), FactorOptions(user_l2=0.0))


def test_stored_vectors_generalize_to_held_out_ratings(spark, small_dir):
    ratings_df = read_history(spark, small_dir)
    bias_model = fit_biases(ratings_df)
    factor_model = FactorModel.from_table(queries.factor_vectors(spark, small_dir), 30)

    def compute_error_ratio(df):
        scored_pdf = factor_model.estimate(bias_model.residuals(df)).toPandas()
        return np.linalg.norm(
            scored_pdf.residual - scored_pdf.estimate
        ) / np.linalg.norm(scored_pdf.residual)

    assert compute_error_ratio(ratings_df) <= 0.85
    assert compute_error_ratio(read_probe(spark, small_dir)) <= 0.95


def test_objective_decreases_monotonically(spark, awkward_dir):
    curve_pdf = (
        queries.factor_training_curve(spark, awkward_dir)
        .orderBy("iteration")
        .toPandas()
    )
    assert list(curve_pdf.iteration) == list(range(20))
    assert curve_pdf.objective.is_monotonic_decreasing
    assert (curve_pdf.objective >= curve_pdf.n_rows * curve_pdf.train_rmse**2).all()


def test_default_grid_search_finds_hyperparameters_that_generalize(spark, small_dir):
    trials = queries.factor_tuning(spark, small_dir).collect()
    (best,) = (row for row in trials if row.is_best)
    assert len({row[:3] for row in trials}) == 12
    assert best.loss == min(row.loss for row in trials) <= 0.95 * best.residual_rms


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir", "empty_dir"])
def test_fold_in_matches_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    model = fit_biases(read_history(spark, data_dir))
    item_biases = dict(model.items.drop("n_i").collect())
    excluded_user_ids = {None, *(row.user_id for row in model.users.collect())}
    item_vectors = {
        item: features
        for item, features in read_table(spark, data_dir, "movie_factors").collect()
        if features
        and len(features) == 10
        and None not in features
        and np.isfinite(features).all()
    }
    new_user_samples = defaultdict(list)
    for event in {
        row.event_id: row
        for row in read_table(spark, data_dir, "rating_feed").collect()
    }.values():
        if (
            event.user_id not in excluded_user_ids
            and event.item_id in item_vectors
            and event.rating in RATING_SCALE
        ):
            residual = event.rating - model.mu - item_biases.get(event.item_id, 0)
            new_user_samples[event.user_id].append(
                (item_vectors[event.item_id], residual)
            )

    expected = []
    for user, samples in new_user_samples.items():
        x, y = map(np.array, zip(*samples, strict=True))
        bias = y.sum() / (len(y) + 4.75)
        weights = np.linalg.solve(
            x.T @ x + 0.01 * len(y) * np.eye(10), x.T @ (y - bias)
        )
        expected += [
            (user, position, len(y), bias, weight)
            for position, weight in enumerate(weights, start=1)
        ]
    assert expected or data == "empty_dir"
    assert_same_rows(queries.fold_in_new_users(spark, data_dir), expected)


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir", "empty_dir"])
def test_recommendation_queries_have_high_recall_against_exact_results(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    with connect_duckdb(data_dir) as connection:
        expected = {
            (user, item): score
            for user, _, item, score in connection.sql(EXACT_RECOMMENDATIONS).fetchall()
        }
    actual = {
        (user, item): score
        for user, _, item, score in queries.recommend_unseen_movies(
            spark, data_dir
        ).collect()
    }
    assert len(actual) == len(expected) and len(
        actual.keys() & expected.keys()
    ) >= 0.99 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair])
        for pair in actual.keys() & expected.keys()
    )
    quality_rows = (
        queries.recommendation_quality(spark, data_dir)
        .where("method = 'hybrid'")
        .collect()
    )
    recommended_pairs = [
        (row.user_id, item) for row in quality_rows for item in row["items"]
    ]
    assert sum(pair in expected for pair in recommended_pairs) >= 0.99 * len(
        recommended_pairs
    )
