"""Queries that fit, tune and evaluate bias models. Unless they split the history, they fit on it and score the probe set."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import backtest, bias, evaluation, refinements, sweeps, traits
from halfstar.models.bias import ITEM_LAMBDA, USER_LAMBDA, fit_biases, fit_item_biases
from halfstar.operators.lookup import lookup_join
from halfstar.operators.splits import stack, train_test_split
from halfstar.operators.totals import as_totals
from halfstar.plans.hybrid import store_biases
from halfstar.plans.leaderboard import compare_bias_models, weigh_differences
from halfstar.queries.inputs import (
    read_feed_ratings,
    read_catalogue,
    read_history,
    new_output,
    read_probe,
)
from halfstar.sources.tables import RATING_COLUMNS, read_table


def fit_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and persist the regularized model, then read back its global mean, movie biases and user biases."""
    return store_biases(read_history(spark, data_dir), new_output(spark))


def key_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centered rating sum and rating count for each movie and user."""
    return bias.compute_key_statistics(read_history(spark, data_dir))


def lookup_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each probe rating to its movie and user biases, which are null for unmatched ids."""
    return (
        fit_biases(read_history(spark, data_dir))
        .predict(read_probe(spark, data_dir))
        .select(*RATING_COLUMNS, "b_i", "b_u")
    )


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularized model's prediction for each score request."""
    return fit_biases(read_history(spark, data_dir)).predict(
        read_table(spark, data_dir, "score_requests")
    )


def baseline_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training rating with its residual under the regularized model."""
    ratings = read_history(spark, data_dir)
    return fit_biases(ratings).score(ratings).select(*RATING_COLUMNS, "residual")


def top_movies_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten movies by regularized score, which keeps rarely rated movies from dominating."""
    return bias.get_top_and_bottom_movies(
        fit_item_biases(as_totals(read_history(spark, data_dir))),
        read_catalogue(spark, data_dir),
    )


def model_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of always predicting the global mean."""
    return evaluation.mean_model_error(
        read_history(spark, data_dir), read_probe(spark, data_dir)
    )


def model_item_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the global mean plus an unregularized movie bias."""
    return evaluation.item_model_error(
        read_history(spark, data_dir), read_probe(spark, data_dir)
    )


def model_item_user_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the global mean plus unregularized movie and user biases."""
    return evaluation.bias_model_error(
        fit_biases(read_history(spark, data_dir), 0.0, 0.0), read_probe(spark, data_dir)
    )


def model_two_lambdas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE with separately regularized movie and user biases."""
    model = fit_biases(read_history(spark, data_dir), ITEM_LAMBDA, USER_LAMBDA)
    return evaluation.bias_model_error(model, read_probe(spark, data_dir))


def _sweep_single_bias(
    spark: SparkSession, data_dir: str, key: str, other_key: str
) -> DataFrame:
    """Sweep lambda for a single-bias model. It could score more rows, but is restricted to those all models can score."""
    train = read_history(spark, data_dir)
    test = lookup_join(
        read_probe(spark, data_dir),
        "left_semi",
        **{other_key: train.select(other_key).distinct()}
    )
    return sweeps.sweep_single_bias(train, test, key)


def sweep_item_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the movie-bias-only model at each lambda."""
    return _sweep_single_bias(spark, data_dir, "item_id", "user_id")


def sweep_user_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the user-bias-only model at each lambda."""
    return _sweep_single_bias(spark, data_dir, "user_id", "item_id")


def sweep_shared_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the movie and user bias model at each shared lambda."""
    return sweeps.sweep_both_biases(
        read_history(spark, data_dir), read_probe(spark, data_dir)
    )


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared lambda with the lowest RMSE."""
    return sweeps.best_point(sweep_shared_lambda(spark, data_dir))


def lambda_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE at each shared lambda on the probe set and on the later feed, reusing one persisted fit."""
    model = sweeps.fit_grid_model(read_history(spark, data_dir)).store(
        new_output(spark)
    )
    test_sets = {
        "probe": read_probe(spark, data_dir),
        "feed": read_feed_ratings(spark, data_dir),
    }
    return stack(
        "test_set", {name: model.on(df).curve() for name, df in test_sets.items()}
    )


def cross_validated_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-fold cross-validated RMSE of the movie and user bias model at each shared lambda."""
    return sweeps.cross_validate_lambda(read_history(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings, fit and tune seven models, and return their lambdas and test RMSE."""
    train, test, _ = train_test_split(read_history(spark, data_dir))
    return compare_bias_models(train, test, new_output(spark)).drop("n_scored")


def leaderboard_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MSE difference for each pair of leaderboard models, and whether it is statistically significant."""
    train, test, _ = train_test_split(read_history(spark, data_dir))
    return weigh_differences(train, test, new_output(spark))


def cold_start_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every catalogue movie from its genres, its decade and its own ratings, if any."""
    movies = read_catalogue(spark, data_dir)
    return traits.fit_traits(read_history(spark, data_dir), movies).score(movies)


def alternating_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bias after one and after ten iterations of the alternating fit."""
    return refinements.fit_alternating_biases(read_history(spark, data_dir))


def model_feature_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE as genre, age and release year biases are added in turn to the movie and user biases."""
    return refinements.evaluate_feature_biases(
        read_history(spark, data_dir),
        read_probe(spark, data_dir),
        read_catalogue(spark, data_dir),
    )


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE by movie and user rating count, to show where regularization helps."""
    return evaluation.error_by_support(
        read_history(spark, data_dir), read_probe(spark, data_dir)
    )


def error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularized model's error by genre, to show which genres it over- or underpredicts."""
    model = fit_biases(read_history(spark, data_dir))
    return evaluation.error_by_genre(
        model, read_probe(spark, data_dir), read_catalogue(spark, data_dir)
    )


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE and coverage for each year's ratings, training on all earlier years."""
    return backtest.backtest_by_year(read_history(spark, data_dir))
