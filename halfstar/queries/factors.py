"""Queries that train latent factor models or score with pretrained factors."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from halfstar.models.bias import fit_biases, fit_item_biases
from halfstar.models.factors import (
    SEARCH,
    TRAINING,
    TRAINING_ITERATIONS,
    TUNING_ITERATIONS,
    FactorModel,
    train_factors,
    tune_factors,
)
from halfstar.models.fold_in import fold_in_users
from halfstar.models.progress import FitStopped
from halfstar.models.recommend import recommend
from halfstar.operators.lookup import lookup_join
from halfstar.operators.splits import train_test_split
from halfstar.operators.totals import as_totals
from halfstar.plans.hybrid import (
    factors_so_far,
    fit_and_score,
    fit_resumably,
    score_requests,
    store_factors,
)
from halfstar.plans.list_quality import evaluate_lists
from halfstar.plans.promotion import ModelVersions, retrain_and_promote
from halfstar.plans.study import run_study, study_ratings
from halfstar.queries.inputs import (
    read_feed_ratings,
    read_catalogue,
    read_history,
    new_output,
    read_probe,
)
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.scratch import materialize, new_scratch_path
from halfstar.sources.tables import read_table
from halfstar.sources.triplets import parse_triplet_lines
from halfstar.streaming.feed import validate_events

# Dimension of the vectors in the user_factors and movie_factors tables.
PRETRAINED_DIM = 10
_HALFWAY_CHECKPOINTS = (
    (SEARCH, TUNING_ITERATIONS // 2),
    (TRAINING, TRAINING_ITERATIONS // 2),
)


def _compute_bias_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = read_history(spark, data_dir)
    return materialize(fit_biases(ratings).residuals(ratings))


def _load_pretrained_factors(spark: SparkSession, data_dir: str) -> FactorModel:
    user_factors, item_factors = (
        read_table(spark, data_dir, name) for name in ("user_factors", "movie_factors")
    )
    return FactorModel.from_features(user_factors, item_factors, PRETRAINED_DIM)


def factor_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validated loss for twelve combinations of factor dimension and regularization penalties."""
    return tune_factors(_compute_bias_residuals(spark, data_dir))


def factor_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train user and movie factors on the bias residuals, persist them and read them back."""
    return store_factors(
        _compute_bias_residuals(spark, data_dir), new_output(spark)
    ).model.to_table()


def factor_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training error and objective value after each iteration."""
    return train_factors(_compute_bias_residuals(spark, data_dir)).curve


def resumable_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt tuning and training halfway; return the best hyperparameters and the last-checkpoint and final factors.

    Each run receives only the ratings and the output folder, so it must resume from the checkpoints.
    """
    output_path = new_scratch_path(spark)
    for _ in _HALFWAY_CHECKPOINTS:
        with suppress(FitStopped):
            fit_resumably(
                read_history(spark, data_dir),
                OutputFolder(spark, output_path),
                should_stop=lambda *step: step in _HALFWAY_CHECKPOINTS,
            )
    checkpoint_df = (
        factors_so_far(OutputFolder(spark, output_path))
        .to_table()
        .withColumnRenamed("features", "stopped_features")
    )
    model = fit_resumably(
        read_history(spark, data_dir), OutputFolder(spark, output_path)
    )
    option_cols = (
        lit(value).alias(name) for name, value in model.options._asdict().items()
    )
    joined_df = model.factors.to_table().join(checkpoint_df, ["side", "key_id"])
    return joined_df.select(
        "side", "key_id", *option_cols, "stopped_features", "features"
    )


def retraining_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the history and the feed; return both models' probe predictions and whether the new one is promoted."""
    return retrain_and_promote(
        *(
            reader(spark, data_dir)
            for reader in (read_history, read_feed_ratings, read_probe)
        ),
        new_output(spark)
    )


def factor_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the residual of each score request with the pretrained factors."""
    return _load_pretrained_factors(spark, data_dir).estimate(
        read_table(spark, data_dir, "score_requests")
    )


def hybrid_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all requests with the bias model plus the pretrained factors, and return the published predictions."""
    requests = read_table(spark, data_dir, "score_requests")
    biases = fit_biases(read_history(spark, data_dir))
    return score_requests(
        requests, biases, _load_pretrained_factors(spark, data_dir), new_output(spark)
    )


def served_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the pretrained factors as the current model version, and predict the probe ratings from its buckets."""
    versions = ModelVersions(new_output(spark))
    versions.make_current(
        versions.adopt(
            read_history(spark, data_dir), _load_pretrained_factors(spark, data_dir)
        ).name
    )
    return versions.current().predict(read_probe(spark, data_dir))


def score_triplet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid triplet file line with the bias model plus the pretrained factors, replacing an external predictor."""
    valid_lines = parse_triplet_lines(
        read_table(spark, data_dir, "triplet_lines")
    ).accepted.drop("value")
    biases = fit_biases(read_history(spark, data_dir))
    return score_requests(
        valid_lines,
        biases,
        _load_pretrained_factors(spark, data_dir),
        new_output(spark),
    )


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bias and factor vector for each user with ratings only in the feed, exploded to one row per element."""
    history = read_history(spark, data_dir)
    events = validate_events(read_table(spark, data_dir, "rating_feed")).accepted.drop(
        "ts", "logged_at"
    )
    new_user_ratings = lookup_join(
        events, "left_anti", user_id=history.select("user_id").distinct()
    ).distinct()
    item_factors = read_table(spark, data_dir, "movie_factors")
    user_factors = fold_in_users(
        new_user_ratings,
        fit_item_biases(as_totals(history)),
        item_factors,
        PRETRAINED_DIM,
    )
    exploded_df = user_factors.select("*", posexplode("p").alias("index", "weight"))
    return exploded_df.select(
        "user_id", (col("index") + 1).alias("position"), "n", "b_u", "weight"
    )


def recommend_unseen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten unrated movies retrieved by hybrid prediction for each user with pretrained factors."""
    ratings = read_history(spark, data_dir)
    return recommend(
        fit_biases(ratings), _load_pretrained_factors(spark, data_dir), ratings
    )


def recommendation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three ranking methods by how many of each user's liked probe movies appear in their top ten."""
    ratings = read_history(spark, data_dir)
    factors = _load_pretrained_factors(spark, data_dir)
    return evaluate_lists(
        fit_biases(ratings),
        factors,
        ratings,
        read_probe(spark, data_dir),
        new_output(spark),
    )


def model_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings, fit and tune the hybrid model on the training set, and predict every test rating."""
    train, test, _ = train_test_split(read_history(spark, data_dir))
    return fit_and_score(train, test, new_output(spark)).predictions


def final_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and tune the hybrid model on the full history, and predict the held-out probe ratings once."""
    return fit_and_score(
        read_history(spark, data_dir), read_probe(spark, data_dir), new_output(spark)
    ).predictions


def full_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of all nine models on the rating archives."""
    return run_study(
        read_table(spark, data_dir, "rating_archives"), new_output(spark)
    ).drop("lam_item", "lam_user")


def tuned_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all nine models on the history, the last two with the tuned lambda. Empty if no test rows are scored."""
    results = study_ratings(
        read_history(spark, data_dir),
        read_catalogue(spark, data_dir),
        new_output(spark),
    ).drop("method")
    return (
        results
        if results.filter(col("model") == 7).first().n_scored
        else results.limit(0)
    )
