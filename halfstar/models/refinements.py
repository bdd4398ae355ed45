"""Bias model extensions: alternating least squares fitting and additional feature biases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    struct,
)

from halfstar.functions.measures import root_mean_square
from halfstar.models.bias import SHARED_LAMBDA, fit_biases, regularized_mean
from halfstar.models.bias_blocks import refit_alternating
from halfstar.operators.features import (
    split_titles,
    with_age_at_rating,
    with_rate_year,
    with_year_features,
)
from halfstar.operators.lookup import lookup_join
from halfstar.operators.splits import stack
from halfstar.sources.scratch import materialize

# Maps each feature term to its source column. Terms are fitted in this order, after the movie and user biases.
FEATURE_TERMS = {
    "genres": "genres",
    "age": "age_at_rating",
    "release_year": "release_year",
}


def fit_alternating_biases(
    ratings: DataFrame, num_passes: int = 10, lam: float = SHARED_LAMBDA
) -> DataFrame:
    """Alternately refit movie and user biases, returning ``side``, ``key_id``, ``first_bias`` and the final ``bias``.

    The first pass fits the standard bias model. Later passes cache the ratings in blocks, so each step shuffles
    only one value per movie and user block in which that movie is rated.
    """
    initial_model = fit_biases(ratings, lam, lam)
    initial_biases = {
        "item": initial_model.items.select("item_id", col("b_i").alias("bias")),
        "user": initial_model.users.select("user_id", col("b_u").alias("bias")),
    }
    item_biases, user_biases = initial_biases.values()
    if num_passes > 1:
        centered = ratings.select(
            "user_id", "item_id", (col("rating") - initial_model.mean).alias("s")
        )
        item_biases, user_biases = refit_alternating(
            centered, initial_model.n_ratings, user_biases, num_passes - 1, lam
        )
    biases_by_side = {
        side: initial_biases[side]
        .toDF("key_id", "first_bias")
        .join(final_biases.toDF("key_id", "bias"), "key_id")
        for side, final_biases in (("item", item_biases), ("user", user_biases))
    }
    return stack("side", biases_by_side).select("side", "key_id", "first_bias", "bias")


def evaluate_feature_biases(
    train: DataFrame, test: DataFrame, movies: DataFrame, lam: float = SHARED_LAMBDA
) -> DataFrame:
    """Compute the test RMSE after adding each bias term: movie, user, genre combination, movie age, release year."""
    model = fit_biases(train, lam, lam)
    feature_biases = _fit_feature_biases(model.score(train), movies, lam)
    scored = lookup_join(
        materialize(
            _with_feature_join_keys(with_year_features(model.score(test), movies))
        ),
        **feature_biases,
    )

    bias_columns = {"item": "b_i", "user": "b_u"} | {
        term: f"b_{term}" for term in feature_biases
    }
    error = col("rating") - model.mean
    stage_metrics = []
    for stage, (term, bias_column) in enumerate(bias_columns.items(), start=1):
        error -= coalesce(bias_column, lit(0.0))
        stage_metrics.append(
            struct(lit(stage), lit(term), count("*"), root_mean_square(error))
        )
    metrics = scored.agg(array(*stage_metrics).alias("stages"))
    return metrics.select(inline("stages").alias("stage", "term", "n_scored", "rmse"))


def _fit_feature_biases(
    scored: DataFrame, movies: DataFrame, lam: float
) -> dict[str, DataFrame]:
    """Fit the biases of each feature term in sequence, on the ``residual`` left after the earlier terms.

    Features are constant within a movie and rating year, so a single scan pre-aggregates to that grain.
    """
    movie_year_totals = (
        with_rate_year(scored)
        .groupBy("item_id", "rate_year")
        .agg(count("*").alias("n"), F.sum("residual").alias("s"))
    )
    enriched = _with_feature_join_keys(
        with_age_at_rating(
            movie_year_totals.join(split_titles(movies), "item_id", "left")
        )
    )
    feature_totals = materialize(
        enriched.groupBy(*FEATURE_TERMS).agg(
            F.sum("n").alias("n"), F.sum("s").alias("s")
        )
    )
    biases, residual = {}, col("s")
    for term in FEATURE_TERMS:
        bias = regularized_mean(F.sum(residual), F.sum("n"), lam).alias(f"b_{term}")
        biases[term] = materialize(
            lookup_join(feature_totals, **biases).groupBy(term).agg(bias)
        )
        residual -= col("n") * col(f"b_{term}")
    return biases


def _with_feature_join_keys(df: DataFrame) -> DataFrame:
    """Encode each feature as a null-safe join key that keeps null distinct from the empty string."""
    return df.withColumns(
        {
            term: coalesce(concat(lit("="), col(column)), lit("null"))
            for term, column in FEATURE_TERMS.items()
        }
    )
