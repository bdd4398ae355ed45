"""The bias model: predict a rating as the global mean plus a movie bias and a user bias.

::

    b_i = sum(rating - mu)       / (n_i + item_lambda)    over the movie's ratings
    b_u = sum(rating - mu - b_i) / (n_u + user_lambda)    over the user's ratings

The lambdas shrink the biases of movies and users with few ratings towards zero. Predictions are
never clamped to the rating scale.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from halfstar.functions.literals import double_literal
from halfstar.operators.lookup import lookup_join
from halfstar.operators.ranking import top_n_rows
from halfstar.operators.sizing import repartition_if_small
from halfstar.operators.splits import stack
from halfstar.operators.totals import (
    as_totals,
    centered_sum,
    compute_global_mean,
    roll_up,
    compute_side_totals,
)
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import create_literal_df

# Default regularization: one lambda for both biases, or one each for movies and users.
SHARED_LAMBDA = 4.75
ITEM_LAMBDA, USER_LAMBDA = 1.75, 5.5


@dataclass(frozen=True)
class ItemBiases:
    """The global mean ``mu`` of ``n_ratings`` ratings (None if there are none) and ``items``: item_id, n_i, b_i."""

    mu: float | None
    n_ratings: int
    items: DataFrame

    @property
    def mean(self) -> Column:
        """``mu`` as a literal column."""
        return double_literal(self.mu)


@dataclass(frozen=True)
class BiasModel(ItemBiases):
    """Movie biases plus the user biases fitted on their residuals, in ``users``: user_id, n_u, b_u."""

    users: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``b_i``, ``b_u``, ``prediction`` (null for unknown ids) and ``fallback`` (missing biases count as 0)."""
        joined = lookup_join(
            df, item_id=self.items.drop("n_i"), user_id=self.users.drop("n_u")
        )
        b_i = col("b_i")
        b_u = col("b_u")
        zero = lit(0.0)
        return joined.withColumns(
            {
                "prediction": self.mean + b_i + b_u,
                "fallback": self.mean + coalesce(b_i, zero) + coalesce(b_u, zero),
            }
        )

    def score(self, ratings: DataFrame) -> DataFrame:
        """Return the ratings of known users and movies, with both biases, ``baseline`` and ``residual``."""
        joined = lookup_join(ratings, "inner", item_id=self.items, user_id=self.users)
        scored = joined.withColumn("baseline", self.mean + col("b_i") + col("b_u"))
        return scored.withColumn("residual", col("rating") - col("baseline"))

    def residuals(self, ratings: DataFrame) -> DataFrame:
        """Return the model's residuals as ``user_id``, ``item_id`` and ``residual``."""
        return self.score(repartition_if_small(ratings)).select(
            "user_id", "item_id", "residual"
        )

    def to_table(self) -> DataFrame:
        """Serialize the model as ``term`` (mean, item or user), ``key_id``, ``n_ratings`` and ``value``."""
        mean_rows = [(None, self.n_ratings, self.mu)] if self.n_ratings else []
        mean = create_literal_df(
            self.items.sparkSession,
            mean_rows,
            "key_id bigint, n_ratings bigint, value double",
        )
        terms = {
            "mean": mean,
            "item": self.items.toDF(*mean.columns),
            "user": self.users.toDF(*mean.columns),
        }
        return stack("term", terms).select("term", *mean.columns)

    @classmethod
    def from_table(cls, terms: DataFrame) -> BiasModel:
        """Load a model from the output of :meth:`to_table`."""
        mean, items, users = (
            terms.filter(col("term") == term).drop("term")
            for term in ("mean", "item", "user")
        )
        mu, n_ratings = mean.select("value", "n_ratings").first() or (None, 0)
        return cls(
            mu,
            n_ratings,
            items.toDF("item_id", "n_i", "b_i"),
            users.toDF("user_id", "n_u", "b_u"),
        )


def regularized_mean(total: Column, count: Column | str, lam: Column | float) -> Column:
    """Return the mean shrunk towards zero, as if there were ``lam`` additional observations of zero."""
    return total / ((col(count) if isinstance(count, str) else count) + lam)


def fit_item_biases(totals: DataFrame, lam: float = SHARED_LAMBDA) -> ItemBiases:
    """Fit the global mean and movie biases (first pass) from rating totals at any grain that includes ``item_id``."""
    item_totals = materialize(roll_up(totals, "item_id"))
    mu, n_ratings = compute_global_mean(item_totals)
    bias = regularized_mean(centered_sum(double_literal(mu)), "n_ratings", lam)
    return ItemBiases(
        mu,
        n_ratings,
        item_totals.select("item_id", col("n_ratings").alias("n_i"), bias.alias("b_i")),
    )


def fit_user_biases(
    totals: DataFrame, item_biases: ItemBiases, lam: float = SHARED_LAMBDA
) -> BiasModel:
    """Fit the user biases (second pass) from rating totals that include ``user_id`` and ``item_id``."""
    residual_sum = centered_sum(item_biases.mean + col("b_i"))
    users = (
        lookup_join(totals, "inner", item_id=item_biases.items.drop("n_i"))
        .groupBy("user_id")
        .agg(
            F.sum("n_ratings").alias("n_u"),
            regularized_mean(F.sum(residual_sum), F.sum("n_ratings"), lam).alias("b_u"),
        )
    )
    return BiasModel(
        item_biases.mu, item_biases.n_ratings, item_biases.items, materialize(users)
    )


def fit_biases(
    ratings: DataFrame,
    item_lambda: float = SHARED_LAMBDA,
    user_lambda: float = SHARED_LAMBDA,
) -> BiasModel:
    """Fit the model in two scans of the ratings, movies first."""
    totals = as_totals(ratings.select("user_id", "item_id", "rating"))
    return fit_user_biases(totals, fit_item_biases(totals, item_lambda), user_lambda)


def compute_key_statistics(ratings: DataFrame) -> DataFrame:
    """Compute ``s = sum(rating - mu)`` and ``n`` per movie and per user.

    A bias fitted independently of the other side is ``s / (n + lambda)``.
    """
    totals = materialize(compute_side_totals(ratings))
    mu, _ = compute_global_mean(totals.filter(col("side") == "item"))
    return totals.select(
        "side",
        "key_id",
        centered_sum(double_literal(mu)).alias("s"),
        col("n_ratings").alias("n"),
    )


def get_top_and_bottom_movies(
    biases: ItemBiases, movies: DataFrame, count: int = 10
) -> DataFrame:
    """Return the best and worst movies by ``mu + b_i``, breaking ties at nine decimal places by id."""
    scores = biases.items.withColumn(
        "score", biases.mean + col("b_i")
    ).withColumnRenamed("n_i", "n_ratings")
    score = F.round("score", 9)
    sort_orders = {"best": score.desc(), "worst": score.asc()}
    ranked = stack(
        "side",
        {
            side: top_n_rows(scores, count, order, "item_id")
            for side, order in sort_orders.items()
        },
    )
    return ranked.join(movies, "item_id", "left").select(
        "side", "position", "item_id", "title", "n_ratings", "score"
    )
