"""Content-based model that scores any movie, rated or not, from its genre and decade features (traits).

::

    trait_score = mu + sum of the movie's trait weights
    score = trait_score + movie bias

Weights and biases jointly minimize the squared error over the ratings plus an L2 penalty of strength ``lam``. For fixed
weights the optimal bias is a regularized mean. Substituting it gives a ridge regression with one row per rated movie
and sample weight ``n * lam / (n + lam)``. This weight saturates, so very popular movies do not dominate their genres.

Genre labels are free text, so trait cardinality is unbounded. The regression is solved by conjugate gradient on
DataFrames. The preconditioner is exact for the most common traits, so a catalogue with few traits needs one iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    floor,
    lit,
    transform,
)

from halfstar.functions.catalogue import split_genres, release_year
from halfstar.functions.literals import double_literal, lookup_by_index
from halfstar.models.bias import SHARED_LAMBDA, regularized_mean
from halfstar.operators.lookup import lookup_join
from halfstar.operators.ranking import top_n_rows
from halfstar.operators.totals import (
    centered_sum,
    compute_global_mean,
    compute_rating_totals,
)
from halfstar.sources.scratch import RollingCheckpoint, materialize

# The solver converges once the preconditioned residual norm falls to _TOLERANCE times its initial value.
_TOLERANCE, _MAX_STEPS = 1e-11, 500
_MOVIE_BATCH_SIZE = 2048


class TraitModel(NamedTuple):
    """Fitted model. ``weights`` has one row per ``trait`` of the rated movies; ``totals`` has per-movie rating totals."""

    mu: float | None
    lam: float
    weights: DataFrame
    totals: DataFrame

    def score(self, movies: DataFrame) -> DataFrame:
        """Return ``item_id``, ``n_ratings``, ``trait_score`` and ``score`` per movie; empty if fitted on no ratings."""
        trait_weights = lookup_join(
            movies.select("item_id", explode(movie_traits()).alias("trait")),
            trait=self.weights,
        )
        trait_score = double_literal(self.mu) + coalesce(F.sum("weight"), lit(0.0))
        scored = (
            trait_weights.groupBy("item_id")
            .agg(trait_score.alias("trait_score"))
            .dropna(subset="trait_score")
        )
        item_bias = regularized_mean(
            centered_sum(col("trait_score")), "n_ratings", self.lam
        )
        return (scored.join(self.totals, "item_id", "left").fillna(0)).select(
            "item_id",
            "n_ratings",
            "trait_score",
            (col("trait_score") + item_bias).alias("score"),
        )


def movie_traits() -> Column:
    """Build the trait array: ``all``, ``decade:`` if the title has a year, and ``genre:`` per distinct raw label."""
    labels = array_remove(array_distinct(split_genres(coalesce("genres", lit("")))), "")
    decade = concat(
        lit("decade:"), (floor(release_year(col("title")) / 10) * 10).cast("string")
    )
    genres = transform(labels, lambda label: concat(lit("genre:"), label))
    return concat(array_compact(array(lit("all"), decade)), genres)


def fit_traits(
    ratings: DataFrame,
    movies: DataFrame,
    lam: float = SHARED_LAMBDA,
    common_traits: int = 1024,
) -> TraitModel:
    """Fit the trait weights in one scan of the ratings. Ratings of movies not in the catalogue only affect ``mu``.

    A square matrix of dimension ``common_traits`` is collected to the driver. Its size affects the number of
    iterations, not the result.
    """
    if lam <= 0 or common_traits < 1:
        raise ValueError("lam and common_traits must be positive")
    totals = materialize(compute_rating_totals(ratings, "item_id"))
    mu, _ = compute_global_mean(totals)
    item_traits = totals.join(
        movies.select("item_id", movie_traits().alias("traits")), "item_id"
    ).select(
        "item_id",
        explode("traits").alias("trait"),
        (lam * regularized_mean(col("n_ratings"), "n_ratings", lam)).alias("mass"),
        (
            lam * regularized_mean(centered_sum(double_literal(mu)), "n_ratings", lam)
        ).alias("target"),
    )
    return TraitModel(
        mu,
        lam,
        _solve_conjugate_gradient(materialize(item_traits), lam, common_traits),
        totals,
    )


def _solve_conjugate_gradient(
    item_traits: DataFrame, lam: float, common_traits: int
) -> DataFrame:
    """Solve for the weights by preconditioned conjugate gradient. ``item_traits`` has one row per movie and trait."""
    traits = item_traits.groupBy("trait").agg(
        (F.sum("mass") + lam).alias("diagonal"), F.sum("target").alias("residual")
    )
    top_traits = materialize(
        top_n_rows(traits, common_traits, desc("diagonal"), "trait").select(
            "trait", "position"
        )
    )
    gram_inverse = np.linalg.inv(
        _compute_gram_matrix(
            item_traits.join(broadcast(top_traits), "trait"),
            top_traits.count() + 1,
            lam,
        )
    )
    state = materialize(
        traits.join(broadcast(top_traits), "trait", "left").withColumns(
            {"weight": lit(0.0), "direction": lit(0.0)}
        )
    )
    checkpoint = RollingCheckpoint(item_traits.sparkSession)
    squared_norms = []
    weight, residual, direction, matvec = map(
        col, ("weight", "residual", "direction", "image")
    )
    for _ in range(_MAX_STEPS):
        preconditioned = _apply_preconditioner(state, gram_inverse)
        squared_norms.append(
            state.agg(F.sum(residual * preconditioned)).first()[0] or 0.0
        )
        if squared_norms[-1] <= _TOLERANCE**2 * squared_norms[0]:
            return state.select("trait", "weight")
        next_state = state.withColumn(
            "direction",
            preconditioned + direction * (squared_norms[-1] / squared_norms[-2:][0]),
        )
        state = checkpoint.advance(_with_matvec_product(next_state, item_traits, lam))
        step_size = squared_norms[-1] / state.agg(F.sum(direction * matvec)).first()[0]
        state = state.withColumns(
            {
                "weight": weight + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )
    raise ArithmeticError(f"The trait weights did not settle in {_MAX_STEPS} steps.")


def _with_matvec_product(
    state: DataFrame, item_traits: DataFrame, lam: float
) -> DataFrame:
    """Set ``image`` to the regularized Gram matrix times ``direction``, aggregating by movie and then by trait."""
    with_direction = lookup_join(
        item_traits, "inner", trait=state.select("trait", "direction")
    )
    per_movie = with_direction.groupBy("item_id").agg(F.sum("direction").alias("total"))
    products = (
        item_traits.join(per_movie, "item_id")
        .groupBy("trait")
        .agg(expr("sum(mass * total)").alias("image"))
    )
    return (
        state.drop("image")
        .join(products, "trait")
        .withColumn("image", col("image") + lam * col("direction"))
    )


def _apply_preconditioner(state: DataFrame, gram_inverse: np.ndarray) -> Column:
    """Precondition the residual: an exact block solve for the common traits, diagonal (Jacobi) scaling for the rest."""
    residuals = np.zeros(len(gram_inverse))
    for position, residual in state.select("position", "residual").dropna().collect():
        residuals[position] = residual
    block_solution = lookup_by_index(
        dict(enumerate((gram_inverse @ residuals).tolist())), col("position")
    )
    return coalesce(block_solution, col("residual") / col("diagonal"))


def _compute_gram_matrix(item_traits: DataFrame, size: int, lam: float) -> np.ndarray:
    """Compute the regularized Gram matrix for the traits that have a ``position``."""
    movies = item_traits.groupBy("item_id", "mass").agg(
        collect_list("position").alias("positions")
    )
    partial_grams = movies.mapInArrow(
        partial(_compute_partial_gram, size), "entry bigint, value double"
    )
    entries = (
        partial_grams.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    )
    gram = lam * np.eye(size)
    gram.flat[entries["entry"].to_numpy()] += entries["value"].to_numpy()
    return gram


def _compute_partial_gram(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((size, size))
    for batch in batches:
        for start in range(0, len(batch), _MOVIE_BATCH_SIZE):
            movies = batch.slice(start, _MOVIE_BATCH_SIZE)
            design_matrix = np.zeros((len(movies), size))
            positions = movies["positions"]
            design_matrix[
                pc.list_parent_indices(positions).to_numpy(),
                positions.flatten().to_numpy(),
            ] = 1
            gram += (design_matrix.T * movies["mass"].to_numpy()) @ design_matrix
    yield pa.record_batch({"entry": np.flatnonzero(gram), "value": gram[gram != 0]})
