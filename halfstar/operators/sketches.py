"""Approximate profiles based on fixed-size sketches, for when exact aggregation is too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
)

from halfstar.operators.features import by_genre, enrich_with_movies
from halfstar.operators.totals import mean_rating, compute_side_totals
from halfstar.session import get_shuffle_partitions


def estimate_genre_audience(
    ratings: DataFrame, movies: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Return the exact rating count and approximate distinct user and movie counts per genre.

    Only HyperLogLog sketches are aggregated, not ids. Fourteen bits give a standard error of 0.8%.
    """

    def estimate_distinct(key: str):
        return hll_sketch_estimate(hll_sketch_agg(key, precision_bits))

    genre_ratings = by_genre(
        enrich_with_movies(
            ratings.select("user_id", "item_id"), movies.select("item_id", "genres")
        )
    )
    return genre_ratings.groupBy("genre").agg(
        count("*").alias("n_ratings"),
        estimate_distinct("user_id").alias("n_users"),
        estimate_distinct("item_id").alias("n_items"),
    )


def estimate_mean_quartiles(ratings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Per ``side``, count the movies or users and estimate the quartiles of their means to within ``rank_error``."""
    approx_quartiles = percentile_approx(
        "mean_rating", [0.25, 0.5, 0.75], round(1 / rank_error)
    )
    means = compute_side_totals(ratings).select("side", mean_rating())
    side_stats = means.groupBy("side").agg(
        count("*").alias("n_keys"), approx_quartiles.alias("quartiles")
    )
    quartile_columns = (
        col("quartiles")[index].alias(name)
        for index, name in enumerate(("q1", "median", "q3"))
    )
    return side_stats.select("side", "n_keys", *quartile_columns)


def estimate_most_rated_movies(
    ratings: DataFrame, min_fraction: float = 0.002
) -> DataFrame:
    """Find, in one pass, every movie with at least ``min_fraction`` of the ratings and none with under half of that.

    A frequent-items sketch that tracks ``k`` movies has an error of at most ``3.5 / k`` of all ratings. It is
    sized to keep the error below a quarter of ``min_fraction``, and the threshold is set at three quarters.
    """
    max_reported = round(2 / min_fraction)
    max_tracked = round(16 / min_fraction)
    top_k = call_function(
        "approx_top_k", col("item_id"), lit(max_reported), lit(max_tracked)
    )
    # The final merge combines one sketch per task, so cap the task count regardless of input size.
    item_ids = ratings.select("item_id").coalesce(
        get_shuffle_partitions(ratings.sparkSession)
    )
    aggregated = item_ids.agg(top_k.alias("leaders"), count("*").alias("n_total"))
    estimates = aggregated.select(
        inline("leaders").alias("item_id", "n_ratings"), "n_total"
    )
    return estimates.filter(col("n_ratings") >= 0.75 * min_fraction * col("n_total"))
