"""Additive rating aggregates used to derive counts, means and standard deviations.

Title, genre and release year depend only on the movie, so profiles pre-aggregate the ratings to one
row per movie before joining and parsing the catalogue. Sums of half-star ratings are exact in
floating point, so equal means compare as equal regardless of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
)

TOTAL_COLUMNS = ("n_ratings", "rating_sum", "square_sum")
# Maps each side of a rating (item or user) to its id column.
SIDE_KEYS = {"item": "item_id", "user": "user_id"}


def as_totals(ratings: DataFrame) -> DataFrame:
    """Add the totals columns to each rating, treating it as a single-row group."""
    rating = col("rating")
    unit_count = lit(1).cast("bigint")
    return ratings.withColumns(
        {"n_ratings": unit_count, "rating_sum": rating, "square_sum": rating * rating}
    )


def total_aggregates() -> list[Column]:
    """Return a sum expression for each totals column."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def roll_up(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate totals to the coarser grain given by ``keys``."""
    return totals.groupBy(*keys).agg(*total_aggregates())


def compute_rating_totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute rating totals grouped by ``keys``."""
    return roll_up(as_totals(ratings), *keys)


def compute_side_totals(ratings: DataFrame) -> DataFrame:
    """Compute per-movie and per-user totals in a single scan, keyed by ``side`` and ``key_id``."""
    side_structs = array(
        *(
            struct(lit(side).alias("side"), col(key).alias("key_id"))
            for side, key in SIDE_KEYS.items()
        )
    )
    return compute_rating_totals(
        ratings.select("rating", inline(side_structs)), "side", "key_id"
    )


def mean_rating() -> Column:
    """Return the mean rating, derived from the totals columns."""
    return try_divide("rating_sum", "n_ratings").alias("mean_rating")


def sd_rating() -> Column:
    """Return the sample standard deviation, derived from the totals columns; null for a single rating."""
    squared_deviation_sum = col("square_sum") - col("rating_sum") * try_divide(
        "rating_sum", "n_ratings"
    )
    return sqrt(
        try_divide(greatest(squared_deviation_sum, lit(0.0)), col("n_ratings") - 1)
    ).alias("sd_rating")


def centered_sum(mu: Column) -> Column:
    """Return the sum of ``rating - mu``, derived from the totals columns."""
    return col("rating_sum") - col("n_ratings") * mu


def select_count_and_mean(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Select ``keys``, ``n_ratings`` and ``mean_rating`` from ``totals``."""
    return totals.select(*keys, "n_ratings", mean_rating())


def compute_global_mean(totals: DataFrame) -> tuple[float | None, int]:
    """Return the global mean rating (None if there are no ratings) and the rating count. Runs one aggregation."""
    mean, count = roll_up(totals).select(mean_rating(), "n_ratings").first()
    return mean, count or 0
