"""Genre-level profiles. Genres are exploded on per-movie aggregates, never on the raw ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    count_if,
    explode_outer,
    inline,
    lit,
    posexplode_outer,
    struct,
    when,
)

from halfstar.functions.catalogue import split_genres
from halfstar.operators.ranking import with_chart_position
from halfstar.operators.totals import mean_rating, sd_rating, total_aggregates

# Default genres for the initial exploration of a ratings dataset.
HEADLINE_GENRES = ("Drama", "Comedy", "Thriller", "Romance")
# A spread interval requires more than MIN_SUPPORT ratings and spans the mean +/- SPREAD_WIDTH standard deviations.
MIN_SUPPORT, SPREAD_WIDTH = 8, 1.96


def compute_genre_statistics(per_movie: DataFrame) -> DataFrame:
    """Aggregate per-movie totals into ``n_ratings``, ``n_items``, mean and standard deviation per genre.

    A movie that lists a genre twice contributes its ratings twice, but counts once in ``n_items``.
    """
    with_labels = per_movie.withColumn("labels", split_genres(col("genres")))
    exploded = with_labels.select(
        "*", posexplode_outer("labels").alias("index", "genre")
    )
    is_first_occurrence = col("genre").isNull() | (
        array_position("labels", col("genre")) == col("index") + 1
    )
    totals = exploded.groupBy("genre").agg(
        count_if(is_first_occurrence).alias("n_items"), *total_aggregates()
    )
    return totals.select("genre", "n_ratings", "n_items", mean_rating(), sd_rating())


def get_genre_item_pairs(per_movie: DataFrame) -> DataFrame:
    """Return the distinct (``genre``, ``item_id``) pairs. The input has one row per movie, so no shuffle is needed."""
    return per_movie.select(
        explode_outer(array_distinct(split_genres(col("genres")))).alias("genre"),
        "item_id",
    )


def get_rating_counts(statistics: DataFrame) -> DataFrame:
    """Return the rating count per genre from :func:`compute_genre_statistics`, with its chart position."""
    return with_chart_position(
        statistics.select("genre", "n_ratings"), "genre", "n_ratings"
    )


def get_item_counts(statistics: DataFrame) -> DataFrame:
    """Return the rated movie count per genre from :func:`compute_genre_statistics`, with its chart position."""
    return with_chart_position(
        statistics.select("genre", "n_items"), "genre", "n_items"
    )


def compute_ratings_per_item(statistics: DataFrame) -> DataFrame:
    """Compute each genre's ratings per rated movie from :func:`compute_genre_statistics`, with its chart position."""
    ratio = (col("n_ratings") / col("n_items")).alias("ratings_per_item")
    return with_chart_position(
        statistics.select("genre", "n_ratings", "n_items", ratio),
        "genre",
        "ratings_per_item",
    )


def filter_by_min_support(
    groups: DataFrame, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Keep the groups with strictly more than ``min_support`` ratings."""
    return groups.filter(col("n_ratings") > min_support)


def compute_spread_intervals(
    statistics: DataFrame, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Compute the range ``lo`` to ``hi`` covering most of a genre's ratings, from :func:`compute_genre_statistics`.

    It describes individual ratings and is not a confidence interval for the mean, so it does not narrow with more data.
    """
    mean = col("mean_rating")
    half_width = SPREAD_WIDTH * col("sd_rating")
    intervals = filter_by_min_support(statistics, min_support).withColumns(
        {"lo": mean - half_width, "hi": mean + half_width}
    )
    return with_chart_position(intervals.drop("n_items"), "genre", "mean_rating")


def count_genre_matches(
    per_movie: DataFrame, labels: Sequence[str] = HEADLINE_GENRES
) -> DataFrame:
    """For each label, in order, count the ratings of movies whose ``genres`` contains it as a substring."""
    counts = [
        struct(
            lit(position).alias("position"),
            lit(label).alias("genre"),
            coalesce(
                F.sum(when(col("genres").contains(label), col("n_ratings"))), lit(0)
            ).alias("n_ratings"),
        )
        for position, label in enumerate(labels, start=1)
    ]
    return per_movie.agg(array(*counts).alias("counts")).select(inline("counts"))
