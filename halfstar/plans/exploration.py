"""Exploratory reports on a ratings dataset. The data for each chart is persisted as a table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit

from halfstar.functions.scale import format_rating
from halfstar.operators import genres, profiles
from halfstar.operators.boxes import box_statistics, labelled_means, outliers
from halfstar.operators.features import filter_valid_ratings
from halfstar.operators.histograms import linear_histogram, log_histogram
from halfstar.operators.splits import stack
from halfstar.operators.totals import (
    as_totals,
    select_count_and_mean,
    compute_rating_totals,
    roll_up,
)
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.scratch import materialize, scratch_scope

# The features whose effect on the rating is compared.
FEATURES = ("title", "user", "genre", "release_year", "age")


def first_look(
    ratings: DataFrame, movies: DataFrame, out: OutputFolder, n_top_ratings: int = 5
) -> DataFrame:
    """Write and return ``first_look``: user count, counts for four genres, most rated title and most frequent ratings."""
    ratings = filter_valid_ratings(ratings)

    def build_report() -> DataFrame:
        movie_totals = materialize(profiles.compute_movie_totals(ratings, movies))
        top_ratings = profiles.compute_rating_distribution(ratings).filter(
            col("position") <= n_top_ratings
        )
        sections = {
            "users": ratings.agg(
                lit(1), lit(None).cast("string"), count_distinct("user_id")
            ),
            "genre": genres.count_genre_matches(movie_totals),
            "title": profiles.get_most_rated_titles(
                profiles.compute_title_means(movie_totals), count=1
            ),
            "rating": top_ratings.select(
                "position", format_rating(col("rating")), "n_ratings"
            ),
        }
        aligned_sections = {
            section: df.toDF("position", "label", "n")
            for section, df in sections.items()
        }
        return stack("section", aligned_sections).select(
            "section", "position", "label", "n"
        )

    with scratch_scope(out.spark):
        return out.make("first_look", build_report)


def compute_feature_means(
    ratings: DataFrame, movies: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Materialize ``feature``, ``label``, ``n_ratings`` and ``mean_rating`` for ``features`` as a scratch table.

    The ratings are scanned once for the user feature and once for all movie features.
    """
    totals = (
        materialize(profiles.compute_movie_year_totals(ratings))
        if "age" in features
        else as_totals(ratings)
    )
    get_movie_totals = cache(
        lambda: materialize(roll_up(totals, "item_id").join(movies, "item_id", "left"))
    )
    feature_builders = {
        "title": lambda: (profiles.compute_title_means(get_movie_totals()), "title"),
        "user": lambda: (
            select_count_and_mean(compute_rating_totals(ratings, "user_id"), "user_id"),
            "user_id",
        ),
        "genre": lambda: (genres.compute_genre_statistics(get_movie_totals()), "genre"),
        "release_year": lambda: (
            profiles.compute_release_year_means(get_movie_totals()),
            "release_year",
        ),
        "age": lambda: (profiles.compute_age_means(totals, movies), "age_at_rating"),
    }
    return materialize(
        labelled_means({feature: feature_builders[feature]() for feature in features})
    )


def explore(ratings: DataFrame, movies: DataFrame, out: OutputFolder) -> DataFrame:
    """Write a table for every chart and return ``summary``, the count and mean per feature and label.

    Only the first four tables scan the ratings. The rest are derived from persisted tables, so a resumed
    run has little to recompute.
    """
    ratings = filter_valid_ratings(ratings)
    with scratch_scope(out.spark):
        distribution, movie_totals, user_means, age_means = out.make_all(
            rating_distribution=lambda: profiles.compute_rating_distribution(ratings),
            movie_totals=lambda: profiles.compute_movie_totals(ratings, movies),
            user_means=lambda: select_count_and_mean(
                compute_rating_totals(ratings, "user_id"), "user_id"
            ),
            age_means=lambda: profiles.compute_age_means(
                profiles.compute_movie_year_totals(ratings), movies
            ),
        )
        item_means, title_means, genre_stats, release_year_means = out.make_all(
            item_means=partial(select_count_and_mean, movie_totals, "item_id"),
            title_means=partial(profiles.compute_title_means, movie_totals),
            genre_statistics=partial(genres.compute_genre_statistics, movie_totals),
            release_year_means=partial(
                profiles.compute_release_year_means, movie_totals
            ),
        )
        features = {
            "all": (
                select_count_and_mean(roll_up(movie_totals)).filter(
                    col("n_ratings") > 0
                ),
                lit(None),
            ),
            "rating": (
                distribution.withColumn("mean_rating", col("rating")),
                format_rating(col("rating")),
            ),
            "title": (title_means, "title"),
            "user": (user_means, "user_id"),
            "genre": (genre_stats, "genre"),
            "release_year": (release_year_means, "release_year"),
            "age": (age_means, "age_at_rating"),
        }
        summary = out.make("summary", partial(labelled_means, features))
        feature_means = summary.filter(col("feature").isin(*FEATURES))
        box_stats, *_ = out.make_all(
            feature_boxes=partial(box_statistics, feature_means),
            item_log_histogram=partial(log_histogram, item_means, "n_items"),
            user_histogram=partial(linear_histogram, user_means, "n_users"),
            user_log_histogram=partial(log_histogram, user_means, "n_users"),
            best_titles=partial(profiles.rank_titles_by_mean, title_means),
            worst_titles=partial(profiles.get_worst_titles, title_means),
            genre_rating_counts=partial(genres.get_rating_counts, genre_stats),
            genre_item_counts=partial(genres.get_item_counts, genre_stats),
            genre_ratings_per_item=partial(
                genres.compute_ratings_per_item, genre_stats
            ),
            genre_intervals=partial(genres.compute_spread_intervals, genre_stats),
        )
        out.make("feature_outliers", partial(outliers, feature_means, box_stats))
    return summary
