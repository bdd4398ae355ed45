"""Queries that profile ratings by movie, user, title, genre, release year and movie age."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.operators import genres, profiles, sketches
from halfstar.operators.boxes import box_statistics, outliers
from halfstar.operators.histograms import linear_histogram, log_histogram
from halfstar.operators.ranking import with_chart_position
from halfstar.operators.totals import (
    select_count_and_mean,
    compute_rating_totals,
    compute_side_totals,
)
from halfstar.plans.exploration import (
    FEATURES,
    explore,
    compute_feature_means,
    first_look,
)
from halfstar.queries.inputs import read_catalogue, read_history, new_output
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import read_table


def _load_movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.compute_movie_totals(
        read_history(spark, data_dir), read_catalogue(spark, data_dir)
    )


def _load_title_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.compute_title_means(_load_movie_totals(spark, data_dir))


def _load_genre_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.compute_genre_statistics(_load_movie_totals(spark, data_dir))


def _load_feature_means(
    spark: SparkSession, data_dir: str, *features: str
) -> DataFrame:
    return compute_feature_means(
        read_history(spark, data_dir), read_catalogue(spark, data_dir), features
    )


def first_look_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the user count, rating counts for four genres, the most rated title and the most frequent ratings."""
    return first_look(
        read_table(spark, data_dir, "ratings"),
        read_catalogue(spark, data_dir),
        new_output(spark),
    )


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job and return the rating count and mean per feature and label."""
    return explore(
        read_table(spark, data_dir, "ratings"),
        read_catalogue(spark, data_dir),
        new_output(spark),
    )


def rating_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues that would distort profiles or models."""
    return profiles.audit_data_quality(
        read_table(spark, data_dir, "ratings"), read_catalogue(spark, data_dir)
    )


def rating_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating, user and movie counts and the mean rating."""
    return profiles.compute_overview(read_history(spark, data_dir))


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global mean rating."""
    return rating_overview(spark, data_dir).select(col("mean_rating").alias("mu"))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of users and movies."""
    return rating_overview(spark, data_dir).select("n_users", "n_items")


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and frequency rank of each rating value, along with the global mean."""
    return profiles.compute_rating_distribution(read_table(spark, data_dir, "ratings"))


def most_given_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent rating values."""
    return (
        rating_distribution(spark, data_dir)
        .filter(col("position") <= 5)
        .select("position", "rating", "n_ratings")
    )


def ratings_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per movie and per user."""
    return compute_side_totals(read_history(spark, data_dir)).select(
        "side", "key_id", "n_ratings"
    )


def item_count_vs_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean per movie, to compare popularity with average rating."""
    return select_count_and_mean(
        compute_rating_totals(read_history(spark, data_dir), "item_id"), "item_id"
    )


def user_count_vs_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean per user, to compare activity with average rating."""
    return select_count_and_mean(
        compute_rating_totals(read_history(spark, data_dir), "user_id"), "user_id"
    )


def spread_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the spread of movie and user means shrinks as rating counts grow, which motivates regularization."""
    return profiles.compute_spread_by_support(read_history(spark, data_dir))


def item_popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of movies by rating count, with 30 logarithmic bins."""
    return log_histogram(item_count_vs_mean(spark, data_dir), "n_items")


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of users by rating count, with a bin width of 10."""
    return linear_histogram(user_count_vs_mean(spark, data_dir), "n_users")


def user_activity_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of users by rating count, with 30 logarithmic bins."""
    return log_histogram(user_count_vs_mean(spark, data_dir), "n_users")


def title_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and mean movie ID of each rated title."""
    return _load_title_means(spark, data_dir).drop("n_ratings")


def top_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by mean rating, including ties."""
    return profiles.rank_titles_by_mean(materialize(_load_title_means(spark, data_dir)))


def bottom_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom ten titles by mean rating, including ties."""
    return profiles.rank_titles_by_mean(
        materialize(_load_title_means(spark, data_dir)), lowest=True
    )


def bottom_titles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly the bottom ten titles by mean rating, ranked with ties broken by title."""
    return profiles.get_worst_titles(_load_title_means(spark, data_dir))


def most_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated titles by rating count."""
    return profiles.get_most_rated_titles(_load_title_means(spark, data_dir))


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, mean and standard deviation per genre."""
    return _load_genre_statistics(spark, data_dir).drop("n_items")


def well_supported_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genres with more than eight ratings."""
    return genres.filter_by_min_support(_load_genre_statistics(spark, data_dir)).select(
        "genre", "n_ratings"
    )


def genres_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all genres by ascending mean rating for plotting."""
    return with_chart_position(
        _load_genre_statistics(spark, data_dir).select("genre", "mean_rating"),
        "genre",
        "mean_rating",
    )


def distinct_genre_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (genre, item_id) pairs of rated movies."""
    return genres.get_genre_item_pairs(_load_movie_totals(spark, data_dir))


def genre_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings whose genre string contains each of Drama, Comedy, Thriller and Romance."""
    return genres.count_genre_matches(_load_movie_totals(spark, data_dir))


def genre_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count per genre, ranked for plotting."""
    return genres.get_rating_counts(_load_genre_statistics(spark, data_dir))


def genre_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rated movies per genre, ranked for plotting."""
    return genres.get_item_counts(_load_genre_statistics(spark, data_dir))


def genre_ratings_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's average number of ratings per rated movie, ranked for plotting."""
    return genres.compute_ratings_per_item(_load_genre_statistics(spark, data_dir))


def genre_rating_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean +/- 1.96 standard deviations for each genre with enough ratings, ranked for plotting."""
    return genres.compute_spread_intervals(_load_genre_statistics(spark, data_dir))


def release_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean per release year."""
    return profiles.compute_release_year_means(_load_movie_totals(spark, data_dir))


def age_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean by movie age at rating time."""
    return profiles.compute_age_means(
        profiles.compute_movie_year_totals(read_history(spark, data_dir)),
        read_catalogue(spark, data_dir),
    )


def title_mean_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for the mean rating per title."""
    return box_statistics(_load_feature_means(spark, data_dir, "title"))


def user_mean_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for the mean rating per user."""
    return box_statistics(_load_feature_means(spark, data_dir, "user"))


def genre_mean_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for the mean rating per genre."""
    return box_statistics(_load_feature_means(spark, data_dir, "genre"))


def release_year_mean_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for the mean rating per release year."""
    return box_statistics(_load_feature_means(spark, data_dir, "release_year"))


def age_mean_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for the mean rating per movie age."""
    return box_statistics(_load_feature_means(spark, data_dir, "age"))


def feature_spread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for all five features. A wider IQR suggests a feature is more useful to model."""
    return box_statistics(_load_feature_means(spark, data_dir, *FEATURES))


def mean_rating_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles and users whose mean rating falls outside the box plot whiskers."""
    return outliers(_load_feature_means(spark, data_dir, "title", "user"))


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of users and rated movies per genre."""
    return sketches.estimate_genre_audience(
        read_history(spark, data_dir), read_catalogue(spark, data_dir)
    )


def approx_mean_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of the per-movie and per-user mean ratings."""
    return sketches.estimate_mean_quartiles(read_history(spark, data_dir))


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that account for roughly 0.2% or more of all ratings, with approximate counts."""
    return sketches.estimate_most_rated_movies(read_history(spark, data_dir))
