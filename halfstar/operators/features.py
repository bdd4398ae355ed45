"""Row-level rating transformations: filtering, movie enrichment, and genre and year features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, explode_outer

from halfstar.functions.catalogue import split_genres, release_year, strip_release_year
from halfstar.functions.dates import utc_year
from halfstar.functions.scale import is_valid_rating
from halfstar.operators.lookup import lookup_join
from halfstar.operators.ranking import top_n_rows


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep the rows with a valid rating, as used by profiles and models. Duplicates are retained."""
    return ratings.filter(is_valid_rating(col("rating")))


def enrich_with_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join the movie catalogue to the ratings. Its columns are null for unmatched movies."""
    return lookup_join(ratings, item_id=movies)


def by_genre(df: DataFrame) -> DataFrame:
    """Explode ``genres`` into one row per ``genre``. A null value yields one row with a null genre."""
    return df.withColumn("genre", explode_outer(split_genres(col("genres")))).drop(
        "genres"
    )


def split_titles(movies: DataFrame) -> DataFrame:
    """Move the year at the end of ``title`` into ``release_year``."""
    title = col("title")
    return movies.withColumns(
        {"title": strip_release_year(title), "release_year": release_year(title)}
    )


def with_rate_year(ratings: DataFrame) -> DataFrame:
    """Add ``rate_year``, the UTC year of ``ts``."""
    return ratings.withColumn("rate_year", utc_year(col("ts")))


def with_age_at_rating(df: DataFrame) -> DataFrame:
    """Add ``age_at_rating``: ``rate_year`` minus ``release_year``. It can be negative for pre-release ratings."""
    return df.withColumn("age_at_rating", col("rate_year") - col("release_year"))


def with_year_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Enrich ratings and add release year, rating year and age. Titles are parsed once per movie."""
    return with_age_at_rating(
        with_rate_year(enrich_with_movies(ratings, split_titles(movies)))
    )


def preview_ratings(ratings: DataFrame, movies: DataFrame, n: int = 6) -> DataFrame:
    """Return the first ``n`` enriched ratings by user, movie, timestamp and rating. The limit precedes the join."""
    order_by = [asc_nulls_last(name) for name in ("user_id", "item_id", "ts", "rating")]
    head = top_n_rows(ratings, n, *order_by)
    return head.join(movies, "item_id", "left").select(*head.columns, "title", "genres")
