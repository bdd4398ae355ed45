"""Row-level queries that enrich ratings or movies with derived columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.functions.dates import utc_date
from halfstar.functions.scale import to_half_stars
from halfstar.operators.features import (
    by_genre,
    enrich_with_movies,
    preview_ratings,
    split_titles,
    with_rate_year,
    with_year_features,
)
from halfstar.operators.profiles import center
from halfstar.queries.inputs import read_catalogue, read_history
from halfstar.sources.tables import read_table


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the movie title and genres to every rating, including invalid ones."""
    return enrich_with_movies(
        read_table(spark, data_dir, "ratings"), read_catalogue(spark, data_dir)
    )


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode to one row per rating and genre, keeping ratings that have no genre."""
    return by_genre(enrich_ratings(spark, data_dir))


def parse_title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each movie title into a name and a release year."""
    return split_titles(read_catalogue(spark, data_dir)).drop("genres")


def rating_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the UTC year of each rating's timestamp."""
    return with_rate_year(read_table(spark, data_dir, "ratings"))


def age_at_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the movie name, genres, release year, rating year and movie age at rating time to each rating."""
    return with_year_features(
        read_table(spark, data_dir, "ratings"), read_catalogue(spark, data_dir)
    ).drop("ts")


def center_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the global mean and the mean-centered value to each valid rating."""
    return center(read_history(spark, data_dir))


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid ratings as the (user_id, item_id, value) entries of a sparse user-item matrix."""
    return read_history(spark, data_dir).select(
        "user_id", "item_id", col("rating").alias("value")
    )


def rating_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the half-star count, a whole-star flag and the UTC date to each valid rating."""
    half_stars = to_half_stars(col("rating"))
    derived_columns = {
        "half_stars": half_stars,
        "is_whole_star": half_stars % 2 == 0,
        "rate_date": utc_date(col("ts")),
    }
    return read_history(spark, data_dir).withColumns(derived_columns)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six enriched ratings, ordered by user, movie, timestamp and rating."""
    return preview_ratings(
        read_table(spark, data_dir, "ratings"), read_catalogue(spark, data_dir)
    )
