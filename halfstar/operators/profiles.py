"""Summary statistics for a ratings dataset: overall, and by title, release year and movie age."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    shiftright,
    stddev_samp,
    when,
)

from halfstar.functions.catalogue import release_year
from halfstar.functions.measures import power_of_two_band
from halfstar.functions.scale import is_valid_rating
from halfstar.operators.features import (
    filter_valid_ratings,
    split_titles,
    with_age_at_rating,
    with_rate_year,
)
from halfstar.operators.ranking import top_n_rows, top_n_with_ties, with_position
from halfstar.operators.totals import (
    select_count_and_mean,
    mean_rating,
    compute_rating_totals,
    roll_up,
    compute_side_totals,
    total_aggregates,
)

_TITLE_COLUMNS = ("title", "mean_item_id", "mean_rating")


def compute_overview(ratings: DataFrame) -> DataFrame:
    """Return one row with the rating count, distinct user and movie counts, and mean rating.

    Each metric scans only its own column. Two ``count_distinct`` calls in one aggregation would triple every row.
    """
    totals = ratings.agg(
        F.count("*").alias("n_ratings"), avg("rating").alias("mean_rating")
    )
    metric_dfs = [
        totals,
        count_distinct_ids(ratings, "user_id").toDF("n_users"),
        count_distinct_ids(ratings, "item_id").toDF("n_items"),
    ]
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return unioned.agg(
        *(
            F.max(name).alias(name)
            for name in ("n_ratings", "n_users", "n_items", "mean_rating")
        )
    )


def count_distinct_ids(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the exact ``count`` of distinct non-null values in an integer column of any size and sign.

    Ids are packed into 64-bit bitmaps, so nearby ids are shuffled as one row. Spark's built-in bitmaps take 4 kB each,
    which is far too much for sparse ids.
    """
    value = col(key).cast("bigint")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
    bitmaps = df.groupBy(shiftright(value, 6)).agg(bit_or(bit_mask).alias("bits"))
    return bitmaps.agg(coalesce(F.sum(bit_count("bits")), lit(0)).alias("count"))


def audit_data_quality(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row counting nulls, invalid ratings, unknown movies and duplicates in the raw ratings.

    Aggregates in stages to distinct rows, user-movie pairs and movies, and only then joins the catalogue.
    """
    rating = col("rating")
    row_count = col("count")
    row_metrics = {
        "n_rows": row_count,
        "n_null_rating": when(rating.isNull(), row_count),
        "n_off_scale": when(rating.isNotNull() & ~is_valid_rating(rating), row_count),
        "n_null_ts": when(col("ts").isNull(), row_count),
        "n_repeated_rows": row_count - 1,
    }

    def sum_counts(**counts: Column) -> list[Column]:
        return [
            coalesce(F.sum(count), lit(0)).alias(name) for name, count in counts.items()
        ]

    metric_columns = {name: col(name) for name in row_metrics}
    distinct_rows = ratings.groupBy("user_id", "item_id", "rating", "ts").count()
    pair_metrics = distinct_rows.groupBy("user_id", "item_id").agg(
        *sum_counts(**row_metrics)
    )
    item_metrics = pair_metrics.groupBy("item_id").agg(
        *sum_counts(**metric_columns, n_repeated_pairs=col("n_rows") - 1)
    )
    joined = item_metrics.join(
        movies.select("item_id", lit(True).alias("listed")), "item_id", "left"
    )
    unmatched_count = when(col("listed").isNull(), col("n_rows"))
    return joined.agg(
        *sum_counts(
            **metric_columns,
            n_repeated_pairs=col("n_repeated_pairs"),
            n_unknown_item=unmatched_count,
        )
    ).select(
        "n_rows",
        "n_null_rating",
        "n_off_scale",
        "n_null_ts",
        "n_unknown_item",
        "n_repeated_rows",
        "n_repeated_pairs",
    )


def compute_rating_distribution(ratings: DataFrame) -> DataFrame:
    """Return each valid rating value with its count, its position by frequency and the global mean ``mu``.

    The unpartitioned windows process only one row per rating value.
    """
    frequency_window = Window.orderBy(desc("n_ratings"), "rating")
    unbounded_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return compute_rating_totals(filter_valid_ratings(ratings), "rating").select(
        "rating",
        "n_ratings",
        row_number().over(frequency_window).alias("position"),
        (
            F.sum("rating_sum").over(unbounded_window)
            / F.sum("n_ratings").over(unbounded_window)
        ).alias("mu"),
    )


def center(ratings: DataFrame) -> DataFrame:
    """Add the global mean ``mu``, computed as a scalar subquery, and ``centered``, the rating minus that mean."""
    with_mean = ratings.withColumn("mu", ratings.agg(avg("rating")).scalar())
    return with_mean.withColumn("centered", col("rating") - col("mu"))


def compute_spread_by_support(ratings: DataFrame) -> DataFrame:
    """Compute the dispersion of per-movie and per-user mean ratings, by power-of-two band of rating count."""
    means = compute_side_totals(ratings).select(
        "side", power_of_two_band(col("n_ratings")).alias("band"), mean_rating()
    )
    return means.groupBy("side", "band").agg(
        F.count("*").alias("n_keys"),
        avg("mean_rating").alias("mean_of_means"),
        stddev_samp("mean_rating").alias("sd_of_means"),
    )


def compute_movie_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rating totals, title and genres of each rated movie. The join is one-to-one, so it has no skew."""
    return compute_rating_totals(ratings, "item_id").join(movies, "item_id", "left")


def compute_title_means(per_movie: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_movie_totals` into the rating count, mean rating and mean movie id per exact title.

    Movies with the same title are merged, which shows up as a ``mean_item_id`` that matches none of their ids.
    """
    id_sum = F.sum(col("item_id").cast("double") * col("n_ratings")).alias("id_sum")
    titles = per_movie.groupBy("title").agg(id_sum, *total_aggregates())
    return select_count_and_mean(
        titles, "title", (col("id_sum") / col("n_ratings")).alias("mean_item_id")
    )


def rank_titles_by_mean(
    titles: DataFrame, count: int = 10, lowest: bool = False
) -> DataFrame:
    """Return the highest- or lowest-rated titles from :func:`compute_title_means` with ``title_rank``, keeping ties."""
    ranked = top_n_with_ties(
        titles.select(*_TITLE_COLUMNS), "mean_rating", count, lowest
    )
    return ranked.withColumnRenamed("rank", "title_rank")


def get_worst_titles(titles: DataFrame, count: int = 10) -> DataFrame:
    """Return exactly the ``count`` lowest-rated titles from :func:`compute_title_means`, breaking ties by title."""
    return top_n_rows(
        titles.select(*_TITLE_COLUMNS), count, "mean_rating", asc_nulls_last("title")
    )


def get_most_rated_titles(titles: DataFrame, count: int | None = None) -> DataFrame:
    """Rank the titles from :func:`compute_title_means` by rating count, optionally keeping only the top ``count``."""
    counts = titles.select("title", "n_ratings")
    order_by = desc("n_ratings"), asc_nulls_last("title")
    ranked = (
        with_position(counts, *order_by)
        if count is None
        else top_n_rows(counts, count, *order_by)
    )
    return ranked.select("position", "title", "n_ratings")


def compute_release_year_means(per_movie: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_movie_totals` into the rating count and mean per release year."""
    return select_count_and_mean(
        roll_up(per_movie, release_year(col("title")).alias("release_year")),
        "release_year",
    )


def compute_movie_year_totals(ratings: DataFrame) -> DataFrame:
    """Compute rating totals per movie and rating year. Ratings without a valid timestamp have a null year."""
    return compute_rating_totals(with_rate_year(ratings), "item_id", "rate_year")


def compute_age_means(movie_year_totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_movie_year_totals` into the rating count and mean per movie age at rating time."""
    with_age = with_age_at_rating(
        movie_year_totals.join(split_titles(movies), "item_id", "left")
    )
    return select_count_and_mean(roll_up(with_age, "age_at_rating"), "age_at_rating")
