"""Queries that sample or split the ratings."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import sampling, splits
from halfstar.operators.features import enrich_with_movies
from halfstar.queries.inputs import read_catalogue, read_history, read_probe
from halfstar.sources.tables import RATING_COLUMNS, read_table


def sample_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one random rating per movie, deterministically across runs."""
    return sampling.sample_per_group(read_history(spark, data_dir), "item_id")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating to a stratum and flag 10% of each stratum as held out."""
    return sampling.stratified_draw(
        read_history(spark, data_dir), splits.VALIDATION_SHARE, splits.VALIDATION_SEED
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rating as ``dev`` or ``validation``."""
    return splits.stack(
        "split", splits.holdout_split(read_history(spark, data_dir))._asdict()
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label ratings as ``train`` or ``test``, dropping held-out cold-start rows that cannot be scored."""
    train_df, test_df, _ = splits.train_test_split(read_history(spark, data_dir))
    return splits.stack("split", {"train": train_df, "test": test_df})


def holdout_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dev, validation and total row counts."""
    return splits.describe_splits(
        splits.holdout_split(read_history(spark, data_dir))._asdict()
    ).select("split", "n_rows")


def split_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, user and movie counts and the mean rating per split, to check that the distributions are similar."""
    dev_df, validation_df = splits.holdout_split(read_history(spark, data_dir))
    return splits.describe_splits(
        splits.train_test_split(dev_df)._asdict() | {"validation": validation_df}
    )


def warm_start_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe ratings that can be scored because their user and movie both appear in the history."""
    return splits.filter_warm_rows(
        read_probe(spark, data_dir), read_history(spark, data_dir)
    )


def cold_start_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cold-start probe ratings with movie metadata and flags for unseen users and movies."""
    cold_start_df = splits.filter_cold_rows(
        read_probe(spark, data_dir), read_history(spark, data_dir)
    )
    return enrich_with_movies(cold_start_df, read_catalogue(spark, data_dir)).select(
        *RATING_COLUMNS, "title", "genres", "new_user", "new_item"
    )


def history_with_cold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the history with the cold-start probe ratings, which cannot be scored but are useful for training."""
    history_df = read_history(spark, data_dir)
    cold_start_df = splits.filter_cold_rows(
        read_probe(spark, data_dir), history_df
    ).select(*RATING_COLUMNS)
    return splits.stack("origin", {"history": history_df, "probe": cold_start_df})


def requested_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag historical ratings whose user-item pair has a score request, so they can be held out."""
    requests_df = read_table(spark, data_dir, "score_requests")
    return splits.flag_matching_pairs(
        read_history(spark, data_dir), requests_df, "is_requested"
    )
