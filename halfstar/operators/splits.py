"""Train, test and validation splits of the ratings.

A model cannot score a user or movie that it has never seen. A held-out row is *warm* if both occur
in the training set, and *cold* (cold-start) otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, count_distinct, lit

from halfstar.operators.lookup import lookup_join
from halfstar.operators.sampling import stratified_draw
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import create_literal_df

# Holdout fraction and seed for the outer (validation) and inner (test) splits.
VALIDATION_SHARE = Fraction(1, 10)
VALIDATION_SEED = 1
TEST_SHARE, TEST_SEED = Fraction(1, 5), 1992


class HoldoutSplit(NamedTuple):
    """Development and validation sets that together contain every valid rating."""

    dev: DataFrame
    validation: DataFrame


class TrainTestSplit(NamedTuple):
    """Train, test and ``dropped`` (cold-start) sets that together contain every valid rating."""

    train: DataFrame
    test: DataFrame
    dropped: DataFrame


def filter_warm_rows(df: DataFrame, train: DataFrame) -> DataFrame:
    """Keep the rows whose user and movie each occur somewhere in ``train``."""
    return lookup_join(
        df,
        "left_semi",
        **{key: train.select(key).distinct() for key in ("item_id", "user_id")},
    )


def flag_cold_start(df: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``new_user`` and ``new_item`` flags, true when the id does not occur in ``train``."""
    flag_columns = {"user_id": "new_user", "item_id": "new_item"}
    known_ids = {
        key: train.select(key).distinct().withColumn(flag, lit(False))
        for key, flag in flag_columns.items()
    }
    return lookup_join(df, **known_ids).fillna(True, list(flag_columns.values()))


def filter_cold_rows(df: DataFrame, train: DataFrame) -> DataFrame:
    """Return the rows that :func:`filter_warm_rows` excludes, with their ``new_user`` and ``new_item`` flags."""
    return flag_cold_start(df, train).filter(col("new_user") | col("new_item"))


def train_test_split(
    ratings: DataFrame, fraction: Fraction | float = TEST_SHARE, seed: int = TEST_SEED
) -> TrainTestSplit:
    """Hold out a stratified sample for testing and move its cold-start rows to ``dropped``."""
    flagged = stratified_draw(ratings, fraction, seed)
    train = flagged.filter(~col("held_out")).select(*ratings.columns)
    held_out = materialize(
        flag_cold_start(flagged.filter("held_out").select(*ratings.columns), train)
    )
    is_cold = col("new_user") | col("new_item")
    return TrainTestSplit(
        train,
        *(
            held_out.filter(condition).select(*ratings.columns)
            for condition in (~is_cold, is_cold)
        ),
    )


def holdout_split(
    ratings: DataFrame,
    fraction: Fraction | float = VALIDATION_SHARE,
    seed: int = VALIDATION_SEED,
) -> HoldoutSplit:
    """Hold out a stratified sample for validation and move its cold-start rows back to ``dev`` so none are lost."""
    train, warm_rows, cold_rows = train_test_split(ratings, fraction, seed)
    return HoldoutSplit(train.unionByName(cold_rows), warm_rows)


def stack(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, appending a ``label_col`` column with the name of each row's source."""
    return reduce(
        DataFrame.unionByName,
        (df.withColumn(label_col, lit(name)) for name, df in dfs.items()),
    )


def describe_splits(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, distinct users and movies, and mean rating of each split and of their ``total``."""
    unioned = stack("part", splits)
    stats = unioned.rollup("part").agg(
        count("*").alias("n_rows"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("item_id").alias("n_items"),
        avg("rating").alias("mean_rating"),
    )
    split_names = create_literal_df(
        unioned.sparkSession, [(name,) for name in (*splits, "total")], "split string"
    )
    summary = split_names.join(
        stats, col("split") == coalesce("part", lit("total")), "left"
    )
    return summary.drop("part").fillna(0, ["n_rows", "n_users", "n_items"])


def flag_matching_pairs(df: DataFrame, pairs: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col``, true for rows whose (``user_id``, ``item_id``) pair occurs in ``pairs``."""
    distinct_pairs = (
        pairs.select("user_id", "item_id").distinct().withColumn(flag_col, lit(True))
    )
    return lookup_join(df, "left", ["user_id"], item_id=distinct_pairs).fillna(
        False, flag_col
    )
