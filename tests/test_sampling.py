"""Tests for random sampling and dataset splits."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql.functions import col
from halfstar.operators.splits import (
    filter_cold_rows,
    holdout_split,
    train_test_split,
    filter_warm_rows,
)
from halfstar.queries.inputs import read_history
from halfstar.queries.splits import sample_per_movie
from tests.support import assert_same_rows, collect_sorted_rows


def test_split_depends_on_seed_but_not_on_partitioning_or_row_order(spark, small_dir):
    ratings_df = read_history(spark, small_dir)
    test_rows = collect_sorted_rows(train_test_split(ratings_df).test)
    assert (
        collect_sorted_rows(
            train_test_split(
                ratings_df.repartition(5, "ts").sortWithinPartitions("rating")
            ).test
        )
        == test_rows
    )
    assert collect_sorted_rows(train_test_split(ratings_df, seed=2).test) != test_rows


def test_holdout_split_preserves_rows_and_columns_and_has_no_cold_start_rows(
    spark, awkward_dir
):
    ratings_df = read_history(spark, awkward_dir).withColumn(
        "note", col("item_id").cast("string")
    )
    dev_df, validation_df = holdout_split(ratings_df)
    assert_same_rows(dev_df.unionByName(validation_df), ratings_df)
    assert validation_df.count() > 0
    assert filter_cold_rows(validation_df, dev_df).count() == 0


def test_row_is_warm_if_both_ids_are_known_even_from_different_rows(table):
    train_df = table("ratings", [(1, 10, 4.0, 0), (1, 10, 4.0, 0), (2, 20, 3.0, 0)])
    test_df = table("ratings", [(1, 20, 5.0, None), (3, 10, 5.0, 0), (2, 30, 5.0, 0)])
    assert_same_rows(filter_warm_rows(test_df, train_df), [(1, 20, 5.0, None)])
    assert_same_rows(
        filter_cold_rows(test_df, train_df),
        [(3, 10, 5.0, 0, True, False), (2, 30, 5.0, 0, False, True)],
    )
