"""Tests for histograms, box plot statistics, genre intervals and sketches."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from halfstar.operators import genres, profiles, sketches
from halfstar.operators.features import by_genre, enrich_with_movies
from halfstar.queries import profiles as queries
from halfstar.queries.inputs import read_catalogue, read_history
from tests.support import assert_same_rows

parametrize_datasets = pytest.mark.parametrize(
    "data", ["medium_dir", "awkward_dir", "empty_dir"]
)


@pytest.fixture
def counts(table):
    return lambda *values: table("n_ratings bigint", [(value,) for value in values])


def test_spread_interval_requires_more_than_eight_ratings(table):
    ratings_df = table(
        "ratings",
        [(1, 1, 3.0, 0)] * 8 + [(1, 2, value, 0) for value in (1.0, 3.0, 5.0) * 3],
    )
    movies_df = table("movies", [(1, "A", "Eight"), (2, "B", "Nine")])
    intervals_df = genres.compute_spread_intervals(
        genres.compute_genre_statistics(
            profiles.compute_movie_totals(ratings_df, movies_df)
        )
    )
    assert_same_rows(
        intervals_df,
        [("Nine", 9, 3.0, 3**0.5, 3 - 1.96 * 3**0.5, 3 + 1.96 * 3**0.5, 1)],
    )


def test_movies_with_same_title_are_aggregated_together(table):
    ratings_df = table("ratings", [(1, 1, 2.0, 0), (1, 2, 5.0, 0)])
    movies_df = table("movies", [(1, "Same (2000)", ""), (2, "Same (2000)", "")])
    assert_same_rows(
        profiles.compute_title_means(
            profiles.compute_movie_totals(ratings_df, movies_df)
        ),
        [("Same (2000)", 1.5, 2, 3.5)],
    )


@parametrize_datasets
def test_approx_genre_audience_is_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    genre_ratings_df = by_genre(
        enrich_with_movies(
            read_history(spark, data_dir), read_catalogue(spark, data_dir)
        )
    )
    exact_counts = (
        genre_ratings_df.groupBy("genre")
        .agg(F.count("*"), count_distinct("user_id"), count_distinct("item_id"))
        .collect()
    )
    estimates = {
        genre: counts
        for genre, *counts in queries.approx_genre_audience(spark, data_dir).collect()
    }
    assert estimates == {
        genre: [
            n_ratings,
            pytest.approx(n_users, rel=0.05, abs=2),
            pytest.approx(n_items, rel=0.05, abs=2),
        ]
        for genre, n_ratings, n_users, n_items in exact_counts
    }


@parametrize_datasets
def test_approx_quartiles_are_within_one_percent_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    ratings_pdf = read_history(spark, data_dir).toPandas()
    estimates = queries.approx_mean_quartiles(spark, data_dir).collect()
    assert len(estimates) == (2 if len(ratings_pdf) else 0)
    for side, n_keys, *quartiles in estimates:
        means = ratings_pdf.groupby(f"{side}_id").rating.mean()
        assert n_keys == len(means)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (means < estimate - 1e-9).sum() <= (quantile + 0.01) * n_keys + 1
            assert (means <= estimate + 1e-9).sum() >= (quantile - 0.01) * n_keys - 1


def assert_finds_most_rated(actual_df, ratings_df):
    exact_counts = dict(ratings_df.groupBy("item_id").count().collect())
    total = sum(exact_counts.values())
    estimates = {row.item_id: row for row in actual_df.collect()}
    assert {
        item for item, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for item, row in estimates.items():
        assert exact_counts[item] >= 0.001 * total
        assert abs(row.n_ratings - exact_counts[item]) <= 0.001 * total
        assert row.n_total == total


@parametrize_datasets
def test_sketch_finds_most_rated_movies(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_finds_most_rated(
        queries.approx_most_rated_movies(spark, data_dir), read_history(spark, data_dir)
    )


def test_sketch_finds_most_rated_movies_when_cardinality_exceeds_capacity(spark):
    row_id = col("id")
    item_id = (
        when(row_id % 500 < 3, row_id % 500)
        .when(row_id % 1_100 == 7, 7)
        .otherwise(row_id + 10)
    )
    ratings_df = spark.range(100_000, numPartitions=3).select(item_id.alias("item_id"))
    assert_finds_most_rated(sketches.estimate_most_rated_movies(ratings_df), ratings_df)
