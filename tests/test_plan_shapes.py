"""Tests for the physical plan properties that keep queries efficient on large tables."""

import re

import pytest

from halfstar.operators.profiles import compute_overview
from halfstar.queries import biases, features, profiles, splits


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(query):
        query(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_genre_stats_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of(profiles.genre_stats)
    read_schemas = set(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert read_schemas == {
        "item_id:bigint,rating:double",
        "item_id:bigint,genres:string",
    }
    assert re.search(r"PushedFilters: .*In\(rating", plan)


def test_genres_are_exploded_after_ratings_are_aggregated(plan_of):
    operators = re.findall(
        r"^\(\d+\) (\w+)", plan_of(profiles.genre_stats), re.MULTILINE
    )
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("Generate")
    )


def test_small_catalogue_is_joined_without_shuffling_ratings(plan_of):
    assert "hashpartitioning" not in plan_of(features.enrich_ratings)


@pytest.mark.parametrize(
    "query",
    [
        features.enrich_ratings,
        features.center_ratings,
        splits.cold_start_rows,
        biases.baseline_predictions,
    ],
)
def test_queries_do_not_force_broadcast_or_cartesian_joins(
    plan_of, without_broadcasts, query
):
    assert not re.search("Broadcast|Cartesian", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [profiles.most_rated_titles, splits.stratified_split, splits.sample_per_movie],
)
def test_ranking_and_sampling_avoid_window_functions(plan_of, query):
    assert "Window" not in plan_of(query)


def test_distinct_counts_are_exact_across_bigint_range_without_row_expansion(
    plan_of, table
):
    assert not re.search("Expand|Generate", plan_of(profiles.distinct_counts))
    ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 2**32, 2**32 + 64, 2**63 - 1]
    ratings_df = table(
        "ratings", [(user, 2**40, 3.0, 0) for user in (*ids, *ids, None)]
    )
    assert compute_overview(ratings_df).collect() == [(23, 11, 1, 3.0)]
