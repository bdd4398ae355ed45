"""Tests for trait weights and movie biases against a reference ridge regression on individual ratings."""

import re

import numpy as np
import pytest

from halfstar.models.traits import fit_traits
from halfstar.queries.biases import cold_start_movie_scores
from halfstar.queries.inputs import read_catalogue, read_history
from tests.support import assert_same_rows


def reference_predictions(ratings, movies, lam=4.75):
    def extract_features(item, title, genres):
        year_match = re.fullmatch(
            r".+\s\(([0-9]{4})\)", title or "", re.DOTALL | re.ASCII
        )
        genre_features = {
            ("genre", genre) for genre in (genres or "").split("|") if genre
        }
        return {
            ("own", item),
            ("all",),
            *genre_features,
            *([("decade", int(year_match[1]) // 10)] if year_match else []),
        }

    features_by_item = {movie[0]: extract_features(*movie) for movie in movies}
    feature_names = sorted(set().union(*features_by_item.values()))
    vectors = {
        item: np.array([name in features for name in feature_names], float)
        for item, features in features_by_item.items()
    }
    mu = np.mean([row[2] for row in ratings])
    matched_ratings = [row for row in ratings if row[1] in vectors]
    x = np.array([vectors[row[1]] for row in matched_ratings])
    y = np.array([row[2] - mu for row in matched_ratings])
    coefficients = np.linalg.solve(x.T @ x + lam * np.eye(len(feature_names)), x.T @ y)
    trait_weights = coefficients * [name[0] != "own" for name in feature_names]
    rated_items = [row[1] for row in matched_ratings]
    return [
        (
            item,
            rated_items.count(item),
            mu + vector @ trait_weights,
            mu + vector @ coefficients,
        )
        for item, vector in vectors.items()
    ]


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_scores_match_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = reference_predictions(
        read_history(spark, data_dir).collect(),
        read_catalogue(spark, data_dir).collect(),
    )
    assert_same_rows(cold_start_movie_scores(spark, data_dir), expected)


def test_fits_rare_traits_beyond_common_trait_limit(table, without_broadcasts):
    movies = [
        (1, "A (1994)", "Drama|Drama||199"),
        (2, "B (1990)", "drama|decade:1990"),
        (3, None, None),
    ]
    movies += [
        (4, "Unrated (1999)", "Drama|Unheard of"),
        (5, "Unrated too", "Unheard of"),
    ]
    ratings = [(0, 1, 5.0, 0)] * 30 + [
        (0, 2, 1.0, 0),
        (1, 2, 2.5, 0),
        (0, 3, 3.0, 0),
        (0, 404, 0.5, 0),
    ]
    model = fit_traits(
        table("ratings", ratings), table("movies", movies), common_traits=2
    )
    assert_same_rows(
        model.score(table("movies", movies)), reference_predictions(ratings, movies)
    )


def test_empty_ratings_yield_no_scores_and_unmatched_ratings_yield_global_mean(table):
    movies_df = table("movies", [(1, "A (1994)", "Drama")])
    assert fit_traits(table("ratings", []), movies_df).score(movies_df).isEmpty()
    assert_same_rows(
        fit_traits(table("ratings", [(0, 404, 2.0, 0)]), movies_df).score(movies_df),
        [(1, 0, 2.0, 2.0)],
    )
