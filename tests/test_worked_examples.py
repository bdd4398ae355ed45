"""Check query results against values computed by hand or in plain Python, independently of the SQL."""

import hashlib
import math
import random
from collections import defaultdict
from statistics import fmean, stdev

import pytest
from pyspark.sql.functions import col, lit

from halfstar.functions.scale import RATING_SCALE
from halfstar.models.significance import compare_model_pairs
from halfstar.queries import biases, factors, profiles
from tests.plain_models import compute_bias_errors, bias_rmse, rmse, regularized_means
from tests.support import assert_same_rows, write_data_dir

# Mid-year timestamps for 2001, 2002 and 2003, in epoch seconds.
YEAR_BY_TIMESTAMP = {
    993_945_600 + 31_536_000 * year_offset: 2001 + year_offset
    for year_offset in range(3)
}
GENRES = ["Drama", "Comedy|Drama", None]
MOVIES = [
    (item, f"Movie {item} ({1990 + item % 2})", GENRES[item % 3]) for item in range(7)
]


def make_random_ratings(seed, count):
    rng = random.Random(seed)
    pairs = [
        (int(rng.expovariate(0.2)), int(rng.expovariate(0.35))) for _ in range(count)
    ]
    return [
        (*pair, float(rng.choice(RATING_SCALE)), rng.choice(list(YEAR_BY_TIMESTAMP)))
        for pair in pairs
    ]


TRAIN = make_random_ratings(1, 150)
PROBE = make_random_ratings(2, 60)
TRAIN_MEAN = fmean(row[2] for row in TRAIN)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("worked"),
        ratings=TRAIN,
        probe_ratings=PROBE,
        movies=MOVIES,
    )


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def ratings_by_key():
    return group_by_key(
        ((side, row[key_index]), row[2])
        for side, key_index in (("user", 0), ("item", 1))
        for row in TRAIN
    )


def test_key_statistics(spark, data_dir):
    expected = [
        (*key, sum(values) - TRAIN_MEAN * len(values), len(values))
        for key, values in ratings_by_key().items()
    ]
    assert_same_rows(biases.key_statistics(spark, data_dir), expected)


def test_spread_by_support(spark, data_dir):
    means_by_bucket = group_by_key(
        ((side, 2 ** int(math.log2(len(ratings)))), fmean(ratings))
        for (side, _), ratings in ratings_by_key().items()
    )
    expected = [
        (*bucket, len(means), fmean(means), stdev(means) if means[1:] else None)
        for bucket, means in means_by_bucket.items()
    ]
    assert_same_rows(profiles.spread_by_support(spark, data_dir), expected)


def test_top_movies_regularized(spark, data_dir):
    item_biases = regularized_means((row[1], row[2] - TRAIN_MEAN) for row in TRAIN)
    titles = {row[0]: row[1] for row in MOVIES}
    expected = [
        (
            side,
            rank,
            item,
            titles.get(item),
            len(ratings_by_key()["item", item]),
            TRAIN_MEAN + item_biases[item],
        )
        for side, sign in (("best", -1), ("worst", 1))
        for rank, item in enumerate(
            sorted(
                item_biases,
                key=lambda item_id: (sign * round(item_biases[item_id], 9), item_id),
            )[:10],
            1,
        )
    ]
    assert_same_rows(biases.top_movies_regularized(spark, data_dir), expected)


def test_cross_validated_lambda(spark, data_dir):
    def assign_fold(row):
        return (
            int(hashlib.md5(f"1992:{row[0]}:{row[1]}".encode()).hexdigest()[:8], 16) % 5
        )

    splits = [
        [
            [row for row in TRAIN if (assign_fold(row) == fold) == is_holdout]
            for is_holdout in (0, 1)
        ]
        for fold in range(5)
    ]
    validation_curve = []
    for lam in (step / 4 for step in range(41)):
        fold_errors = [
            [error for _, error in compute_bias_errors(*split, lam, lam)]
            for split in splits
        ]
        validation_curve.append(
            (lam, sum(map(len, fold_errors)), fmean(map(rmse, fold_errors)))
        )
    best = min(validation_curve, key=lambda point: point[2])
    assert_same_rows(
        biases.cross_validated_lambda(spark, data_dir),
        [(*point, point is best) for point in validation_curve],
    )


def test_alternating_bias_fit(spark, data_dir):
    user_biases, history = {}, []
    for _ in range(10):
        item_biases = regularized_means(
            (item, rating - TRAIN_MEAN - user_biases.get(user, 0))
            for user, item, rating, _ in TRAIN
        )
        user_biases = regularized_means(
            (user, rating - TRAIN_MEAN - item_biases[item])
            for user, item, rating, _ in TRAIN
        )
        history.append({"item": item_biases, "user": user_biases})
    expected = [
        (side, key, first_biases[key], history[-1][side][key])
        for side, first_biases in history[0].items()
        for key in first_biases
    ]
    assert_same_rows(biases.alternating_bias_fit(spark, data_dir), expected)


def test_model_feature_biases(spark, data_dir):
    key_fn_by_term = {
        "item": lambda row: row[1],
        "user": lambda row: row[0],
        "genres": lambda row: GENRES[row[1] % 3] if row[1] < 7 else None,
        "age": lambda row: (
            YEAR_BY_TIMESTAMP[row[3]] - 1990 - row[1] % 2 if row[1] < 7 else None
        ),
        "release_year": lambda row: 1990 + row[1] % 2 if row[1] < 7 else None,
    }
    scored_rows = [row for row, _ in compute_bias_errors(TRAIN, PROBE)]
    residuals, expected = {row: row[2] - TRAIN_MEAN for row in TRAIN + scored_rows}, []
    for stage, (term, key_fn) in enumerate(key_fn_by_term.items(), 1):
        term_biases = regularized_means((key_fn(row), residuals[row]) for row in TRAIN)
        residuals = {
            row: residual - term_biases.get(key_fn(row), 0)
            for row, residual in residuals.items()
        }
        expected.append(
            (
                stage,
                term,
                len(scored_rows),
                rmse([residuals[row] for row in scored_rows]),
            )
        )
    assert_same_rows(biases.model_feature_biases(spark, data_dir), expected)


def test_error_by_support(spark, data_dir):
    def get_support_buckets(row):
        return tuple(
            10 ** int(math.log10(len(ratings_by_key()[key])))
            for key in (("item", row[1]), ("user", row[0]))
        )

    unregularized_errors, regularized_errors = (
        group_by_key(
            (get_support_buckets(row), error)
            for row, error in compute_bias_errors(TRAIN, PROBE, lam, lam)
        )
        for lam in (0, 4.75)
    )
    assert len(unregularized_errors) == 4
    expected = [
        (
            *bucket,
            len(unregularized_errors[bucket]),
            rmse(unregularized_errors[bucket]),
            rmse(regularized_errors[bucket]),
        )
        for bucket in unregularized_errors
    ]
    assert_same_rows(biases.error_by_support(spark, data_dir), expected)


def test_error_by_genre(spark, data_dir):
    genres_by_item = {item: genres.split("|") for item, _, genres in MOVIES if genres}
    errors_by_genre = group_by_key(
        (genre, error)
        for row, error in compute_bias_errors(TRAIN, PROBE)
        for genre in genres_by_item.get(row[1], [None])
    )
    expected = [
        (genre, len(errors), fmean(errors), rmse(errors))
        for genre, errors in errors_by_genre.items()
    ]
    assert_same_rows(biases.error_by_genre(spark, data_dir), expected)


def test_rating_quality_audit(spark, tmp_path):
    ratings = [
        (1, 1, 4.0, 5),
        (1, 1, 4.0, 5),
        (1, 1, 3.7, None),
        (2, 9, None, 5),
        *[(3, 1, math.nan, None)] * 2,
    ]
    data_dir = write_data_dir(tmp_path, ratings=ratings, movies=[(1, None, None)])
    assert_same_rows(
        profiles.rating_quality_audit(spark, data_dir), [(6, 1, 3, 3, 1, 2, 3)]
    )


def test_score_triplet_files(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        ratings=[(1, 1, 5.0, 0), (2, 2, 1.0, 0)],
        user_factors=[(1, [0.5] * 10)],
        movie_factors=[(1, [0.25] * 10)],
        triplet_lines=[(7, 1, "1 1 4"), (7, 2, "NA"), (7, 3, "8 2 4")],
    )
    # The global mean is 3, so movie 1 has a residual of 2. User 1's bias is the regularized residual after the movie bias.
    bias_prediction = 3 + 2 / 5.75 + (2 - 2 / 5.75) / 5.75
    expected = [
        (7, 1, 1, 1, bias_prediction, True, bias_prediction + 1.25),
        (7, 3, 8, 2, 3 - 2 / 5.75, False, 3 - 2 / 5.75),
    ]
    assert_same_rows(factors.score_triplet_files(spark, data_dir), expected)


def test_backtest_by_year(spark, tmp_path):
    ts_2001, _, ts_2003 = YEAR_BY_TIMESTAMP
    ratings = [
        (1, 1, 5.0, ts_2001),
        (2, 2, 1.0, ts_2001),
        (1, 2, 3.0, ts_2003),
        (3, 1, 3.0, ts_2003),
        (1, 1, 1.0, None),
    ]
    warm_start_error = 2 / 5.75 - (2 - 2 / 5.75) / 5.75
    cold_start_error = -2 / 5.75
    assert_same_rows(
        biases.backtest_by_year(spark, write_data_dir(tmp_path, ratings=ratings)),
        [
            (2001, 0, 2, 0, None, None),
            (
                2003,
                2,
                2,
                1,
                rmse([warm_start_error, cold_start_error]),
                warm_start_error,
            ),
        ],
    )


def test_improvement_from_single_active_user_is_not_significant(table):
    # Model 2 is exact only for the most active user, model 3 is slightly better for all users, and model 4 equals model 1.
    df = table("user_id bigint, busy double", [(0, 0.0)] * 2 + [(1, 1.0), (2, 1.0)])
    errors_by_model = {1: lit(1.0), 2: col("busy"), 3: lit(0.5), 4: lit(1.0)}
    actual_df = (
        compare_model_pairs(df, errors_by_model)
        .filter("model_a = 1")
        .drop("model_a", "n_scored", "n_users", "rmse_a")
    )
    expected = [
        (2, math.sqrt(0.5), 0.5, math.sqrt(1.5) / 4, None),
        (3, 0.5, 0.75, 0.0, 3),
        (4, 1.0, 0.0, 0.0, None),
    ]
    assert_same_rows(actual_df, expected)
    single_user_df = compare_model_pairs(
        df.filter("user_id = 0"), errors_by_model
    ).select("std_error", "winner")
    assert_same_rows(single_user_df, [(None, None)] * 6)


def test_recommendation_quality_and_summary_table(spark, tmp_path, out, monkeypatch):
    def make_factor_vector(first_component):
        return [first_component] + [0.0] * 9

    # User 1 has already rated movie 4. Their only relevant candidate is movie 3, which ranks last by popularity,
    # second by bias and first by hybrid score.
    data_dir = write_data_dir(
        tmp_path,
        ratings=[(9, 1, 2.0, 0)] * 3
        + [(9, 2, 4.5, 0)] * 2
        + [(9, 3, 3.0, 0), (1, 4, 3.0, 0)],
        probe_ratings=[(1, 3, 4.0, 0), (1, 3, 5.0, 0), (1, 2, 3.5, 0), (1, 4, 5.0, 0)],
        user_factors=[(1, make_factor_vector(1.0)), (2, make_factor_vector(1.0))],
        movie_factors=[
            (1, make_factor_vector(1.0)),
            (2, make_factor_vector(-1.0)),
            (3, make_factor_vector(2.0)),
            (4, make_factor_vector(9.0)),
        ],
    )
    monkeypatch.setattr(factors, "new_output", lambda _: out)
    expected_by_method = {
        "popular": ([1, 2, 3], 0.5),
        "bias": ([2, 3, 1], 1 / math.log2(3)),
        "hybrid": ([3, 1, 2], 1.0),
    }
    expected = [
        (1, method, items, 1, 1, ndcg)
        for method, (items, ndcg) in expected_by_method.items()
    ]
    assert_same_rows(factors.recommendation_quality(spark, data_dir), expected)
    expected_summary = [
        (method, 1, 0.1, 1.0, ndcg) for method, (_, ndcg) in expected_by_method.items()
    ]
    assert_same_rows(out.table("list_quality").read(), expected_summary)
