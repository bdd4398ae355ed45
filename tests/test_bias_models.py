"""Tests for the bias model, using six training ratings (mean 3) so results can be verified by hand."""

import pytest

from halfstar.models.bias import fit_biases
from tests.support import assert_same_rows

TRAIN = [(1, 1, 5.0), (1, 2, 3.0), (2, 1, 4.0), (2, 3, 2.0), (3, 2, 1.0), (3, 3, 3.0)]
WARM_START_RATINGS = [(1, 3, 4.0), (2, 2, 2.0), (3, 1, 4.5)]
COLD_START_RATINGS = [(4, 1, 3.0), (1, 4, 5.0)]


@pytest.fixture
def ratings(table):
    return lambda rows: table("user_id bigint, item_id bigint, rating double", rows)


def test_unknown_ids_get_fallback_and_null_prediction(ratings):
    predictions_df = fit_biases(ratings(TRAIN), 0.0, 0.0).predict(
        ratings([*COLD_START_RATINGS, (None, None, 1.0), (1, 1, 5.0)])
    )
    expected = [
        (4, 1, None, 4.5),
        (1, 4, None, 3.75),
        (None, None, None, 3.0),
        (1, 1, 5.25, 5.25),
    ]
    assert_same_rows(
        predictions_df.select("user_id", "item_id", "prediction", "fallback"), expected
    )
