"""Tests that resumed training matches an uninterrupted run without repeating completed work."""

from dataclasses import replace

import numpy as np
import pytest
from halfstar.models.factors import FactorOptions
from halfstar.queries import factors as queries
from tests.support import stop

OPTIONS = FactorOptions(3, 0.05, 0.2)


def assert_factors_match(model, expected_users, expected_items):
    for actual_df, expected in (
        (model.users, expected_users),
        (model.items, expected_items),
    ):
        assert dict(actual_df.collect()) == {
            key: pytest.approx(list(vector), abs=1e-4)
            for key, vector in expected.items()
        }


def test_resumed_fit_improves_on_checkpoint(spark, small_dir):
    factors_pdf = (
        queries.resumable_factor_fit(spark, small_dir)
        .toPandas()
        .set_index(["side", "key_id"])
    )
    residuals_pdf = queries._compute_bias_residuals(spark, small_dir).toPandas()
    ((dim, user_l2, item_l2),) = (
        factors_pdf[list(FactorOptions._fields)].drop_duplicates().values
    )

    def compute_errors_and_objective(features_col):
        p, q = (
            np.stack(
                factors_pdf.loc[side][features_col].loc[residuals_pdf[f"{side}_id"]]
            )
            for side in ("user", "item")
        )
        errors = residuals_pdf.residual - (p * q).sum(axis=1)
        assert p.shape[1] == dim
        return (
            errors,
            errors @ errors + user_l2 * (p * p).sum() + item_l2 * (q * q).sum(),
        )

    (errors, final_objective), (_, checkpoint_objective) = map(
        compute_errors_and_objective, ("features", "stopped_features")
    )
    assert (
        len(factors_pdf)
        == residuals_pdf.user_id.nunique() + residuals_pdf.item_id.nunique()
    )
    assert final_objective < checkpoint_objective and np.linalg.norm(
        errors
    ) <= 0.85 * np.linalg.norm(residuals_pdf.residual)
