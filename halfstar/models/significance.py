"""Paired significance tests for models evaluated on the same test set."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, sqrt

from halfstar.sources.scratch import materialize
from halfstar.sources.tables import create_literal_df

# Two-sided 95% critical value of the normal distribution, and the tolerance for floating-point rounding error.
CRITICAL_VALUE, _ROUNDING = 1.96, 1e-9
_COMPARISON_SCHEMA = (
    "model_a int, model_b int, n_scored bigint, n_users bigint, "
    "rmse_a double, rmse_b double, gain double, std_error double, winner int"
)


def compare_model_pairs(
    df: DataFrame, errors: Mapping[int, Column], critical_value: float = CRITICAL_VALUE
) -> DataFrame:
    """Return one row per pair of models, given error columns keyed by model number. Empty input returns no rows.

    ``gain`` is the MSE of ``model_a`` minus the MSE of ``model_b``. A user's errors are correlated, so ``std_error``
    is clustered by user, and is null if there is only one user. ``winner`` is set when the difference exceeds
    ``critical_value`` standard errors. All pairs share a single scan, which aggregates ``df`` to one row per user.
    """
    sse_exprs = (
        F.sum(error * error).alias(f"squares_{model}")
        for model, error in errors.items()
    )
    user_totals = materialize(
        df.groupBy("user_id").agg(count("*").alias("n"), *sse_exprs)
    )
    pairs = list(combinations(sorted(errors), 2))
    sse_diffs = [col(f"squares_{a}") - col(f"squares_{b}") for a, b in pairs]
    n_users, n_scored, rmses, gains = user_totals.agg(
        count("*"),
        F.sum("n"),
        array(*(sqrt(F.sum(f"squares_{model}") / F.sum("n")) for model in errors)),
        array(*(F.sum(diff) / F.sum("n") for diff in sse_diffs)),
    ).first()
    if not n_users or not pairs:
        return create_literal_df(df.sparkSession, [], _COMPARISON_SCHEMA)
    deviations = (
        diff - col("n") * gain for diff, gain in zip(sse_diffs, gains, strict=True)
    )
    std_errors = user_totals.agg(
        *(sqrt(F.sum(deviation * deviation)) / n_scored for deviation in deviations)
    ).first()

    rmse = dict(zip(errors, rmses, strict=True))
    results = []
    for (a, b), gain, std_error in zip(pairs, gains, std_errors, strict=True):
        is_significant = (
            n_users > 1 and abs(gain) > critical_value * std_error + _ROUNDING
        )
        winner = (b if gain > 0 else a) if is_significant else None
        results.append(
            (
                a,
                b,
                n_scored,
                n_users,
                rmse[a],
                rmse[b],
                gain,
                std_error if n_users > 1 else None,
                winner,
            )
        )
    return create_literal_df(df.sparkSession, results, _COMPARISON_SCHEMA)
