"""Expanding-window backtest of the bias model, refitted at the start of each year on all earlier ratings."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    lit,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from halfstar.functions.dates import utc_year
from halfstar.models.bias import SHARED_LAMBDA, regularized_mean
from halfstar.operators.lookup import find_hot_keys, lookup_join
from halfstar.operators.sizing import limit_task_size
from halfstar.operators.totals import compute_rating_totals, roll_up
from halfstar.operators.user_blocks import (
    map_user_blocks,
    factorize_users,
    sum_squared_error,
)
from halfstar.sources.scratch import materialize

# Per user and year: the count and residual sum of earlier ratings; then the count, sum and sum of squares of that
# year's residuals, for all movies and for those seen in training. Residuals are net of the mean and the movie bias.
_SUM_COLUMNS = (
    "n_u",
    "s_u",
    "n_all",
    "miss_all",
    "squares_all",
    "n_warm",
    "miss_warm",
    "squares_warm",
)
_HISTORY_COLUMNS = {"years": "rate_year", "counts": "n_ratings", "sums": "rating_sum"}


def backtest_by_year(ratings: DataFrame, lam: float = SHARED_LAMBDA) -> DataFrame:
    """Return the RMSE per UTC year for all ratings and for *warm* ones, whose user and movie were seen in training.

    All years are fitted together. Each rating is joined to its movie's yearly totals and partitioned by user, so it
    is shuffled twice regardless of the number of years. Ratings without a valid timestamp are excluded.
    """
    dated_ratings = ratings.select(
        "user_id", "item_id", "rating", utc_year(col("ts")).alias("rate_year")
    )
    dated_ratings = dated_ratings.filter(col("rate_year").isNotNull())
    item_years = materialize(
        compute_rating_totals(dated_ratings, "item_id", "rate_year")
    )
    prior_years_window = Window.orderBy("rate_year").rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_train = coalesce(F.sum("n_ratings").over(prior_years_window), lit(0))
    mu = try_divide(F.sum("rating_sum").over(prior_years_window), n_train)
    # There are at most 9,999 years, so the unpartitioned window and the collect are safe.
    years = roll_up(item_years, "rate_year").select(
        "rate_year", "n_ratings", n_train.alias("n_train"), mu.alias("mu")
    )
    years = materialize(years)
    year_rows = sorted(years.collect())
    n_ratings = sum(row.n_ratings for row in year_rows)
    year_means = np.array([row.rate_year for row in year_rows]), np.array(
        [row.mu or 0.0 for row in year_rows]
    )

    with limit_task_size(ratings.sparkSession, n_ratings):
        hot_users = find_hot_keys(dated_ratings, ["user_id"])["user_id"]
        schema = "user_id bigint, rate_year int, " + ", ".join(
            f"{name} double" for name in _SUM_COLUMNS
        )
        aggregate_block = partial(_aggregate_user_years, lam, *year_means)
        partial_sums = map_user_blocks(
            _with_item_year_totals(dated_ratings, item_years),
            n_ratings,
            hot_users,
            aggregate_block,
            schema,
        )
        errors = materialize(_compute_yearly_errors(partial_sums, lam))

    def rmse(subset: str) -> Column:
        return when(
            col("n_train") > 0, sqrt(try_divide(f"squares_{subset}", f"n_{subset}"))
        ).alias(f"rmse_{subset}")

    return years.join(errors, "rate_year").select(
        "rate_year",
        "n_train",
        "n_ratings",
        col("n_warm").cast("bigint"),
        rmse("all"),
        rmse("warm"),
    )


def _with_item_year_totals(
    dated_ratings: DataFrame, item_years: DataFrame
) -> DataFrame:
    """Join each rating to its movie's totals: ``n_i`` and ``sum_i`` overall, and by year from the rating's year on."""
    history = array_sort(collect_list(struct(*_HISTORY_COLUMNS.values()))).alias(
        "history"
    )
    overall_totals = F.sum("n_ratings").alias("n_i"), F.sum("rating_sum").alias("sum_i")
    items = item_years.groupBy("item_id").agg(*overall_totals, history)
    columns = {name: col("history")[field] for name, field in _HISTORY_COLUMNS.items()}
    joined = lookup_join(
        dated_ratings, item_id=materialize(items.withColumns(columns).drop("history"))
    )
    year_position = array_position("years", col("rate_year")).cast("int")
    return joined.withColumns(
        {name: F.slice(name, year_position, size(name)) for name in _HISTORY_COLUMNS}
    )


def _aggregate_user_years(
    lam: float, years: np.ndarray, means: np.ndarray, block: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Compute a block's partial sums per user and year.

    Users get a row for each year in which they rated. Users split across blocks get a row for every year.
    """
    user_ids, is_split, user_idx = factorize_users(block)
    rating_year_idx = years.searchsorted(block["rate_year"].to_numpy())
    n_years = len(years)
    split_user_keys = np.flatnonzero(is_split)[:, None] * n_years + np.arange(n_years)
    group_keys = np.union1d(user_idx * n_years + rating_year_idx, split_user_keys)
    group_idx = group_keys.searchsorted(user_idx * n_years + rating_year_idx)
    last_group_idx = group_keys.searchsorted((user_idx + 1) * n_years) - 1

    ratings = block["rating"].to_numpy()
    n_i, sum_i = (block[name].fill_null(0).to_numpy() for name in ("n_i", "sum_i"))
    lengths = pc.list_value_length(block["years"]).fill_null(0).to_numpy()
    history_years, counts, sums = (
        pc.list_flatten(block[name]).to_numpy() for name in _HISTORY_COLUMNS
    )
    history_keys = np.repeat(
        np.arange(len(block)) * n_years, lengths
    ) + years.searchsorted(history_years)
    ends, (counts, sums) = lengths.cumsum(), (
        np.append(0, values.cumsum()) for values in (counts, sums)
    )

    def compute_residuals(
        rows: np.ndarray, year_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the residuals after a year's mean and movie bias, and whether each movie was rated before that year."""
        start = history_keys.searchsorted(rows * n_years + year_idx)
        end = ends[rows]
        mu = means[year_idx]
        n = n_i[rows] - (counts[end] - counts[start])
        total = sum_i[rows] - (sums[end] - sums[start])
        return (
            ratings[rows]
            - mu
            - np.divide(total - n * mu, n + lam, out=np.zeros(len(n)), where=n > 0),
            n > 0,
        )

    residuals, is_warm = compute_residuals(np.arange(len(block)), rating_year_idx)
    test_sums = [
        np.bincount(group_idx, weight * residuals**power, len(group_keys))
        for weight in (1, is_warm)
        for power in range(3)
    ]
    n_u, s_u = np.zeros((2, len(group_keys)))
    rows, current_idx = np.flatnonzero(n_i > 0), group_idx[n_i > 0]
    while (has_next := current_idx < last_group_idx[rows]).any():
        rows, current_idx = rows[has_next], current_idx[has_next] + 1
        np.add.at(n_u, current_idx, 1.0)
        np.add.at(
            s_u,
            current_idx,
            compute_residuals(rows, group_keys[current_idx] % n_years)[0],
        )
    key_columns = {
        "user_id": user_ids.take(group_keys // n_years),
        "rate_year": years[group_keys % n_years].astype(np.int32),
    }
    yield pa.record_batch(
        key_columns | dict(zip(_SUM_COLUMNS, (n_u, s_u, *test_sums), strict=True))
    )


def _compute_yearly_errors(partial_sums: DataFrame, lam: float) -> DataFrame:
    user_years = partial_sums.groupBy("user_id", "rate_year").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    is_fitted = col("user_id").isNotNull() & (col("n_u") > 0)
    b_u = when(is_fitted, regularized_mean(col("s_u"), "n_u", lam)).otherwise(0.0)
    return user_years.groupBy("rate_year").agg(
        F.sum("n_all").alias("n_all"),
        F.sum(sum_squared_error("n_all", "miss_all", "squares_all", b_u)).alias(
            "squares_all"
        ),
        F.sum(when(is_fitted, col("n_warm")).otherwise(0)).alias("n_warm"),
        F.sum(
            when(
                is_fitted, sum_squared_error("n_warm", "miss_warm", "squares_warm", b_u)
            )
        ).alias("squares_warm"),
    )
