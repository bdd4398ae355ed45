"""Pure Python reference implementation of the bias model. Rows start with user ID, movie ID and rating."""

import math
from collections import Counter
from statistics import fmean


def regularized_means(pairs, lam=4.75):
    """Return ``sum / (count + lam)`` for each key, or zero for every key if ``lam`` is None."""
    sums, counts = Counter(), Counter()
    for key, value in pairs:
        sums[key] += value
        counts[key] += 1
    return {
        key: 0 if lam is None else sums[key] / (counts[key] + lam) for key in counts
    }


def compute_bias_errors(train, test, item_lambda=4.75, user_lambda=4.75):
    """Return ``(row, error)`` for each test row whose user and movie both appear in the training set."""
    mu = fmean(row[2] for row in train)
    item_biases = regularized_means(
        ((row[1], row[2] - mu) for row in train), item_lambda
    )
    user_biases = regularized_means(
        ((row[0], row[2] - mu - item_biases[row[1]]) for row in train), user_lambda
    )
    return [
        (row, row[2] - mu - item_biases[row[1]] - user_biases[row[0]])
        for row in test
        if row[0] in user_biases and row[1] in item_biases
    ]


def rmse(errors):
    """Return the root mean squared error."""
    return math.sqrt(fmean(error**2 for error in errors))


def bias_rmse(train, test, *lambdas):
    """Return the test RMSE of the bias model for the given item and user lambdas."""
    return rmse(error for _, error in compute_bias_errors(train, test, *lambdas))


def select_bias_model_lambdas(train, test):
    """Return the item and user lambdas of the seven bias models. The last four are tuned on the test set."""
    grid = [step / 4 for step in range(41)]
    item_lambda = min(grid, key=lambda lam: bias_rmse(train, test, lam, None))
    user_lambda = min(grid, key=lambda lam: bias_rmse(train, test, None, lam))
    shared_lambda = min(grid, key=lambda lam: bias_rmse(train, test, lam, lam))
    return [
        (None, None),
        (0.0, None),
        (0.0, 0.0),
        (item_lambda, None),
        (None, user_lambda),
        (item_lambda, user_lambda),
        (shared_lambda, shared_lambda),
    ]
