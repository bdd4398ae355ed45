"""Reference DuckDB SQL for the queries in :mod:`halfstar.queries.biases`."""

from halfstar.queries.inputs_sql import (
    FEED_CTE,
    GENRE,
    HISTORY_CTE,
    MODEL_TERMS,
    PROBE_CTE,
    RATE_YEAR,
    RELEASE_YEAR,
    biases,
    residuals_sql,
    train_test_ctes,
)

_FITTED_CTES = f"{HISTORY_CTE}, {PROBE_CTE}, {biases('history')}"
_LAMBDA_GRID = "(SELECT step / 4 AS lam FROM range(41) AS steps(step))"


def _row_errors_sql(train: str, test: str, lambdas_sql: str) -> str:
    """Build a per-row error query that refits for each ``(lam_item, lam_user)`` pair. A null lambda omits that bias term."""
    return f"""
    WITH points AS (SELECT row_number() OVER (ORDER BY lam_item, lam_user) AS point, * FROM ({lambdas_sql})),
    mean AS (SELECT avg(rating) AS mu FROM {train}),
    items AS (
        SELECT point, item_id, coalesce(sum(rating - mu) / (count(*) + lam_item), 0) AS b_i
        FROM {train}, mean, points GROUP BY point, item_id, lam_item),
    users AS (
        SELECT point, user_id, coalesce(sum(rating - mu - b_i) / (count(*) + lam_user), 0) AS b_u
        FROM {train} JOIN items USING (item_id) JOIN points USING (point), mean GROUP BY point, user_id, lam_user)
    SELECT points.*, tested.*, rating - mu - b_i - b_u AS miss
    FROM {test} tested JOIN items USING (item_id) JOIN users USING (point, user_id) JOIN points USING (point), mean"""


def _rmse_sql(train: str, test: str, lambdas_sql: str) -> str:
    return f"""
    SELECT lam_item, lam_user, count(*) AS n_scored, sqrt(avg(miss ^ 2)) AS rmse
    FROM ({_row_errors_sql(train, test, lambdas_sql)}) GROUP BY ALL"""


def _lambda_grid_sql(item_lambda: str, user_lambda: str) -> str:
    return f"SELECT {item_lambda}::DOUBLE AS lam_item, {user_lambda}::DOUBLE AS lam_user FROM {_LAMBDA_GRID}"


def _error_curve_sql(errors_sql: str) -> str:
    return f"""
    SELECT coalesce(lam_item, lam_user) AS lam, sum(n_scored)::BIGINT AS n_scored, avg(rmse) AS rmse,
           row_number() OVER (ORDER BY avg(rmse), coalesce(lam_item, lam_user)) = 1 AS is_best
    FROM ({errors_sql}) GROUP BY lam_item, lam_user"""


def _model_error_sql(
    prediction: str, item_lambda: float = 0, user_lambda: float = 0
) -> str:
    return f"""
    WITH {HISTORY_CTE}, {PROBE_CTE}, {biases("history", item_lambda, user_lambda)}
    SELECT (SELECT mu FROM overall) AS mu, count(*) AS n_scored, sqrt(avg((rating - ({prediction})) ^ 2)) AS rmse
    FROM ({residuals_sql("probe")})"""


FIT_BIAS_MODEL = f"WITH {_FITTED_CTES} {MODEL_TERMS}"

KEY_STATISTICS = f"""
WITH {_FITTED_CTES}
SELECT 'item' AS side, item_id AS key_id, sum(rating - mu) AS s, count(*) AS n FROM history, overall GROUP BY item_id
UNION ALL SELECT 'user', user_id, sum(rating - mu), count(*) FROM history, overall GROUP BY user_id
"""

LOOKUP_BIASES = f"""
WITH {_FITTED_CTES}
SELECT probe.*, b_i, b_u FROM probe LEFT JOIN item_bias USING (item_id) LEFT JOIN user_bias USING (user_id)
"""

BASELINE_PREDICTIONS = f"""
WITH {_FITTED_CTES}
SELECT r.*, b_i, b_u, mu + b_i + b_u AS prediction, mu + coalesce(b_i, 0) + coalesce(b_u, 0) AS fallback
FROM score_requests r LEFT JOIN item_bias USING (item_id) LEFT JOIN user_bias USING (user_id), overall
"""

BASELINE_RESIDUALS = f"WITH {_FITTED_CTES} SELECT user_id, item_id, rating, ts, residual FROM ({residuals_sql('history')})"

TOP_MOVIES_REGULARIZED = f"""
WITH {_FITTED_CTES}
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY sign * round(mu + b_i, 9), item_id))::INTEGER AS position,
       item_id, title, n_i AS n_ratings, mu + b_i AS score
FROM item_bias LEFT JOIN movies USING (item_id), overall, (VALUES ('best', -1), ('worst', 1)) AS sides(side, sign)
QUALIFY position <= 10
"""

MODEL_GLOBAL_MEAN = _model_error_sql("mu")
MODEL_ITEM_BIAS = _model_error_sql("mu + b_i")
MODEL_ITEM_USER_BIAS = _model_error_sql("mu + b_i + b_u")
MODEL_TWO_LAMBDAS = _model_error_sql("mu + b_i + b_u", 1.75, 5.5)

SWEEP_ITEM_LAMBDA = f"WITH {HISTORY_CTE}, {PROBE_CTE} {_error_curve_sql(_rmse_sql('history', 'probe', _lambda_grid_sql('lam', 'NULL')))}"
SWEEP_USER_LAMBDA = f"WITH {HISTORY_CTE}, {PROBE_CTE} {_error_curve_sql(_rmse_sql('history', 'probe', _lambda_grid_sql('NULL', 'lam')))}"
SWEEP_SHARED_LAMBDA = f"WITH {HISTORY_CTE}, {PROBE_CTE} {_error_curve_sql(_rmse_sql('history', 'probe', _lambda_grid_sql('lam', 'lam')))}"

BEST_LAMBDA = f"SELECT lam, n_scored, rmse FROM ({SWEEP_SHARED_LAMBDA}) WHERE is_best"

LAMBDA_DRIFT = f"""
WITH {HISTORY_CTE}, {FEED_CTE}
SELECT *, 'probe' AS test_set FROM ({SWEEP_SHARED_LAMBDA})
UNION ALL SELECT *, 'feed' FROM ({_error_curve_sql(_rmse_sql("history", "feed", _lambda_grid_sql("lam", "lam")))})
"""

_FOLD_ERRORS = " UNION ALL ".join(
    f"({_rmse_sql(f'(FROM folded WHERE fold <> {fold})', f'(FROM folded WHERE fold = {fold})', _lambda_grid_sql('lam', 'lam'))})"
    for fold in range(5)
)

CROSS_VALIDATED_LAMBDA = f"""
WITH {HISTORY_CTE},
folded AS (SELECT *, ('0x' || md5(concat_ws(':', 1992, user_id, item_id))[:8])::BIGINT % 5 AS fold FROM history)
{_error_curve_sql(_FOLD_ERRORS)}
"""


def _best_lambda_sql(item_lambda: str, user_lambda: str) -> str:
    return f"FROM ({_rmse_sql('train', 'test', _lambda_grid_sql(item_lambda, user_lambda))}) ORDER BY rmse, lam_item, lam_user LIMIT 1"


def _fixed_lambda_rmse_sql(item_lambda: str, user_lambda: str) -> str:
    return _rmse_sql(
        "train",
        "test",
        f"SELECT {item_lambda}::DOUBLE AS lam_item, {user_lambda}::DOUBLE AS lam_user",
    )


MODEL_LEADERBOARD = f"""
WITH {HISTORY_CTE}, {train_test_ctes("history")},
item_best AS ({_best_lambda_sql("lam", "NULL")}), user_best AS ({_best_lambda_sql("NULL", "lam")})
SELECT * EXCLUDE (n_scored) FROM (
    SELECT 1 AS model, 'the mean rating for everyone' AS method, * FROM ({_fixed_lambda_rmse_sql("NULL", "NULL")})
    UNION ALL SELECT 2, 'mean and a plain offset per movie', * FROM ({_fixed_lambda_rmse_sql("0", "NULL")})
    UNION ALL SELECT 3, 'mean and plain offsets per movie and user', * FROM ({_fixed_lambda_rmse_sql("0", "0")})
    UNION ALL SELECT 4, 'mean and a shrunk offset per movie', * FROM item_best
    UNION ALL SELECT 5, 'mean and a shrunk offset per user', * FROM user_best
    UNION ALL SELECT 6, 'both offsets, each shrunk by its own lambda', *
        FROM ({_fixed_lambda_rmse_sql("(SELECT lam_item FROM item_best)", "(SELECT lam_user FROM user_best)")})
    UNION ALL SELECT 7, 'both offsets, shrunk by one shared lambda', * FROM ({_best_lambda_sql("lam", "lam")}))
"""

LEADERBOARD_SIGNIFICANCE = f"""
WITH {HISTORY_CTE}, {train_test_ctes("history")},
models AS MATERIALIZED (SELECT model, lam_item, lam_user FROM ({MODEL_LEADERBOARD})),
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM test),
misses AS (
    SELECT model, row_id, user_id, miss
    FROM ({_row_errors_sql("train", "numbered", "SELECT DISTINCT lam_item, lam_user FROM models")}) e
    JOIN models m ON e.lam_item IS NOT DISTINCT FROM m.lam_item AND e.lam_user IS NOT DISTINCT FROM m.lam_user),
paired AS (
    SELECT a.model AS model_a, b.model AS model_b, a.user_id, a.miss ^ 2 AS square_a, b.miss ^ 2 AS square_b,
           a.miss ^ 2 - b.miss ^ 2 AS d, avg(a.miss ^ 2 - b.miss ^ 2) OVER (PARTITION BY a.model, b.model) AS gain
    FROM misses a JOIN misses b ON a.row_id = b.row_id AND a.model < b.model),
per_user AS (
    SELECT model_a, model_b, gain, count(*) AS n, sum(square_a) AS sum_a, sum(square_b) AS sum_b, sum(d - gain) AS t
    FROM paired GROUP BY model_a, model_b, gain, user_id)
SELECT *, CASE WHEN gain > 1.96 * std_error + 1e-9 THEN model_b WHEN -gain > 1.96 * std_error + 1e-9 THEN model_a END
          AS winner
FROM (
    SELECT model_a, model_b, sum(n)::BIGINT AS n_scored, count(*) AS n_users, sqrt(sum(sum_a) / sum(n)) AS rmse_a,
           sqrt(sum(sum_b) / sum(n)) AS rmse_b, gain, if(count(*) > 1, sqrt(sum(t ^ 2)) / sum(n), NULL) AS std_error
    FROM per_user GROUP BY model_a, model_b, gain)
"""

_PASS_CTES = ", ".join(
    f"""items_{iteration} AS (
        SELECT item_id, sum(centered - coalesce(bias, 0)) / (count(*) + 4.75) AS bias
        FROM centered LEFT JOIN users_{iteration - 1} USING (user_id) GROUP BY item_id),
    users_{iteration} AS (
        SELECT user_id, sum(centered - bias) / (count(*) + 4.75) AS bias
        FROM centered JOIN items_{iteration} USING (item_id) GROUP BY user_id)"""
    for iteration in range(1, 11)
)

ALTERNATING_BIAS_FIT = f"""
WITH {HISTORY_CTE},
centered AS (SELECT user_id, item_id, rating - avg(rating) OVER () AS centered FROM history),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM history),
{_PASS_CTES}
SELECT 'item' AS side, item_id AS key_id, items_1.bias AS first_bias, items_10.bias
FROM items_1 JOIN items_10 USING (item_id)
UNION ALL SELECT 'user', user_id, users_1.bias, users_10.bias FROM users_1 JOIN users_10 USING (user_id)
"""

_STAGE_CTES = ", ".join(
    f"""stage_{stage} AS (
        SELECT * REPLACE (e - sum(if(is_fitted, e, 0)) OVER same / (sum(is_fitted::INTEGER) OVER same + 4.75) AS e)
        FROM stage_{stage - 1} WINDOW same AS (PARTITION BY {column}))"""
    for stage, column in enumerate(
        ("item_id", "user_id", "genres", "age", "release_year"), start=1
    )
)
_STAGE_ERRORS = " UNION ALL ".join(
    f"""SELECT {stage} AS stage, '{term}' AS term, count(*) AS n_scored, sqrt(avg(e * e)) AS rmse
    FROM stage_{stage} WHERE NOT is_fitted"""
    for stage, term in enumerate(
        ("item", "user", "genres", "age", "release_year"), start=1
    )
)

MODEL_FEATURE_BIASES = f"""
WITH {_FITTED_CTES},
stage_0 AS (
    SELECT is_fitted, item_id, user_id, genres, {RELEASE_YEAR} AS release_year, {RATE_YEAR} - release_year AS age,
           rating - mu AS e
    FROM (SELECT true AS is_fitted, * FROM ({residuals_sql("history")}) UNION ALL SELECT false, * FROM ({residuals_sql("probe")}))
    LEFT JOIN movies USING (item_id)),
{_STAGE_CTES}
{_STAGE_ERRORS}
"""

ERROR_BY_SUPPORT = f"""
WITH {_FITTED_CTES},
plain AS (WITH {biases("history", 0, 0)} SELECT DISTINCT user_id, item_id, b_i + b_u AS terms FROM ({residuals_sql("probe")}))
SELECT (10 ^ floor(log10(n_i + 0.5)))::BIGINT AS item_band, (10 ^ floor(log10(n_u + 0.5)))::BIGINT AS user_band,
       count(*) AS n_scored, sqrt(avg((rating - mu - terms) ^ 2)) AS rmse_plain,
       sqrt(avg(residual ^ 2)) AS rmse_regularized
FROM ({residuals_sql("probe")}) JOIN plain USING (user_id, item_id) GROUP BY ALL
"""

ERROR_BY_GENRE = f"""
WITH {_FITTED_CTES}
SELECT genre, count(*) AS n_scored, avg(residual) AS mean_error, sqrt(avg(residual ^ 2)) AS rmse
FROM (SELECT residual, {GENRE} AS genre FROM ({residuals_sql("probe")}) LEFT JOIN movies USING (item_id)) GROUP BY genre
"""

BACKTEST_BY_YEAR = f"""
WITH {HISTORY_CTE},
dated AS (SELECT *, {RATE_YEAR} AS rate_year FROM history WHERE rate_year IS NOT NULL),
fitted AS (
    SELECT y.rate_year, user_id, item_id, rating
    FROM (SELECT DISTINCT rate_year FROM dated) y JOIN dated d ON d.rate_year < y.rate_year),
overall AS (SELECT rate_year, avg(rating) AS mu, count(*) AS n FROM fitted GROUP BY ALL),
item_bias AS (
    SELECT rate_year, item_id, sum(rating - mu) / (count(*) + 4.75) AS b_i
    FROM fitted JOIN overall USING (rate_year) GROUP BY ALL),
user_bias AS (
    SELECT rate_year, user_id, sum(rating - mu - b_i) / (count(*) + 4.75) AS b_u
    FROM fitted JOIN overall USING (rate_year) JOIN item_bias USING (rate_year, item_id) GROUP BY ALL)
SELECT rate_year, coalesce(max(n), 0) AS n_train, count(*) AS n_ratings, count(b_i + b_u) AS n_warm,
       sqrt(avg((rating - mu - coalesce(b_i, 0) - coalesce(b_u, 0)) ^ 2)) AS rmse_all,
       sqrt(avg((rating - mu - b_i - b_u) ^ 2)) AS rmse_warm
FROM dated LEFT JOIN overall USING (rate_year)
LEFT JOIN item_bias USING (rate_year, item_id) LEFT JOIN user_bias USING (rate_year, user_id)
GROUP BY rate_year
"""
