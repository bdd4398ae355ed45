"""DuckDB statements for those results of :mod:`halfstar.queries.factors` that use delivered vectors."""

from halfstar.queries.biases_sql import BASELINE_PREDICTIONS
from halfstar.queries.inputs_sql import HISTORY_CTE, PROBE_CTE, biases
from halfstar.queries.sources_sql import SCAN_TRIPLETS

_IS_VALID_VECTOR = (
    "len(features) = 10 AND len([x FOR x IN features IF isfinite(x)]) = 10"
)
_VECTOR_CTES = f"""
user_vectors AS (SELECT user_id, features::DOUBLE[] AS p FROM user_factors WHERE {_IS_VALID_VECTOR}),
item_vectors AS (SELECT item_id, features::DOUBLE[] AS q FROM movie_factors WHERE {_IS_VALID_VECTOR})"""
_DOT_PRODUCT = " + ".join(f"p[{index}] * q[{index}]" for index in range(1, 11))

FACTOR_ESTIMATES = f"""
WITH {_VECTOR_CTES}
SELECT r.*, {_DOT_PRODUCT} AS estimate
FROM score_requests r LEFT JOIN user_vectors USING (user_id) LEFT JOIN item_vectors USING (item_id)
"""

HYBRID_BATCH_SCORING = f"""
SELECT request_id, b.user_id, b.item_id, fallback AS baseline, estimate IS NOT NULL AS used_factors,
       fallback + coalesce(estimate, 0) AS prediction
FROM ({BASELINE_PREDICTIONS}) b JOIN ({FACTOR_ESTIMATES}) USING (request_id)
"""

SERVED_MODEL_PREDICTIONS = f"""
WITH {HISTORY_CTE}, {PROBE_CTE}, {biases("history")}, {_VECTOR_CTES}
SELECT probe.*, mu + coalesce(b_i, 0) + coalesce(b_u, 0) AS baseline, baseline + coalesce({_DOT_PRODUCT}, 0) AS prediction
FROM probe
LEFT JOIN item_bias USING (item_id) LEFT JOIN user_bias USING (user_id)
LEFT JOIN item_vectors USING (item_id) LEFT JOIN user_vectors USING (user_id), overall
"""

SCORE_TRIPLET_FILES = f"""
WITH {HISTORY_CTE}, {biases("history")}, {_VECTOR_CTES}
SELECT t.* EXCLUDE (value), mu + coalesce(b_i, 0) + coalesce(b_u, 0) AS baseline,
       p IS NOT NULL AND q IS NOT NULL AS used_factors, baseline + coalesce({_DOT_PRODUCT}, 0) AS prediction
FROM ({SCAN_TRIPLETS}) t
LEFT JOIN item_bias USING (item_id) LEFT JOIN user_bias USING (user_id)
LEFT JOIN item_vectors USING (item_id) LEFT JOIN user_vectors USING (user_id), overall
"""

# The two queries on top lists prune their search. These statements give the lists of scoring every pair.
EXACT_RECOMMENDATIONS = f"""
WITH {HISTORY_CTE}, {biases("history")}, {_VECTOR_CTES},
candidates AS (
    SELECT user_id, item_id, mu + coalesce(b_u, 0) AS base, coalesce(b_i, 0) + ({_DOT_PRODUCT}) AS merit
    FROM user_vectors LEFT JOIN user_bias USING (user_id), item_vectors LEFT JOIN item_bias USING (item_id), overall)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY merit DESC, item_id))::INTEGER AS position,
       item_id, base + merit AS score
FROM candidates ANTI JOIN history USING (user_id, item_id) QUALIFY position <= 10
"""

EXACT_LIST_QUALITY = f"""
WITH {HISTORY_CTE}, {biases("history")}, {_VECTOR_CTES},
candidates AS (
    SELECT * FROM (
        SELECT user_id, item_id, coalesce(n_i, 0)::DOUBLE AS popular, round(coalesce(b_i, 0), 9) AS bias,
               coalesce(b_i, 0) + ({_DOT_PRODUCT}) AS hybrid
        FROM user_vectors, item_vectors LEFT JOIN item_bias USING (item_id))
    ANTI JOIN history USING (user_id, item_id)
    LEFT JOIN (SELECT DISTINCT user_id, item_id, 1 AS liked FROM probe_ratings WHERE rating IN (4, 4.5, 5))
        USING (user_id, item_id)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, method ORDER BY merit DESC, item_id) AS place
    FROM candidates UNPIVOT (merit FOR method IN (popular, bias, hybrid)))
SELECT * EXCLUDE (gain), gain / list_sum([1 / log2(i + 2) FOR i IN range(least(10, n_liked))]) AS ndcg
FROM (
    SELECT user_id, method, list(item_id ORDER BY place) FILTER (place <= 10) AS items, count(liked) AS n_liked,
           count(liked) FILTER (place <= 10) AS n_hits,
           coalesce(sum(liked / log2(place + 1)) FILTER (place <= 10), 0) AS gain
    FROM ranked GROUP BY ALL HAVING n_liked > 0)
"""
