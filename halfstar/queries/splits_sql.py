"""DuckDB reference SQL for :mod:`halfstar.queries.splits`."""

from halfstar.queries.inputs_sql import (
    HISTORY_CTE,
    PROBE_CTE,
    stratified_sample_sql,
    holdout_ctes,
    is_warm_sql,
    train_test_ctes,
)

STRATIFIED_SPLIT = f"WITH {HISTORY_CTE} {stratified_sample_sql('history', 10, 1)}"

HOLDOUT_SPLIT = (
    f"WITH {HISTORY_CTE}, {holdout_ctes('history')} SELECT * FROM outer_split"
)

TRAIN_TEST_SPLIT = f"WITH {HISTORY_CTE}, {train_test_ctes('history')} SELECT * FROM inner_split WHERE split <> 'dropped'"

HOLDOUT_ROW_COUNTS = f"""
WITH {HISTORY_CTE}, {holdout_ctes("history")}
SELECT 'dev' AS split, count(*) AS n_rows FROM dev
UNION ALL SELECT 'validation', count(*) FROM outer_split WHERE split = 'validation'
UNION ALL SELECT 'total', count(*) FROM history
"""

SPLIT_ROW_COUNTS = f"""
WITH {HISTORY_CTE}, {holdout_ctes("history")}, {train_test_ctes("dev")},
parts AS (
    SELECT * FROM inner_split
    UNION ALL SELECT * FROM outer_split WHERE split = 'validation'
    UNION ALL SELECT *, 'total' FROM history)
SELECT split, count(rating) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       avg(rating) AS mean_rating
FROM (SELECT unnest(['train', 'test', 'dropped', 'validation', 'total']) AS split) LEFT JOIN parts USING (split)
GROUP BY split
"""

WARM_START_FILTER = f"WITH {HISTORY_CTE}, {PROBE_CTE} SELECT * FROM probe WHERE {is_warm_sql('history')}"

COLD_START_ROWS = f"""
WITH {HISTORY_CTE}, {PROBE_CTE}
SELECT probe.*, title, genres, user_id NOT IN (SELECT user_id FROM history) AS new_user,
       item_id NOT IN (SELECT item_id FROM history) AS new_item
FROM probe LEFT JOIN movies USING (item_id) WHERE NOT {is_warm_sql("history")}
"""

HISTORY_WITH_COLD_ROWS = f"""
WITH {HISTORY_CTE}, {PROBE_CTE}
SELECT *, 'history' AS origin FROM history
UNION ALL SELECT *, 'probe' FROM probe WHERE NOT {is_warm_sql("history")}
"""

REQUESTED_RATINGS = f"""
WITH {HISTORY_CTE}
SELECT *, EXISTS (SELECT 1 FROM score_requests r WHERE r.user_id = h.user_id AND r.item_id = h.item_id) AS is_requested
FROM history h
"""
