"""DuckDB reference SQL for :mod:`halfstar.queries.sources`."""

from halfstar.queries.inputs_sql import (
    HISTORY_CTE,
    IS_VALID_RATING,
    PROBE_CTE,
    biases,
    parse_decimal_sql,
    parse_id_sql,
    parse_number_sql,
    residuals_sql,
)

RATING_LINE_REJECTS = f"""
WITH cut AS (SELECT *, string_split(raw_line, '::') AS f, {parse_decimal_sql("f[3]")} AS rating FROM rating_lines)
SELECT line_id, raw_line,
       CASE WHEN coalesce(trim(raw_line, ' '), '') = '' THEN 'empty'
            WHEN len(f) <> 4 THEN 'field_count'
            WHEN {parse_id_sql("f[1]")} IS NULL THEN 'user_id'
            WHEN {parse_id_sql("f[2]")} IS NULL THEN 'item_id'
            WHEN rating IS NULL THEN 'rating'
            WHEN NOT {IS_VALID_RATING} THEN 'off_scale' END AS reason
FROM cut WHERE reason IS NOT NULL
"""

NORMALIZE_DELIMITER = (
    "SELECT line_id, replace(raw_line, '::', chr(9)) AS tabbed_line FROM rating_lines"
)

SPLIT_TO_COLUMNS = """
SELECT line_id, f[1] AS user_text, f[2] AS item_text, f[3] AS rating_text,
       CASE WHEN len(f) > 3 THEN array_to_string(f[4:], '::') END AS ts_text
FROM (SELECT line_id, string_split(raw_line, '::') AS f FROM rating_lines)
"""

CAST_COLUMNS = f"""
SELECT line_id, {parse_id_sql("user_text")} AS user_id, {parse_id_sql("item_text")} AS item_id,
       {parse_decimal_sql("rating_text")} AS rating, {parse_id_sql("ts_text")} AS ts
FROM ({SPLIT_TO_COLUMNS})
"""

WRITE_TRIPLETS = f"""
WITH {HISTORY_CTE}, {PROBE_CTE}, {biases("history")}
SELECT 'train' AS kind, user_id, item_id, residual AS value FROM ({residuals_sql("history")})
UNION ALL SELECT 'score', user_id, item_id, rating FROM ({residuals_sql("probe")})
"""

SCAN_TRIPLETS = f"""
SELECT file_id, line_no, {parse_id_sql("f[1]")} AS user_id, {parse_id_sql("f[2]")} AS item_id, {parse_number_sql("f[3]")} AS value
FROM (SELECT *, regexp_extract_all(raw_line, '[^ ]+') AS f FROM triplet_lines)
WHERE len(f) = 3 AND user_id IS NOT NULL AND item_id IS NOT NULL AND value IS NOT NULL
"""

PREDICTIONS_ROUNDTRIP = f"""
SELECT file_id, line_no, user_id, item_id, value AS rating, {parse_number_sql("raw_line")} AS prediction
FROM ({SCAN_TRIPLETS}) LEFT JOIN prediction_lines USING (file_id, line_no)
WHERE file_id IN (SELECT file_id FROM prediction_lines)
"""

PREDICTION_FILE_ERRORS = f"""
SELECT file_id, count(*) AS n_rows, count(prediction) AS n_scored,
       CASE WHEN n_rows = n_scored THEN sqrt(avg((rating - prediction) ^ 2)) END AS rmse
FROM ({PREDICTIONS_ROUNDTRIP}) GROUP BY file_id
"""
