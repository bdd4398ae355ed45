"""DuckDB reference SQL for :mod:`halfstar.queries.updates`, using a full recompute instead of incremental updates."""

from halfstar.queries.inputs_sql import (
    FEED_CTE,
    GENRE,
    HISTORY_CTE,
    MODEL_TERMS,
    RATE_DATE,
    biases,
    parse_movie_fields_sql,
)

_ALL_RATINGS_CTE = f"""{HISTORY_CTE}, {FEED_CTE},
everything AS (SELECT * FROM history UNION ALL SELECT user_id, item_id, rating, ts FROM feed)"""

UPSERT_RATINGS = f"""
WITH {_ALL_RATINGS_CTE}
SELECT * FROM everything
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1
"""

UPSERT_CATALOGUE = f"""
WITH offers AS (
    SELECT * FROM ({parse_movie_fields_sql("movie_lines")}) WHERE item_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY item_id))
SELECT item_id, coalesce(o.title, m.title) AS title, coalesce(o.genres, m.genres) AS genres,
       CASE WHEN m.item_id IS NULL THEN 'inserted'
            WHEN o.item_id IS NULL OR (o.title = m.title AND o.genres = m.genres) THEN 'unchanged'
            ELSE 'updated' END AS change
FROM movies m FULL JOIN offers o USING (item_id)
"""

INCREMENTAL_BIAS_REFRESH = (
    f"WITH {_ALL_RATINGS_CTE}, {biases('everything')} {MODEL_TERMS}"
)

STREAM_INGEST_FEED = f"""
WITH {FEED_CTE} SELECT event_id, user_id, item_id, rating, ts, title, genres FROM feed LEFT JOIN movies USING (item_id)
"""

STREAM_ITEM_BIAS = f"""
WITH {FEED_CTE}, {biases("feed")}
SELECT item_id, n_i AS n_ratings, avg(rating) AS mean_rating, b_i FROM feed JOIN item_bias USING (item_id) GROUP BY ALL
"""

STREAM_GENRE_DAILY = f"""
WITH {FEED_CTE}
SELECT rate_date, genre, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM (SELECT {RATE_DATE} AS rate_date, {GENRE} AS genre, rating FROM feed LEFT JOIN movies USING (item_id)) GROUP BY ALL
"""

STREAM_DAILY_RMSE = f"""
WITH {HISTORY_CTE}, {FEED_CTE}, {biases("history")}
SELECT make_timestamp(epoch_us(logged_at))::DATE AS log_date, count(*) AS n_events, count(b_i + b_u) AS n_scored,
       sqrt(avg((rating - mu - b_i - b_u) ^ 2)) AS rmse
FROM feed LEFT JOIN item_bias USING (item_id) LEFT JOIN user_bias USING (user_id), overall GROUP BY ALL
"""
