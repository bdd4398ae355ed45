"""DuckDB reference SQL for :mod:`halfstar.queries.features`."""

from halfstar.queries.inputs_sql import (
    GENRE,
    HISTORY_CTE,
    RATE_DATE,
    RATE_YEAR,
    RELEASE_YEAR,
    TITLE_NAME,
)

ENRICH_RATINGS = "SELECT user_id, item_id, rating, ts, title, genres FROM ratings LEFT JOIN movies USING (item_id)"

EXPLODE_GENRES = f"SELECT * EXCLUDE (genres), {GENRE} AS genre FROM ({ENRICH_RATINGS})"

PARSE_TITLE_YEAR = (
    f"SELECT item_id, {TITLE_NAME} AS title, {RELEASE_YEAR} AS release_year FROM movies"
)

RATING_YEAR = f"SELECT *, {RATE_YEAR} AS rate_year FROM ratings"

AGE_AT_RATING = f"""
SELECT user_id, item_id, rating, {TITLE_NAME} AS title, genres, {RELEASE_YEAR} AS release_year,
       {RATE_YEAR} AS rate_year, rate_year - release_year AS age_at_rating
FROM ({ENRICH_RATINGS})
"""

CENTER_RATINGS = f"WITH {HISTORY_CTE} SELECT *, avg(rating) OVER () AS mu, rating - mu AS centered FROM history"

RATING_MATRIX = (
    f"WITH {HISTORY_CTE} SELECT user_id, item_id, rating AS value FROM history"
)

RATING_TRAITS = f"""
WITH {HISTORY_CTE}
SELECT *, (rating * 2)::INTEGER AS half_stars, rating = floor(rating) AS is_whole_star, {RATE_DATE} AS rate_date
FROM history
"""

PREVIEW_ROWS = f"""
SELECT (row_number() OVER (ORDER BY user_id, item_id, ts NULLS LAST, rating NULLS LAST))::INTEGER AS position, *
FROM ({ENRICH_RATINGS}) QUALIFY position <= 6
"""
