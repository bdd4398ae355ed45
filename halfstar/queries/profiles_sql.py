"""DuckDB reference SQL for :mod:`halfstar.queries.profiles`."""

from halfstar.queries.inputs_sql import (
    ENRICHED_CTES,
    GENRE,
    HISTORY_CTE,
    IS_VALID_RATING,
    RATE_YEAR,
    RELEASE_YEAR,
)

_USER_ITEM_STATS_CTE = f"""{HISTORY_CTE}, sides AS (
    SELECT 'item' AS side, item_id AS key_id, count(*) AS n_ratings, avg(rating) AS mean FROM history GROUP BY ALL
    UNION ALL SELECT 'user', user_id, count(*), avg(rating) FROM history GROUP BY ALL)"""

_TITLE_STATS_CTE = f"""{ENRICHED_CTES}, titles AS (
    SELECT title, avg(item_id) AS mean_item_id, sum(rating) / count(*) AS mean_rating, count(*) AS n_ratings
    FROM enriched GROUP BY title)"""

_GENRE_STATS_CTE = f"""{ENRICHED_CTES}, per_genre AS (
    SELECT genre, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, n_ratings / n_items AS ratings_per_item,
           sum(rating) / count(*) AS mean_rating, stddev_samp(rating) AS sd_rating
    FROM (SELECT *, {GENRE} AS genre FROM enriched) GROUP BY genre)"""

_FEATURE_LABEL_EXPRS = {
    "all": "NULL",
    "rating": "printf('%.1f', rating)",
    "title": "title",
    "user": "user_id",
    "genre": GENRE,
    "release_year": RELEASE_YEAR,
    "age": f"{RATE_YEAR} - {RELEASE_YEAR}",
}


def _feature_means_cte(*features: str) -> str:
    union_sql = " UNION ALL ".join(
        f"SELECT '{feature}' AS feature, ({_FEATURE_LABEL_EXPRS[feature]})::VARCHAR AS label, rating FROM enriched"
        for feature in features
    )
    return f"""{ENRICHED_CTES}, means AS (
        SELECT feature, label, count(*) AS n_ratings, sum(rating) / count(*) AS mean_rating
        FROM ({union_sql}) GROUP BY ALL)"""


def _outlier_flags_cte(*features: str) -> str:
    return f"""{_feature_means_cte(*features)},
    quartiles AS (
        SELECT feature, quantile_cont(mean_rating, 0.25) AS q1, quantile_cont(mean_rating, 0.5) AS median,
               quantile_cont(mean_rating, 0.75) AS q3
        FROM means GROUP BY feature),
    sided AS (
        SELECT *, CASE WHEN q1 - mean_rating > 1.5 * (q3 - q1) + 1e-9 THEN 'low'
                       WHEN mean_rating - q3 > 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
        FROM means JOIN quartiles USING (feature))"""


def _boxplot_stats_sql(*features: str) -> str:
    return f"""
    WITH {_outlier_flags_cte(*features)}
    SELECT feature, count(*) AS n_groups, min(mean_rating) FILTER (side IS NULL) AS whisker_lo, q1, median, q3,
           max(mean_rating) FILTER (side IS NULL) AS whisker_hi, count(side) AS n_outliers
    FROM sided GROUP BY ALL"""


def _genre_position_expr(order_col: str) -> str:
    return f"(row_number() OVER (ORDER BY {order_col}, genre NULLS LAST))::INTEGER AS position"


def _histogram_bins_cte(group_key: str, value_expr: str, width_expr: str) -> str:
    """Build the ``bins`` CTE (index ``bin``, width ``w``, count ``n``) by comparing each value with the bin edges."""
    return f"""{HISTORY_CTE},
    keys AS (SELECT {value_expr} AS x FROM history GROUP BY {group_key}),
    span AS (SELECT min(x) AS low, max(x) AS high, {width_expr} AS w FROM keys),
    placed AS (
        SELECT if(x = low AND abs(x - (k + 0.5) * w) <= 1e-9, k + 1, k) AS bin
        FROM (SELECT *, floor(x / w)::BIGINT + unnest([0, 1]) AS k FROM keys, span)
        WHERE x > (k - 0.5) * w + 1e-9 AND x <= (k + 0.5) * w + 1e-9),
    bins AS (
        SELECT every.bin, w, count(placed.bin) AS n
        FROM (SELECT unnest(generate_series(min(bin), max(bin))) AS bin FROM placed) every
        LEFT JOIN placed ON placed.bin = every.bin, span
        GROUP BY ALL)"""


def _log_histogram_sql(group_key: str, count_col: str) -> str:
    return f"""
    WITH {_histogram_bins_cte(group_key, "log10(count(*))", "if(high > low, (high - low) / 29, 0.1)")}
    SELECT bin, 10 ^ ((bin - 0.5) * w) AS lo, 10 ^ ((bin + 0.5) * w) AS hi, n AS {count_col} FROM bins"""


RATING_QUALITY_AUDIT = f"""
SELECT count(*) AS n_rows, count(*) - count(rating) AS n_null_rating, count(*) FILTER (NOT {IS_VALID_RATING}) AS n_off_scale,
       count(*) - count(ts) AS n_null_ts,
       count(*) FILTER (item_id NOT IN (SELECT item_id FROM movies)) AS n_unknown_item,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS n_repeated_rows,
       count(*) - count(DISTINCT (user_id, item_id)) AS n_repeated_pairs
FROM ratings
"""

RATING_OVERVIEW = f"""
WITH {HISTORY_CTE}
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       avg(rating) AS mean_rating
FROM history
"""

GLOBAL_MEAN = f"WITH {HISTORY_CTE} SELECT avg(rating) AS mu FROM history"

DISTINCT_COUNTS = f"SELECT n_users, n_items FROM ({RATING_OVERVIEW})"

RATING_DISTRIBUTION = f"""
WITH {HISTORY_CTE}
SELECT rating, count(*) AS n_ratings, (row_number() OVER (ORDER BY count(*) DESC, rating))::INTEGER AS position,
       (SELECT avg(rating) FROM history) AS mu
FROM history GROUP BY rating
"""

MOST_GIVEN_RATINGS = f"SELECT position, rating, n_ratings FROM ({RATING_DISTRIBUTION}) WHERE position <= 5"

RATINGS_PER_KEY = (
    f"WITH {_USER_ITEM_STATS_CTE} SELECT side, key_id, n_ratings FROM sides"
)

ITEM_COUNT_VS_MEAN = f"""
WITH {HISTORY_CTE} SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM history GROUP BY ALL
"""

USER_COUNT_VS_MEAN = f"""
WITH {HISTORY_CTE} SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM history GROUP BY ALL
"""

SPREAD_BY_SUPPORT = f"""
WITH {_USER_ITEM_STATS_CTE}
SELECT side, (2 ^ floor(log2(n_ratings + 0.5)))::BIGINT AS band, count(*) AS n_keys, avg(mean) AS mean_of_means,
       stddev_samp(mean) AS sd_of_means
FROM sides GROUP BY ALL
"""

ITEM_POPULARITY_HISTOGRAM = _log_histogram_sql("item_id", "n_items")

USER_ACTIVITY_LOG_HISTOGRAM = _log_histogram_sql("user_id", "n_users")

USER_ACTIVITY_HISTOGRAM = f"""
WITH {_histogram_bins_cte("user_id", "count(*)", "10")} SELECT bin, 10 * bin - 5 AS lo, 10 * bin + 5 AS hi, n AS n_users FROM bins
"""

TITLE_MEANS = (
    f"WITH {_TITLE_STATS_CTE} SELECT title, mean_item_id, mean_rating FROM titles"
)

TOP_RATED_TITLES = f"""
SELECT *, (rank() OVER (ORDER BY mean_rating DESC))::INTEGER AS title_rank FROM ({TITLE_MEANS}) QUALIFY title_rank <= 10
"""

BOTTOM_RATED_TITLES = f"""
SELECT *, (rank() OVER (ORDER BY mean_rating))::INTEGER AS title_rank FROM ({TITLE_MEANS}) QUALIFY title_rank <= 10
"""

BOTTOM_TITLES_EXACT = f"""
SELECT (row_number() OVER (ORDER BY mean_rating, title NULLS LAST))::INTEGER AS position, *
FROM ({TITLE_MEANS}) QUALIFY position <= 10
"""

MOST_RATED_TITLES = f"""
WITH {_TITLE_STATS_CTE}
SELECT row_number() OVER (ORDER BY n_ratings DESC, title NULLS LAST) AS position, title, n_ratings FROM titles
"""

GENRE_STATS = f"WITH {_GENRE_STATS_CTE} SELECT genre, n_ratings, mean_rating, sd_rating FROM per_genre"

WELL_SUPPORTED_GENRES = f"WITH {_GENRE_STATS_CTE} SELECT genre, n_ratings FROM per_genre WHERE n_ratings > 8"

GENRES_BY_MEAN = f"WITH {_GENRE_STATS_CTE} SELECT genre, mean_rating, {_genre_position_expr('mean_rating')} FROM per_genre"

DISTINCT_GENRE_ITEMS = (
    f"WITH {ENRICHED_CTES} SELECT DISTINCT {GENRE} AS genre, item_id FROM enriched"
)

GENRE_MATCH_COUNTS = f"""
WITH {ENRICHED_CTES}
SELECT position, genre, (SELECT count(*) FROM enriched WHERE contains(genres, genre)) AS n_ratings
FROM (VALUES (1, 'Drama'), (2, 'Comedy'), (3, 'Thriller'), (4, 'Romance')) AS labels(position, genre)
"""

GENRE_RATING_COUNTS = f"WITH {_GENRE_STATS_CTE} SELECT genre, n_ratings, {_genre_position_expr('n_ratings')} FROM per_genre"

GENRE_ITEM_COUNTS = f"WITH {_GENRE_STATS_CTE} SELECT genre, n_items, {_genre_position_expr('n_items')} FROM per_genre"

GENRE_RATINGS_PER_ITEM = f"""
WITH {_GENRE_STATS_CTE} SELECT genre, n_ratings, n_items, ratings_per_item, {_genre_position_expr("ratings_per_item")} FROM per_genre
"""

GENRE_RATING_INTERVAL = f"""
WITH {_GENRE_STATS_CTE}
SELECT genre, n_ratings, mean_rating, sd_rating, mean_rating - 1.96 * sd_rating AS lo,
       mean_rating + 1.96 * sd_rating AS hi, {_genre_position_expr("mean_rating")}
FROM per_genre WHERE n_ratings > 8
"""

RELEASE_YEAR_MEANS = f"""
WITH {ENRICHED_CTES}
SELECT {RELEASE_YEAR} AS release_year, count(*) AS n_ratings, avg(rating) AS mean_rating FROM enriched GROUP BY ALL
"""

AGE_MEANS = f"""
WITH {ENRICHED_CTES}
SELECT {_FEATURE_LABEL_EXPRS["age"]} AS age_at_rating, count(*) AS n_ratings, avg(rating) AS mean_rating FROM enriched GROUP BY ALL
"""

TITLE_MEAN_BOX = _boxplot_stats_sql("title")
USER_MEAN_BOX = _boxplot_stats_sql("user")
GENRE_MEAN_BOX = _boxplot_stats_sql("genre")
RELEASE_YEAR_MEAN_BOX = _boxplot_stats_sql("release_year")
AGE_MEAN_BOX = _boxplot_stats_sql("age")
FEATURE_SPREAD_SUMMARY = _boxplot_stats_sql(
    "title", "user", "genre", "release_year", "age"
)

MEAN_RATING_OUTLIERS = f"""
WITH {_outlier_flags_cte("title", "user")}
SELECT feature, label, n_ratings, mean_rating, side FROM sided WHERE side IS NOT NULL
"""

EXPLORATION_REPORT = (
    f"WITH {_feature_means_cte(*_FEATURE_LABEL_EXPRS)} SELECT * FROM means"
)

FIRST_LOOK_REPORT = f"""
SELECT 'users' AS section, 1 AS position, NULL::VARCHAR AS label, n_users AS n FROM ({RATING_OVERVIEW})
UNION ALL SELECT 'genre', * FROM ({GENRE_MATCH_COUNTS})
UNION ALL SELECT 'title', 1, title, n_ratings FROM ({MOST_RATED_TITLES}) WHERE position = 1
UNION ALL SELECT 'rating', position, printf('%.1f', rating), n_ratings FROM ({MOST_GIVEN_RATINGS})
"""
