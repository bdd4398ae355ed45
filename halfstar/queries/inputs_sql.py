"""Shared fragments for the DuckDB reference SQL. They follow the definitions literally and are not optimized."""

IS_VALID_RATING = "rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)"
HISTORY_CTE = f"history AS (SELECT * FROM ratings WHERE {IS_VALID_RATING})"
PROBE_CTE = f"probe AS (SELECT * FROM probe_ratings WHERE {IS_VALID_RATING})"
FEED_CTE = f"""feed AS (
    SELECT DISTINCT * FROM rating_feed WHERE {IS_VALID_RATING} AND user_id IS NOT NULL AND item_id IS NOT NULL)"""
ENRICHED_CTES = f"{HISTORY_CTE}, enriched AS (SELECT * FROM history LEFT JOIN movies USING (item_id))"

GENRE = "unnest(coalesce(string_split(genres, '|'), [NULL]))"
_TITLE_YEAR_PATTERN = r"'(?s)^(.+)[[:space:]]\(([0-9]{4})\)$'"
TITLE_NAME = rf"regexp_replace(title, {_TITLE_YEAR_PATTERN}, '\1')"
RELEASE_YEAR = f"try_cast(regexp_extract(title, {_TITLE_YEAR_PATTERN}, 2) AS INTEGER)"
RATE_DATE = "CASE WHEN ts BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(ts * 1000000)::DATE END"
RATE_YEAR = f"year({RATE_DATE})::INTEGER"


def parse_id_sql(expr: str) -> str:
    """Build an expression that parses ``expr`` as an ID, or NULL if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[0-9]{{1,18}} *') THEN try_cast({expr} AS BIGINT) END"


def parse_decimal_sql(expr: str) -> str:
    """Build an expression that parses ``expr`` as an unsigned decimal, or NULL if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[0-9]+([.][0-9]+)? *') THEN try_cast({expr} AS DOUBLE) END"


def parse_number_sql(expr: str) -> str:
    """Build an expression that parses ``expr`` as a finite signed number, or NULL if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def parse_movie_fields_sql(source: str) -> str:
    """Build a query that parses ``item_id``, ``title`` and ``genres`` from the raw lines in ``source``."""
    return f"""
    SELECT * EXCLUDE (f), {parse_id_sql("f[1]")} AS item_id, coalesce(f[2], '') AS title,
           coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT *, string_split(raw_line, '::') AS f FROM {source})"""


def is_warm_sql(train_source: str) -> str:
    """Build a predicate that checks whether the row's user and movie both appear in ``train_source``."""
    return f"(user_id IN (SELECT user_id FROM {train_source}) AND item_id IN (SELECT item_id FROM {train_source}))"


def stratified_sample_sql(source: str, denominator: int, seed: int) -> str:
    """Build a query that adds ``stratum`` and flags ``1 / denominator`` of each stratum, rounded up, as ``held_out``."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY stratum
                  ORDER BY md5(concat_ws(':', {seed}, user_id, item_id, ts, (rating * 2)::INTEGER)))
              <= (count(*) OVER (PARTITION BY stratum) + {denominator - 1}) // {denominator} AS held_out
    FROM (SELECT r.*, (SELECT count(DISTINCT cut)
                       FROM (SELECT min(rating) AS low, unnest(quantile_cont(rating, [0.25, 0.5, 0.75])) AS cut
                             FROM {source})
                       WHERE low < cut AND cut < r.rating)::INTEGER AS stratum
          FROM {source} r)"""


def holdout_ctes(source: str) -> str:
    """Build the ``outer_split`` (all rows, labelled by ``split``) and ``dev`` CTEs."""
    return f"""
    outer_draw AS MATERIALIZED ({stratified_sample_sql(source, 10, 1)}),
    outer_split AS (
        SELECT * EXCLUDE (stratum, held_out),
               if(held_out AND {is_warm_sql("outer_draw WHERE NOT held_out")}, 'validation', 'dev') AS split
        FROM outer_draw),
    dev AS (SELECT * EXCLUDE (split) FROM outer_split WHERE split = 'dev')"""


def train_test_ctes(source: str) -> str:
    """Build the ``inner_split`` (all rows, labelled by ``split``), ``train`` and ``test`` CTEs."""
    return f"""
    inner_draw AS MATERIALIZED ({stratified_sample_sql(source, 5, 1992)}),
    train AS (SELECT * EXCLUDE (stratum, held_out) FROM inner_draw WHERE NOT held_out),
    inner_split AS (
        SELECT * EXCLUDE (stratum, held_out),
               CASE WHEN NOT held_out THEN 'train' WHEN {is_warm_sql("train")} THEN 'test' ELSE 'dropped' END AS split
        FROM inner_draw),
    test AS (SELECT * EXCLUDE (split) FROM inner_split WHERE split = 'test')"""


def biases(source: str, item_lambda: float = 4.75, user_lambda: float = 4.75) -> str:
    """Build the ``overall`` (global mean), ``item_bias`` and ``user_bias`` CTEs, fitted on ``source``."""
    return f"""
    overall AS (SELECT avg(rating) AS mu, count(*) AS n FROM {source}),
    item_bias AS (
        SELECT item_id, count(*) AS n_i, sum(rating - mu) / (count(*) + {item_lambda}) AS b_i
        FROM {source}, overall GROUP BY item_id),
    user_bias AS (
        SELECT user_id, count(*) AS n_u, sum(rating - mu - b_i) / (count(*) + {user_lambda}) AS b_u
        FROM {source} JOIN item_bias USING (item_id), overall GROUP BY user_id)"""


def residuals_sql(source: str) -> str:
    """Build a query that adds the :func:`biases` terms and ``residual``, dropping unknown users and movies."""
    return f"""
    SELECT *, rating - mu - b_i - b_u AS residual
    FROM {source} JOIN item_bias USING (item_id) JOIN user_bias USING (user_id), overall"""


MODEL_TERMS = """
SELECT 'mean' AS term, NULL::BIGINT AS key_id, n AS n_ratings, mu AS value FROM overall WHERE n > 0
UNION ALL SELECT 'item', * FROM item_bias
UNION ALL SELECT 'user', * FROM user_bias
"""
