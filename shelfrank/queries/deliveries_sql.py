"""DuckDB reference SQL for the queries in ``deliveries``."""

from shelfrank.queries.common_sql import (
    CACHED_RECENTS,
    CATALOG,
    DATE,
    MEAN_RATING,
    NEWEST_FIRST,
    USABLE_RATINGS,
    VALID_PRODUCT_LINES,
    VALID_RATING_LINES,
    parsed_product_lines,
    parsed_rating_lines,
    top_n_sql,
)

REJECTED_LINES = f"""
SELECT source_name, line_id, outcome AS reason, line_text FROM (
    SELECT 'product_lines' AS source_name, line_id, outcome, line_text FROM {parsed_product_lines()}
    UNION ALL SELECT 'rating_lines', line_id, outcome, line_text FROM {parsed_rating_lines()}
    UNION ALL SELECT 'legacy_rating_lines', line_id, outcome, line_text
    FROM {parsed_rating_lines("legacy_rating_lines", "::")})
WHERE outcome NOT IN ('ok', 'empty')
"""

STRICT_FILE_LOAD = f"""
SELECT source_name, file_name, count(*) AS n_lines, count(*) FILTER (bad) AS n_bad,
    min(line_id) FILTER (bad) AS first_bad_line_id, n_bad = 0 AS accepted
FROM (
    SELECT 'product_lines' AS source_name, file_name, line_id, line_text <> '' AND outcome <> 'ok' AS bad
    FROM {parsed_product_lines("rtrim(line_text, '^')")}
    UNION ALL SELECT 'rating_lines', file_name, line_id, line_text <> '' AND outcome <> 'ok'
    FROM {parsed_rating_lines(text="rtrim(line_text, ',')")})
GROUP BY 1, 2
"""

MERGE_PRODUCTS = f"""
WITH stored AS (SELECT product_id, product_name, image_url, categories, tags FROM {CATALOG}),
sent AS (
    SELECT product_id, product_name, image_url, categories, tags
    FROM {top_n_sql(VALID_PRODUCT_LINES, "product_id", "line_id DESC", 1)}),
changed AS (FROM sent EXCEPT FROM stored)
SELECT *, CASE WHEN product_id IN (SELECT product_id FROM stored) THEN 'updated' ELSE 'inserted' END AS change_kind
FROM changed
UNION ALL SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING (product_id)
"""

MERGE_RATINGS = f"""
WITH records AS (
    SELECT user_id, product_id, rating, rated_at, 0 AS source, rating_id AS id FROM {USABLE_RATINGS}
    UNION ALL SELECT user_id, product_id, rating, rated_at, 1, line_id FROM {VALID_RATING_LINES})
SELECT w.user_id, w.product_id, w.rating, w.rated_at,
    CASE WHEN s.rating_id IS NULL THEN 'inserted'
        WHEN w.rating <> s.rating OR w.rated_at IS DISTINCT FROM s.rated_at THEN 'updated'
        ELSE 'unchanged' END AS change_kind
FROM {top_n_sql("records", "user_id, product_id", "rated_at DESC NULLS LAST, source DESC, id DESC", 1)} w
LEFT JOIN {top_n_sql(USABLE_RATINGS, "user_id, product_id", NEWEST_FIRST, 1)} s USING (user_id, product_id)
"""

VALIDATE_RATINGS = f"""
SELECT rating_id, 'null_user' AS problem FROM ratings WHERE user_id IS NULL
UNION ALL SELECT rating_id, 'null_product' FROM ratings WHERE product_id IS NULL
UNION ALL SELECT rating_id, 'null_rating' FROM ratings WHERE rating IS NULL
UNION ALL SELECT rating_id, 'non_finite_rating' FROM ratings WHERE NOT isfinite(rating)
UNION ALL SELECT rating_id, 'off_scale' FROM ratings WHERE isfinite(rating) AND (rating < 1 OR rating > 5)
UNION ALL SELECT rating_id, 'bad_time' FROM ratings WHERE {DATE} IS NULL
UNION ALL SELECT rating_id, 'unlisted_product' FROM ratings ANTI JOIN products USING (product_id)
    WHERE product_id IS NOT NULL
UNION ALL SELECT rating_id, 'repeated' FROM ratings
    QUALIFY rating_id > min(rating_id) OVER (PARTITION BY user_id, product_id, rating, rated_at)
"""

LATEST_RATINGS = f"""
SELECT user_id, product_id, rating_id, rating, rated_at, count(*) OVER pair AS n_versions FROM {USABLE_RATINGS}
WINDOW pair AS (PARTITION BY user_id, product_id)
QUALIFY row_number() OVER (pair ORDER BY {NEWEST_FIRST}) = 1
"""

RATING_MATRIX_PROFILE = f"""
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT product_id) AS n_products,
    count(DISTINCT (user_id, product_id)) AS n_rated_pairs, n_users * n_products AS n_all_pairs,
    n_rated_pairs / nullif(n_all_pairs, 0) AS density
FROM {USABLE_RATINGS}
"""

USER_RATING_PROFILES = f"""
SELECT user_id, list_sort(list(DISTINCT product_id)) AS rated_products, count(*) AS n_ratings,
    count(*) FILTER (isfinite(rating) AND rating > 3) AS n_liked,
    count(*) FILTER (isfinite(rating) AND rating <= 3) AS n_disliked, {MEAN_RATING} AS avg_rating
FROM ratings WHERE user_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY user_id
"""

IMPORT_RECENT_LISTS = f"SELECT * FROM {CACHED_RECENTS}"

BUILD_RECENT_LISTS = f"""
SELECT 'userId:' || user_id AS list_key, list_pos, product_id, rating, product_id || ':' || rating AS entry
FROM {top_n_sql(USABLE_RATINGS, "user_id", NEWEST_FIRST, 21, "list_pos")}
"""
