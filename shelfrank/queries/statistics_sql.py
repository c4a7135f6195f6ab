"""DuckDB SQL equivalents of the queries in ``statistics``."""

from shelfrank.queries.common_sql import (
    CATALOG,
    DATE,
    MEAN_RATING,
    POSITIVE_PREDICTIONS,
    USABLE_RATINGS,
    VALID_PRODUCT_LINES,
    VALID_RATING_LINES,
    YEARMONTH,
    product_labels,
    top_n_sql,
)

RATING_STATISTICS = f"""
SELECT m.*, total_count, avg_rating
FROM (SELECT product_id, {YEARMONTH} AS yearmonth, count(*) AS month_count FROM ratings GROUP BY 1, 2) m
JOIN (SELECT product_id, count(*) AS total_count, {MEAN_RATING} AS avg_rating FROM ratings GROUP BY 1) p
    ON m.product_id IS NOT DISTINCT FROM p.product_id
"""

MONTHLY_COUNTS_WEEK_YEAR = f"""
SELECT product_id,
    CASE WHEN year(day) <= 9998 THEN strftime(day + (6 - dayofweek(day))::INT, '%Y') || strftime(day, '%m') END
        AS yearmonth,
    count(*) AS n_ratings
FROM (SELECT product_id, {DATE} AS day FROM ratings)
GROUP BY 1, 2
"""

REFRESH_STATISTICS = f"""
SELECT product_id, {YEARMONTH} AS yearmonth, count(*) AS n_ratings, count(*) FILTER (added) AS n_added,
    avg(rating) AS avg_rating
FROM (
    SELECT product_id, rating, rated_at, false AS added FROM {USABLE_RATINGS}
    UNION ALL SELECT product_id, rating, rated_at, true FROM {VALID_RATING_LINES})
GROUP BY 1, 2
"""

FILES_TO_SCOREBOARD = f"""
SELECT product_id, product_name, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users,
    avg(rating) AS avg_rating
FROM {top_n_sql(VALID_PRODUCT_LINES, "product_id", "line_id DESC", 1)} p
FULL JOIN {VALID_RATING_LINES} r USING (product_id)
GROUP BY 1, 2
"""

PURGE_DOMINANT_ACCOUNTS = f"""
WITH dominant AS (
    SELECT user_id, true AS purged FROM ratings WHERE user_id IS NOT NULL
    GROUP BY 1 HAVING 200 * count(*) >= (SELECT count(*) FROM ratings))
SELECT product_id, count(purged) AS n_removed, count(*) - count(purged) AS n_ratings, {MEAN_RATING} AS avg_before,
    {MEAN_RATING} FILTER (purged IS NULL) AS avg_rating
FROM ratings LEFT JOIN dominant USING (user_id) GROUP BY 1
"""

DOCUMENTS_PER_COLLECTION = f"""
SELECT 'Product' AS collection, count(DISTINCT product_id) AS count FROM products
UNION ALL SELECT 'Rating', count(*) FROM ratings
UNION ALL SELECT unnest(['RateMoreProducts', 'AverageProducts']), count(*)
    FROM (SELECT DISTINCT product_id FROM ratings)
UNION ALL SELECT 'RateMoreRecentlyProducts', count(*) FROM ({RATING_STATISTICS})
UNION ALL SELECT 'ProductRecs', count(*) FROM product_neighbors
UNION ALL SELECT 'UserRecs', count(DISTINCT user_id) FROM {POSITIVE_PREDICTIONS}
UNION ALL SELECT 'StreamRecs', count(DISTINCT user_id) FROM {USABLE_RATINGS}
"""

MOST_RATED_PRODUCTS = f"""
WITH totals AS (
    SELECT product_id, count(*) AS n_ratings, {MEAN_RATING} AS avg_rating FROM ratings
    WHERE product_id IS NOT NULL GROUP BY 1)
SELECT product_id, list_rank, n_ratings, avg_rating, product_name
FROM {top_n_sql("totals", "true", "n_ratings DESC, product_id")} t LEFT JOIN {CATALOG} c USING (product_id)
"""

_MONTHLY_COUNTS = f"""
SELECT product_id, date_trunc('month', {DATE}) AS month, strftime(month, '%Y%m') AS yearmonth, count(*) AS n_ratings
FROM ratings WHERE product_id IS NOT NULL AND {DATE} IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_TOP_PRODUCTS = f"""
WITH shares AS (SELECT *, n_ratings / sum(n_ratings) OVER (PARTITION BY month) AS month_share FROM ({_MONTHLY_COUNTS}))
SELECT yearmonth, product_id, list_rank, n_ratings, month_share
FROM {top_n_sql("shares", "month", "n_ratings DESC, product_id")}
"""

TRENDING_PRODUCTS = f"""
WITH monthly AS ({_MONTHLY_COUNTS}),
gains AS (
    SELECT m.*, coalesce(p.n_ratings, 0) AS n_previous, m.n_ratings - n_previous AS gain
    FROM monthly m LEFT JOIN monthly p ON p.product_id = m.product_id AND p.month = m.month - INTERVAL 1 MONTH
    WHERE gain > 0)
SELECT yearmonth, product_id, list_rank, n_ratings, n_previous, gain
FROM {top_n_sql("gains", "month", "gain DESC, product_id")}
"""

CATEGORY_TOP_RATED = f"""
WITH entrants AS (
    SELECT label AS category, product_id, avg(rating) AS avg_rating, count(*) AS n_ratings
    FROM {product_labels("categories")} l JOIN ratings USING (product_id) WHERE isfinite(rating) GROUP BY 1, 2)
SELECT category, product_id, list_rank, avg_rating, n_ratings
FROM {top_n_sql("entrants", "category", "round(avg_rating, 9) DESC, n_ratings DESC, product_id")}
"""

TAG_STATISTICS = f"""
SELECT label AS tag, count(DISTINCT product_id) AS n_products, count(rating) AS n_ratings,
    count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM {product_labels("tags")} l LEFT JOIN {USABLE_RATINGS} r USING (product_id)
GROUP BY 1
"""
