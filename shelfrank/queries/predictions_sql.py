"""DuckDB SQL equivalents of the queries in ``predictions``."""

from shelfrank.queries.common_sql import (
    CATALOG,
    VALID_MESSAGES,
    POSITIVE_PREDICTIONS,
    PRODUCT_VECTORS,
    SIMILAR_PAIRS,
    TOP_PRODUCTS,
    USABLE_RATINGS,
    USER_VECTORS,
    YEARMONTH,
    dot,
    top_n_sql,
)

PREDICT_PAIRS = f"""
SELECT user_id, product_id, {dot("u", "p")} AS prediction
FROM (SELECT DISTINCT user_id, product_id FROM ratings) r
JOIN {USER_VECTORS} u USING (user_id) JOIN {PRODUCT_VECTORS} p USING (product_id)
"""

USER_TOP_PRODUCTS = f"SELECT user_id, product_id, list_rank, score FROM {TOP_PRODUCTS}"

_UNRATED_PREDICTIONS = (
    f"(FROM {POSITIVE_PREDICTIONS} p ANTI JOIN ratings USING (user_id, product_id))"
)

USER_TOP_UNRATED = f"""
SELECT user_id, product_id, list_rank, score FROM {top_n_sql(_UNRATED_PREDICTIONS, "user_id", "score DESC, product_id")}
"""

PRODUCT_TOP_USERS = f"""
SELECT product_id, user_id, list_rank, score FROM {top_n_sql(_UNRATED_PREDICTIONS, "product_id", "score DESC, user_id")}
"""


def offline_shop_lists(extra_users: str) -> str:
    """Build SQL for model recommendations with a popularity fallback, for stored users and ``extra_users``."""
    return f"""
WITH showable AS (FROM {POSITIVE_PREDICTIONS} p SEMI JOIN products USING (product_id)),
modeled AS {top_n_sql("showable", "user_id", "score DESC, product_id")},
counts AS (SELECT product_id, count(*) AS n FROM ratings SEMI JOIN products USING (product_id) GROUP BY 1),
users AS (SELECT user_id FROM ratings UNION SELECT user_id FROM user_factors UNION SELECT user_id FROM {extra_users})
SELECT l.*, product_name, image_url FROM (
    SELECT user_id, product_id, list_rank, 'model' AS origin, score FROM modeled
    UNION ALL SELECT user_id, product_id, list_rank, 'popular', NULL
    FROM users ANTI JOIN modeled USING (user_id) JOIN {top_n_sql("counts", "true", "n DESC, product_id")} hot
        ON user_id IS NOT NULL) l
JOIN {CATALOG} c USING (product_id)
"""


SERVE_WITH_FALLBACK = offline_shop_lists("ratings")

MODEL_ERROR_BY_MONTH = f"""
SELECT yearmonth, count(*) AS n_ratings, count(miss) AS n_scored, avg(miss) AS mean_error, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse
FROM (
    SELECT {YEARMONTH} AS yearmonth, {dot("u", "p")} - rating AS miss
    FROM {USABLE_RATINGS} r LEFT JOIN {USER_VECTORS} u USING (user_id) LEFT JOIN {PRODUCT_VECTORS} p USING (product_id))
GROUP BY 1
"""

RANKING_QUALITY = f"""
SELECT user_id, n_liked, n_hits, n_hits / n_liked AS recall,
    gain / list_sum(list_transform(generate_series(1, least(20, n_liked)), lambda r: 1 / log2(r + 1))) AS ndcg
FROM (
    SELECT user_id, count(*) AS n_liked, count(list_rank) AS n_hits,
        coalesce(sum(1 / log2(list_rank + 1)), 0) AS gain
    FROM (SELECT DISTINCT user_id, product_id FROM {VALID_MESSAGES} WHERE rating > 3) likes
    LEFT JOIN {TOP_PRODUCTS} t USING (user_id, product_id)
    GROUP BY 1)
"""

CATALOG_EXPOSURE = f"""
SELECT p.product_id, count(list_rank) AS n_lists, count(*) FILTER (list_rank = 1) AS n_first, avg(score) AS avg_score,
    (SELECT count(*) FROM ratings r WHERE r.product_id = p.product_id) AS n_ratings
FROM {PRODUCT_VECTORS} p LEFT JOIN {TOP_PRODUCTS} t USING (product_id)
GROUP BY p.product_id
"""

EXPLAIN_RECOMMENDATIONS = f"""
WITH entries AS (SELECT user_id, product_id, list_rank FROM {TOP_PRODUCTS}),
likes AS (SELECT DISTINCT user_id, product_id AS similar_id FROM {USABLE_RATINGS} WHERE rating > 3),
support AS (
    SELECT user_id, product_id, similar_id, score, count(*) OVER (PARTITION BY user_id, product_id) AS n_supporting
    FROM entries JOIN likes USING (user_id) JOIN {SIMILAR_PAIRS} s USING (product_id, similar_id))
SELECT user_id, product_id, list_rank, coalesce(n_supporting, 0) AS n_supporting, similar_id AS because_id,
    score AS similarity
FROM entries LEFT JOIN {top_n_sql("support", "user_id, product_id", "round(score, 9) DESC, similar_id", 1, "place")} best
    USING (user_id, product_id)
"""
