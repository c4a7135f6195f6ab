"""DuckDB SQL equivalents of the queries in ``similarity``."""

from shelfrank.queries.common_sql import (
    SIMILAR_PAIRS,
    SIMILARITIES,
    USABLE_RATINGS,
    product_labels,
    top_n_sql,
)

_SIMILARITY_ORDER = "round(score, 9) DESC, similar_id"

SIMILAR_PRODUCTS = f"SELECT * FROM {SIMILAR_PAIRS}"

NEAREST_PRODUCTS = f"""
SELECT product_id, similar_id, list_rank, score FROM {top_n_sql(SIMILAR_PAIRS, "product_id", _SIMILARITY_ORDER)}
"""

NEIGHBOR_EDGES = f"""
SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY score DESC, similar_id)::INT AS list_rank
FROM {SIMILARITIES}
"""

AUDIT_NEIGHBORS = f"""
WITH sim AS {SIMILARITIES},
lists AS (
    SELECT product_id, len(recs) AS n_entries,
        n_entries - len(list_filter(recs, lambda e: e.product_id IS NOT NULL AND isfinite(e.score))) AS n_broken
    FROM product_neighbors)
SELECT l.*, count(s.score) AS n_neighbors, count(*) FILTER (s.similar_id = l.product_id) > 0 AS has_self,
    count(*) FILTER (s.similar_id <> l.product_id AND s.score <= 0.6) AS n_low,
    count(*) FILTER (s.similar_id <> l.product_id AND m.score IS NULL) AS n_one_way,
    count(*) FILTER (s.similar_id <> l.product_id AND abs(s.score - m.score) > 1e-9) AS n_unequal
FROM lists l
LEFT JOIN sim s ON s.product_id = l.product_id
LEFT JOIN sim m ON m.product_id = s.similar_id AND m.similar_id = s.product_id
GROUP BY 1, 2, 3
"""

REFRESH_NEIGHBORS = f"""
SELECT product_id, similar_id, o.score AS old_score, n.score AS new_score,
    CASE WHEN o.score IS NULL THEN 'inserted' WHEN n.score IS NULL THEN 'deleted'
        WHEN abs(o.score - n.score) <= 1e-6 THEN 'unchanged' ELSE 'updated' END AS change_kind
FROM {SIMILARITIES} o FULL JOIN ({NEAREST_PRODUCTS}) n USING (product_id, similar_id)
"""

CO_LIKED_PRODUCTS = f"""
WITH fans AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT user_id, product_id FROM {USABLE_RATINGS} WHERE rating > 3)),
pairs AS (
    SELECT a.product_id, b.product_id AS similar_id, count(*) AS n_common, n_common / sqrt(a.n * b.n) AS score
    FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.n, b.n HAVING count(*) >= 3)
SELECT product_id, similar_id, list_rank, n_common, score FROM {top_n_sql("pairs", "product_id", _SIMILARITY_ORDER)}
"""

COLD_PRODUCT_NEIGHBORS = f"""
WITH tags AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n,
        product_id IN (SELECT product_id FROM product_neighbors) AS warm
    FROM {product_labels("tags")}),
pairs AS (
    SELECT a.product_id, b.product_id AS similar_id, count(*) AS n_common, n_common / sqrt(a.n * b.n) AS score
    FROM tags a JOIN tags b ON a.label = b.label AND NOT a.warm AND b.warm
    GROUP BY a.product_id, b.product_id, a.n, b.n HAVING round(score, 9) > 0.6)
SELECT product_id, similar_id, list_rank, n_common, score FROM {top_n_sql("pairs", "product_id", _SIMILARITY_ORDER)}
"""

PRODUCT_FAMILIES = f"""
WITH RECURSIVE one_way AS (SELECT product_id AS a, similar_id AS b FROM {SIMILARITIES} WHERE score > 0.6),
links AS (SELECT a, b FROM one_way UNION SELECT b, a FROM one_way),
members AS (SELECT product_id FROM product_neighbors UNION SELECT a FROM links),
reached(origin, product_id) AS (
    SELECT product_id, product_id FROM members WHERE NOT EXISTS (FROM links WHERE a = product_id AND b < a)
    UNION SELECT origin, b FROM reached JOIN links ON a = product_id)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size
FROM (SELECT product_id, min(origin) AS family_id FROM reached GROUP BY 1)
"""

SUCCESSIVE_RATING_SIMILARITY = f"""
SELECT r.*, coalesce(s.score, 0) AS similarity
FROM (
    SELECT rating_id, user_id, product_id,
        lag(product_id) OVER (PARTITION BY user_id ORDER BY rated_at NULLS FIRST, rating_id) AS previous_product_id
    FROM {USABLE_RATINGS}) r
LEFT JOIN {SIMILARITIES} s ON s.product_id = r.previous_product_id AND s.similar_id = r.product_id
WHERE previous_product_id IS NOT NULL
"""
