"""DuckDB SQL equivalents of the queries in ``scoring``."""

from shelfrank.queries.common_sql import (
    CANDIDATE_ORDER,
    CACHED_RECENTS,
    CATALOG,
    LIVE_SCORES,
    VALID_MESSAGES,
    NEWEST_FIRST,
    SIMILARITIES,
    USABLE_RATINGS,
    candidates,
    scores,
    top_n_sql,
    unrated_in,
)
from shelfrank.queries.predictions_sql import offline_shop_lists

_CANDIDATES_PER_MESSAGE = candidates(
    VALID_MESSAGES, "message_id", unrated_in("ratings")
)

MESSAGE_CANDIDATES = f"SELECT message_id, candidate_id, user_id, similarity, list_rank FROM {_CANDIDATES_PER_MESSAGE}"

SCORE_MESSAGES = f"""
SELECT message_id, candidate_id, list_rank, n_liked, n_disliked, score
FROM {top_n_sql(scores(_CANDIDATES_PER_MESSAGE, "message_id", CACHED_RECENTS), "message_id", CANDIDATE_ORDER)}
"""

LIVE_LIST_OUTCOMES = f"""
SELECT message_id, user_id, product_id, coalesce(c.n, 0)::INT AS n_candidates, coalesce(s.n, 0)::INT AS list_size,
    CASE WHEN product_id NOT IN (SELECT product_id FROM {SIMILARITIES}) THEN 'no_similar_products'
        WHEN n_candidates = 0 THEN 'all_rated'
        WHEN user_id NOT IN (SELECT user_id FROM {CACHED_RECENTS}) THEN 'no_recent_ratings'
        WHEN list_size = 0 THEN 'no_evidence' ELSE 'served' END AS outcome
FROM {VALID_MESSAGES} m
LEFT JOIN (SELECT message_id, count(*) AS n FROM {_CANDIDATES_PER_MESSAGE} GROUP BY 1) c USING (message_id)
LEFT JOIN (SELECT message_id, count(*) AS n FROM ({SCORE_MESSAGES}) GROUP BY 1) s USING (message_id)
"""

_NOT_YET_RATED = f"""{unrated_in("ratings")} AND NOT EXISTS (
    FROM first_sent f WHERE f.user_id = q.user_id AND f.product_id = s.similar_id AND f.message_id <= q.message_id)"""

REPLAY_ONLINE_RECS = f"""
WITH first_sent AS (SELECT user_id, product_id, min(message_id) AS message_id FROM {VALID_MESSAGES} GROUP BY 1, 2),
options AS MATERIALIZED {candidates(VALID_MESSAGES, "message_id", _NOT_YET_RATED)},
pasts AS (
    SELECT message_id, list(product_id) OVER past AS products, list(rating) OVER past AS stars FROM {VALID_MESSAGES}
    WINDOW past AS (PARTITION BY user_id ORDER BY message_id ROWS 20 PRECEDING)),
recents AS MATERIALIZED (SELECT message_id, unnest(products) AS product_id, unnest(stars) AS rating FROM pasts)
SELECT message_id, candidate_id, score FROM {scores("options", "message_id", "recents", "message_id")}
"""

_RATINGS_BY_RECENCY = f"(SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {NEWEST_FIRST}) AS age FROM {USABLE_RATINGS})"

BACKFILL_ONLINE_RECS = f"""
WITH aged AS {_RATINGS_BY_RECENCY},
options AS {candidates("(FROM aged WHERE age = 1)", "user_id", unrated_in("ratings"))}
SELECT user_id, candidate_id AS product_id, list_rank, score
FROM {top_n_sql(scores("options", "user_id", "(FROM aged WHERE age <= 21)"), "user_id", CANDIDATE_ORDER)}
"""

ONLINE_HIT_RATE = f"""
WITH aged AS {_RATINGS_BY_RECENCY},
options AS {candidates("(FROM aged WHERE age = 2)", "user_id", unrated_in("(FROM aged WHERE age > 1)"))},
listed AS {scores("options", "user_id", "(FROM aged WHERE age BETWEEN 2 AND 22)")}
SELECT user_id, product_id AS hidden_product_id, count(candidate_id)::INT AS list_size,
    count(*) FILTER (candidate_id = product_id) > 0 AS hit
FROM aged LEFT JOIN listed USING (user_id)
WHERE age = 1 AND user_id IN (SELECT user_id FROM aged WHERE age = 2)
GROUP BY 1, 2
"""

BLENDED_RECOMMENDATIONS = f"""
WITH showable_live AS (FROM {LIVE_SCORES} s JOIN {CATALOG} c ON c.product_id = s.candidate_id)
SELECT user_id, product_id, list_rank, 'live' AS origin, score, product_name, image_url
FROM {top_n_sql("showable_live", "user_id", CANDIDATE_ORDER)}
UNION ALL SELECT * FROM ({offline_shop_lists(VALID_MESSAGES)}) offline ANTI JOIN showable_live USING (user_id)
"""
