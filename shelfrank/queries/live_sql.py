"""DuckDB reference SQL for the queries in ``live``."""

from shelfrank.queries.common_sql import (
    CANDIDATE_ORDER,
    CACHED_RECENTS,
    CATALOG,
    DATE,
    LATEST_MESSAGES,
    LIVE_SCORES,
    MEAN_RATING,
    VALID_MESSAGES,
    PARSED_MESSAGES,
    PRODUCT_VECTORS,
    SIMILAR_PAIRS,
    SIMILARITIES,
    USABLE_RATINGS,
    USER_VECTORS,
    VALID_RATING_LINES,
    YEARMONTH,
    candidates,
    dot,
    scores,
    top_n_sql,
    unrated_in,
)
from shelfrank.queries.live import MATRIX_SWAP_TIME

ONLINE_RECOMMENDATIONS = f"""
SELECT user_id, candidate_id AS product_id, message_id, score
FROM {LATEST_MESSAGES} m LEFT JOIN {LIVE_SCORES} s USING (user_id)
"""

STREAM_RECENT_RATINGS = f"""
SELECT user_id, list_pos, message_id, product_id, rating, rated_at
FROM {top_n_sql(VALID_MESSAGES, "user_id", "rated_at DESC, message_id DESC", 21, "list_pos")}
"""

STREAM_STATEFUL_RECS = f"""
WITH recents AS ({STREAM_RECENT_RATINGS}),
newest AS (FROM recents WHERE list_pos = 1),
options AS {candidates("newest", "user_id", unrated_in("ratings") + " AND " + unrated_in(VALID_MESSAGES))}
SELECT user_id, candidate_id AS product_id, score
FROM newest LEFT JOIN {scores("options", "user_id", "recents")} s USING (user_id)
"""

STREAM_INGEST_MESSAGES = f"""
SELECT message_id, outcome, m.user_id, m.product_id, m.rating, m.rated_at
FROM {PARSED_MESSAGES} p LEFT JOIN {VALID_MESSAGES} m USING (message_id)
"""

STREAM_DISTINCT_RATINGS = (
    f"SELECT DISTINCT user_id, product_id, rating, rated_at FROM {VALID_MESSAGES}"
)

STREAM_UPSERT_RATINGS = f"""
WITH records AS (
    SELECT user_id, product_id, rating, rated_at, 'store' AS origin, rating_id AS id FROM {USABLE_RATINGS}
    UNION ALL SELECT user_id, product_id, rating, rated_at, 'stream', message_id FROM {VALID_MESSAGES})
SELECT user_id, product_id, rating, rated_at, origin
FROM {top_n_sql("records", "user_id, product_id", "rated_at DESC NULLS LAST, origin = 'stream' DESC, id DESC", 1)}
"""

STREAM_ENRICH_MESSAGES = f"""
SELECT message_id, user_id, product_id, rating, product_name,
    EXISTS (FROM ratings r WHERE r.user_id = m.user_id AND r.product_id = m.product_id) AS rated_before,
    {dot("u", "p")} AS prediction
FROM {VALID_MESSAGES} m LEFT JOIN {CATALOG} c USING (product_id)
LEFT JOIN {USER_VECTORS} u USING (user_id) LEFT JOIN {PRODUCT_VECTORS} p USING (product_id)
"""

STREAM_STATISTICS = f"""
SELECT product_id, count(*) AS n_ratings, count(*) FILTER (streamed) AS n_streamed, {MEAN_RATING} AS avg_rating
FROM (
    SELECT product_id, rating, false AS streamed FROM ratings WHERE product_id IS NOT NULL
    UNION ALL SELECT product_id, rating, true FROM {VALID_MESSAGES})
GROUP BY 1
"""

STREAM_HOURLY_TOP_PRODUCTS = f"""
WITH counts AS (
    SELECT rated_at // 3600 * 3600 AS hour_start, product_id, count(*) AS n_ratings, avg(rating) AS avg_rating
    FROM {VALID_MESSAGES} WHERE {DATE} IS NOT NULL GROUP BY 1, 2)
SELECT hour_start, product_id, list_rank, n_ratings, avg_rating
FROM {top_n_sql("counts", "hour_start", "n_ratings DESC, product_id")}
"""

STREAM_SERVED_LISTS = f"""
WITH sent AS (FROM {top_n_sql(VALID_MESSAGES, "user_id", "message_id DESC", 21, "list_pos")}),
recents AS (
    SELECT user_id, product_id, rating FROM sent
    UNION ALL SELECT user_id, product_id, rating FROM {CACHED_RECENTS} c
    WHERE list_pos + (SELECT count(*) FROM sent WHERE sent.user_id = c.user_id) <= 21),
options AS {candidates(LATEST_MESSAGES, "user_id", unrated_in("ratings") + " AND " + unrated_in(VALID_MESSAGES))},
lists AS (
    SELECT user_id, list({{'product_id': candidate_id, 'score': score}} ORDER BY {CANDIDATE_ORDER}) AS recs
    FROM {scores("options", "user_id", "recents")} GROUP BY 1)
SELECT user_id, message_id, coalesce(recs, []) AS recs FROM {LATEST_MESSAGES} m LEFT JOIN lists USING (user_id)
"""

STATISTICS_IN_FORCE = f"""
WITH records AS (
    SELECT user_id, product_id, rating, rated_at, 1 AS source, rating_id AS id FROM {USABLE_RATINGS}
    UNION ALL SELECT user_id, product_id, rating, rated_at, 2, line_id FROM {VALID_RATING_LINES}
    UNION ALL SELECT user_id, product_id, rating, rated_at, 3, message_id FROM {VALID_MESSAGES}),
in_force AS (FROM {top_n_sql("records", "user_id, product_id", "rated_at DESC NULLS LAST, source DESC, id DESC", 1)}),
months AS (
    SELECT product_id, {YEARMONTH} AS yearmonth, count(*) AS month_count,
        count(*) FILTER (source = 2) AS n_delivered, count(*) FILTER (source = 3) AS n_streamed
    FROM in_force GROUP BY 1, 2),
totals AS (SELECT product_id, count(*) AS total_count, avg(rating) AS avg_rating FROM in_force GROUP BY 1)
FROM months JOIN totals USING (product_id)
"""


def _candidates_for_version(version: int, matrix: str, comparison_op: str) -> str:
    requests = f"(FROM {LATEST_MESSAGES} WHERE epoch(received_at) {comparison_op} {MATRIX_SWAP_TIME})"
    candidates_sql = candidates(
        requests, "user_id", unrated_in("ratings"), matrix, by="round(similarity, 9)"
    )
    return f"SELECT user_id, candidate_id, message_id, {version} AS matrix_version, similarity FROM {candidates_sql}"


STREAM_MATRIX_SWAP = f"{_candidates_for_version(1, SIMILARITIES, '<')} UNION ALL {_candidates_for_version(2, SIMILAR_PAIRS, '>=')}"
