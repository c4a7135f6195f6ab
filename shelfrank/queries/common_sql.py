"""Shared SQL fragments for the DuckDB reference queries. They favor readability over performance."""


def trim(text: str) -> str:
    """Strip characters up to U+0020 from both ends."""
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def parse_integer(text: str) -> str:
    """Parse a 64-bit integer, yielding null if invalid."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def parse_decimal(text: str) -> str:
    """Parse a finite decimal number, yielding null if invalid."""
    number = f"TRY_CAST({text} AS DOUBLE)"
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({number}) THEN {number} END"


def split_and_trim(text: str, separator: str) -> str:
    """Split a string into a list of trimmed fields."""
    return f"list_transform(string_split({text}, '{separator}'), lambda field: {trim('field')})"


RATING_FIELDS = f"""{parse_integer("fields[1]")} AS user_id, {parse_integer("fields[2]")} AS product_id,
    {parse_decimal("fields[3]")} AS rating, {parse_integer("fields[4]")} AS rated_at"""
RATING_REJECT_REASON = """CASE WHEN len(fields) < 4 THEN 'too_few_fields' WHEN user_id IS NULL THEN 'bad_user'
    WHEN product_id IS NULL THEN 'bad_product' WHEN rating IS NULL THEN 'bad_rating'
    WHEN rated_at IS NULL THEN 'bad_time' ELSE 'ok' END"""


def parsed_rating_lines(
    table: str = "rating_lines", separator: str = ",", text: str = "line_text"
) -> str:
    """Select rating lines with their typed fields and parse ``outcome``."""
    return f"""(
SELECT *, CASE WHEN {trim("line_text")} = '' THEN 'empty' ELSE {RATING_REJECT_REASON} END AS outcome
FROM (SELECT *, {RATING_FIELDS} FROM (SELECT *, {split_and_trim(text, separator)} AS fields FROM {table}))
)"""


def parsed_product_lines(text: str = "line_text") -> str:
    """Select product lines with their catalog fields and parse ``outcome``."""
    return f"""(
SELECT *, CASE WHEN {trim("line_text")} = '' THEN 'empty' WHEN len(fields) < 7 THEN 'too_few_fields'
    WHEN product_id IS NULL THEN 'bad_product' ELSE 'ok' END AS outcome
FROM (
    SELECT *, {parse_integer("fields[1]")} AS product_id, fields[2] AS product_name, fields[5] AS image_url,
        fields[6] AS categories, fields[7] AS tags
    FROM (SELECT *, {split_and_trim(text, "^")} AS fields FROM product_lines))
)"""


def product_labels(column: str) -> str:
    """Select one row per catalog product and distinct ``label`` in the given column."""
    return f"""(
SELECT DISTINCT * FROM (SELECT product_id, unnest({split_and_trim(column, "|")}) AS label FROM {CATALOG})
WHERE label <> ''
)"""


def valid_vectors(table: str) -> str:
    """Select the rows of a factor table that have exactly ten features, all finite, cast to doubles."""
    return f"""(
SELECT * REPLACE (features::DOUBLE[] AS features) FROM {table}
WHERE len(features) = 10 AND len(list_filter(features, lambda x: isfinite(x))) = 10
)"""


def dot(left: str, right: str) -> str:
    """Compute the dot product of the ``features`` of two tables, summed from left to right."""
    return (
        "("
        + " + ".join(
            f"{left}.features[{i}] * {right}.features[{i}]" for i in range(1, 11)
        )
        + ")"
    )


def top_n_sql(
    source: str,
    group_by: str,
    order_by: str,
    count: int = 20,
    rank_col: str = "list_rank",
) -> str:
    """Select the first ``count`` rows of each group, with a 1-based rank in ``rank_col``."""
    ranked_sql = f"SELECT *, row_number() OVER (PARTITION BY {group_by} ORDER BY {order_by}) AS {rank_col} FROM {source}"
    return f"(SELECT * REPLACE ({rank_col}::INT AS {rank_col}) FROM ({ranked_sql}) WHERE {rank_col} <= {count})"


DATE = "(CASE WHEN rated_at BETWEEN 0 AND 253402300799 THEN DATE '1970-01-01' + (rated_at // 86400)::INT END)"
YEARMONTH = f"strftime({DATE}, '%Y%m')"
MEAN_RATING = "avg(CASE WHEN isfinite(rating) THEN rating END)"
NEWEST_FIRST = "rated_at DESC NULLS LAST, rating_id DESC"

USABLE_RATINGS = "(SELECT * FROM ratings WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND isfinite(rating))"
CATALOG = top_n_sql(
    "(SELECT * FROM products WHERE product_id IS NOT NULL)",
    "product_id",
    "listing_id DESC",
    1,
    "age",
)
VALID_RATING_LINES = f"(SELECT * FROM {parsed_rating_lines()} WHERE outcome = 'ok')"
VALID_PRODUCT_LINES = f"(SELECT * FROM {parsed_product_lines()} WHERE outcome = 'ok')"

PARSED_MESSAGES = f"""(
SELECT *, CASE WHEN coalesce(payload, '') = '' THEN 'empty' ELSE {RATING_REJECT_REASON} END AS outcome
FROM (SELECT *, {RATING_FIELDS} FROM (SELECT *, string_split(payload, '|') AS fields FROM rating_messages))
)"""
VALID_MESSAGES = f"""(
SELECT message_id, received_at, user_id, product_id, rating, rated_at FROM {PARSED_MESSAGES} WHERE outcome = 'ok'
)"""
LATEST_MESSAGES = top_n_sql(VALID_MESSAGES, "user_id", "message_id DESC", 1, "age")

CACHED_RECENTS = f"""(
SELECT * FROM (
    SELECT user_id, list_pos::INT AS list_pos, {parse_integer("fields[1]")} AS product_id, {parse_decimal("fields[2]")} AS rating
    FROM (
        SELECT *, {split_and_trim("entry", ":")} AS fields
        FROM (
            SELECT TRY_CAST(list_key[8:] AS BIGINT) AS user_id, unnest(entries) AS entry,
                generate_subscripts(entries, 1) AS list_pos
            FROM recent_lists WHERE regexp_full_match(list_key, 'userId:(0|-?[1-9][0-9]*)'))
        WHERE list_pos <= 21))
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND rating IS NOT NULL
)"""

SIMILARITIES = """(
SELECT product_id, entry.product_id AS similar_id, arg_max(entry.score, position) AS score
FROM (SELECT product_id, unnest(recs) AS entry, generate_subscripts(recs, 1) AS position FROM product_neighbors)
WHERE entry.product_id IS NOT NULL AND isfinite(entry.score)
GROUP BY 1, 2
)"""

USER_VECTORS = valid_vectors("user_factors")
PRODUCT_VECTORS = valid_vectors("product_factors")
POSITIVE_PREDICTIONS = f"""(
SELECT user_id, product_id, {dot("u", "p")} AS score
FROM {USER_VECTORS} u JOIN {PRODUCT_VECTORS} p ON {dot("u", "p")} > 0
)"""
TOP_PRODUCTS = top_n_sql(POSITIVE_PREDICTIONS, "user_id", "score DESC, product_id")

_NONZERO_VECTORS = f"(SELECT *, sqrt({dot('v', 'v')}) AS length FROM {PRODUCT_VECTORS} v WHERE length > 0)"
SIMILAR_PAIRS = f"""(
SELECT a.product_id, b.product_id AS similar_id, {dot("a", "b")} / (a.length * b.length) AS score
FROM {_NONZERO_VECTORS} a JOIN {_NONZERO_VECTORS} b ON a.product_id <> b.product_id
WHERE score > 0.6
)"""


def unrated_in(table: str) -> str:
    """Build a predicate for ``candidates``: the requesting user has no row for the candidate in ``table``."""
    return f"NOT EXISTS (FROM {table} x WHERE x.user_id = q.user_id AND x.product_id = s.similar_id)"


def candidates(
    requests: str,
    key: str,
    predicate: str,
    matrix: str = SIMILARITIES,
    by: str = "similarity",
) -> str:
    """Join each request (alias ``q``) to its 20 most similar products (alias ``s``) that satisfy ``predicate``."""
    eligible_sql = f"""(
SELECT q.*, s.similar_id AS candidate_id, s.score AS similarity
FROM {requests} q JOIN {matrix} s USING (product_id) WHERE {predicate}
)"""
    return top_n_sql(eligible_sql, key, f"{by} DESC, candidate_id")


def scores(
    candidate_rows: str, key: str, recents: str, recents_key: str = "user_id"
) -> str:
    """Compute the live score of every candidate that is similar to at least one recently rated product."""
    return f"""(
SELECT c.{key}, c.candidate_id, count(*) FILTER (r.rating > 3) AS n_liked,
    count(*) FILTER (r.rating <= 3) AS n_disliked,
    avg(e.score * r.rating) + log10(greatest(1, n_liked)) - log10(greatest(1, n_disliked)) AS score
FROM {candidate_rows} c
JOIN {recents} r ON r.{recents_key} = c.{recents_key}
JOIN {SIMILARITIES} e ON e.product_id = c.candidate_id AND e.similar_id = r.product_id AND e.score > 0.4
GROUP BY 1, 2
)"""


CANDIDATE_ORDER = "round(score, 9) DESC, candidate_id"
LIVE_SCORES = scores(
    candidates(LATEST_MESSAGES, "user_id", unrated_in("ratings")),
    "user_id",
    CACHED_RECENTS,
)
