"""Batch replay of the live scoring logic over logged messages and the stored rating history."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    collect_list,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    row_number,
    size,
    struct,
    when,
)

from shelfrank.operators.history import get_rated_pairs, filter_usable_ratings
from shelfrank.operators.matrix import similarity_to
from shelfrank.operators.recents import cached_recents
from shelfrank.operators.requests import Requests
from shelfrank.operators.scoring import (
    LiveScorer,
    best_first,
    per_request,
    recents_from,
)
from shelfrank.operators.user_histories import build_user_histories
from shelfrank.plans.joins import fits_broadcast
from shelfrank.plans.lookup import IdSet
from shelfrank.plans.ranking import explode_with_rank
from shelfrank.tables import USER_PRODUCT_KEY

# Sentinel message id for stored ratings, which precede every message.
_MIN_LONG = -(2**63)


def get_message_candidates(
    scorer: LiveScorer, messages: Requests, history: DataFrame
) -> DataFrame:
    """Return one row per message and candidate product."""
    candidates = scorer.candidates(
        messages, _get_rated_pairs_for_messages(messages, history)
    )
    exploded = candidates.select(
        "*", posexplode("candidate_ids").alias("position", "candidate_id")
    )
    similarity = similarity_to(col("candidate_id")).alias("similarity")
    rank = (col("position") + 1).alias("list_rank")
    return exploded.select("message_id", "candidate_id", "user_id", similarity, rank)


def scores_of_messages(
    scorer: LiveScorer, messages: Requests, history: DataFrame, cache: DataFrame
) -> DataFrame:
    """Return one row per message and scored candidate, with the like and dislike counts used in the score."""
    candidates = scorer.candidates(
        messages, _get_rated_pairs_for_messages(messages, history)
    ).select("message_id", *USER_PRODUCT_KEY, "candidate_ids")
    candidates = messages.skew.lookup(
        candidates, _get_recents_for_messages(scorer, messages, cache), "user_id"
    )
    scored = scorer.scores(candidates, "message_id", messages.count)
    rank_window = Window.partitionBy(*per_request(scored, "message_id")).orderBy(
        *best_first()
    )
    rank = row_number().over(rank_window).alias("list_rank")
    return scored.select(
        "message_id", "candidate_id", rank, "n_liked", "n_disliked", "score"
    )


def get_message_outcomes(
    scorer: LiveScorer, messages: Requests, history: DataFrame, cache: DataFrame
) -> DataFrame:
    """Return one row per message with its ``n_candidates``, its ``list_size`` and the ``outcome`` that explains them."""
    candidates = scorer.choose(
        messages,
        _get_rated_pairs_for_messages(messages, history),
        recents_from(_get_recents_for_messages(scorer, messages, cache)),
    )
    candidates = candidates.drop("rating").withColumn(
        "has_recents", isnotnull("recents")
    )
    outcome = (
        when(isnull("candidate_ids"), "no_similar_products")
        .when(size("candidate_ids") == 0, "all_rated")
        .when(~col("has_recents"), "no_recent_ratings")
        .when(col("list_size") == 0, "no_evidence")
        .otherwise("served")
    )
    return scorer.with_list_sizes(candidates, "message_id", messages.count).select(
        "message_id",
        *USER_PRODUCT_KEY,
        coalesce(array_size("candidate_ids"), lit(0)).alias("n_candidates"),
        "list_size",
        outcome.alias("outcome"),
    )


def recommend_from_messages(
    scorer: LiveScorer,
    latest_messages: Requests,
    rated_pairs: DataFrame,
    cache: DataFrame,
) -> DataFrame:
    """Return ``message_id`` and ``recs`` for each user's latest message, scored against the cached recent ratings."""
    return scorer.user_lists(
        latest_messages,
        rated_pairs,
        _get_recents_for_messages(scorer, latest_messages, cache),
    )


def score_messages_point_in_time(
    scorer: LiveScorer, messages: Requests, history: DataFrame
) -> DataFrame:
    """Return one row per message and scored candidate, using only the user's messages up to and including that one.

    Those messages serve as the recent ratings, and their products count as already rated.
    """
    stored_pairs = _get_rated_pairs_for_messages(messages, history).withColumn(
        "since", lit(_MIN_LONG)
    )
    rated_pairs = stored_pairs.unionByName(
        messages.rows.select(*USER_PRODUCT_KEY, col("message_id").alias("since"))
    )
    rated_as_of_message = F.filter(
        "rated_product_id", lambda _, i: get("rated_since", i) <= col("message_id")
    )
    lookback_rows = scorer.params.recent_count - 1

    def collect_recents(window: WindowSpec) -> Column:
        return (
            collect_list(struct("product_id", "rating"))
            .over(window.rowsBetween(-lookback_rows, 0))
            .alias("recents")
        )

    def with_recents(requests: Requests) -> DataFrame:
        return requests.skew.look_back(
            requests.rows, "user_id", ["message_id"], lookback_rows, collect_recents
        )

    candidates = scorer.choose(
        messages, rated_pairs, with_recents, rated_as_of_message
    ).drop("rating")
    if scorer.uses_blocks(messages.count):
        scored = scorer.scores_in_blocks(candidates, "message_id")
    else:
        scored = scorer.scores(candidates, "message_id", messages.count)
    return scored.select("message_id", "candidate_id", "score")


def recommend_from_history(scorer: LiveScorer, history: DataFrame) -> DataFrame:
    """Return ``recs`` for every user, treating the user's latest stored rating as a new message."""
    users = build_user_histories(history, scorer.params.recent_count).select(
        "user_id", "recents", "rated_product_id"
    )
    return scorer.user_lists(
        requests_from_latest_rating(users), get_rated_pairs(history)
    )


def evaluate_leave_last_out(scorer: LiveScorer, history: DataFrame) -> DataFrame:
    """Hold out each user's latest rating and check whether its product is recommended from the earlier ones.

    Only users with at least two usable ratings are evaluated.
    """
    recent_count = scorer.params.recent_count
    ids_without_holdout = F.filter(
        "rated_product_id", lambda _, i: get("rated_rating_id", i) != col("rating_id")
    )
    users = build_user_histories(
        filter_usable_ratings(history), recent_count + 1
    ).select(
        "user_id",
        "rating_id",
        get("recents", 0)["product_id"].alias("hidden_product_id"),
        F.slice("recents", 2, recent_count).alias("recents"),
        ids_without_holdout.alias("rated_product_id"),
    )
    requests = requests_from_latest_rating(users.filter(size("recents") > 0))
    # Only the rows looked up for hot users still include the held-out rating.
    rated_ids = when(isnull("rated_rating_id"), col("rated_product_id")).otherwise(
        ids_without_holdout
    )
    rec_lists = scorer.user_lists(
        requests,
        filter_usable_ratings(history).select(*USER_PRODUCT_KEY, "rating_id"),
        rated_ids=rated_ids,
    )
    is_hit = array_contains("recs.product_id", col("hidden_product_id"))
    return rec_lists.select(
        "user_id",
        "hidden_product_id",
        size("recs").alias("list_size"),
        is_hit.alias("hit"),
    )


def requests_from_latest_rating(
    users: DataFrame, max_rows: int | None = None
) -> Requests:
    """Build one request per user for the first (most recent) product in the user's ``recents``."""
    return Requests.of(
        users.withColumn("product_id", get("recents", 0)["product_id"]), max_rows
    )


def _get_rated_pairs_for_messages(messages: Requests, history: DataFrame) -> DataFrame:
    """Return the rated pairs from the history, pre-filtered by the users in ``messages``.

    Each user sends many messages, so the user ids may be small enough to broadcast even when the messages are not.
    """
    user_ids = (
        messages.users
        if fits_broadcast(history.sparkSession, messages.count)
        else IdSet.of(messages.users.ids)
    )
    return user_ids.narrow(get_rated_pairs(history))


def _get_recents_for_messages(
    scorer: LiveScorer, messages: Requests, cache: DataFrame
) -> DataFrame:
    return cached_recents(cache, messages.users, scorer.params.recent_count)
