"""Batch queries that apply the live scoring logic to logged messages and the rating history."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs import backfill, offline
from shelfrank.operators import replay
from shelfrank.operators.history import get_rated_pairs
from shelfrank.operators.parsing import parse_valid_messages
from shelfrank.operators.requests import Requests, get_latest_messages
from shelfrank.operators.scoring import LiveScorer
from shelfrank.plans.parallel import side_by_side
from shelfrank.queries.context import create_scratch_store
from shelfrank.queries.predictions import explode_user_recs
from shelfrank.sources.store import Store
from shelfrank.tables import (
    LIVE_RECS,
    USER_PRODUCT_KEY,
    RATING_MESSAGES,
    RATINGS,
    RECENT_LISTS,
)


def message_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each valid message, return the 20 products most similar to the rated one that the user has not rated."""
    return replay.get_message_candidates(*_load_replay_inputs(Store(spark, data_dir)))


def score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommendations for each valid message, with the like and dislike counts behind each score."""
    store = Store(spark, data_dir)
    return replay.scores_of_messages(
        *_load_replay_inputs(store), store.read(RECENT_LISTS)
    )


def live_list_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each valid message produced recommendations and, if not, which input was empty."""
    store = Store(spark, data_dir)
    return replay.get_message_outcomes(
        *_load_replay_inputs(store), store.read(RECENT_LISTS)
    )


def replay_online_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time recommendations per valid message, using only the history and the feed up to it."""
    return replay.score_messages_point_in_time(
        *_load_replay_inputs(Store(spark, data_dir))
    )


def backfill_online_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each user's live recommendations from the stored history, to serve until their next message."""
    return explode_user_recs(
        backfill.backfill_live_lists(create_scratch_store(spark, data_dir))
    )


def online_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each user's latest rating and check whether the live recommendations would have included its product."""
    return backfill.measure_hit_rate(create_scratch_store(spark, data_dir))


def blended_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's storefront recommendations: live, falling back to the model, then the most rated products."""
    store = create_scratch_store(spark, data_dir)
    scorer, latest_messages = side_by_side(
        spark,
        lambda: backfill.load_scorer(store),
        lambda: get_latest_messages(parse_valid_messages(store.read(RATING_MESSAGES))),
    )
    rated_pairs_df = latest_messages.users.narrow(
        get_rated_pairs(store.in_force(RATINGS))
    )
    live_recs_df = replay.recommend_from_messages(
        scorer, latest_messages, rated_pairs_df, store.read(RECENT_LISTS)
    )
    return offline.publish_shop_lists(
        store, store.table(LIVE_RECS).overwrite(live_recs_df)
    )


def _load_replay_inputs(store: Store) -> tuple[LiveScorer, Requests, DataFrame]:
    scorer, messages, history_df = side_by_side(
        store.spark,
        lambda: backfill.load_scorer(store),
        lambda: Requests.of(
            parse_valid_messages(store.read(RATING_MESSAGES)).select(
                "message_id", *USER_PRODUCT_KEY, "rating"
            )
        ),
        lambda: store.in_force(RATINGS),
    )
    return scorer, messages, history_df
