"""Apply the live scorer to the rating history, for backfills and offline evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit, try_divide

from shelfrank import tables
from shelfrank.config import LiveParams
from shelfrank.operators import replay
from shelfrank.operators.matrix import SimilarityMatrix
from shelfrank.operators.scoring import LiveScorer
from shelfrank.sources.store import Store


def load_scorer(store: Store, params: LiveParams = LiveParams()) -> LiveScorer:
    """Build a live scorer from the currently published similarity lists."""
    return LiveScorer(SimilarityMatrix.of(store.read(tables.PRODUCT_NEIGHBORS)), params)


def backfill_live_lists(store: Store, params: LiveParams = LiveParams()) -> DataFrame:
    """Backfill ``live_recs`` for every user with ratings, and return the table.

    Backfilled rows have a null message id, so they never overwrite rows produced by the stream.
    """
    table = store.table(tables.LIVE_RECS)
    recs_df = replay.recommend_from_history(
        load_scorer(store, params), store.in_force(tables.RATINGS)
    )
    table.upsert(recs_df.withColumn("message_id", lit(None).cast("bigint")))
    return table.read()


def measure_hit_rate(store: Store, params: LiveParams = LiveParams()) -> DataFrame:
    """Run a leave-last-out evaluation, and write the per-user results and the overall ``hit_rate``."""
    trials_df = replay.evaluate_leave_last_out(
        load_scorer(store, params), store.in_force(tables.RATINGS)
    )
    stored_df = store.table(tables.HIT_TRIALS).overwrite(trials_df)
    counts_df = stored_df.agg(
        count("*").alias("n_users"), count_if("hit").alias("n_hits")
    )
    store.table(tables.HIT_RATE).overwrite(
        counts_df.withColumn("hit_rate", try_divide("n_hits", "n_users"))
    )
    return stored_df
