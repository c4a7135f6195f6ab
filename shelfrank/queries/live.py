"""Queries that run a streaming job over all logged messages and return the output it has stored."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from shelfrank import tables
from shelfrank.jobs import in_force, merge
from shelfrank.jobs.model_store import load_product_vectors
from shelfrank.jobs.refresh import refresh_everything
from shelfrank.operators.model import find_similar_products
from shelfrank.operators.parsing import MESSAGE_FORMAT, STATUS_OK
from shelfrank.plans.ranking import explode_with_rank
from shelfrank.queries.context import (
    RUN_ID,
    run_stream_to_completion,
    create_document_connector,
    read_message_stream,
    create_scratch_store,
)
from shelfrank.queries.training import model_vectors, weights
from shelfrank.sources.documents import collection_of
from shelfrank.sources.store import Store
from shelfrank.streaming import counts, ingest, lists, models, recents, rollout
from shelfrank.streaming.runner import quarantine_of
from shelfrank.tables import USER_PRODUCT_KEY

# Messages received at or after this time use the similarity matrix built from the stored model.
MATRIX_SWAP_TIME = int(datetime(2025, 1, 1, tzinfo=UTC).timestamp())


def online_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's recommendations as of their last valid message. An empty list is one null-product row."""
    recs_df = (
        run_stream_to_completion(spark, data_dir, lists.start_live_lists)
        .table(tables.LIVE_RECS)
        .read()
    )
    return explode_with_rank(recs_df, "recs", keep_empty=True).select(
        *USER_PRODUCT_KEY, "message_id", "score"
    )


def stream_stateful_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``online_recommendations``, but take recent ratings from the stream and exclude products rated in it."""
    recs_df = (
        run_stream_to_completion(spark, data_dir, lists.start_learning_lists)
        .table(tables.LEARNED_RECS)
        .read()
    )
    return explode_with_rank(recs_df, "recs", keep_empty=True).select(
        *USER_PRODUCT_KEY, "score"
    )


def stream_served_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's recommendations from stream-updated cached ratings, read back from the document database."""
    connector = create_document_connector(spark)
    collection = collection_of(tables.LIVE_RECS)
    store = run_stream_to_completion(
        spark, data_dir, partial(lists.start_served_lists, mirror=connector)
    )
    recs_table = store.table(tables.LIVE_RECS)
    return (
        collection.to_rows(connector.read(spark, collection))
        if recs_table.version
        else recs_table.read()
    )


def statistics_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts by source and means of the latest ratings, after applying history, files, then stream."""

    def start_after_merge(
        messages_df: DataFrame, store: Store, interval: str | None
    ) -> StreamingQuery:
        in_force.update_statistics(store)
        merge.merge_ratings(store.read(tables.RATING_LINES), store)
        return ingest.start_rating_upserts(messages_df, store, interval)

    return in_force.monthly_statistics(
        run_stream_to_completion(spark, data_dir, start_after_merge)
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input files, compute statistics, train a model, process the stream and return the recommendations."""
    store = create_scratch_store(spark, data_dir)
    input_dfs = store.read(tables.PRODUCT_LINES), store.read(tables.RATING_LINES)
    recs_df = refresh_everything(
        *input_dfs, read_message_stream(spark, data_dir), store, RUN_ID
    )
    return explode_with_rank(recs_df, "recs", keep_empty=True).select(
        *USER_PRODUCT_KEY, "message_id", "list_rank", "score"
    )


def stream_ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every message: its parsed rating, or the reason it was quarantined."""
    store = run_stream_to_completion(spark, data_dir, ingest.start_rating_log)
    accepted_df = (
        store.table(tables.RATING_LOG).read().withColumn("outcome", lit(STATUS_OK))
    )
    rejected_df = (
        quarantine_of(tables.RATING_LOG.name, store)
        .read()
        .withColumnRenamed("reason", "outcome")
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True).select(
        "message_id", "outcome", *MESSAGE_FORMAT.names
    )


def stream_distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed ratings deduplicated on their parsed values, regardless of payload formatting."""
    return (
        run_stream_to_completion(spark, data_dir, ingest.start_distinct_ratings)
        .table(tables.DISTINCT_RATINGS)
        .read()
    )


def stream_upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating per user and product, with its origin (``stream`` or ``store``)."""
    ratings_df = (
        run_stream_to_completion(spark, data_dir, ingest.start_rating_upserts)
        .table(tables.CURRENT_RATINGS)
        .read()
    )
    return ratings_df.select(
        *MESSAGE_FORMAT.names,
        when(isnull("message_id"), "store").otherwise("stream").alias("origin")
    )


def stream_enrich_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed rating with the product name, a previously-rated flag and the model's prediction."""
    return (
        run_stream_to_completion(spark, data_dir, ingest.start_enrichment)
        .table(tables.ENRICHED_RATINGS)
        .read()
    )


def stream_recent_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest 21 streamed ratings by event time, newest first."""
    recents_df = (
        run_stream_to_completion(spark, data_dir, recents.start_recent_ratings)
        .table(tables.LIVE_RECENTS)
        .read()
    )
    exploded_df = explode_with_rank(recents_df, "recents", "list_pos")
    return exploded_df.select(
        "user_id", "list_pos", "message_id", "product_id", "rating", "rated_at"
    )


def stream_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's rating count and mean across the history and the stream."""
    return (
        run_stream_to_completion(spark, data_dir, counts.start_product_statistics)
        .table(tables.LIVE_STATISTICS)
        .read()
    )


def stream_hourly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most rated products in each hourly window of the stream."""
    hourly_top_df = (
        run_stream_to_completion(spark, data_dir, counts.start_hourly_top)
        .table(tables.HOURLY_TOP)
        .read()
    )
    return explode_with_rank(hourly_top_df, "entries").select(
        "hour_start", "product_id", "list_rank", "n_ratings", "avg_rating"
    )


def stream_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's factor vector fitted to their streamed ratings, one row per dimension."""
    vectors_df = (
        run_stream_to_completion(spark, data_dir, models.start_user_vectors)
        .table(tables.LIVE_USER_VECTORS)
        .read()
    )
    return weights(vectors_df).select("user_id", "dim", "weight", "n_ratings")


def stream_retrain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model version, trained on the history and the entire stream."""
    return model_vectors(
        run_stream_to_completion(spark, data_dir, models.start_retraining)
    )


def stream_matrix_swap(
    spark: SparkSession, data_dir: str, swap_at: int = MATRIX_SWAP_TIME
) -> DataFrame:
    """Return each user's candidates after building and publishing a second similarity matrix mid-stream."""
    store = create_scratch_store(spark, data_dir)
    rollout.publish_matrix(store.read(tables.PRODUCT_NEIGHBORS), store)
    query = rollout.start_candidate_selection(
        read_message_stream(spark, data_dir), store, interval="50 milliseconds"
    )
    try:
        rollout.publish_matrix(
            find_similar_products(load_product_vectors(store)),
            store,
            valid_from=swap_at,
        )
        # The first call may return after a poll for new input that started before the matrix was published.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    return read_live_candidates(store)


def read_live_candidates(store: Store) -> DataFrame:
    """Read the ``live_candidates`` table as one row per user and candidate."""
    exploded_df = explode_with_rank(
        store.table(tables.LIVE_CANDIDATES).read().drop("product_id"), "recs"
    )
    renamed_df = exploded_df.withColumnsRenamed(
        {"product_id": "candidate_id", "score": "similarity"}
    )
    return renamed_df.select(
        "user_id", "candidate_id", "message_id", "matrix_version", "similarity"
    )
