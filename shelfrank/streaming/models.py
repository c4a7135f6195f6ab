"""Streaming model updates: incremental user vectors and periodic retraining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from shelfrank import tables
from shelfrank.config import BATCH_INTERVAL, ModelParams
from shelfrank.jobs.model_store import (
    publish_model,
    load_model_params,
    load_product_vectors,
)
from shelfrank.operators.fitting import TrainingSet
from shelfrank.operators.least_squares import RatingBlocks
from shelfrank.operators.requests import Requests
from shelfrank.sources.store import Store
from shelfrank.streaming.runner import Batch, WithLastStep, start_rating_stream
from shelfrank.tables import USER_PRODUCT_KEY


def start_user_vectors(
    messages: DataFrame, store: Store, interval: str | None = BATCH_INTERVAL
) -> StreamingQuery:
    """Maintain ``live_user_vectors``, the least-squares fit to all of each user's streamed ratings.

    Each vector is stored with its moments, fixed-size sufficient statistics that each batch adds to. They are only
    valid for one set of product vectors, so the job must be restarted with a new store after the model changes.
    """
    table = store.table(tables.LIVE_USER_VECTORS)
    product_vectors = load_product_vectors(store)
    params = load_model_params(store)

    def refit_users(batch: Batch) -> None:
        requests = Requests(
            batch.rows.select("message_id", *USER_PRODUCT_KEY, "rating"), batch.count
        )
        blocks = RatingBlocks.of(
            requests.rows, "user_id", requests.count, requests.skew
        )
        previous_df = requests.users.keep(table.read())
        table.upsert(
            blocks.fit(requests.products.narrow(product_vectors), params, previous_df),
            batch.position,
        )

    return start_rating_stream(table.spec.name, messages, store, interval, refit_users)


def start_retraining(
    messages: DataFrame,
    store: Store,
    interval: str | None = BATCH_INTERVAL,
    params: ModelParams = ModelParams(),
    retrain_fraction: float = 0.01,
) -> StreamingQuery:
    """Append valid messages to ``training_log`` and periodically retrain and publish the model.

    Retraining runs when the messages logged since the latest model reach ``retrain_fraction`` of the history size,
    and again when the job ends, so that the final version covers every logged message.
    """
    table = store.table(tables.TRAINING_LOG)
    min_new_messages = max(
        1, round(retrain_fraction * store.in_force(tables.RATINGS).count())
    )

    def log_and_retrain(batch: Batch) -> None:
        table.append(batch.rows, batch.position)
        retrain_if_stale(store, params, by=min_new_messages)

    query = start_rating_stream(
        table.spec.name, messages, store, interval, log_and_retrain
    )
    return WithLastStep(query, lambda: retrain_if_stale(store, params))


def retrain_if_stale(
    store: Store, params: ModelParams = ModelParams(), by: int = 1
) -> bool:
    """Retrain on the history and training log and publish, unless the latest model lags by under ``by`` messages."""
    log_df = store.table(tables.TRAINING_LOG).read()
    n_logged = log_df.count()
    latest_model = store.table(tables.FACTOR_MODEL).read().select("n_messages").first()
    if latest_model and n_logged - latest_model["n_messages"] < by:
        return False
    ratings_df = _read_history_excluding_logged(log_df, store).unionByName(
        log_df, allowMissingColumns=True
    )
    (last_message_id,) = log_df.agg(F.max("message_id")).first()
    publish_model(
        TrainingSet(ratings_df).fit(params), params, store, n_logged, last_message_id
    )
    return True


def _read_history_excluding_logged(log_df: DataFrame, store: Store) -> DataFrame:
    """Return the current ratings, excluding those that another job has upserted from the logged messages."""
    merged_table = store.merged_form(tables.RATINGS)
    if merged_table is None:
        return store.read(tables.RATINGS)
    ratings_df = merged_table.read()
    is_streamed = isnotnull("message_id")
    return ratings_df.filter(~is_streamed).unionByName(
        ratings_df.filter(is_streamed).join(log_df, "message_id", "left_anti")
    )
