"""Streaming ingestion of rating messages into the rating tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from shelfrank import tables
from shelfrank.config import BATCH_INTERVAL
from shelfrank.jobs.in_force import current_ratings, follow_ratings
from shelfrank.jobs.model_store import load_model, load_model_params
from shelfrank.operators.catalog import get_latest_listings
from shelfrank.operators.model import FactorModel
from shelfrank.operators.parsing import MESSAGE_FORMAT, parse_valid_messages
from shelfrank.operators.requests import Requests
from shelfrank.plans.parallel import side_by_side
from shelfrank.plans.ranking import get_latest_rows
from shelfrank.sources.store import Store
from shelfrank.streaming.lookups import Lookup, RatedHistory
from shelfrank.streaming.runner import Batch, start_rating_stream, start_stream
from shelfrank.tables import USER_PRODUCT_KEY


def start_rating_log(
    messages: DataFrame, store: Store, interval: str | None = BATCH_INTERVAL
) -> StreamingQuery:
    """Append every valid message to ``rating_log``."""
    table = store.table(tables.RATING_LOG)

    def append_batch(batch: Batch) -> None:
        table.append(batch.rows, batch.position)

    return start_rating_stream(table.spec.name, messages, store, interval, append_batch)


def start_distinct_ratings(
    messages: DataFrame,
    store: Store,
    interval: str | None = BATCH_INTERVAL,
    watermark_delay: str | None = None,
) -> StreamingQuery:
    """Deduplicate streamed ratings and append them to ``distinct_ratings``.

    State is unbounded unless ``watermark_delay``, such as ``"7 days"``, limits how late a duplicate can arrive.
    """
    table = store.table(tables.DISTINCT_RATINGS)
    ratings_df = parse_valid_messages(messages)
    if watermark_delay:
        deduplicated_df = ratings_df.withWatermark(
            "received_at", watermark_delay
        ).dropDuplicatesWithinWatermark(MESSAGE_FORMAT.names)
    else:
        deduplicated_df = ratings_df.select(*MESSAGE_FORMAT.names).dropDuplicates()
    return start_stream(
        table.spec.name,
        deduplicated_df,
        store,
        interval,
        lambda batch: table.append(batch.rows, batch.position),
    )


def start_rating_upserts(
    messages: DataFrame, store: Store, interval: str | None = BATCH_INTERVAL
) -> StreamingQuery:
    """Upsert streamed ratings into ``current_ratings`` by event time, so late data never overwrites a newer rating."""
    spec = current_ratings(store).spec

    def upsert_ratings(batch: Batch) -> None:
        ratings_df = spec.bind(batch.rows.withColumn("is_delivered", lit(False)))
        current_ratings(store).upsert(
            get_latest_rows(ratings_df, spec.key, spec.order), batch.position
        )
        follow_ratings(store)

    return start_rating_stream(spec.name, messages, store, interval, upsert_ratings)


def start_enrichment(
    messages: DataFrame, store: Store, interval: str | None = BATCH_INTERVAL
) -> StreamingQuery:
    """Append streamed ratings to ``enriched_ratings`` with the product name, ``rated_before`` and a prediction."""

    def load_product_names() -> DataFrame:
        return get_latest_listings(store.in_force(tables.PRODUCTS), "product_name")

    table = store.table(tables.ENRICHED_RATINGS)
    model_specs = tables.FACTOR_MODEL, tables.USER_FACTORS, tables.PRODUCT_FACTORS
    history, name_lookup, user_lookup, product_lookup = side_by_side(
        store.spark,
        lambda: RatedHistory(store),
        lambda: Lookup.over(
            store,
            "names",
            "product_id",
            load_product_names,
            tables.PRODUCTS,
            tables.CURRENT_PRODUCTS,
        ),
        lambda: Lookup.over(
            store,
            "user_vectors",
            "user_id",
            lambda: load_model(store).users,
            *model_specs
        ),
        lambda: Lookup.over(
            store,
            "product_vectors",
            "product_id",
            lambda: load_model(store).products,
            *model_specs
        ),
    )

    def enrich_batch(batch: Batch) -> None:
        requests = Requests(
            batch.rows.select("message_id", *USER_PRODUCT_KEY, "rating"), batch.count
        )
        vectors = user_lookup.rows_of(requests.users), product_lookup.rows_of(
            requests.products
        )
        rated_df = (
            history.pairs_of(requests.users)
            .distinct()
            .withColumn("rated_before", lit(True))
        )
        enriched_df = FactorModel(*vectors, load_model_params(store).rank).predict(
            requests.rows, requests.skew
        )
        enriched_df = requests.skew.lookup(
            enriched_df, name_lookup.rows_of(requests.products), "product_id", "left"
        )
        table.append(
            requests.skew.lookup(
                enriched_df, rated_df, USER_PRODUCT_KEY, "left"
            ).fillna({"rated_before": False}),
            batch.position,
        )

    return start_rating_stream(table.spec.name, messages, store, interval, enrich_batch)
