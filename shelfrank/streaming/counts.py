"""Streaming rating statistics. Running totals are held in Spark state, which emits only the rows that changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, isnotnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from shelfrank import tables
from shelfrank.config import BATCH_INTERVAL, RECOMMENDATION_LIST_SIZE
from shelfrank.functions.months import is_valid_timestamp
from shelfrank.operators.parsing import parse_valid_messages
from shelfrank.operators.popularity import mean_rating, rating_totals, summed_totals
from shelfrank.plans.lookup import IdSet
from shelfrank.plans.ranking import (
    get_latest_rows,
    collect_sorted_list,
    top_n_per_group,
)
from shelfrank.sources.store import Store
from shelfrank.streaming.runner import Batch, start_stream

_SECONDS_PER_HOUR = 3600


def start_product_statistics(
    messages: DataFrame, store: Store, interval: str | None = BATCH_INTERVAL
) -> StreamingQuery:
    """Maintain ``live_statistics`` from a history snapshot, taken at the job's first start, plus all valid messages."""
    baseline_table = store.table(tables.HISTORY_TOTALS)
    table = store.table(tables.LIVE_STATISTICS)
    if not baseline_table.version:
        baseline_table.overwrite(
            rating_totals(
                store.in_force(tables.RATINGS).filter(isnotnull("product_id")),
                "product_id",
            )
        )
    history_df = baseline_table.read().withColumn("n_streamed", lit(0))
    if not table.version:
        table.overwrite(history_df.select("*", mean_rating()))

    def upsert_statistics(batch: Batch) -> None:
        baseline_df = IdSet(batch.rows.select("product_id"), batch.count).keep(
            history_df
        )
        combined_df = baseline_df.unionByName(
            batch.rows.withColumn("n_streamed", col("n_ratings"))
        )
        totals_df = combined_df.groupBy("product_id").agg(
            *summed_totals(), F.sum("n_streamed").alias("n_streamed")
        )
        table.upsert(totals_df.select("*", mean_rating()), batch.position)

    return start_stream(
        table.spec.name,
        rating_totals(parse_valid_messages(messages), "product_id"),
        store,
        interval,
        upsert_statistics,
    )


def start_hourly_top(
    messages: DataFrame,
    store: Store,
    interval: str | None = BATCH_INTERVAL,
    size: int = RECOMMENDATION_LIST_SIZE,
) -> StreamingQuery:
    """Maintain each hour's most rated products in ``hourly_top``, by event time and with no limit on lateness.

    Counts never decrease, so an hour's top N can be recomputed from its stored list and the updated products alone.
    """
    table = store.table(tables.HOURLY_TOP)
    hour_start = (col("rated_at") - col("rated_at") % _SECONDS_PER_HOUR).alias(
        "hour_start"
    )
    totals_df = rating_totals(
        parse_valid_messages(messages).filter(is_valid_timestamp("rated_at")),
        hour_start,
        "product_id",
    )

    def upsert_hourly_top(batch: Batch) -> None:
        stored_df = IdSet(batch.rows.select("hour_start"), batch.count).keep(
            table.read()
        )
        candidates_df = stored_df.select("hour_start", inline("entries")).unionByName(
            batch.rows
        )
        latest_df = get_latest_rows(
            candidates_df, ["hour_start", "product_id"], ["n_ratings"]
        )
        top_df = top_n_per_group(
            latest_df, ["hour_start"], [desc("n_ratings"), "product_id"], size
        )
        entries = collect_sorted_list(
            struct("product_id", "n_ratings", "avg_rating"), ["list_rank"]
        )
        table.upsert(
            top_df.groupBy("hour_start").agg(entries.alias("entries")), batch.position
        )

    counts_df = totals_df.select("hour_start", "product_id", "n_ratings", mean_rating())
    return start_stream(table.spec.name, counts_df, store, interval, upsert_hourly_top)
