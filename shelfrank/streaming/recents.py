"""Track each user's most recent ratings in keyed streaming state instead of an external cache."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, shiftright, sort_array, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfrank import tables
from shelfrank.config import BATCH_INTERVAL, LiveParams
from shelfrank.operators.parsing import parse_valid_messages
from shelfrank.sources.store import Store
from shelfrank.streaming.runner import Batch, start_stream

_TIME_ORDER = ["rated_at", "message_id"]
_RATING_COLUMNS = [*_TIME_ORDER, "product_id", "rating"]
# Each Python call costs milliseconds, so 64 user ids share a state key. A message rewrites only that range's state.
_RANGE_BITS = 6


def stream_recents_updates(
    ratings_df: DataFrame, count: int = LiveParams.recent_count
) -> DataFrame:
    """Return a stream of the latest ``count`` ratings for every user that appears in a micro-batch."""
    input_df = ratings_df.select("user_id", *_RATING_COLUMNS)
    columns = input_df.columns

    def get_latest_per_user(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.sort_values(_TIME_ORDER).groupby("user_id").tail(count)

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        recents_pdf = (
            pd.DataFrame(dict(zip(columns, state.get))) if state.exists else None
        )
        updated_user_ids = set()
        for pdf in pdfs:
            updated_user_ids.update(pdf["user_id"])
            recents_pdf = get_latest_per_user(pd.concat([recents_pdf, pdf[columns]]))
        state.update(tuple(recents_pdf[name].tolist() for name in columns))
        yield recents_pdf[recents_pdf["user_id"].isin(updated_user_ids)]

    # Prune before the shuffle so that a burst of ratings from one user does not skew a single task.
    pruned_df = input_df.mapInPandas(
        lambda pdfs: map(get_latest_per_user, pdfs), input_df.schema
    )
    grouped = pruned_df.withColumn(
        "id_range", shiftright("user_id", _RANGE_BITS)
    ).groupBy("id_range")
    state_schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in input_df.dtypes
    )
    return grouped.applyInPandasWithState(
        update_state,
        input_df.schema,
        state_schema,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def collect_recents(updates_df: DataFrame) -> DataFrame:
    """Aggregate a batch from ``stream_recents_updates`` into one ``recents`` array per user, newest first."""
    return updates_df.groupBy("user_id").agg(
        sort_array(collect_list(struct(*_RATING_COLUMNS)), asc=False).alias("recents")
    )


def start_recent_ratings(
    messages: DataFrame,
    store: Store,
    interval: str | None = BATCH_INTERVAL,
    count: int = LiveParams.recent_count,
) -> StreamingQuery:
    """Maintain each user's most recent ratings in ``live_recents``. Late messages are ordered by event time."""
    table = store.table(tables.LIVE_RECENTS)

    def upsert_recents(batch: Batch) -> None:
        table.upsert(collect_recents(batch.rows), batch.position)

    return start_stream(
        table.spec.name,
        stream_recents_updates(parse_valid_messages(messages), count),
        store,
        interval,
        upsert_recents,
    )
