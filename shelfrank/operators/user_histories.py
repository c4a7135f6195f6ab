"""Per-user rating histories for live scoring, built with a single shuffle of the stored ratings."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from shelfrank.functions.numbers import finite_or_null
from shelfrank.operators.arrays import to_list_array
from shelfrank.operators.history import (
    TIME_ORDER_COLUMNS,
    has_user_and_product,
    get_recent_ratings,
)
from shelfrank.plans.limits import GROUP_ROWS, get_packed_batch_rows
from shelfrank.plans.parallel import side_by_side
from shelfrank.plans.parcels import compute_block_count, hash_to_block, apply_in_blocks
from shelfrank.plans.skew import Skew
from shelfrank.tables import USER_PRODUCT_KEY

_HISTORIES_SCHEMA = (
    "user_id bigint, rating_id bigint, recents array<struct<product_id: bigint, rating: double>>, "
    "rated_product_id array<bigint>, rated_rating_id array<bigint>"
)


def build_user_histories(ratings: DataFrame, count: int) -> DataFrame:
    """Return one row per user with a valid rating: the latest ``count`` as ``recents``, and the latest ``rating_id``.

    ``rated_product_id`` and ``rated_rating_id`` cover all of the user's ratings, valid or not. They are null for
    high-activity users, whose ratings are too many for an array and must be looked up in the ratings table.
    """
    spark = ratings.sparkSession
    rows = ratings.filter(has_user_and_product()).select(
        *USER_PRODUCT_KEY, finite_or_null("rating").alias("rating"), *TIME_ORDER_COLUMNS
    )
    row_count, skew = side_by_side(spark, rows.count, partial(Skew.of, rows, "user_id"))
    block_count = compute_block_count(spark, row_count, get_packed_batch_rows(spark))
    is_hot = skew.is_hot("user_id")
    if skew.has_hot("user_id"):
        rows = rows.filter(~is_hot).union(
            get_recent_ratings(rows.filter(is_hot), count).drop("list_pos")
        )
    with_block = rows.select(
        "*", is_hot.alias("is_hot"), hash_to_block(xxhash64("user_id"), block_count)
    )
    return apply_in_blocks(
        with_block,
        block_count,
        partial(_aggregate_user_histories, count=count, limit=GROUP_ROWS.of(spark)),
        _HISTORIES_SCHEMA,
    )


def _aggregate_user_histories(rows: pa.Table, count: int, limit: int) -> pa.Table:
    sort_keys = [
        ("user_id", "ascending"),
        *((name, "descending") for name in ("is_usable", *TIME_ORDER_COLUMNS)),
    ]
    rows = rows.append_column("is_usable", pc.is_valid(rows["rating"])).sort_by(
        sort_keys
    )
    _, offsets, group_sizes = np.unique(
        rows["user_id"].to_numpy(), return_index=True, return_counts=True
    )
    is_recent = rows["is_usable"].to_numpy() & (
        np.arange(len(rows)) - np.repeat(offsets, group_sizes) < count
    )
    recent_counts = np.add.reduceat(is_recent, offsets, dtype=np.int64)
    fields = {
        name: rows[name].combine_chunks().filter(is_recent)
        for name in ("product_id", "rating")
    }
    recents = to_list_array(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)), recent_counts
    )

    users = (
        rows.select(["user_id", "rating_id"])
        .take(offsets)
        .append_column("recents", recents)
    )
    masked_indices = pa.array(
        np.arange(len(users)),
        mask=(group_sizes > limit) | rows["is_hot"].to_numpy()[offsets],
    )
    for name in ("product_id", "rating_id"):
        users = users.append_column(
            f"rated_{name}",
            to_list_array(rows[name].combine_chunks(), group_sizes).take(
                masked_indices
            ),
        )
    return users.filter(recent_counts > 0)
