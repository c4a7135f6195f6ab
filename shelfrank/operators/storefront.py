"""Storefront recommendations: one list per user, filtered to listed products and enriched with product details."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from shelfrank.config import RECOMMENDATION_LIST_SIZE
from shelfrank.operators.arrays import split_batches
from shelfrank.operators.catalog import get_latest_listings
from shelfrank.operators.model import FactorModel
from shelfrank.plans.limits import get_packed_batch_rows
from shelfrank.plans.parcels import (
    compute_block_count,
    assign_blocks_by_key,
    cogroup_packed_blocks,
)
from shelfrank.plans.ranking import (
    collect_sorted_list,
    collect_top_n,
    explode_with_rank,
)
from shelfrank.plans.skew import Skew
from shelfrank.plans.workspace import materialize, materialize_with_metrics

_BATCH_ROWS = 4096


def get_distinct_users(*tables: DataFrame) -> DataFrame:
    """Return the distinct non-null user ids across the given tables."""
    user_ids, *other_dfs = (table.select("user_id") for table in tables)
    for other_df in other_dfs:
        user_ids = user_ids.union(other_df)
    return user_ids.dropna().distinct()


def shop_lists(
    users: DataFrame,
    model: FactorModel,
    ratings: DataFrame,
    products: DataFrame,
    live_recs: DataFrame | None = None,
    size: int = RECOMMENDATION_LIST_SIZE,
) -> DataFrame:
    """Build the storefront recommendations, with one row per user and displayed product.

    Each user gets the first source that contains a listed product, in fallback order: the ``live`` list, the ``model``
    list, then the unscored ``popular`` products. ``origin`` records the source. Short lists are not padded.
    """
    listed_ids = products.select("product_id").distinct()
    results_by_origin = {}
    if live_recs is not None:
        live_lists, _ = results_by_origin["live"] = materialize_with_metrics(
            _filter_listed_products(live_recs, listed_ids)
        )
        users = users.join(live_lists, "user_id", "left_anti")

    # Users without a list are found by joining on ids only, so the lists themselves are not shuffled by user.
    users = materialize(users)
    user_factors = model.users.join(users, "user_id", "left_semi")
    listed_model = FactorModel(
        user_factors,
        model.products.join(listed_ids, "product_id", "left_semi"),
        model.rank,
    )
    model_lists, _ = results_by_origin["model"] = materialize_with_metrics(
        listed_model.top_products(size)
    )
    fallback = users.join(model_lists, "user_id", "left_anti").withColumn(
        "recs", _build_popular_list(ratings, listed_ids, size).scalar()
    )
    results_by_origin["popular"] = materialize_with_metrics(fallback)

    list_dfs = (
        df.select("user_id", lit(origin).alias("origin"), "recs")
        for origin, (df, _) in results_by_origin.items()
    )
    entries = explode_with_rank(reduce(DataFrame.union, list_dfs), "recs")
    list_count = sum(metrics["rows"] for _, metrics in results_by_origin.values())
    skew = Skew.of(entries, "product_id", row_count=list_count)
    return _join_product_details(
        entries,
        get_latest_listings(products, "product_name", "image_url"),
        skew,
        list_count * size,
    )


def _join_product_details(
    entries: DataFrame, details: DataFrame, skew: Skew, row_count: int
) -> DataFrame:
    """Join product details. Large inputs are packed into bounded blocks and emitted by product so repeated details compress well."""
    spark = entries.sparkSession
    if row_count <= get_packed_batch_rows(spark):
        return skew.lookup(entries, details, "product_id")
    entries = entries.select("product_id", *entries.drop("product_id").columns)
    block_count = compute_block_count(spark, row_count, get_packed_batch_rows(spark))
    entry_blocks, detail_blocks = assign_blocks_by_key(
        entries, "product_id", skew.is_hot("product_id"), block_count
    )
    schema = entries.join(details, "product_id").schema.toNullable().toDDL()
    return cogroup_packed_blocks(
        entries.select("*", entry_blocks),
        details.select("*", detail_blocks),
        block_count,
        _join_details_in_block,
        schema,
    )


def _join_details_in_block(
    entries: pa.Table, detail_chunks: Iterator[pa.Table]
) -> Iterator[pa.RecordBatch]:
    for details in detail_chunks:
        indices = pc.index_in(
            entries["product_id"], details["product_id"], skip_nulls=True
        )
        matched = (
            entries.append_column("place", indices)
            .filter(pc.is_valid(indices))
            .sort_by("place")
        )
        for batch in split_batches(matched.to_batches(), _BATCH_ROWS):
            joined = pa.table(batch.drop_columns("place"))
            for name in details.drop_columns("product_id").column_names:
                joined = joined.append_column(name, details[name].take(batch["place"]))
            yield from joined.to_batches()


def _filter_listed_products(rec_lists: DataFrame, listed_ids: DataFrame) -> DataFrame:
    entries = explode_with_rank(rec_lists.select("user_id", "recs"), "recs")
    listed_entries = Skew.of(entries, "product_id").lookup(
        entries, listed_ids, "product_id", "left_semi"
    )
    return listed_entries.groupBy("user_id").agg(
        collect_sorted_list(struct("product_id", "score"), ["list_rank"]).alias("recs")
    )


def _build_popular_list(
    ratings: DataFrame, listed_ids: DataFrame, size: int
) -> DataFrame:
    counts = (
        ratings.groupBy("product_id")
        .count()
        .join(listed_ids, "product_id", "left_semi")
    )
    unscored = counts.withColumn(
        "entry", struct("product_id", lit(None).cast("double").alias("score"))
    )
    return collect_top_n(unscored, [-col("count"), "product_id"], size).select(
        "entries.entry"
    )
