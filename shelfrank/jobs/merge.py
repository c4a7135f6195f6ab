"""Upsert incoming batches into the tables keyed by product, or by user and product.

Only changed rows are written, in a single commit. Merges are atomic and idempotent: an interrupted merge has
no effect, and merging the same batch again is a no-op.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from shelfrank import tables
from shelfrank.jobs.in_force import (
    current_products,
    current_ratings,
    follow_ratings,
    newest_listings,
    newest_ratings,
)
from shelfrank.jobs.load import CATALOG, RATINGS, Delivery
from shelfrank.operators.parsing import rejected_lines
from shelfrank.plans.parallel import side_by_side
from shelfrank.plans.workspace import materialize_with_metrics
from shelfrank.sources.store import Store, Table


def merge_products(lines: DataFrame, store: Store) -> DataFrame:
    """Upsert each product's last valid line, overwriting all its values. Return the table with ``change_kind``."""
    return _merge_delivery(
        CATALOG, lines, store, current_products, newest_listings, lit(True)
    )


def merge_ratings(lines: DataFrame, store: Store) -> DataFrame:
    """Upsert each rating unless the stored one is newer. Return the table with ``change_kind``.

    On equal timestamps, an incoming line overwrites a previously loaded rating, but not one from the live stream.
    """
    new_order, old_order = (
        struct(*(f"{side}.{name}" for name in tables.CURRENT_RATINGS.order))
        for side in ("new", "old")
    )
    merged_df = _merge_delivery(
        RATINGS,
        lines,
        store,
        current_ratings,
        partial(newest_ratings, is_delivered=True),
        new_order >= old_order,
    )
    follow_ratings(store)
    return merged_df


def _merge_delivery(
    delivery: Delivery,
    lines: DataFrame,
    store: Store,
    open_table: Callable[[Store], Table],
    get_latest_records: Callable[[DataFrame], DataFrame],
    update_condition: Column,
) -> DataFrame:
    table, parsed_df = side_by_side(
        store.spark, lambda: open_table(store), lambda: delivery.parse(lines)
    )
    key_cols = list(table.spec.key)
    target_df = table.read()
    values = struct(*(name for name in target_df.columns if name not in key_cols))
    data_cols = [name for name in delivery.layout.names if name not in key_cols]
    new_data, old_data = (
        struct(*(f"{side}.{name}" for name in data_cols)) for side in ("new", "old")
    )
    # A line with the same data as the stored row is written to update its provenance, but reported as unchanged.
    change_kind = (
        when(isnull("old"), "inserted")
        .when(new_data != old_data, "updated")
        .otherwise("unchanged")
    )

    source_df = get_latest_records(delivery.records(parsed_df)).select(
        *key_cols, values.alias("new")
    )
    joined_df = source_df.join(
        target_df.select(*key_cols, values.alias("old")), key_cols, "left"
    )
    changed_df = joined_df.filter(
        isnull("old") | (update_condition & (col("new") != col("old")))
    )
    (upserts_df, metrics), _ = side_by_side(
        store.spark,
        lambda: materialize_with_metrics(
            changed_df.select(*key_cols, "new.*", change_kind.alias("change_kind"))
        ),
        lambda: store.table(delivery.quarantine).upsert(
            rejected_lines(parsed_df, delivery.layout)
        ),
    )
    if metrics["rows"]:
        table.upsert(upserts_df)
    merged_df = (
        target_df.join(upserts_df, key_cols, "left_anti")
        .withColumn("change_kind", lit("unchanged"))
        .unionByName(upserts_df)
    )
    return merged_df.select(*delivery.layout.names, "change_kind")
