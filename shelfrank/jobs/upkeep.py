"""Validate the rating history and derive the per-user tables used by live scoring."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from shelfrank import tables
from shelfrank.config import LiveParams
from shelfrank.operators import history, recents
from shelfrank.operators.parsing import is_ok
from shelfrank.plans.parallel import side_by_side
from shelfrank.plans.shaping import repartition_to_cores
from shelfrank.plans.workspace import materialize
from shelfrank.sources.store import Store


def validate_ratings(store: Store) -> DataFrame:
    """Write and return all data quality findings, and write the ratings with no findings to ``clean_ratings``."""
    ratings_df = store.read(tables.RATINGS)
    products_df = store.in_force(tables.PRODUCTS)
    findings_df = store.table(tables.RATING_FINDINGS).overwrite(
        history.find_rating_problems(ratings_df, products_df)
    )
    store.table(tables.CLEAN_RATINGS).overwrite(
        ratings_df.join(findings_df, "rating_id", "left_anti")
    )
    return findings_df


def compact_ratings(store: Store) -> DataFrame:
    """Write the latest rating for each user and product."""
    return store.table(tables.LATEST_RATINGS).overwrite(
        history.get_latest_rating_per_pair(store.read(tables.RATINGS))
    )


def profile_users(store: Store) -> DataFrame:
    """Write each user's rated products, likes and dislikes."""
    return store.table(tables.USER_PROFILES).overwrite(
        history.user_profiles(store.in_force(tables.RATINGS))
    )


def rebuild_recent_lists(
    store: Store, count: int = LiveParams.recent_count
) -> DataFrame:
    """Overwrite the recent-ratings cache with each user's latest ``count`` ratings from the history."""
    return store.table(tables.RECENT_LISTS).overwrite(
        recents.rebuild_cache(store.in_force(tables.RATINGS), count)
    )


def import_recent_lists(
    store: Store, count: int = LiveParams.recent_count
) -> DataFrame:
    """Write the cache entries used by live scoring as typed rows, and quarantine invalid keys and malformed entries."""
    lists_df = recents.with_user(store.read(tables.RECENT_LISTS))
    invalid_keys_df = lists_df.filter(isnull("user_id")).select(
        "list_key", lit("stray_key").alias("reason")
    )
    entries_df = materialize(
        recents.parse_entries(
            repartition_to_cores(recents.list_heads(lists_df, count), "user_id")
        )
    )
    malformed_df = entries_df.filter(~is_ok()).withColumnRenamed("outcome", "reason")
    valid_df, _ = side_by_side(
        store.spark,
        lambda: store.table(tables.RECENT_RATINGS).overwrite(
            entries_df.filter(is_ok())
        ),
        lambda: store.table(tables.REJECTED_RECENTS).overwrite(
            malformed_df.unionByName(invalid_keys_df, allowMissingColumns=True)
        ),
    )
    return valid_df
