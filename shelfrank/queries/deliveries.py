"""Queries that validate and merge incoming files and maintain the rating history."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs import load, merge, upkeep
from shelfrank.operators import history, recents
from shelfrank.queries.context import read_tables, create_scratch_store
from shelfrank.tables import LEGACY_RATING_LINES, PRODUCT_LINES, RATING_LINES, RATINGS


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every input line that cannot be loaded, with its first validation error, for the sender to fix."""
    store = create_scratch_store(spark, data_dir)
    sources = {
        load.CATALOG: PRODUCT_LINES,
        load.RATINGS: RATING_LINES,
        load.ARCHIVE: LEGACY_RATING_LINES,
    }
    rejected_df = load.collect_rejects(
        {source: store.read(spec) for source, spec in sources.items()}, store
    )
    return rejected_df.drop("file_path", "file_name")


def strict_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the files in which every line parses, and return one status row per file."""
    store = create_scratch_store(spark, data_dir)
    return load.load_faultless_files(
        store.read(PRODUCT_LINES), store.read(RATING_LINES), store
    ).drop("file_path")


def merge_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product export and return the catalog, with each product marked inserted, updated or unchanged."""
    store = create_scratch_store(spark, data_dir)
    return merge.merge_products(store.read(PRODUCT_LINES), store)


def merge_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming ratings and return the latest per user and product, marked inserted, updated or unchanged."""
    store = create_scratch_store(spark, data_dir)
    return merge.merge_ratings(store.read(RATING_LINES), store)


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored rating and failed check: null or invalid values, unknown products and duplicates."""
    return upkeep.validate_ratings(create_scratch_store(spark, data_dir))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history to the latest rating per user and product."""
    return upkeep.compact_ratings(create_scratch_store(spark, data_dir))


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and density of the user-product matrix, which determine the cost of training and scoring."""
    return history.profile_rating_matrix(*read_tables(spark, data_dir, RATINGS))


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rated products, like and dislike counts, and mean rating."""
    return upkeep.profile_users(create_scratch_store(spark, data_dir))


def import_recent_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid entries at the head of each cached list into typed rows, keeping their original positions."""
    return upkeep.import_recent_lists(create_scratch_store(spark, data_dir))


def build_recent_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the recent ratings cache from the history and parse it back into one row per entry."""
    cache_df = upkeep.rebuild_recent_lists(create_scratch_store(spark, data_dir))
    return recents.parse_entries(cache_df).select(
        "list_key", "list_pos", "product_id", "rating", "entry"
    )
