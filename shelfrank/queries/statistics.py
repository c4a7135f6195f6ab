"""Queries for rating counts, averages and popularity rankings."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json

from shelfrank.jobs import backfill, exchange, offline, purge, statistics
from shelfrank.jobs.model_store import load_model
from shelfrank.operators import popularity, sketches
from shelfrank.plans.parallel import side_by_side
from shelfrank.queries.context import (
    RUN_ID,
    create_document_connector,
    read_tables,
    create_scratch_store,
)
from shelfrank.sources.documents import COLLECTIONS
from shelfrank.tables import PRODUCT_LINES, PRODUCTS, RATING_LINES, RATINGS


def rating_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per product and month, alongside each product's total count and mean rating."""
    return statistics.recount(create_scratch_store(spark, data_dir))


def monthly_counts_week_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per product and month by week-based year, so late December may fall under the next year."""
    return statistics.recount_by_week_year(create_scratch_store(spark, data_dir))


def refresh_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the historical monthly counts and means with the incoming rating files."""
    store = create_scratch_store(spark, data_dir)
    return statistics.add_delivery(store.read(RATING_LINES), store)


def files_to_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the incoming files and return each product's name, rating count, distinct raters and mean rating."""
    store = create_scratch_store(spark, data_dir)
    return statistics.load_and_score(
        store.read(PRODUCT_LINES), store.read(RATING_LINES), store, RUN_ID
    )


def purge_dominant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how deleting accounts with at least 0.5% of all ratings changes each product's count and mean."""
    return purge.purge_dominant_accounts(create_scratch_store(spark, data_dir), RUN_ID)


def export_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog, ratings, fresh statistics and all recommendations, then read each document back as JSON."""
    store = create_scratch_store(spark, data_dir)
    connector = create_document_connector(spark)
    jobs = (
        statistics.recount,
        backfill.backfill_live_lists,
        partial(offline.publish_user_lists, load_model(store)),
    )
    side_by_side(spark, *(partial(job, store) for job in jobs))
    exchange.export_documents(store, connector)
    exported_dfs = (
        connector.read(spark, spec).select(lit(spec.name), to_json(struct("*")))
        for spec in COLLECTIONS
    )
    return reduce(DataFrame.union, exported_dfs).toDF("collection", "document")


def most_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most rated products of all time, with names and mean ratings."""
    return popularity.most_rated(*read_tables(spark, data_dir, RATINGS, PRODUCTS))


def monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's 20 most rated products and their share of that month's ratings."""
    return popularity.monthly_top(*read_tables(spark, data_dir, RATINGS))


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 20 products by month-over-month increase in rating count."""
    return popularity.trending(*read_tables(spark, data_dir, RATINGS))


def category_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 products with the highest mean rating in each category."""
    return popularity.best_of_categories(
        *read_tables(spark, data_dir, RATINGS, PRODUCTS)
    )


def tag_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product count, rating count, distinct raters and mean rating per tag."""
    return popularity.tag_summary(*read_tables(spark, data_dir, RATINGS, PRODUCTS))


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct raters per product, by month and overall, using mergeable sketches."""
    store = create_scratch_store(spark, data_dir)
    return statistics.extend_reach(store.in_force(RATINGS), store)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters that skew the data: users and products with roughly 0.5% or more of all ratings."""
    return sketches.find_heavy_hitters(*read_tables(spark, data_dir, RATINGS))
