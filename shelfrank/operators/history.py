"""Filtering, deduplication, data quality checks and profiling for the stored rating history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    lag,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from shelfrank.config import LIKE_THRESHOLD, RATING_SCALE
from shelfrank.functions.months import is_valid_timestamp
from shelfrank.functions.numbers import finite_or_null, is_finite
from shelfrank.plans.parallel import side_by_side
from shelfrank.plans.ranking import get_latest_rows, top_n_per_group
from shelfrank.plans.skew import Skew
from shelfrank.plans.workspace import materialize
from shelfrank.tables import USER_PRODUCT_KEY

# Sort key for chronological order. Null timestamps sort as the oldest.
TIME_ORDER_COLUMNS = ("rated_at", "rating_id")


def has_user_and_product() -> Column:
    """Return a predicate that is true when both ``user_id`` and ``product_id`` are non-null."""
    return col("user_id").isNotNull() & col("product_id").isNotNull()


def filter_usable_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows usable for training: those with a user, a product and a finite rating. Duplicates are retained."""
    return ratings.filter(has_user_and_product() & is_finite("rating"))


def get_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the non-null (user, product) pairs regardless of rating value, without deduplicating."""
    return ratings.filter(has_user_and_product()).select(*USER_PRODUCT_KEY)


def get_liked_pairs(
    ratings: DataFrame, like_threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Return the distinct (user, product) pairs with any rating above ``like_threshold``."""
    return (
        filter_usable_ratings(ratings)
        .filter(col("rating") > like_threshold)
        .select(*USER_PRODUCT_KEY)
        .distinct()
    )


def get_latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """Return the latest usable rating per (user, product) pair, with the pair's usable row count as ``n_versions``."""
    return get_latest_rows(
        filter_usable_ratings(ratings),
        USER_PRODUCT_KEY,
        TIME_ORDER_COLUMNS,
        F.count("*").alias("n_versions"),
    )


def get_recent_ratings(ratings: DataFrame, count: int) -> DataFrame:
    """Return each user's latest ``count`` usable ratings, with ``list_pos`` 1 for the most recent."""
    return top_n_per_group(
        filter_usable_ratings(ratings),
        ["user_id"],
        [desc(name) for name in TIME_ORDER_COLUMNS],
        count,
        "list_pos",
    )


def with_previous_product(ratings: DataFrame) -> DataFrame:
    """Add ``previous_product_id`` to the usable ratings, dropping each user's first rating."""
    usable_ratings = filter_usable_ratings(ratings).select(
        *USER_PRODUCT_KEY, *TIME_ORDER_COLUMNS
    )
    lagged = Skew.of(usable_ratings, "user_id").look_back(
        usable_ratings,
        "user_id",
        TIME_ORDER_COLUMNS,
        1,
        lambda window: lag("product_id").over(window).alias("previous_product_id"),
    )
    return lagged.filter(col("previous_product_id").isNotNull())


def find_rating_problems(ratings: DataFrame, products: DataFrame) -> DataFrame:
    """Run data quality checks and return one row per ``rating_id`` and ``problem``.

    Duplicate ratings and products missing from the catalog are materialized first. Both sets are usually small,
    so they can be joined back without shuffling the ratings.
    """
    # A struct join key is null-safe and treats NaN as equal to NaN.
    keyed_ratings = ratings.withColumn(
        "content", struct(*USER_PRODUCT_KEY, "rating", "rated_at")
    )
    content_counts = keyed_ratings.groupBy("content").agg(
        F.min("rating_id").alias("original_id"), F.count("*").alias("copies")
    )
    rated_ids, catalog_ids = (
        df.select("product_id").dropna().distinct() for df in (ratings, products)
    )
    duplicate_groups, unlisted_products, skew = side_by_side(
        ratings.sparkSession,
        lambda: materialize(content_counts.filter(col("copies") > 1).drop("copies")),
        lambda: materialize(
            rated_ids.join(catalog_ids, "product_id", "left_anti").withColumn(
                "unlisted", lit(True)
            )
        ),
        lambda: Skew.of(keyed_ratings, "content", "product_id"),
    )
    keyed_ratings = skew.lookup(
        skew.lookup(keyed_ratings, duplicate_groups, "content", "left"),
        unlisted_products,
        "product_id",
        "left",
    )

    checks = {
        "null_user": isnull("user_id"),
        "null_product": isnull("product_id"),
        "null_rating": isnull("rating"),
        "non_finite_rating": ~is_finite("rating"),
        "off_scale": ~finite_or_null("rating").between(*RATING_SCALE),
        "bad_time": isnull("rated_at") | ~is_valid_timestamp("rated_at"),
        "unlisted_product": col("unlisted"),
        "repeated": col("original_id") < col("rating_id"),
    }
    problems = array(*(when(failed, name) for name, failed in checks.items()))
    return keyed_ratings.select("rating_id", explode(problems).alias("problem")).dropna(
        subset="problem"
    )


def profile_rating_matrix(ratings: DataFrame) -> DataFrame:
    """Return a single row with the size and density of the user-product rating matrix."""
    pair_counts = filter_usable_ratings(ratings).groupBy(*USER_PRODUCT_KEY).count()
    totals = pair_counts.agg(
        coalesce(F.sum("count"), lit(0)).alias("n_ratings"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("product_id").alias("n_products"),
        F.count("*").alias("n_rated_pairs"),
    )
    n_all_pairs = col("n_users") * col("n_products")
    return totals.withColumns(
        {
            "n_all_pairs": n_all_pairs,
            "density": try_divide("n_rated_pairs", n_all_pairs),
        }
    )


def user_profiles(
    ratings: DataFrame, like_threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Aggregate each user's rated products, like and dislike counts, and mean rating.

    Ratings are pre-aggregated by (user, product), so even a hot user contributes at most one row per product.
    """
    rating = finite_or_null("rating")
    pair_stats = (
        ratings.filter(has_user_and_product())
        .groupBy(*USER_PRODUCT_KEY)
        .agg(
            F.count("*").alias("n_ratings"),
            count_if(rating > like_threshold).alias("n_liked"),
            count_if(rating <= like_threshold).alias("n_disliked"),
            F.sum(rating).alias("rating_sum"),
        )
    )
    return pair_stats.groupBy("user_id").agg(
        sort_array(collect_list("product_id")).alias("rated_products"),
        *(F.sum(name).alias(name) for name in ("n_ratings", "n_liked", "n_disliked")),
        try_divide(F.sum("rating_sum"), F.sum("n_liked") + F.sum("n_disliked")).alias(
            "avg_rating"
        ),
    )
