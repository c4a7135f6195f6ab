"""Prediction, recommendation and evaluation queries for the stored model."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs import offline
from shelfrank.jobs.model_store import load_model
from shelfrank.operators import evaluation
from shelfrank.operators.history import get_liked_pairs, get_rated_pairs
from shelfrank.operators.parsing import parse_valid_messages
from shelfrank.operators.reasons import with_reasons
from shelfrank.plans.ranking import explode_with_rank
from shelfrank.plans.skew import Skew
from shelfrank.queries.context import create_scratch_store
from shelfrank.sources.store import Store
from shelfrank.tables import USER_PRODUCT_KEY, RATING_MESSAGES, RATINGS


def predict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rating of every rated pair whose user and product both have a factor vector."""
    store = Store(spark, data_dir)
    pairs_df = get_rated_pairs(store.in_force(RATINGS))
    skew = Skew.of(pairs_df, *USER_PRODUCT_KEY)
    return load_model(store).predict(
        pairs_df.distinct(), skew, keep_unknown=False, row_count=pairs_df.count()
    )


def user_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 20 products by positive predicted rating, including already rated products."""
    store = create_scratch_store(spark, data_dir)
    return explode_user_recs(offline.publish_user_lists(load_model(store), store))


def user_top_unrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 20 products, excluding those the user has already rated."""
    store = create_scratch_store(spark, data_dir)
    return explode_user_recs(
        offline.publish_user_lists(load_model(store), store, unrated_only=True)
    )


def approx_user_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``user_top_products`` by scoring users against a candidate shortlist only."""
    return explode_user_recs(load_model(Store(spark, data_dir)).nearly_top_products())


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each ``user_top_products`` recommendation with the most similar product the user already liked."""
    store = create_scratch_store(spark, data_dir)
    model = load_model(store)
    return with_reasons(
        offline.publish_user_lists(model, store), model, store.in_force(RATINGS)
    )


def product_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's campaign audience: the top 20 users by predicted rating who have not rated it yet."""
    store = Store(spark, data_dir)
    return load_model(store).audiences(store.in_force(RATINGS))


def serve_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return displayable model recommendations for every known user, falling back to the most rated products."""
    return offline.publish_shop_lists(create_scratch_store(spark, data_dir))


def model_error_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model coverage and prediction error per month, to show when retraining is needed."""
    store = Store(spark, data_dir)
    return evaluation.error_by_month(store.in_force(RATINGS), load_model(store))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user recall and NDCG of the model's recommendations against likes in the live feed."""
    store = Store(spark, data_dir)
    return evaluation.list_quality(
        load_model(store),
        get_liked_pairs(parse_valid_messages(store.read(RATING_MESSAGES))),
    )


def catalog_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recommendation lists that contain each product, alongside its actual rating count."""
    store = Store(spark, data_dir)
    return evaluation.exposure(load_model(store), store.in_force(RATINGS))


def explode_user_recs(user_recs_df: DataFrame) -> DataFrame:
    """Explode recommendation lists into one row per user and product."""
    return explode_with_rank(user_recs_df, "recs").select(
        *USER_PRODUCT_KEY, "list_rank", "score"
    )
