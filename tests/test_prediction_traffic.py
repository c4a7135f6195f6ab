"""Tests for shuffle volume when predicting ratings for many user-product pairs."""

from shelfrank.operators.model import FactorModel
from shelfrank.plans.limits import PACKED_BATCH_ROWS, RATING_BLOCK_ROWS
from shelfrank.plans.skew import Skew
from shelfrank.tables import USER_PRODUCT_KEY
from tests.support import assert_same_rows, settings


def test_product_vector_is_shuffled_once_for_multiple_packed_batches(spark):
    pairs_df = spark.range(600).selectExpr(
        "id DIV 10 AS user_id", "id % 10 AS product_id"
    )
    user_factors_df = spark.range(60).selectExpr(
        "id AS user_id", "array(double(id), 1D) AS features"
    )
    product_factors_df = spark.range(10).selectExpr(
        "id AS product_id", "array(0.5D, id) AS features"
    )
    with settings(
        spark, {PACKED_BATCH_ROWS.setting: 50, RATING_BLOCK_ROWS.setting: 200}
    ):
        predictions_df = FactorModel(
            user_factors_df, product_factors_df, rank=2
        ).predict(pairs_df, Skew.of(pairs_df, *USER_PRODUCT_KEY), row_count=600)
    assert predictions_df.rdd.getNumPartitions() == 3
    assert_same_rows(
        predictions_df,
        [
            (user_id, product_id, user_id / 2 + product_id)
            for user_id, product_id in pairs_df.collect()
        ],
    )
