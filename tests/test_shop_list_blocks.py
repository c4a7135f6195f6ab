"""Tests for shop lists whose entries do not fit in a single task."""

from shelfrank.operators.model import FactorModel
from shelfrank.operators.storefront import shop_lists
from shelfrank.tables import RECS_TYPE
from tests.support import assert_same_rows


def test_product_details_are_joined_in_blocks_that_scale_with_entry_count(
    spark, as_if_huge
):
    listing_exprs = (
        "id AS listing_id",
        "id AS product_id",
        "'name ' || id AS product_name",
        "string(NULL) AS image_url",
    )
    products_df = spark.range(1, 4).selectExpr(*listing_exprs)
    user_factors_df = spark.range(10, 700).selectExpr(
        "id AS user_id", "array(double(id)) AS features"
    )
    product_factors_df = spark.range(1, 5).selectExpr(
        "id AS product_id", "array(double(id)) AS features"
    )
    ratings_df = spark.createDataFrame([(1,), (4,)], "product_id bigint")
    live_recs_df = spark.createDataFrame(
        [(10, [(4, 2.0), (1, 1.5)]), (11, [(4, 2.0)])],
        f"user_id bigint, recs {RECS_TYPE}",
    )
    users_df = spark.range(600).toDF("user_id")
    result_df = shop_lists(
        users_df,
        FactorModel(user_factors_df, product_factors_df, rank=1),
        ratings_df,
        products_df,
        live_recs_df,
        size=2,
    )

    expected = [(1, user_id, "popular", 1, None) for user_id in range(10)] + [
        (1, 10, "live", 1, 1.5)
    ]
    expected += [
        (4 - rank, user_id, "model", rank, user_id * (4.0 - rank))
        for user_id in range(11, 600)
        for rank in (1, 2)
    ]
    assert_same_rows(result_df, [(*row, f"name {row[0]}", None) for row in expected])
    assert result_df.rdd.getNumPartitions() == 4
