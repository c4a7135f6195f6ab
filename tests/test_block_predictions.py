"""Test blocked prediction when the user-product pairs do not fit in a single task."""

from shelfrank.operators.model import FactorModel
from shelfrank.plans.skew import Skew
from shelfrank.tables import USER_PRODUCT_KEY
from tests.support import assert_same_rows


def test_blocked_prediction_handles_hot_unknown_and_null_ids(spark, as_if_huge):
    rows = [(i, [7, 7, None, i % 50][i % 4], i % 13 or None) for i in range(700)]
    pairs = spark.createDataFrame(
        rows, "rating_id bigint, user_id bigint, product_id bigint"
    )
    users = spark.range(40).selectExpr(
        "id AS user_id", "array(float(id), 1F) AS features"
    )
    products = spark.range(10).selectExpr(
        "id AS product_id", "array(0.5D, id) AS features"
    )
    actual = FactorModel(users, products, rank=2).predict(
        pairs, Skew.of(pairs, *USER_PRODUCT_KEY), row_count=len(rows)
    )
    assert_same_rows(
        actual,
        [
            (i, u, p, u / 2 + p if u in range(40) and p in range(10) else None)
            for i, u, p in rows
        ],
    )
