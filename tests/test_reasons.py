"""Tests for selecting the liked product that explains a recommendation."""

from shelfrank.operators.model import FactorModel
from shelfrank.operators.reasons import with_reasons
from shelfrank.tables import RECS_TYPE
from tests.support import assert_same_rows


def test_reasons_for_skewed_users_avoid_copying_vectors_per_list(
    spark, as_if_huge, capsys
):
    vectors = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (3, [0.0, 0.0]),
        *((i, [4.0, 3.0]) for i in range(10, 40)),
    ]
    product_factors_df = spark.createDataFrame(
        vectors, "product_id bigint, features array<float>"
    )
    likes = [(7, i, 5.0) for i in range(10, 40)] + [
        (8, i, 4.0) for i in (1, 3, 12, 12, 99)
    ]
    ratings_df = spark.createDataFrame(
        likes, "user_id bigint, product_id bigint, rating double"
    )
    recs_df = spark.range(7, 10).selectExpr(
        "id AS user_id", f"CAST(array((1, 2), (2, 1)) AS {RECS_TYPE}) AS recs"
    )
    reasons_df = with_reasons(
        recs_df,
        FactorModel(
            product_factors_df.toDF("user_id", "features"), product_factors_df, rank=2
        ),
        ratings_df,
    )

    reasons_df.explain()
    assert "collect_list(struct(" not in capsys.readouterr().out
    expected_top_recs = [
        (7, 1, 1, 30, 10, 0.8),
        (8, 1, 1, 1, 12, 0.8),
        (9, 1, 1, 0, None, None),
    ]
    assert_same_rows(
        reasons_df,
        expected_top_recs + [(user_id, 2, 2, 0, None, None) for user_id in (7, 8, 9)],
    )
