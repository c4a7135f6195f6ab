"""Tests for reports on small synthetic datasets against hand-computed results."""

import math
from datetime import UTC, datetime

from shelfrank import tables
from shelfrank.queries import predictions, statistics
from tests.odd_shop import write_table
from tests.support import assert_same_rows


def write_ratings(data_dir, rows):
    write_table(
        data_dir, "ratings", [(rating_id, *row) for rating_id, row in enumerate(rows)]
    )


def test_trend_compares_against_previous_calendar_month(spark, tmp_path):
    monthly_counts = {
        (1, 2023, 12): 2,
        (1, 2024, 1): 3,
        (1, 2024, 3): 1,
        (2, 2024, 1): 1,
        (2, 2024, 2): 1,
    }
    rating_dates = [
        (product_id, datetime(*year_month, 1, tzinfo=UTC))
        for (product_id, *year_month), n in monthly_counts.items()
        for _ in range(n)
    ]
    write_ratings(
        tmp_path,
        [
            (None, product_id, None, int(rated_at.timestamp()))
            for product_id, rated_at in rating_dates
        ],
    )
    expected = [
        ("202312", 1, 1, 2, 0, 2),
        ("202401", 1, 1, 3, 2, 1),
        ("202401", 2, 2, 1, 0, 1),
    ]
    assert_same_rows(
        statistics.trending_products(spark, str(tmp_path)),
        [*expected, ("202403", 1, 1, 1, 0, 1)],
    )


def test_recommendation_is_explained_by_most_similar_other_liked_product(
    spark, tmp_path
):
    vectors = {1: [4, 3], 2: [3, 4], 3: [1, 0], 4: [0, 1], 5: [2, -9], 6: [0, 0]}
    write_table(
        tmp_path,
        "product_factors",
        [(product_id, [*vector, *[0] * 8]) for product_id, vector in vectors.items()],
    )
    write_table(tmp_path, "user_factors", [(7, [1, *[0] * 9])])
    write_ratings(
        tmp_path,
        [
            (7, *product_rating, 0)
            for product_rating in [(1, 3), (2, 5), (3, 4), (3, 1), (4, 4), (6, 5)]
        ],
    )
    expected = [
        (7, 1, 1, 2, 2, 0.96),
        (7, 2, 2, 1, 4, 0.8),
        (7, 5, 3, 0, None, None),
        (7, 3, 4, 0, None, None),
    ]
    assert_same_rows(
        predictions.explain_recommendations(spark, str(tmp_path)), expected
    )
