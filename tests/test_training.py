"""Tests for fitted models against NumPy reference implementations and held-out ratings."""

import numpy as np
import pytest

from shelfrank import tables
from shelfrank.config import ModelParams
from shelfrank.operators.fitting import Alternation, TrainingSet
from shelfrank.plans.limits import RATING_BLOCK_ROWS
from shelfrank.queries import live
from shelfrank.queries.common_sql import VALID_MESSAGES, USABLE_RATINGS
from tests.plain_model import (
    assert_vectors_close,
    solve_least_squares,
    compute_user_weight_rows,
    load_ratings,
    load_product_vectors,
    compute_training_rmse,
    extract_model_vectors,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows, settings

PARAMETRIZE_PLANS = pytest.mark.parametrize(
    "plans", [{}, LARGE_DATA_CONF], ids=["small", "huge"]
)


def test_relay_routes_vectors_to_all_blocks_without_joining_or_reshuffling_ratings(
    store, odd_dir, as_if_huge, capsys
):
    training_set = TrainingSet(store.read(tables.RATINGS))
    params = ModelParams(rank=2)
    ratings = load_ratings(odd_dir)
    als = Alternation.of(
        training_set.ratings, training_set.row_count, training_set.skew, params
    )
    factors_df = als.by_product.routes.selectExpr(
        "*", "array(1D, pmod(user_id, 3)) AS features"
    )
    expected = {user_id: np.array([1.0, user_id % 3]) for user_id in ratings["user_id"]}
    for side in (als.by_product, als.by_user, als.by_product):
        assert side.count > 1 and side.has_split_owners
        factors_df, expected = side.relay(factors_df, params), solve_least_squares(
            ratings, side.owner, expected
        )

    assert_vectors_close(
        {row["product_id"]: np.array(row["features"]) for row in factors_df.collect()},
        expected,
    )
    factors_df.explain()
    plan = capsys.readouterr().out
    assert "ReusedExchange" in plan and "Join" not in plan


def test_latest_retrained_model_covers_historical_and_streamed_ratings(
    spark, sample_dir
):
    ratings = load_ratings(
        sample_dir, f"(FROM {USABLE_RATINGS} UNION ALL BY NAME FROM {VALID_MESSAGES})"
    )
    model_rows = live.stream_retrain_model(spark, sample_dir).collect()
    assert sum(row["n_ratings"] for row in model_rows) == 2 * len(ratings)
    assert (
        compute_training_rmse(ratings, *extract_model_vectors(model_rows))
        <= ratings["rating"].std() / 2
    )


def test_live_user_vectors_fit_streamed_ratings(spark, sample_dir):
    expected = compute_user_weight_rows(
        load_ratings(sample_dir, VALID_MESSAGES), load_product_vectors(sample_dir)
    )
    assert_same_rows(live.stream_user_vectors(spark, sample_dir), expected)
