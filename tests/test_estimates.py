"""Test that the approximate queries stay within their error bounds."""

import numpy as np
import pytest

from shelfrank import tables
from shelfrank.jobs.model_store import load_model
from shelfrank.operators.search.approximate import shortlist_targets
from shelfrank.operators.search.block import MatchRule
from shelfrank.queries import predictions, statistics
from shelfrank.queries.common_sql import POSITIVE_PREDICTIONS, TOP_PRODUCTS, YEARMONTH
from shelfrank.sources.store import Store
from tests.odd_shop import write_table
from tests.support import run_sql

EXACT_REACH_SQL = f"""
SELECT product_id, coalesce(month, 'all'), count(DISTINCT user_id) FROM (SELECT *, {YEARMONTH} AS month FROM ratings)
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND month IS NOT NULL
GROUP BY GROUPING SETS ((product_id, month), (product_id))
"""
EXACT_COUNTS_SQL = """
SELECT 'user', user_id, count(*) FROM ratings GROUP BY 2
UNION ALL SELECT 'product', product_id, count(*) FROM ratings GROUP BY 2
"""


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Write synthetic tables large enough for the approximations to be lossy."""
    output_dir = tmp_path_factory.mktemp("wide")
    rng = np.random.default_rng(5)
    product_factors = rng.normal(0.1, 1, size=(2500, 10)) * rng.lognormal(
        sigma=0.4, size=(2500, 1)
    )
    write_table(
        output_dir, "product_factors", list(enumerate(product_factors.tolist()))
    )
    write_table(
        output_dir,
        "user_factors",
        list(enumerate(rng.normal(0.3, 1, size=(5000, 10)).tolist())),
    )
    user_ids = np.where(rng.random(90_000) < 1 / 3, 7, rng.integers(10**6, size=90_000))
    pairs = zip(user_ids.tolist(), rng.zipf(1.3, size=90_000).tolist())
    write_table(
        output_dir, "ratings", [(i, *pair, 4.0, i * 80) for i, pair in enumerate(pairs)]
    )
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "odd_dir", "wide_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(table):
    """Map each row's leading columns to its last column, asserting that the keys are unique."""
    values_by_key = {
        row[:-1]: row[-1] for row in zip(*(column.to_pylist() for column in table))
    }
    assert len(values_by_key) == len(table)
    return values_by_key


def test_approx_reach_is_close_to_exact_distinct_count(spark, data_dir):
    approx = index_by_key(statistics.approx_monthly_reach(spark, data_dir).toArrow())
    exact = index_by_key(run_sql(data_dir, EXACT_REACH_SQL))
    assert approx.keys() == exact.keys()
    assert all(
        abs(approx[key] - count) <= max(0.2 * count, 3) for key, count in exact.items()
    )
    assert (
        np.mean(
            [
                abs(approx[key] - count) <= max(0.05 * count, 1)
                for key, count in exact.items()
            ]
        )
        >= 0.95
    )


def test_approx_heavy_keys_includes_all_heavy_hitters_and_no_rare_keys(spark, data_dir):
    approx = index_by_key(statistics.approx_heavy_keys(spark, data_dir).toArrow())
    exact = index_by_key(run_sql(data_dir, EXACT_COUNTS_SQL))
    error_bound = 0.0025 * sum(exact.values()) / 2
    assert {
        key
        for key, count in exact.items()
        if count >= 2 * error_bound and key[1] is not None
    } <= approx.keys()
    assert all(
        key[1] is not None and abs(count - exact[key]) <= error_bound <= exact[key]
        for key, count in approx.items()
    )


def test_approx_top_products_have_high_recall_and_exact_scores(spark, data_dir):
    recommendations = predictions.approx_user_top_products(spark, data_dir).toArrow()
    approx = index_by_key(recommendations.drop_columns("list_rank"))
    exact = index_by_key(
        run_sql(data_dir, f"SELECT user_id, product_id, score FROM {TOP_PRODUCTS}")
    )
    assert len(approx.keys() & exact.keys()) >= 0.9 * len(exact)
    assert {user for user, _ in approx} == {user for user, _ in exact}

    exact_scores = run_sql(data_dir, f"FROM {POSITIVE_PREDICTIONS}")
    assert not len(
        recommendations.join(
            exact_scores, ["user_id", "product_id", "score"], join_type="left anti"
        )
    )
    sorted_df = recommendations.to_pandas().sort_values(
        ["score", "product_id"], ascending=[False, True]
    )
    assert (sorted_df.groupby("user_id").cumcount() + 1 == sorted_df["list_rank"]).all()
    assert sorted_df["list_rank"].max() <= 20


@pytest.mark.parametrize(("folder", "most"), [("sample_dir", 0.9), ("wide_dir", 0.3)])
def test_shortlist_prunes_both_small_and_large_catalogs(spark, request, folder, most):
    model = load_model(Store(spark, request.getfixturevalue(folder)))
    users, products = (
        factors.toDF("id", "features") for factors in (model.users, model.products)
    )
    users = users.where("exists(features, x -> x <> 0)")
    assert (
        shortlist_targets(
            users, products, MatchRule(False, 0.0, 20), recall=0.97
        ).count()
        < most * products.count()
    )
