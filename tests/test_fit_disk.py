"""Test peak disk usage when fitting a model on large data."""

from pathlib import Path
from urllib.parse import urlparse

from shelfrank.config import ModelParams
from shelfrank.operators.fitting import Alternation, TrainingSet
from shelfrank.plans.limits import PACKED_BATCH_ROWS
from tests.support import assert_same_rows, settings


def make_ratings(spark):
    return spark.range(400).selectExpr(
        "id % 20 AS user_id", "id DIV 20 AS product_id", "id % 7 / 2 + 1D AS rating"
    )


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_previous_user_factors_are_deleted_before_next_write(spark, monkeypatch):
    original_fit_users = Alternation.fit_users
    written_files = []
    stale_files = []

    def spy_fit_users(als, products):
        stale_files.extend(filter(Path.exists, written_files))
        users = original_fit_users(als, products)
        written_files.extend(get_input_files(users))
        return users

    monkeypatch.setattr(Alternation, "fit_users", spy_fit_users)
    with settings(spark, {PACKED_BATCH_ROWS.setting: 100}):
        model = TrainingSet(make_ratings(spark)).fit(ModelParams(rank=2, iterations=2))
    assert written_files and not stale_files
    assert (model.users.count(), model.products.count()) == (20, 20)
