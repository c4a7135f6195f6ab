"""Test shuffle volume and shuffle file cleanup during model fitting."""

from shelfrank.config import ModelParams
from shelfrank.operators.fitting import Alternation, TrainingSet
from shelfrank.plans.limits import PACKED_BATCH_ROWS, RATING_BLOCK_ROWS
from tests.support import settings


def make_dense_ratings(spark):
    return spark.range(800).selectExpr(
        "id % 20 AS user_id", "id DIV 20 AS product_id", "id % 7 / 2 + 1D AS rating"
    )


def test_vector_is_shuffled_once_per_block_across_rating_batches(spark):
    with settings(
        spark, {RATING_BLOCK_ROWS.setting: 400, PACKED_BATCH_ROWS.setting: 100}
    ):
        training_set = TrainingSet(make_dense_ratings(spark))
        by_product = Alternation.of(
            training_set.ratings,
            training_set.row_count,
            training_set.skew,
            ModelParams(),
        ).by_product
    assert [sorted(row["blocks"]) for row in by_product.routes.collect()] == [
        [0, 1]
    ] * 20
    assert by_product.blocks.count() > 4


def test_fit_enables_shuffle_file_cleanup_and_restores_session_conf(spark, monkeypatch):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    monkeypatch.setattr(Alternation, "from_seed", lambda als: spark.conf.get(conf_key))
    assert TrainingSet(make_dense_ratings(spark)).fit(ModelParams()) == "true"
    assert spark.conf.get(conf_key) == "false"
