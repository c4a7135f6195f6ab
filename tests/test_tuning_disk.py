"""Tests for hyperparameter search that does not retain every fitted model."""

from shelfrank import tables
from shelfrank.config import ModelParams
from shelfrank.operators.fitting import Alternation, TrainingSet
from tests.test_fit_disk import make_ratings


def test_fit_each_prefers_earlier_params_on_tie_and_ranks_null_error_last(
    spark, monkeypatch
):
    monkeypatch.setattr(Alternation, "from_seed", lambda als: als.params.rank)
    errors_by_rank = {1: None, 2: 0.7, 3: 0.5, 4: 0.5}
    result = TrainingSet(make_ratings(spark)).fit_each(
        [ModelParams(rank=rank) for rank in errors_by_rank], errors_by_rank.get
    )
    assert result == ([None, 0.7, 0.5, 0.5], 2, 3)
