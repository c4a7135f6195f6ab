"""Tests that queries resolved by the outermost targets are detected within the search task."""

import numpy as np

from shelfrank.operators.search import exact
from shelfrank.operators.search.block import MatchRule
from shelfrank.plans.limits import VECTOR_BLOCK_ROWS
from tests.support import assert_same_rows, settings
from tests.test_similarity import vectors_to_df, brute_force_neighbors


def test_resolved_queries_are_not_rejoined_to_their_matches(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rule = MatchRule(cosine=False, floor=0.0, limit=2)
    queries = rng.normal(size=(30, 2))
    targets = rng.normal(size=(600, 2))
    monkeypatch.delattr(exact, "_with_bars_of")
    with settings(spark, {VECTOR_BLOCK_ROWS.setting: 300}):
        matches_df = exact.find_matches(
            vectors_to_df(spark, queries), vectors_to_df(spark, targets), rule
        )
        assert_same_rows(
            matches_df, brute_force_neighbors(queries, targets, rule, set())
        )
