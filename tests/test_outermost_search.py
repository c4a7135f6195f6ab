"""Tests for top-k dot product search when the targets do not fit in a single task."""

import numpy as np

from shelfrank.operators.search.block import MatchRule
from shelfrank.operators.search.cells import CellIndex
from shelfrank.operators.search.exact import find_matches
from shelfrank.plans.limits import VECTOR_BLOCK_ROWS
from tests.support import assert_same_rows, settings


def test_queries_resolved_by_outermost_targets_skip_cell_index(spark, monkeypatch):
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(30, 2))
    targets = rng.normal(size=(600, 2))
    scores = queries @ targets.T
    top_ids = np.argsort(-scores, axis=1)[:, :4].tolist()
    schema = "id bigint, features array<double>"
    input_dfs = [
        spark.createDataFrame(list(enumerate(vectors.tolist())), schema)
        for vectors in (queries, targets)
    ]
    excluded_df = spark.createDataFrame(
        [(i, ids[0]) for i, ids in enumerate(top_ids)], "id bigint, target_id bigint"
    )

    monkeypatch.delattr(CellIndex, "of")
    with settings(spark, {VECTOR_BLOCK_ROWS.setting: 300}):
        matches_df = find_matches(
            *input_dfs, MatchRule(cosine=False, floor=0.0, limit=3), excluded_df
        )
        assert_same_rows(
            matches_df,
            [
                (i, [(j, scores[i, j]) for j in ids[1:]])
                for i, ids in enumerate(top_ids)
            ],
        )
