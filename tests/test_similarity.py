"""Tests for vector search, co-occurrence and connected components against brute-force results."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from shelfrank.operators.arrays import from_matrix
from shelfrank.operators.components import connected_components
from shelfrank.operators.search.block import TargetBlock, MatchRule
from shelfrank.operators.search.exact import find_matches
from shelfrank.plans import limits
from tests.odd_shop import write_table
from tests.support import assert_same_rows, settings


def make_edge_case_vectors(count, seed):
    """Generate vectors with widely varying norms, where a third are identical and one is scaled by 1e6."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(count, 4)) * rng.lognormal(size=(count, 1))
    vectors[::3] = vectors[0]
    vectors[1] *= 1e6
    return vectors


def vectors_to_df(spark, vectors):
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(vectors)), "features": from_matrix(vectors)})
    )


def brute_force_neighbors(queries, targets, rule, excluded_pairs):
    for query_id, query in enumerate(queries):
        scores = (targets * query).sum(axis=1)
        if rule.cosine:
            scores /= np.linalg.norm(targets, axis=1) * np.linalg.norm(query)
            scores[query_id] = -1
        matches = [
            (i, s)
            for i, s in enumerate(scores.tolist())
            if s > rule.floor and (query_id, i) not in excluded_pairs
        ]
        if rule.limit:
            matches = sorted(
                matches,
                key=lambda match: -(round(match[1], 9) if rule.cosine else match[1]),
            )[: rule.limit]
        if matches:
            yield query_id, matches


@pytest.mark.parametrize("block_rows", [2000, 384], ids=["one block", "cells"])
@pytest.mark.parametrize(
    ("rule", "excluding"),
    [
        pytest.param(MatchRule(cosine=False, floor=0.0, limit=5), False, id="best"),
        pytest.param(
            MatchRule(cosine=False, floor=0.5, limit=5), True, id="best except"
        ),
        pytest.param(MatchRule(cosine=True, floor=0.6, limit=5), False, id="nearest"),
        pytest.param(
            MatchRule(cosine=True, floor=0.6, limit=None), False, id="all similar"
        ),
    ],
)
def test_search_matches_brute_force(spark, block_rows, rule, excluding):
    targets = make_edge_case_vectors(400 if rule.cosine else 1500, seed=1)
    queries = targets if rule.cosine else make_edge_case_vectors(150, seed=2)
    excluded_pairs = (
        {
            (q, t)
            for q in range(0, 150, 2)
            for t in range(400)
            if (q + t) % 3 == 0 or q == 4
        }
        if excluding
        else set()
    )
    excluded_df = (
        spark.createDataFrame(
            [*excluded_pairs, (2, 9999)], "id bigint, target_id bigint"
        )
        if excluding
        else None
    )
    with settings(spark, {limits.VECTOR_BLOCK_ROWS.setting: block_rows}):
        matches_df = find_matches(
            vectors_to_df(spark, queries),
            vectors_to_df(spark, targets),
            rule,
            excluded_df,
        )
        assert_same_rows(
            matches_df, brute_force_neighbors(queries, targets, rule, excluded_pairs)
        )


@trials(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 2**32),
    spreads=st.lists(
        st.sampled_from([0.0, 2.0**-60, 2.0**-20, 1.0, 2.0**40]), min_size=1, max_size=5
    ),
    mean=st.sampled_from([2.0**-70, 1.0, -(2.0**20)]),
    levels=st.sampled_from([1, 3, 1000]),
)
def test_upper_bound_pruning_is_exact_for_degenerate_tied_or_skewed_targets(
    seed, spreads, mean, levels
):
    rng = np.random.default_rng(seed)
    rule = MatchRule(cosine=False, floor=0.0, limit=5)
    targets = mean + (rng.normal(size=(2500, len(spreads))) * levels).round() * spreads
    targets, queries = targets[targets.any(axis=1)], rng.normal(size=(8, len(spreads)))
    query_batch = pa.record_batch(
        {"id": np.arange(8), "features": from_matrix(queries), "bar": np.zeros(8)}
    )
    match_rows = [
        row
        for batch in TargetBlock(np.arange(len(targets)), targets, rule).match(
            query_batch
        )
        for row in batch.to_pylist()
    ]
    actual = [
        (row["id"], [(match["id"], match["score"]) for match in row["matches"]])
        for row in match_rows
    ]
    assert_same_rows(actual, brute_force_neighbors(queries, targets, rule, set()))


def test_score_equal_to_threshold_is_excluded(spark):
    vectors_df = vectors_to_df(spark, np.array([[1.0, 0.0], [3.0, 4.0], [0.0, 1.0]]))
    assert_same_rows(
        find_matches(vectors_df, vectors_df, MatchRule(True, 0.6, None)),
        [(1, [(2, 0.8)]), (2, [(1, 0.8)])],
    )
    assert_same_rows(
        find_matches(vectors_df.filter("id = 0"), vectors_df, MatchRule(False, 0.0, 5)),
        [(0, [(1, 3.0), (0, 1.0)])],
    )


def test_connected_components_of_long_chain_and_star_graphs(spark, as_if_huge):
    chain_edges = [(i, i + 1) for i in range(300)]
    star_edges = [(leaf, 1000) for leaf in range(1001, 1200)]
    edges_df = spark.createDataFrame(
        [*chain_edges, *star_edges, (2000, 2001), (2001, 2000), (3000, 3000)],
        "a bigint, b bigint",
    )
    nodes_by_component = {}
    for node, component in connected_components(edges_df).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(301)),
        list(range(1000, 1200)),
        [2000, 2001],
    ]
