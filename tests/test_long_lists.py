"""Tests for computing and storing unbounded similarity lists without extra copies on disk."""

import pyarrow.parquet as pq

from shelfrank import tables
from shelfrank.operators.search.block import MatchRule
from shelfrank.operators.search.exact import find_matches
from shelfrank.plans.limits import VECTOR_BLOCK_ROWS
from shelfrank.sources.store import Store
from tests.support import assert_same_rows, settings
from tests.test_fit_disk import get_input_files
from tests.test_similarity import (
    vectors_to_df,
    make_edge_case_vectors,
    brute_force_neighbors,
)


def get_shuffle_columns(df, capsys):
    """Return the input columns of all Exchange nodes in the physical plan as a single string."""
    df.explain("formatted")
    nodes = [node.splitlines() for node in capsys.readouterr().out.split("\n\n")]
    return " ".join(
        node[1] for node in nodes if node and node[0].endswith(") Exchange")
    )


def test_shuffles_only_vectors_and_returns_complete_lists_across_batches(spark, capsys):
    vectors = make_edge_case_vectors(120, seed=3)
    rule = MatchRule(cosine=True, floor=0.6, limit=None)
    with settings(
        spark,
        {
            VECTOR_BLOCK_ROWS.setting: 112,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        },
    ):
        matches_df = find_matches(
            vectors_to_df(spark, vectors), vectors_to_df(spark, vectors), rule
        )
        shuffle_columns = get_shuffle_columns(matches_df, capsys)
        assert_same_rows(
            matches_df, brute_force_neighbors(vectors, vectors, rule, set())
        )
    assert (
        "features" in shuffle_columns
        and "matches" not in shuffle_columns
        and "buf" not in shuffle_columns
    )


def test_large_catalog_ids_compress_to_under_two_bytes_per_entry(spark, tmp_path):
    entry_expr = "named_struct('product_id', 7 * (id * 30000 + i) + pmod(hash(id, i), 7), 'score', 0.75D)"
    neighbors_df = spark.range(0, 40, 1, 1).selectExpr(
        "id AS product_id", f"transform(sequence(1, 30000), i -> {entry_expr}) recs"
    )
    stored_df = (
        Store(spark, str(tmp_path))
        .table(tables.PRODUCT_NEIGHBORS)
        .overwrite(neighbors_df)
    )
    (path,) = get_input_files(stored_df)
    assert (
        pq.read_metadata(path).num_rows == 40 and path.stat().st_size < 2 * 40 * 30000
    )
    assert_same_rows(
        stored_df.selectExpr("xxhash64(*)"),
        neighbors_df.selectExpr("xxhash64(*)").collect(),
    )
