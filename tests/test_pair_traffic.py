"""Tests for shuffle volume in the approximate similar-pair search."""

import numpy as np
import pyarrow as pa

from shelfrank.operators.arrays import to_unit_vectors, from_matrix
from shelfrank.operators.model import find_similar_pairs_approx
from shelfrank.plans.limits import VECTOR_BLOCK_ROWS
from tests.support import settings


def test_vectors_are_not_shuffled_per_cell_and_pairs_are_independent_of_block_size(
    spark, capsys
):
    vectors = np.random.default_rng(1).normal(size=(1100, 10))
    vectors[:60] = vectors[0]
    products_df = spark.createDataFrame(
        pa.table({"product_id": np.arange(1100), "features": from_matrix(vectors)})
    )
    sort_keys = [("product_id", "ascending"), ("similar_id", "ascending")]
    pairs_df = find_similar_pairs_approx(products_df)
    pairs_df.explain()
    assert "Generate" not in capsys.readouterr().out.partition("Exchange")[2]

    pairs_table = pairs_df.toArrow().sort_by(sort_keys)
    with settings(spark, {VECTOR_BLOCK_ROWS.setting: 400}):
        assert (
            find_similar_pairs_approx(products_df).toArrow().sort_by(sort_keys)
            == pairs_table
        )
    product_ids, similar_ids, scores = (column.to_numpy() for column in pairs_table)
    cosines = to_unit_vectors(vectors) @ to_unit_vectors(vectors).T
    is_found = np.zeros((1100, 1100), bool)
    np.fill_diagonal(cosines, 0)
    is_found[product_ids, similar_ids] = True
    assert is_found.sum() == len(pairs_table) and (is_found == is_found.T).all()
    assert scores.min() > 0.6 and np.allclose(
        scores, cosines[product_ids, similar_ids], rtol=0, atol=1e-12
    )
    assert (
        is_found[cosines > 0.6].mean() >= 0.9 and is_found[cosines > 0.9].mean() >= 0.98
    )
