"""Tests for large-scale training where blocks read vectors from a single materialized copy."""

import numpy as np
import pytest
from shelfrank.plans import limits
from shelfrank.plans.shelves import cogroup_stored_blocks
from shelfrank.plans.workspace import materialize
from tests.support import assert_same_rows, settings


@pytest.mark.parametrize("shelf_blocks", [64, 2])
def test_each_block_reads_its_rows_in_separate_task_without_shuffle(
    spark, capsys, shelf_blocks
):
    owners_df = materialize(
        spark.range(3).selectExpr("id AS owner", "int(id) AS block"),
        partition_by="block",
    )
    items_df = materialize(
        spark.createDataFrame(
            [(7, [0, 2]), (8, [2]), (9, [])], "item bigint, blocks array<int>"
        )
    )

    def add_owner_column(owners, items):
        return items.append_column(
            "owner", owners["owner"].take(np.zeros(len(items), int))
        )

    with settings(spark, {limits.MAX_DIRECT_READ_BLOCKS.setting: shelf_blocks}):
        result_df = cogroup_stored_blocks(
            owners_df, items_df, 3, add_owner_column, "item bigint, owner bigint"
        )
    assert_same_rows(result_df, [(7, 0), (7, 2), (8, 2)])
    assert result_df.rdd.getNumPartitions() == 3
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out
