"""Tests for block-wise scoring that reads candidate lists from a single materialized copy."""

import numpy as np
import pytest
from shelfrank.plans.limits import MAX_DIRECT_READ_BLOCKS
from shelfrank.plans.parcels import pack_rows
from shelfrank.plans.shelves import cogroup_stored_packed_blocks
from shelfrank.plans.workspace import materialize
from tests.support import assert_same_rows, settings


@pytest.mark.parametrize(
    "shelf_blocks", [64, 2, 1], ids=["one shelf", "several", "too many"]
)
def test_each_block_receives_rows_routed_to_it(spark, shelf_blocks):
    owners_df = spark.range(0, 9, 4).selectExpr("id AS owner", "int(id) AS block")
    packed_owners_df = materialize(pack_rows(owners_df), partition_by="block")
    items_df = spark.createDataFrame(
        [(1, [0, 8]), (2, [8, 3]), (3, []), (4, [8])], "item bigint, blocks array<int>"
    )

    def add_owner_column(owners, item_batches):
        for batch in item_batches:
            yield from batch.append_column(
                "owner", owners["owner"].take(np.zeros(len(batch), int))
            ).to_batches()

    with settings(
        spark,
        {
            MAX_DIRECT_READ_BLOCKS.setting: shelf_blocks,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 2,
        },
    ):
        result_df = cogroup_stored_packed_blocks(
            packed_owners_df, items_df, 9, add_owner_column, "item bigint, owner bigint"
        )
        assert_same_rows(result_df, [(1, 0), (1, 8), (2, 8), (4, 8)])
