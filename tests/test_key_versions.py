"""Tests for key lookups across multiple versions of a table."""

import pytest

from shelfrank import tables
from shelfrank.sources.store import Store
from tests.support import assert_same_rows


def test_read_keys_shares_base_scan_across_versions(spark, tmp_path):
    table = Store(spark, str(tmp_path)).table(tables.USER_FACTORS)

    def make_user_factors(start, end, weight):
        return spark.range(start, end).selectExpr(
            "id AS user_id", f"array({weight}F) AS features"
        )

    table.overwrite(make_user_factors(0, 3, 1))
    table.upsert(make_user_factors(2, 5, 2))
    old_df, new_df = table.read_keys(
        lambda df: df.filter("user_id BETWEEN 1 AND 3"), 1, 2
    )
    assert_same_rows(old_df, [(1, [1.0]), (2, [1.0])])
    assert_same_rows(new_df, [(1, [1.0]), (2, [2.0]), (3, [2.0])])
    assert not any(
        table.base_of() in path for df in (old_df, new_df) for path in df.inputFiles()
    )

    table.compact()
    with pytest.raises(ValueError, match="different bases"):
        table.read_keys(lambda df: df, 2, 3)
