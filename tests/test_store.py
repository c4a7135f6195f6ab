"""Tests for stored tables: commits, idempotent writes, upserts and schema validation."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr, raise_error

from shelfrank import tables
from shelfrank.sources import store as store_module
from shelfrank.sources.store import SourceOffset, Store
from shelfrank.tables import SchemaError, TableSpec
from tests.support import assert_same_rows

LOG_SPEC = TableSpec("log", "id bigint, time bigint, value string")
KEYED_SPEC = TableSpec("keyed", LOG_SPEC.columns, key=("id",), order=("time",))


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(
        f"SELECT * FROM VALUES {values} AS t(id, time, value)"
    )


def test_overwrite_keeps_existing_readers_and_versions_valid(store, rows):
    table = store.table(LOG_SPEC)
    assert (table.version, table.read().count()) == (0, 0)
    first_version_df = table.overwrite(rows("(1, 1, 'old')"))
    table.overwrite(rows("(2, 2, 'new')"))
    assert first_version_df.collect() == table.read(1).collect() == [(1, 1, "old")]
    assert table.read().collect() == [(2, 2, "new")]
    with pytest.raises(LookupError):
        table.read(3)


def test_failed_write_leaves_table_unchanged(store, rows):
    table = store.table(KEYED_SPEC)
    table.overwrite(rows("(1, 1, 'old')"))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            table.read().withColumn("value", raise_error("stopped").cast("string")),
            SourceOffset("feed", 0),
        )
    assert (table.read().collect(), table.position_in("feed")) == (
        [(1, 1, "old")],
        None,
    )


def test_upsert_keeps_highest_order_value_and_breaks_ties_by_latest_write(store, rows):
    table = store.table(KEYED_SPEC)
    table.overwrite(
        rows(
            "(1, 5, 'stays'), (2, 5, 'tied'), (3, NULL, 'undated'), (NULL, 1, 'no id')"
        )
    )
    table.upsert(
        rows(
            "(1, 4, 'late'), (2, 5, 'again'), (3, 0, 'dated'), (NULL, 2, 'still none'), (4, 1, 'new')"
        )
    )
    expected = [
        (1, 5, "stays"),
        (2, 5, "again"),
        (3, 0, "dated"),
        (None, 2, "still none"),
        (4, 1, "new"),
    ]
    assert_same_rows(table.read(), expected)

    table.compact()
    assert_same_rows(table.read(), expected)
    assert len(table.superseded()) == 2
    assert not [
        file
        for file in table.read().inputFiles()
        for directory in table.superseded()
        if directory in file
    ]


def test_append_is_idempotent_per_source_offset(store, rows):
    for offset in (
        SourceOffset("feed", 0),
        SourceOffset("feed", 1),
        SourceOffset("other", 0),
        SourceOffset("feed", 1),
    ):
        store.table(LOG_SPEC).append(rows("(1, 1, 'x')"), offset)
        store.table(LOG_SPEC).compact()
    assert store.read(LOG_SPEC).count() == 3


def test_small_writes_are_compacted_into_few_directories(store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "_COMBINE_AT", 3)
    table = store.table(KEYED_SPEC)
    for version in range(1, 12):
        table.upsert(rows(f"({version % 4}, 0, '{version}')"))
        assert table.version == version
    assert_same_rows(
        table.read(), [(0, 0, "8"), (1, 0, "9"), (2, 0, "10"), (3, 0, "11")]
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_upserts_are_eventually_compacted_into_base(store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "_COMBINE_AT", 2)
    table = store.table(KEYED_SPEC)
    for i in range(10):
        table.upsert(rows(f"({i % 2}, 0, '{i}')"))
    assert table.base_of(1) == table.base_of(9) != table.base_of(10)
    assert_same_rows(table.read(), [(0, 0, "8"), (1, 0, "9")])


def test_second_commit_of_same_version_fails(store):
    store.folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        store.folder.create_text("1.json", "second")
    assert store.folder.read_text("1.json") == "first"


def test_schema_error_lists_each_mismatched_column(spark, tmp_path):
    invalid_df = spark.sql(
        "SELECT 1 AS rating_id, 2 AS user_id, 'x' AS product_id, 4F AS rating"
    )
    invalid_df.write.parquet(str(tmp_path / "ratings.parquet"))
    with pytest.raises(
        SchemaError,
        match="product_id is string and not bigint; column rated_at is missing",
    ):
        Store(spark, str(tmp_path)).read(tables.RATINGS)
    with pytest.raises(FileNotFoundError, match="no table products"):
        Store(spark, str(tmp_path)).read(tables.PRODUCTS)


def test_nested_schemas_are_validated_and_widened(spark):
    narrow_df = spark.sql(
        "SELECT 1 AS product_id, array(named_struct('product_id', 2, 'score', 0.5F)) AS recs, 0 AS _id"
    )
    assert (
        tables.PRODUCT_NEIGHBORS.bind(narrow_df).schema.simpleString()
        == tables.PRODUCT_NEIGHBORS.schema.simpleString()
    )
    with pytest.raises(SchemaError, match="recs"):
        tables.PRODUCT_NEIGHBORS.bind(
            narrow_df.withColumn(
                "recs", expr("array(named_struct('id', 2, 'score', 0.5F))")
            )
        )
