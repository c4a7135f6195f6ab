"""Test batch job outputs and job behavior on interruption and rerun."""

import pytest

from shelfrank import tables
from shelfrank.jobs import merge, upkeep
from shelfrank.queries import deliveries_sql
from shelfrank.sources.store import Table
from tests.odd_shop import write_table
from tests.support import assert_matches_sql, assert_same_rows


def stop(*_):
    raise InterruptedError


def inject_upsert_failure(spec, monkeypatch):
    original_upsert = Table.upsert
    monkeypatch.setattr(
        Table,
        "upsert",
        lambda table, *args: (stop if table.spec == spec else original_upsert)(
            table, *args
        ),
    )


@pytest.fixture
def delivery(store):
    return store.read(tables.PRODUCT_LINES), store.read(tables.RATING_LINES)


@pytest.mark.parametrize(
    ("job", "lines"),
    [
        (merge.merge_products, tables.PRODUCT_LINES),
        (merge.merge_ratings, tables.RATING_LINES),
    ],
)
def test_merge_is_idempotent(store, job, lines):
    first_run_rows = job(store.read(lines), store).collect()
    assert_same_rows(
        job(store.read(lines), store),
        [(*row[:-1], "unchanged") for row in first_run_rows],
    )


def test_clean_ratings_exclude_rows_that_fail_validation(store, odd_dir):
    upkeep.validate_ratings(store)
    expected_sql = f"FROM ratings ANTI JOIN ({deliveries_sql.VALIDATE_RATINGS}) f USING (rating_id)"
    assert_matches_sql(store.read(tables.CLEAN_RATINGS), odd_dir, expected_sql)
