"""Tests for text files, Kafka records and document export."""

import gzip
import json

import pytest

from shelfrank import tables
from shelfrank.queries.common_sql import CATALOG, TOP_PRODUCTS
from shelfrank.queries.statistics import export_documents
from shelfrank.queries.statistics_sql import DOCUMENTS_PER_COLLECTION
from tests.support import assert_matches_sql, assert_same_rows, run_sql, settings


def test_export_includes_all_collections_and_one_document_per_product(spark, odd_dir):
    documents_df = export_documents(spark, odd_dir)
    assert_matches_sql(
        documents_df.groupBy("collection").count(), odd_dir, DOCUMENTS_PER_COLLECTION
    )
    user_recs_docs = [
        json.loads(row["document"])
        for row in documents_df.filter("collection = 'UserRecs'").collect()
    ]
    actual = [
        (doc["userId"], *rec.values()) for doc in user_recs_docs for rec in doc["recs"]
    ]
    expected = run_sql(
        odd_dir, f"SELECT user_id, product_id, score FROM {TOP_PRODUCTS}"
    )
    assert_same_rows(actual, zip(*expected.to_pydict().values()))
