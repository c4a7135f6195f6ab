"""Edge-case, empty and sample document fixtures shared by the text operator tests."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> DataFrame:
    path = str(tmp_path_factory.mktemp("texts") / "documents.parquet")
    with_conflicting_columns(
        spark.createDataFrame(make_edge_case_rows(), DOCUMENT_SCHEMA)
    ).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(odd_docs: DataFrame, tmp_path_factory: pytest.TempPathFactory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("texts") / "documents.parquet")
    odd_docs.limit(0).write.parquet(path)
    return odd_docs.sparkSession.read.parquet(path)


@pytest.fixture(scope="session")
def sample_docs(spark: SparkSession, sample_dir: str) -> list:
    return (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    )
