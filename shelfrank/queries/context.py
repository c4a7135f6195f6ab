"""Shared query helpers for reading inputs and creating scratch storage."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfrank import tables
from shelfrank.plans.workspace import create_scratch_folder
from shelfrank.sources.documents import Connector
from shelfrank.sources.feed import read_message_files
from shelfrank.sources.store import Store
from shelfrank.tables import TableSpec

# Scratch stores are never reused, so a constant run ID is safe.
RUN_ID = "query"


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read the current state of the given tables from ``data_dir`` and validate their schemas."""
    return [Store(spark, data_dir).in_force(spec) for spec in specs]


def create_scratch_store(spark: SparkSession, data_dir: str) -> Store:
    """Create an empty store that reads its inputs from ``data_dir``."""
    return Store(spark, create_scratch_folder(spark, "store").path, inputs=data_dir)


def create_document_connector(spark: SparkSession) -> Connector:
    """Create a connector to gzipped JSON in a scratch folder, as a stand-in for the shop's document database."""
    folder = create_scratch_folder(spark, "documents") / "{collection}"
    return Connector("json", {"path": folder.path, "compression": "gzip"})


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating messages in ``data_dir`` as a stream."""
    return read_message_files(
        spark, f"{data_dir}/{tables.RATING_MESSAGES.name}.parquet"
    )


def run_stream_to_completion(
    spark: SparkSession, data_dir: str, start_query: Callable[..., StreamingQuery]
) -> Store:
    """Run a streaming job over all messages in ``data_dir`` and return the scratch store it wrote to."""
    store = create_scratch_store(spark, data_dir)
    start_query(
        read_message_stream(spark, data_dir), store, interval=None
    ).awaitTermination()
    return store
