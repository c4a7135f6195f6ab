"""Shared fixtures: the Spark session, dataset directories, and config that forces large-data query plans."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfrank.session import build_session
from shelfrank.sources.store import Store
from tests.odd_shop import write_empty_dataset, write_edge_case_dataset
from tests.support import LARGE_DATA_CONF, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    test_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
        # Use an extreme offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    return build_session("tests", "local[4]", test_conf)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path, odd_dir: str) -> Store:
    """Return an empty store that reads its inputs from the edge-case dataset."""
    return Store(spark, str(tmp_path / "store"), inputs=odd_dir)


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_DATA_CONF):
        yield
