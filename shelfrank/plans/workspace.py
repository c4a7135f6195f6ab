"""Materialization of intermediate results that are reused and must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from shelfrank.session import is_local
from shelfrank.sources.folders import Folder, TemporaryFolder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_step_cleanup: ContextVar[ExitStack | None] = ContextVar("step_cleanup", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create an empty folder that is accessible to every executor.

    The folder is created under ``spark.checkpoint.dir``. That setting is optional only in local mode.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = f"file:{tempfile.gettempdir()}"
    return TemporaryFolder(Folder(spark, base_dir), f"shelfrank-{purpose}")


def materialize(
    df: DataFrame,
    read_session: SparkSession | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, in its own session unless ``read_session`` is given.

    This truncates the lineage and gives downstream plans accurate size statistics and column pruning.
    """
    folder = create_scratch_folder(df.sparkSession, "step")
    if cleanup := _step_cleanup.get():
        cleanup.callback(folder.remove)
    folder.add_parquet(df, partition_by)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(folder.path)


def materialize_with_metrics(
    df: DataFrame, read_session: SparkSession | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also collect the row count (as ``rows``) and any ``metrics`` in the same pass."""
    observation = Observation()
    metric_cols = [
        metric.alias(name) for name, metric in {"rows": count("*"), **metrics}.items()
    ]
    return (
        materialize(df.observe(observation, *metric_cols), read_session),
        observation.get,
    )


@contextmanager
def short_lived_steps() -> Iterator[None]:
    """Delete tables materialized in this block or decorated function on exit, instead of at application shutdown."""
    with ExitStack() as cleanup:
        cleanup.callback(_step_cleanup.reset, _step_cleanup.set(cleanup))
        yield


@contextmanager
def removable_steps() -> Iterator[ExitStack]:
    """Keep tables materialized in this block after it exits, and delete them when the caller closes the stack."""
    cleanup = ExitStack()
    if outer_cleanup := _step_cleanup.get():
        outer_cleanup.push(cleanup)
    token = _step_cleanup.set(cleanup)
    try:
        yield cleanup
    finally:
        _step_cleanup.reset(token)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, delete an action's shuffle files when it finishes instead of at a later garbage collection.

    This is a session-level setting, so it also applies to actions that other threads run concurrently.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


class IterationCheckpointer:
    """Manages the materialized tables of an iterative job in which each step depends only on the previous one."""

    def __init__(self) -> None:
        self._earlier = ExitStack()

    @contextmanager
    def next_step(self) -> Iterator[None]:
        """Run one step, then delete the tables that the previous step materialized."""
        with removable_steps() as cleanup:
            yield
        self.drop_earlier()
        self._earlier = cleanup

    def drop_earlier(self) -> None:
        """Delete the previous step's tables now. Call this once the current step no longer needs them."""
        self._earlier.close()
