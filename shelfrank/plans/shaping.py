"""Query plan tuning for operations whose cost Catalyst cannot estimate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from shelfrank.plans.limits import get_shuffle_partitions

_MIN_TASK_ROWS = 400


def evaluate_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add expensive named columns through a generator so that they are evaluated once per row.

    Catalyst pushes a filter below a projection by duplicating the expressions it references. It cannot push one
    through a generator, so downstream filters never cause these columns to be recomputed.
    """
    return df.select("*", inline(array(struct(*columns))))


def repartition_by_key(
    df: DataFrame, *key_cols: str, row_count: int | None = None
) -> DataFrame:
    """Repartition by ``key_cols`` into a fixed number of partitions before a row-expanding or CPU-heavy step.

    Adaptive execution sizes tasks by input bytes and would coalesce such a step into too few partitions. Using
    twice the usual partition count stops Spark from reusing an earlier, coalesced shuffle on the same key. The
    count is reduced if ``row_count`` is too small to fill that many tasks.
    """
    num_partitions = 2 * get_shuffle_partitions(df.sparkSession)
    return df.repartition(
        (
            num_partitions
            if row_count is None
            else min(num_partitions, row_count // _MIN_TASK_ROWS + 1)
        ),
        *key_cols
    )


def repartition_to_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores if there are fewer input files than cores. Use before a slow per-row step."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if len(df.inputFiles()) >= num_cores else df.repartition(num_cores, key)
