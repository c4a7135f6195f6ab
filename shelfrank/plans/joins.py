"""Join helpers that choose a strategy based on row counts."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

from shelfrank.plans.limits import BROADCAST_ROWS


def isin_integers(expression: str, values: Collection[int]) -> Column:
    """Build an ``isin`` predicate as SQL text, so a long list of integers reaches the JVM in a single call."""
    if not values:
        return lit(False)
    return expr(
        f"{expression} IN ({', '.join(f'{value:d}L' for value in sorted(values))})"
    )


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether ``row_count`` narrow rows are within the broadcast threshold."""
    return row_count <= BROADCAST_ROWS.of(spark)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join for a narrow DataFrame if it is small enough, and a sort-merge join otherwise."""
    return (
        broadcast(df)
        if fits_broadcast(df.sparkSession, row_count)
        else df.hint("merge")
    )


def semi_join_null_safe(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose join key occurs in ``right``, treating nulls as equal."""
    return _join_null_safe(left, right, key_cols, "left_semi")


def anti_join_null_safe(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose join key does not occur in ``right``, treating nulls as equal."""
    return _join_null_safe(left, right, key_cols, "left_anti")


def _join_null_safe(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select(*(col(name).alias(f"wanted_{name}") for name in key_cols))
    return left.join(
        right_keys,
        [col(name).eqNullSafe(col(f"wanted_{name}")) for name in key_cols],
        how,
    )
