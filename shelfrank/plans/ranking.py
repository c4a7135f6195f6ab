"""Top-N rows per group. Each task applies the limit locally first, so no task receives all of a large group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
)

from shelfrank.functions.numbers import as_column


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str = "list_rank",
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark plans a filter on ``row_number`` as a group limit on both sides of the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= count)


def collect_top_n(
    df: DataFrame, sort_keys: Sequence[Column | str], count: int
) -> DataFrame:
    """Return a single row whose ``entries`` array holds the first ``count`` rows in ascending order."""
    entries = collect_sorted_list(struct(*df.columns), sort_keys)
    return df.orderBy(*sort_keys).limit(count).agg(entries.alias("entries"))


def get_latest_rows(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the greatest row per key by ``order_by`` (nulls sort lowest), plus any per-key ``aggregates``."""
    value_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*key_cols, *order_by)),
    ]
    latest_df = df.groupBy(*key_cols).agg(
        F.max(struct(*value_cols)).alias("winner"), *aggregates
    )
    output_cols = [
        name if name in key_cols else f"winner.{name}" for name in df.columns
    ]
    return latest_df.select(*output_cols, *latest_df.columns[len(key_cols) + 1 :])


def collect_sorted_list(
    entry: Column | str, sort_keys: Sequence[Column | str]
) -> Column:
    """Aggregate ``entry`` into an array in ascending ``sort_keys`` order. Use only on groups known to be small."""
    key_cols = [as_column(key).alias(f"key_{i}") for i, key in enumerate(sort_keys)]
    return sort_array(collect_list(struct(*key_cols, as_column(entry).alias("entry"))))[
        "entry"
    ]


def explode_with_rank(
    df: DataFrame, array_col: str, rank_col: str = "list_rank", keep_empty: bool = False
) -> DataFrame:
    """Explode an array of structs into one row per element, with its 1-based position in ``rank_col``."""
    other_cols = [name for name in df.columns if name != array_col]
    explode = posexplode_outer if keep_empty else posexplode
    exploded_df = df.select(*other_cols, explode(array_col).alias("position", "entry"))
    return exploded_df.select(
        *other_cols, (col("position") + 1).alias(rank_col), "entry.*"
    )
