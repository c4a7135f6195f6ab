"""Skew-aware joins and windows that stay balanced when one key holds a large share of the rows."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfrank.plans.joins import isin_integers
from shelfrank.plans.limits import HOT_KEY_ROWS, get_shuffle_partitions
from shelfrank.plans.ranking import top_n_per_group
from shelfrank.plans.workspace import materialize

Key = str | tuple[str, ...]

# Any value outside this many most frequent ones has well under 0.1% of the rows.
_MAX_HOT_KEYS = 4096
# Expected number of sampled rows for a value right at the hot-key threshold.
_SAMPLE_HITS = 200
# Salt buckets are assigned to tasks by hash, not round-robin, so several per task balance better than one.
_SPLITS_PER_TASK = 4


@dataclass(frozen=True)
class Skew:
    """The hot values of a table's keys, meaning those with too many rows for one task.

    Can be reused for DataFrames derived from that table. It only affects partitioning and never changes a result.
    """

    hot_hashes: dict[Key, list[int]]
    shares: int  # number of salt buckets per hot value

    @classmethod
    def of(cls, df: DataFrame, *keys: Key, row_count: int | None = None) -> "Skew":
        """Detect the hot values of each key in one sampled pass, which is skipped if ``row_count`` rules them out."""
        spark = df.sparkSession
        threshold = HOT_KEY_ROWS.of(spark)
        if row_count is not None and row_count <= threshold:
            return cls({key: [] for key in keys}, 1)
        sample_threshold = min(threshold, _SAMPLE_HITS)
        hashes = posexplode(array(*(expr(_key_hash_sql(key)) for key in keys))).alias(
            "key", "hash"
        )
        counts_df = (
            df.sample(fraction=sample_threshold / threshold, seed=0)
            .select(hashes)
            .groupBy("key", "hash")
            .count()
        )
        hot_keys = (
            counts_df.filter(col("count") > sample_threshold)
            .orderBy(desc("count"))
            .take(_MAX_HOT_KEYS)
        )
        num_tasks = (
            min(
                math.ceil(hot_keys[0]["count"] / sample_threshold),
                get_shuffle_partitions(spark),
            )
            if hot_keys
            else 1
        )
        hot_hashes = {
            key: [row["hash"] for row in hot_keys if row["key"] == i]
            for i, key in enumerate(keys)
        }
        return cls(hot_hashes, _SPLITS_PER_TASK * num_tasks)

    def has_hot(self, key: Key) -> bool:
        """Return whether any value of the key is hot."""
        return bool(self.hot_hashes[key])

    def is_hot(self, key: Key) -> Column:
        """Return a predicate that matches rows with a hot value of the key."""
        return isin_integers(_key_hash_sql(key), self.hot_hashes[key])

    def lookup(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        key: Key,
        how: str = "inner",
        salt_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``df`` to a lookup table that has few rows per key.

        Rows with a hot key are salted, and their lookup rows are replicated once per salt. The salt hashes the row,
        or its ``salt_by`` columns, to stay deterministic on task retries. Rows must differ in those to spread out.
        """
        if not self.has_hot(key):
            return df.join(lookup_df, _key_columns(key), how)
        num_salts = when(self.is_hot(key), self.shares).otherwise(1)
        row_hash = xxhash64(*(salt_by or df.columns))
        salt = when(
            self.is_hot(key), pmod(row_hash, self.shares).cast("int")
        ).otherwise(0)
        replicated_df = lookup_df.withColumn(
            "salt", explode(sequence(lit(0), num_salts - 1))
        )
        return (
            df.withColumn("salt", salt)
            .join(replicated_df, [*_key_columns(key), "salt"], how)
            .drop("salt")
        )

    def look_back(
        self,
        df: DataFrame,
        key: Key,
        order_by: Sequence[str],
        max_lag: int,
        window_expr: Callable[[WindowSpec], Column],
    ) -> DataFrame:
        """Add ``window_expr`` over a window partitioned by ``key``. It may read up to ``max_lag`` preceding rows.

        ``order_by`` must have no ties. Rows with a hot key are range-partitioned into consecutive segments, and
        each segment gets a copy of the last rows of the preceding ones as overlap.
        """
        key_cols = _key_columns(key)
        non_hot_df = df.filter(~self.is_hot(key)).select(
            "*", window_expr(Window.partitionBy(*key_cols).orderBy(*order_by))
        )
        if not self.has_hot(key):
            return non_hot_df

        # Range boundaries are nondeterministic, so materialize the segments before reading them twice.
        hot_df = df.filter(self.is_hot(key)).repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *key_cols, *order_by
        )
        segments_df = materialize(hot_df.withColumn("segment", spark_partition_id()))
        descending_order = [desc(name) for name in order_by]
        overlap_df = top_n_per_group(
            segments_df, [*key_cols, "segment"], descending_order, max_lag, "age"
        ).drop("age")
        # A segment may hold a single row, so overlap rows can be needed up to ``max_lag`` segments later.
        target_segment = explode(
            sequence(col("segment") + 1, col("segment") + max(max_lag, 1))
        )
        windowed_df = (
            segments_df.withColumn("borrowed", lit(False))
            .unionByName(
                overlap_df.withColumn("segment", target_segment).withColumn(
                    "borrowed", lit(True)
                )
            )
            .select(
                "*",
                window_expr(
                    Window.partitionBy(*key_cols, "segment").orderBy(*order_by)
                ),
            )
        )
        return non_hot_df.unionByName(
            windowed_df.filter(~col("borrowed")).drop("segment", "borrowed")
        )


def _key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _key_hash_sql(key: Key) -> str:
    return f"xxhash64({', '.join(_key_columns(key))})"
