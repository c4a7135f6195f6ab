"""Id lookups in large tables that avoid shuffles and full scans where possible."""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, pmod

from shelfrank.plans.joins import fits_broadcast, isin_integers
from shelfrank.plans.limits import LOOKUP_BUCKET_ROWS, PUSHED_KEYS
from shelfrank.plans.skew import Skew
from shelfrank.plans.workspace import materialize_with_metrics
from shelfrank.sources.folders import Folder

# Listing more partition directories than this is slow on an object store.
_MAX_BUCKETS = 32_768
# Ids are first reduced modulo this prime so that evenly spaced ids do not leave buckets empty.
_PRIME = 1_000_003


def is_handful(spark: SparkSession, count: int | None) -> bool:
    """Return whether ``count`` ids or narrow rows are few enough to inline in a query plan."""
    return count is not None and count <= PUSHED_KEYS.of(spark)


def materialize_with_count(
    df: DataFrame, max_rows: int | None = None
) -> tuple[DataFrame, int]:
    """Materialize a narrow DataFrame and return it with its row count. Skip the scratch table if ``max_rows`` is small."""
    if is_handful(df.sparkSession, max_rows):
        arrow_table = df.toArrow()
        return df.sparkSession.createDataFrame(arrow_table, df.schema), len(arrow_table)
    materialized, metrics = materialize_with_metrics(df)
    return materialized, metrics["rows"]


class IdSet:
    """A set of non-null ids, backed by a single-column DataFrame of at most ``count`` rows.

    Filters DataFrames that have a column of the same name. Small sets are pushed down to the scan, larger ones are
    broadcast, and only sets too large to broadcast require a shuffle join.
    """

    def __init__(self, ids: DataFrame, count: int) -> None:
        (self.name,) = ids.columns
        self.ids, self.count = ids.distinct(), count
        self.is_handful = is_handful(ids.sparkSession, count)
        self._rows, self._spark = ids, ids.sparkSession

    @classmethod
    def of(cls, ids: DataFrame, max_rows: int | None = None) -> "IdSet":
        """Build an ``IdSet``, materializing and counting the ids once."""
        return cls(*materialize_with_count(ids, max_rows))

    @cached_property
    def handful(self) -> set[int]:
        """The ids collected to the driver. Use only when ``is_handful`` is true."""
        return {row[0] for row in self._rows.collect()} if self.count else set()

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set."""
        return (
            df.filter(isin_integers(self.name, self.handful))
            if self.is_handful
            else self._join(df, "left_semi")
        )

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is not in the set."""
        return (
            df.filter(~isin_integers(self.name, self.handful))
            if self.is_handful
            else self._join(df, "left_anti")
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` ahead of a join: apply ``keep`` if that needs no shuffle, otherwise return all rows."""
        return (
            self.keep(df)
            if self.is_handful or fits_broadcast(self._spark, self.count)
            else df
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if fits_broadcast(self._spark, self.count):
            return df.join(broadcast(self.ids), self.name, how)
        # The number of hot ids is bounded, so broadcast them to avoid shuffling their rows.
        is_hot = Skew.of(df, self.name).is_hot(self.name)
        hot_df = df.filter(is_hot).join(
            broadcast(self.ids.filter(is_hot)), self.name, how
        )
        return df.filter(~is_hot).join(self.ids, self.name, how).unionByName(hot_df)


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table partitioned by id bucket and sorted by id, so small lookups read only a few pages of a few files."""

    rows: DataFrame  # includes the ``bucket`` column
    bucket_count: int

    @classmethod
    def write(
        cls,
        df: DataFrame,
        key: str,
        row_count: int,
        folder: Folder,
        is_wide: bool = False,
    ) -> "BucketedTable":
        """Write about ``row_count`` rows to a new folder. Wide rows skip the shuffle, as they fill their files without it."""
        bucket_count = min(
            _MAX_BUCKETS,
            math.ceil(max(row_count, 1) / LOOKUP_BUCKET_ROWS.of(df.sparkSession)),
        )
        bucketed = df.withColumn(
            "bucket", (pmod(key, _PRIME) % bucket_count).cast("int")
        )
        # Rebalancing writes each bucket from one task, or from several if it contains a hot key.
        bucketed = bucketed if is_wide else bucketed.hint("rebalance", "bucket")
        folder.add_parquet(
            bucketed.sortWithinPartitions("bucket", key),
            partition_by="bucket",
            compact=is_wide,
        )
        return cls.open(folder, df.schema.toDDL(), bucket_count)

    @classmethod
    def open(
        cls, folder: Folder, schema_ddl: str, bucket_count: int
    ) -> "BucketedTable":
        """Open an existing bucketed table."""
        return cls(
            folder.spark.read.schema(f"{schema_ddl}, bucket int").parquet(folder.path),
            bucket_count,
        )

    def all_rows(self) -> DataFrame:
        """Return all rows without the ``bucket`` column."""
        return self.rows.drop("bucket")

    def rows_of(self, id_set: IdSet) -> DataFrame:
        """Return the rows for these ids, possibly along with others; see ``IdSet.narrow``."""
        if not id_set.is_handful:
            return id_set.narrow(self.all_rows())
        buckets = {id_value % _PRIME % self.bucket_count for id_value in id_set.handful}
        return id_set.keep(
            self.rows.filter(isin_integers("bucket", buckets)).drop("bucket")
        )
