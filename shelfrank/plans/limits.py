"""Size thresholds that select the execution strategy. They affect results only through floating-point rounding of sums.

Each can be set in the session config as ``spark.shelfrank.<name>``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    """An integer Spark session setting with a default."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum number of narrow rows (a few numeric columns) to broadcast: about 100 MB as a hash table.
BROADCAST_ROWS = ConfigLimit("spark.shelfrank.broadcastRows", 2_000_000)
# Maximum number of keys to push down to a scan as an IN list.
PUSHED_KEYS = ConfigLimit("spark.shelfrank.pushedKeys", 2_000)
# Target rows per bucket in tables that live jobs use for id lookups.
LOOKUP_BUCKET_ROWS = ConfigLimit("spark.shelfrank.lookupBucketRows", 250_000)
# Number of list entries that can be scanned in the time it takes to shuffle and join one row.
SCANNED_ENTRIES = ConfigLimit("spark.shelfrank.scannedEntries", 2048)
# Row count at which a key is treated as hot and spread across several tasks.
HOT_KEY_ROWS = ConfigLimit("spark.shelfrank.hotKeyRows", 100_000)
# Maximum size of a group with quadratic cost, such as one user's likes, before it is split.
GROUP_ROWS = ConfigLimit("spark.shelfrank.groupRows", 512)
# Maximum number of vectors broadcast to, or held by, one search task: 20 MB at rank 10.
VECTOR_BLOCK_ROWS = ConfigLimit("spark.shelfrank.vectorBlockRows", 250_000)
# Ratings per training block. Only one batch is unpacked at a time; fewer blocks mean fewer vectors to shuffle.
RATING_BLOCK_ROWS = ConfigLimit("spark.shelfrank.ratingBlockRows", 4_000_000)
# Ratings that a task unpacks and processes at once. Training sets above this size are treated as large.
PACKED_BATCH_ROWS = ConfigLimit("spark.shelfrank.parcelRows", 1_000_000)
# Maximum number of blocks that read their rows from one materialized copy. Higher values write less, but each block scans more.
MAX_DIRECT_READ_BLOCKS = ConfigLimit("spark.shelfrank.shelfBlocks", 64)


def get_packed_batch_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of ratings per packed batch, capped at the block size."""
    return min(PACKED_BATCH_ROWS.of(spark), RATING_BLOCK_ROWS.of(spark))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
